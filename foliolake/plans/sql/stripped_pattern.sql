-- Everything from the first word to the last.
'(?s)' || ${word_pattern} || '(?:.*' || ${word_pattern} || ')?'
