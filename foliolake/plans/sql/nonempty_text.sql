SELECT * FROM papers WHERE regexp_matches(full_text, ${word_pattern})
