"""Whitespace handling, word tokenization and text formatting for titles, abstracts and previews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is defined as Unicode's White_Space property plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1C\x1D\x1E\x1F"

ABSTRACT_LENGTH = 200
ELLIPSIS = "..."


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_words(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(f"[^{_WHITE_SPACE_CLASS}]")


def word_tokens(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order, case and punctuation."""
    return F.array_remove(F.split(text, f"[{_WHITE_SPACE_CLASS}]"), "")


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null input."""
    return F.coalesce(F.array_size(word_tokens(text)), F.lit(0))


def clean_title(title: Column) -> Column:
    """Trim a feed title and replace each newline with a space."""
    return F.replace(strip(title), F.lit("\n"), F.lit(" "))


def join_pages(pages: Column) -> Column:
    """Join an ordered array of page texts with newlines and trim the result, skipping null and empty pages."""
    return strip(F.array_join(F.array_remove(pages, ""), "\n"))


def abstract_snippet(text: Column, length: int = ABSTRACT_LENGTH) -> Column:
    """Return the first ``length`` characters plus an ellipsis, or '' if the text needs no truncation."""
    exceeds_length = F.substring(text, length + 1, 1) != ""
    return F.when(
        exceeds_length, F.concat(F.substring(text, 1, length), F.lit(ELLIPSIS))
    ).otherwise("")


def truncate_text(text: Column, width: int) -> Column:
    """Limit text to ``width`` characters, ending with an ellipsis if truncated."""
    truncated = F.concat(F.substring(text, 1, width - len(ELLIPSIS)), F.lit(ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(text)
