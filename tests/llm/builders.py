"""Helpers for building small test corpora."""

import random

from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "slab",
    "digest",
    "labels",
    "score",
    "spans",
    "row",
    "priority",
    "count",
    "seed",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "x",
    "\x00 nul \x00",
    "no break em​zero\x1cfile\x85next",
    "é ﬁ İstanbul ΟΔΟΣ ß ǅ Ⅷ ½ ٣",
    "日本語のテキスト 한국어 😀👩‍👩‍👧 \U0010ffff �",
    "▁mark ▁▁ twice▁",
    "  leading and trailing   ",
    "a" * 3_000,
    "ab " * 1_000,
]


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, with extra columns that expose name collisions."""
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate deterministic pseudo-random text with ``num_words`` words."""
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(num_words))


def number_to_word(number):
    """Encode a number as an alphabetic word, one syllable per digit."""
    return "".join(
        "ka lo mi nu pe ra si to vu ze".split()[int(digit)] for digit in str(number)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{number_to_word(rng.randrange(10**6))}"
    return " ".join(words)


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
