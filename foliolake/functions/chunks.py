"""Split text into overlapping chunks using a sliding window of words."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once
from foliolake.functions.text import word_tokens


def offsets(length: Column, step: int) -> Column:
    """Return the array 0, step, 2 * step, ... below ``length``, or null if the length is not positive."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(step)))


@dataclass(frozen=True)
class Chunking:
    """Settings for chunks of ``size`` words, with ``overlap`` words shared between consecutive chunks.

    Chunking stops at the first window that includes the last word, so no chunk contains only overlap.
    """

    size: int = 200
    overlap: int = 40

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"Need 0 <= overlap < size, got overlap {self.overlap} and size {self.size}"
            )

    @property
    def step(self) -> int:
        """The stride between consecutive chunks, in words."""
        return self.size - self.overlap

    def count(self, num_words: Column) -> Column:
        """Return the number of chunks in a text of ``num_words`` words."""
        num_chunks = F.greatest(
            F.ceil((num_words - self.overlap) / self.step), F.lit(1)
        )
        return F.when(num_words > 0, num_chunks).otherwise(0).cast("int")

    def chunks(self, text: Column) -> Column:
        """Split text into an array of (first_word, word_count, chunk_text) structs; null if it has no words."""

        def build_chunks(words: Column) -> Column:
            num_words = F.array_size(words)
            return F.transform(
                offsets(self.count(num_words) * self.step, self.step),
                lambda start: F.struct(
                    start.alias("first_word"),
                    F.least(num_words - start, F.lit(self.size)).alias("word_count"),
                    F.array_join(F.slice(words, start + 1, self.size), " ").alias(
                        "chunk_text"
                    ),
                ),
            )

        return bind_once(word_tokens(text), build_chunks)

    def after_overlap(self, words: Column) -> Column:
        """Return a chunk's words, excluding the overlap with the previous chunk."""
        return F.slice(words, self.overlap + 1, F.array_size(words))
