"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the number of distinct n-grams of up to `MAX_NGRAM_LENGTH`
bytes that two texts share, normalised so that a text has similarity 1 with itself. Nyström's
method restricts the model to a few landmark texts, so scoring a batch takes two matrix products: presence
times landmarks gives the kernel rows, and kernel rows times weights give one score per language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    flatten_strings,
    offsets_to_segment_ids,
    lookup_vocabulary_indices,
    run_offsets,
)
from foliolake.llm.fitting import sample_by_priority, uniform
from foliolake.llm.texts import SPACE, map_texts, sanitize_text
from foliolake.scratch import materialized

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MATMUL_BATCH_SIZE = 2**12
# Number of hash buckets for counting labels when balancing the sample. Bounds the size of the counts table.
LABEL_SLOTS = 2**20


def extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram) pairs, with each n-gram's length and bytes packed into an integer.

    Texts are lower-cased first, and non-letter ASCII characters are replaced with spaces.
    """
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    data = np.where(
        (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))),
        data,
        np.uint8(SPACE),
    )
    # Pad between texts so that n-grams do not cross text boundaries.
    pad_width = MAX_NGRAM_LENGTH - 1
    data = np.insert(data, np.repeat(offsets, pad_width), SPACE)
    keys = offsets_to_segment_ids(offsets + pad_width * np.arange(len(offsets)))
    for byte_offset in range(MAX_NGRAM_LENGTH):
        keys <<= 8
        keys |= data[byte_offset : byte_offset + len(keys)]
    keys, rows, ngrams = distinct(keys), [], []
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        rows.append(keys >> 8 * length)
        ngrams.append(length << 8 * MAX_NGRAM_LENGTH | keys & (1 << 8 * length) - 1)
        keys >>= 8
        keys = keys[run_offsets(keys)[:-1]]
    return np.concatenate(rows), np.concatenate(ngrams)


class Landmarks:
    """The kernel's reference texts, stored as a bit-packed presence matrix of n-grams by landmarks."""

    def __init__(self, texts: pa.Array) -> None:
        landmark_ngrams = [
            extract_distinct_ngrams(texts[index : index + 1])[1]
            for index in range(len(texts))
        ]
        self.sizes = np.array([len(ngrams) for ngrams in landmark_ngrams])
        self._vocabulary = distinct(
            np.concatenate([np.zeros(0, np.int64), *landmark_ngrams])
        )
        self._bits = np.zeros((len(self._vocabulary), -(-len(texts) // 8)), np.uint8)
        for index, ngrams in enumerate(landmark_ngrams):
            self._bits[np.searchsorted(self._vocabulary, ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the similarity of each text to each landmark."""
        rows, ngrams = extract_distinct_ngrams(texts)
        ngram_counts = np.bincount(rows, minlength=len(texts))
        ngrams, rows = np.divmod(np.sort(ngrams * len(texts) + rows), len(texts))
        ngram_offsets = run_offsets(ngrams)
        vocab_ids = lookup_vocabulary_indices(
            self._vocabulary, ngrams[ngram_offsets[:-1]]
        )
        in_vocab = vocab_ids < len(self._vocabulary)
        rows = rows[np.repeat(in_vocab, np.diff(ngram_offsets))]
        vocab_ids = vocab_ids[in_vocab]
        columns = np.repeat(np.arange(len(vocab_ids)), np.diff(ngram_offsets)[in_vocab])
        shared_counts = np.zeros((len(texts), len(self.sizes)))
        for start in range(0, len(vocab_ids), MATMUL_BATCH_SIZE):
            block = np.unpackbits(
                self._bits[vocab_ids[start : start + MATMUL_BATCH_SIZE]],
                axis=1,
                count=len(self.sizes),
            )
            block_slice = slice(*np.searchsorted(columns, [start, start + len(block)]))
            presence = np.zeros((len(texts), len(block)), np.float32)
            presence[rows[block_slice], columns[block_slice] - start] = 1
            shared_counts += presence @ block.astype(np.float32)
        return shared_counts / np.sqrt(np.outer(ngram_counts, self.sizes))


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier. ``weights`` has one row per landmark and one column per language."""

    languages: list[str]
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` for the full text and its regression ``score``, clipped to [0, 1].

        Ties go to the language that sorts first. A text that is null or has no letters gets 'und' with
        score 0, as does every text if the model had no training rows.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = np.column_stack(
                [
                    self.landmarks.kernel(texts) @ self.weights,
                    np.full(len(texts), -np.inf),
                ]
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            lang_indices = np.where(
                has_letters, scores.round(12).argmax(axis=1), len(self.languages)
            )
            score = scores[np.arange(len(texts)), lang_indices].clip(0, 1)
            return to_struct_array(
                lang=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
                score=score,
            )

        return map_texts(text, predict_batch, "struct<lang:string,score:double>")


def fit_language_model(
    labelled_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    landmarks: int = 256,
    max_training_rows: int = 8_000,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``max_training_rows`` rows, sampled by id and roughly balanced across languages.

    The first ``landmarks`` sampled rows become the landmarks; allow at least a few per language. Rows with
    a null label and sampled rows with no letters are excluded from training.
    """
    input_df = labelled_df.select(
        uniform(id_col).alias("chance"),
        sanitize_text(text_col).alias("text"),
        F.col(label_col).cast("string").alias("lang"),
        F.pmod(F.xxhash64(label_col), F.lit(LABEL_SLOTS)).alias("slot"),
    ).dropna(subset="lang")
    with_counts_df = input_df.join(
        F.broadcast(input_df.groupBy("slot").count()), "slot"
    )
    priority_df = with_counts_df.select(
        (F.col("chance") * F.col("count")).alias("priority"), "lang", "text"
    )
    with materialized(
        sample_by_priority(priority_df, max_training_rows).filter(
            F.col("text").rlike(r"\p{L}")
        )
    ) as sample_df:
        landmark_texts = (
            sample_df.orderBy("priority")
            .limit(landmarks)
            .toArrow()["text"]
            .combine_chunks()
        )
        basis = Landmarks(landmark_texts)

        def compute_kernel_rows(texts: pa.Array) -> pa.Array:
            return to_list_array(
                basis.kernel(texts).ravel(),
                np.arange(len(texts) + 1) * len(basis.sizes),
            )

        similarities = map_texts("text", compute_kernel_rows, "array<double>").alias(
            "kernel"
        )
        table = (
            sample_df.select("priority", "lang", similarities)
            .toArrow()
            .sort_by("priority")
        )

    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    kernel = (
        table["kernel"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(landmark_texts))
    )
    kernel_sums = np.zeros((len(languages), len(landmark_texts)))
    np.add.at(kernel_sums, labels, kernel)
    # The first rows are the landmark kernel matrix. Diagonal jitter keeps the system solvable with duplicate landmarks.
    normal_matrix = (
        kernel.T @ kernel
        + ridge * kernel[: len(landmark_texts)]
        + 1e-6 * np.eye(len(landmark_texts))
    )
    return LanguageModel(
        list(languages), basis, np.linalg.solve(normal_matrix, kernel_sums.T)
    )
