"""A linear subject classifier that is trained and cross-validated in the same pass.

The model is ridge regression on one-hot encoded subjects. The normal equations are additive, so Spark
aggregates them per fold, and each held-out model is solved from the totals minus that fold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions.vectors import DIMENSION
from foliolake.operators.kmeans import split_into_blocks
from foliolake.operators.matrices import (
    from_matrix,
    compute_dot_products,
    sum_over_batches,
    to_matrix,
    with_intercept,
)

NUM_FOLDS = 10

_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Classifier:
    """Linear model with one row of ``weights`` per subject, intercept first. Predicts the top-scoring subject."""

    subjects: Sequence[str]
    weights: np.ndarray

    SCHEMA = "subject string NOT NULL, weights array<double>"

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` subject column, which is null if the model has no subjects."""
        return _predict(df, [self], F.lit(0))

    def best_subjects(self, vectors: np.ndarray) -> np.ndarray:
        """Return the predicted subject for each vector."""
        if not self.subjects:
            return np.full(len(vectors), None)
        blocks = split_into_blocks(with_intercept(vectors), self.weights)
        subject_indices = np.concatenate(
            [
                compute_dot_products(block, self.weights).argmax(axis=1)
                for block in blocks
            ]
        )
        return np.array(self.subjects, object)[subject_indices]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per subject."""
        columns = {
            "subject": pa.array(self.subjects, pa.string()),
            "weights": from_matrix(self.weights),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Classifier":
        """Load a model from a DataFrame produced by `to_frame`."""
        rows = df.toArrow().sort_by("subject")
        return cls(rows["subject"].to_pylist(), to_matrix(rows["weights"]))


def cross_fit(
    papers: DataFrame, key: str, dimension: int = DIMENSION
) -> tuple[Classifier, DataFrame]:
    """Train on the rows with a ``subject``, and add ``predicted`` to all rows.

    Returns the model trained on all labels, which also predicts the unlabelled rows. Labelled rows get
    out-of-fold predictions to avoid label leakage. Each model has one row per subject.
    """
    fold = F.when(
        F.col("subject").isNotNull(), F.pmod(F.xxhash64(key), F.lit(NUM_FOLDS))
    ).otherwise(NUM_FOLDS)
    labelled = papers.filter(F.col("subject").isNotNull()).select(
        "embedding", "subject", fold.alias("fold")
    )

    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        features = with_intercept(to_matrix(batch["embedding"]))
        folds = batch["fold"].to_numpy()
        return np.stack(
            [
                features[folds == fold_id].T @ features[folds == fold_id]
                for fold_id in range(NUM_FOLDS)
            ]
        )

    gram_matrices = sum_over_batches(
        labelled.drop("subject"),
        compute_gram_matrices,
        (NUM_FOLDS, dimension + 1, dimension + 1),
    )
    feature_sums = F.expr(
        f"array(double(count(*)), {', '.join(f'sum(embedding[{i}])' for i in range(dimension))})"
    )
    sums = (
        labelled.groupBy("fold", "subject").agg(feature_sums.alias("inputs")).toArrow()
    )
    subjects, subject_indices = np.unique(
        sums["subject"].to_numpy(), return_inverse=True
    )
    targets = np.zeros((NUM_FOLDS, len(subjects), dimension + 1))
    targets[sums["fold"].to_numpy(), subject_indices] = to_matrix(
        sums["inputs"]
    ).reshape(-1, dimension + 1)
    training_masks = [
        np.arange(NUM_FOLDS) != held_out for held_out in range(NUM_FOLDS + 1)
    ]
    models = [
        _solve_ridge(
            gram_matrices[mask].sum(axis=0), targets[mask].sum(axis=0), subjects
        )
        for mask in training_masks
    ]
    return models[NUM_FOLDS], _predict(papers, models, fold)


def _solve_ridge(
    gram: np.ndarray, targets: np.ndarray, subjects: np.ndarray
) -> Classifier:
    has_samples = targets[:, 0] > 0
    inverse = np.linalg.inv(gram + _RIDGE_PENALTY * np.eye(len(gram)))
    return Classifier(
        list(subjects[has_samples]), compute_dot_products(targets[has_samples], inverse)
    )


def _predict(
    df: DataFrame, models: Sequence[Classifier], model_index: Column
) -> DataFrame:
    @F.arrow_udf("string")
    def classify(embeddings: pa.Array, model_indices: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        predictions = np.full(len(embeddings), None)
        for i, model in enumerate(models):
            mask = model_indices.to_numpy() == i
            predictions[mask] = model.best_subjects(vectors[mask])
        return pa.array(predictions, pa.string())

    return df.withColumn("predicted", classify("embedding", model_index))
