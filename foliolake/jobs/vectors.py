"""Jobs that derive paper vectors, a search index and trained models from the gold embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.vectors import DIMENSION
from foliolake.jobs.builds import get_latest_build_path, new_build
from foliolake.operators.cells import Cells, partition_into_cells
from foliolake.operators.classifier import Classifier, cross_fit
from foliolake.operators.feeds import get_most_common_subjects
from foliolake.operators.kmeans import Clusters, fit_clusters
from foliolake.operators.latest import CHUNK_KEY
from foliolake.operators.neighbours import Ranking
from foliolake.operators.projection import Projection, fit_projection
from foliolake.operators.vectors import (
    get_chunk_vectors,
    pool_by_paper,
    get_question_vectors,
)
from foliolake.scratch import materialize
from foliolake.sources.lake import Lake
from foliolake.sources.tables import Table, Written

PAPER_VECTORS_PATH = "gold/paper_vectors"
PAPER_VECTORS_SCHEMA = (
    "paper_id string NOT NULL, chunks int, cohesion double, embedding array<double>"
)

INDEX_PATH = "index/vectors"
TOPICS_PATH = "models/topics"
PROJECTION_PATH = "models/projection"
CLASSIFIER_PATH = "models/subject_classifier"
ACCURACY_PATH = "models/subject_accuracy"
ACCURACY_SCHEMA = "subject string, papers bigint, accuracy double"


def write_paper_vectors(lake: Lake, dimension: int = DIMENSION) -> Written:
    """Overwrite the paper vectors table with one pooled vector per paper."""
    pooled = pool_by_paper(get_chunk_vectors(lake.gold.read(), dimension), dimension)
    return lake.table(PAPER_VECTORS_PATH, PAPER_VECTORS_SCHEMA).replace(pooled)


def read_paper_embeddings(lake: Lake) -> DataFrame:
    """Read paper_id and embedding from the paper vectors table, skipping null embeddings (undefined direction)."""
    return (
        lake.table(PAPER_VECTORS_PATH, PAPER_VECTORS_SCHEMA)
        .read()
        .select("paper_id", "embedding")
        .dropna()
    )


def _get_index_tables(lake: Lake, build_path: str) -> tuple[Table, Table]:
    vector_schema = "region int, part int, cell int, paper_id string NOT NULL, chunk_index int, embedding array<double>"
    return lake.table(f"{build_path}/regions", Cells.SCHEMA), lake.table(
        f"{build_path}/vectors", vector_schema
    )


def build_index(
    lake: Lake, k: int = 10, recall: float = 0.95, dimension: int = DIMENSION
) -> Cells:
    """Index all searchable chunks, sorted by region and tuned for approximately the given ``recall`` at ``k``."""
    chunks = materialize(get_chunk_vectors(lake.gold.read(), dimension))
    cells, assigned_chunks = partition_into_cells(
        chunks, Ranking(k, CHUNK_KEY), recall, query_noise=1.0
    )
    with new_build(lake, INDEX_PATH) as build_path:
        region_table, vector_table = _get_index_tables(lake, build_path)
        vector_table.append(assigned_chunks.sortWithinPartitions("region"))
        region_table.append(cells.to_frame(lake.spark))
    return cells


def search_index(
    lake: Lake, questions: DataFrame, k: int = 10, dimension: int = DIMENSION
) -> DataFrame:
    """Search the index for each question's approximate ``k`` nearest chunks. Scores are exact cosine similarities."""
    region_table, vector_table = _get_index_tables(
        lake, get_latest_build_path(lake, INDEX_PATH)
    )
    cells = Cells.from_frame(region_table.read())
    hits = cells.search(
        get_question_vectors(questions, dimension),
        vector_table.read(),
        Ranking(k, CHUNK_KEY),
    )
    return hits.select(
        F.col("query_id").alias("question_id"), "hit_rank", *CHUNK_KEY, "score"
    )


def train_topic_model(
    lake: Lake, n_topics: int = 8, dimension: int = DIMENSION
) -> DataFrame:
    """Cluster the chunk vectors, save the centroids, and return each chunk's topic and distance."""
    chunks = materialize(get_chunk_vectors(lake.gold.read(), dimension))
    model = fit_clusters(chunks, CHUNK_KEY, n_topics)
    lake.table(TOPICS_PATH, Clusters.SCHEMA).replace(model.to_frame(lake.spark))
    return model.assign(chunks).select(
        *CHUNK_KEY, F.col("cluster").alias("topic"), "distance"
    )


def load_topic_model(lake: Lake) -> Clusters:
    """Load the model saved by `train_topic_model`, for assigning topics to new chunks."""
    return Clusters.from_frame(lake.table(TOPICS_PATH, Clusters.SCHEMA).read())


def train_projection(
    lake: Lake, n_components: int = 8, dimension: int = DIMENSION
) -> DataFrame:
    """Fit and save the principal components of the chunk vectors, and return each chunk's coordinates."""
    chunks = materialize(get_chunk_vectors(lake.gold.read(), dimension))
    model = fit_projection(chunks, n_components, dimension)
    lake.table(PROJECTION_PATH, Projection.SCHEMA).replace(model.to_frame(lake.spark))
    return model.project(chunks).drop("embedding")


def load_projection(lake: Lake) -> Projection:
    """Load the model saved by `train_projection`, for projecting new vectors."""
    return Projection.from_frame(lake.table(PROJECTION_PATH, Projection.SCHEMA).read())


def train_subject_classifier(
    lake: Lake, feeds: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Train a classifier to predict feed subjects from the stored paper vectors, and return every paper's prediction.

    Saves the model and its held-out accuracy, both per subject and overall (the row with a null subject).
    """
    papers = materialize(
        read_paper_embeddings(lake).join(
            get_most_common_subjects(feeds), "paper_id", "left"
        )
    )
    model, predictions = cross_fit(papers, "paper_id", dimension)
    lake.table(CLASSIFIER_PATH, Classifier.SCHEMA).replace(model.to_frame(lake.spark))

    is_correct = F.col("predicted").eqNullSafe(F.col("subject")).cast("double")
    held_out = predictions.filter(F.col("subject").isNotNull()).withColumn(
        "is_right", is_correct
    )
    accuracy = held_out.rollup("subject").agg(
        F.count("*").alias("papers"), F.avg("is_right").alias("accuracy")
    )
    lake.table(ACCURACY_PATH, ACCURACY_SCHEMA).replace(accuracy)
    return predictions.select("paper_id", "subject", "predicted")


def load_subject_classifier(lake: Lake) -> Classifier:
    """Load the model saved by `train_subject_classifier`, for classifying new papers."""
    return Classifier.from_frame(lake.table(CLASSIFIER_PATH, Classifier.SCHEMA).read())
