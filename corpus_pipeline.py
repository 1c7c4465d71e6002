"""Tokenize a corpus after quality filtering, near-deduplication, benchmark decontamination and PII redaction.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from foliolake.llm import queries
from foliolake.scratch import IterationCheckpointer

STAGES = [
    ("quality", queries.quality_stage),
    ("near_duplicates", queries.near_duplicate_stage),
    ("decontamination", queries.decontamination_stage),
    ("personal_data", queries.redaction_stage),
    ("encoding", queries.encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each stage's output to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
