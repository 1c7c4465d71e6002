import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(given_dir):
    return str(given_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the test corpus as (doc_id, text) tuples."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
