import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus():
    """Path to a corpus of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_labels(corpus):
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] == 1 for row in labels}
