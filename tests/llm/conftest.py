import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample corpus as (doc_id, text, source) tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
