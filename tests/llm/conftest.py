from __future__ import annotations

import os

import duckdb
import pytest


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_CORPORA", "sf0.01").split(",")
)
def corpus_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def sql(corpus_dir):
    """Return a function that runs a DuckDB query against the corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
        )
    return lambda statement: connection.execute(statement).fetchall()
