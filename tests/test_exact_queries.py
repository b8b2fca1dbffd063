"""Compare each deterministic query with its DuckDB SQL equivalent or a brute-force reference implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tests.support.catalog import QUERIES, SQL
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import Expected
from tonebridge.sources.tables import SCHEMAS

BRUTE_FORCE_QUERIES = sorted(
    name for name in QUERIES if hasattr(Expected.__wrapped__, name)
)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    return result_df.columns, collect_rows(result_df)


def assert_matches_expected(name, data_dir, columns, rows):
    if name in SQL:
        expected_columns, expected = run_sql(SQL[name], data_dir)
        assert columns == expected_columns
    else:
        expected = getattr(Expected(data_dir), name)()
    assert_same_rows(rows, expected)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected queries concurrently, since Spark overhead dominates on tables this small."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, spark, name, data_dir)
            for name in sorted(names)
        }


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(runs, data_dir, name):
    assert_matches_expected(name, data_dir, *runs[name].result())


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(runs, data_dir, name):
    assert_matches_expected(name, data_dir, *runs[name].result())
