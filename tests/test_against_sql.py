"""Check that each shop query with a reference SQL statement matches DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import orecart
from orecart.reports import discover_queries
from tests.support import EXPORT_KINDS, assert_tables_equal, run_sql

SQL_FILES = sorted(Path(orecart.__file__).parent.glob("*/sql/*.sql"))
# Exclude the corpus queries: they read different tables, and their own package's tests compare them with their SQL.
SQL_PATHS_BY_NAME = {
    path.stem: path for path in SQL_FILES if path.parents[1].name != "llm"
}


@pytest.fixture(scope="module")
def results(request, exports):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    queries = discover_queries()
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name, kind):
        return queries[name](*exports[kind]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", EXPORT_KINDS)
@pytest.mark.parametrize("name", SQL_PATHS_BY_NAME)
def test_query_matches_reference_sql(results, exports, name, kind):
    expected = run_sql(
        exports[kind][1], SQL_PATHS_BY_NAME[name].read_text(encoding="utf-8")
    )
    assert_tables_equal(results[name, kind].result(), expected)
    assert expected.num_rows or kind == "empty"
