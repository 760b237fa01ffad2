"""Compare every exact query with its DuckDB reference SQL on the provided and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from paykiln.plans import catalogue
from tests.comparing import assert_matches_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in catalogue().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir):
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""
    data_dirs = {"given": str(data_root / "sf0.001"), "odd": odd_dir}

    def run_comparison(name: str, tables: str) -> None:
        # Use a separate session per comparison to isolate temporary views.
        query = QUERIES_WITH_REFERENCE_SQL[name]
        data_dir = data_dirs[tables]
        assert_matches_sql(
            query(spark.newSession(), data_dir), get_reference_sql(query), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
