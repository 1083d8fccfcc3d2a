"""Compare each built-in query with its SQL definition on generated, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from threadlake.plans import catalog

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & catalog.find_sql_files().keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - catalog.find_sql_files().keys())

# Reports that return a fixed set of rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_authors": 1,
    "approx_quantiles": 12,
    "sentiment_model_report": 2,
    "update_all_layers": 8,
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def comparisons(request, spark, test_data, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each mostly waits on Spark."""
    data_dirs = {
        "generated": str(test_data / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[request.param]
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, catalog.load_sql_definition(name)
        )

    with ThreadPoolExecutor(4) as pool:
        names = {test.callspec.params["name"] for test in tests}
        return {name: pool.submit(compare, name) for name in sorted(names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
