"""Check every exact query against its reference SQL, and run every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from basketlens.plans.definitions import get_query_sql
from basketlens.plans.listing import get_query_registry
from tests.support import assert_rows_equal, run_sql

QUERIES = get_query_registry()
EXACT_QUERIES = [name for name, query in QUERIES.items() if get_query_sql(query)]
_COLUMN_SNAPSHOT_LINES = (
    Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in _COLUMN_SNAPSHOT_LINES)
END_TO_END_JOBS = ["graph_build_job", "serve_requests_job", "csv_quarantine"]


@pytest.fixture(scope="module")
def shops(odd_shop, empty_shop, data_root) -> dict[str, str]:
    return {"odd": odd_shop, "empty": empty_shop, "sample": str(data_root / "sf0.001")}


@pytest.fixture(scope="module")
def runs(request, spark, shops):
    """Submit the selected queries concurrently, since Spark overhead dominates on tiny tables."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (shop, name): pool.submit(QUERIES[name], spark, shops[shop])
        for shop, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "shop, name",
    [("odd", name) for name in EXACT_QUERIES]
    + [("sample", name) for name in END_TO_END_JOBS],
)
def test_query_matches_reference_sql(runs, shops, shop, name):
    expected = run_sql(shops[shop], get_query_sql(QUERIES[name]))
    assert expected, "the tables should give every query something to return"
    assert_rows_equal(runs[shop, name].result(), expected)


@pytest.mark.parametrize("shop, name", [("empty", name) for name in QUERIES])
def test_empty_input_returns_empty_result_with_expected_schema(runs, shop, name):
    result_df = runs[shop, name].result()
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    assert_rows_equal(
        result_df, [(0, 0, None, None, None, None)] if name == "similar_stats" else []
    )
