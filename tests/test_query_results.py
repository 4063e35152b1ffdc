"""Tests that compare each query's result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, get_reference_sql
from tillroll.queries import all_queries

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]

# Together, these queries cover every code path that is specific to large data.
SIZE_DEPENDENT = [
    "ingest_transactions",
    "weekly_sales_delta_refresh",
    "upsert_average_costs",
    "sales_star_table",
    "hierarchy_conflicts",
    "line_cost_as_of",
    "returns_matched_to_sales",
    "order_line_lineage",
    "sku_abc_classes",
    "basket_metrics",
    "style_affinity_pairs",
    "order_families",
    "ingest_by_header",
    "weekly_sales_refresh_diff",
    "stream_over_returned_lines",
    "stream_drop_resent_rows",
]


def run_queries_concurrently(spark, dataset, request) -> dict:
    """Run the queries that the selected tests need from the calling fixture and return their futures by name.

    The queries run concurrently because a single query leaves most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, dataset.path).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def on_awkward_rows(spark, awkward, request):
    return run_queries_concurrently(spark, awkward, request)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty, request):
    return run_queries_concurrently(spark, empty, request)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_result_on_edge_case_data(on_awkward_rows, awkward, name):
    expected = awkward.table(get_reference_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(on_awkward_rows[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_result_on_empty_tables(on_empty_tables, empty, name):
    result = on_empty_tables[name].result()
    sql = get_reference_sql(QUERIES[name])
    if sql:
        assert_same_rows(result, empty.table(sql))
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_result_on_large_data_code_paths(spark, small, as_if_large, name):
    assert_same_rows(
        QUERIES[name](spark, small.path), small.table(get_reference_sql(QUERIES[name]))
    )
