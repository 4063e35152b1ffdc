"""Test approximate and sampling queries against exact results and their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil, sqrt

import pytest

from tests.support import DataSet, bag, make_sale
from tillroll.operators.sampling import stratified_sample
from tillroll.plans.common_sql import JOIN_DAY, JOIN_PRODUCT, union_all
from tillroll.plans.estimates import (
    KEY_COLUMNS,
    approx_distinct_orders,
    approx_hot_keys,
    approx_line_value_quantiles,
)
from tillroll.plans.ingest_sql import FILL_BY_TYPE
from tillroll.plans.loading import verify_staged_transactions
from tillroll.plans.sales_audits import audit_sample


@pytest.fixture(params=["awkward", "large"])
def data(request) -> DataSet:
    return request.getfixturevalue(request.param)


def test_distinct_orders_are_within_five_percent(spark, data):
    exact_rows = data.rows(
        union_all(
            f"""SELECT cat_id, '{grain}', {period}, count(*), count(DISTINCT order_id)
                FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT} WHERE order_id IS NOT NULL GROUP BY ALL"""
            for grain, period in {
                "week": "fsclwk_id",
                "year": "fsclyr_id",
                "all": "NULL",
            }.items()
        )
    )
    estimates = approx_distinct_orders(spark, data.path).collect()
    assert Counter(row[:4] for row in estimates) == Counter(
        row[:4] for row in exact_rows
    )
    expected = {row[:3]: row[4] for row in exact_rows}
    assert all(
        abs(row.approx_orders - expected[row[:3]]) <= max(0.05 * expected[row[:3]], 2)
        for row in estimates
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data):
    groups = data.rows(
        f"""SELECT cat_id, fsclyr_id, list(sales_dollars ORDER BY sales_dollars)
            FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT}
            WHERE sales_units > 0 AND sales_dollars IS NOT NULL GROUP BY ALL"""
    )
    estimates = {
        row[:2]: row for row in approx_line_value_quantiles(spark, data.path).collect()
    }
    assert len(estimates) == len(groups)
    for category, year, values in groups:
        row = estimates[category, year]
        assert row.row_count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            low = bisect_left(values, value) + 1
            high = bisect_right(values, value)
            tolerance = 0.002 * len(values) + 1
            assert low <= high
            assert low - tolerance <= quantile * len(values) <= high + tolerance


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data):
    exact_sql = union_all(
        f"""SELECT '{column}', {column}, count(*), (SELECT count(*) FROM fact_transactions) AS table_rows
            FROM fact_transactions WHERE {column} IS NOT NULL GROUP BY {column} HAVING 100 * count(*) >= table_rows"""
        for column in KEY_COLUMNS
    )
    assert bag(approx_hot_keys(spark, data.path)) == Counter(data.rows(exact_sql))


def test_detects_hot_key_at_exactly_one_percent_among_unique_keys(spark, tmp_path):
    rows = [make_sale(order_id=-1 if i % 100 == 0 else i) for i in range(5_000)]
    hot_keys = bag(
        approx_hot_keys(spark, DataSet.write(tmp_path, fact_transactions=rows).path)
    )
    assert ("order_id", -1, 50, 5_000) in hot_keys


def test_audit_sample_draws_one_percent_of_rows_per_site(spark, data):
    columns = [
        "pos_site_id",
        "order_id",
        "line_id",
        "sku_id",
        "sales_dollars",
        "delivered_at",
    ]
    rows = data.rows(f"SELECT {', '.join(columns)} FROM fact_transactions")
    site_counts = Counter(row[0] for row in rows)
    sample_df = audit_sample(spark, data.path)
    assert bag(sample_df, "pos_site_id", "site_rows", "draw_no") == Counter(
        (site, count, draw + 1)
        for site, count in site_counts.items()
        for draw in range(ceil(count / 100))
    )
    sampled_rows = bag(sample_df, *columns)
    assert sampled_rows <= Counter(rows)

    expected = Counter()
    for site, *_, delivered_at in rows:
        expected[delivered_at.year] += ceil(site_counts[site] / 100) / site_counts[site]
    year_counts = Counter(row[-1].year for row in sampled_rows.elements())
    assert all(
        abs(year_counts[year] - mean) <= 5 * sqrt(mean) + 1
        for year, mean in expected.items()
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_tuning(spark):
    df = spark.range(3_000).selectExpr(
        "nullif(id % 3, 0) AS site", "least(id, 2000) AS value"
    )
    sample = bag(stratified_sample(df, "site", 10, seed=1))
    shuffled_df = df.repartition(5).sortWithinPartitions(-df.value)
    assert (
        bag(
            stratified_sample(
                shuffled_df, "site", 10, seed=1, margin=0.1, rows_per_piece=7
            )
        )
        == sample
    )
    assert bag(stratified_sample(df, "site", 10, seed=2)) != sample


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr("1 AS site", "if(id % 3 = 0, -1, id) AS value")
    duplicate_count = (
        stratified_sample(df, "site", 100, seed=42, rows_per_piece=1_000)
        .filter("value = -1")
        .count()
    )
    assert 60 <= duplicate_count <= 140


def test_preview_shows_staged_rows_and_their_count(spark, awkward):
    staged_rows = Counter(
        awkward.rows(f"FROM ({FILL_BY_TYPE}) WHERE length(type) <= 50")
    )
    preview = verify_staged_transactions(spark, awkward.path).collect()
    assert sorted(row.preview_no for row in preview) == list(range(1, 11))
    assert {row.staged_rows for row in preview} == {staged_rows.total()}
    assert Counter(row[2:] for row in preview) <= staged_rows
