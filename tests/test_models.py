"""Tests for the fitted models: accuracy on held-out data and no leakage of future data."""

from collections import Counter
from datetime import date, datetime, timedelta
from math import isfinite

import numpy as np
import pandas as pd
import pytest

from tests.support import DataSet, assert_same_rows, bag, make_sale
from tillroll.plans.clusters import site_clusters, sku_season_clusters
from tillroll.plans.common_sql import (
    HAS_LINE_KEY,
    JOIN_DAY,
    JOIN_PRODUCT,
    sum_money_or_zero,
)
from tillroll.plans.demand import price_elasticity, weekly_demand_forecast
from tillroll.plans.propensity import return_propensity

SITE_WEIGHTS = f"""
    SELECT pos_site_id AS member, dept_id AS axis, count(*) AS weight FROM fact_transactions {JOIN_PRODUCT}
    WHERE sales_units > 0 AND pos_site_id IS NOT NULL AND dept_id IS NOT NULL GROUP BY ALL"""
SKU_WEIGHTS = f"""
    SELECT sku_id AS member, fsclmoy AS axis, sum(sales_units)::DOUBLE AS weight FROM fact_transactions {JOIN_DAY}
    WHERE sales_units > 0 AND sku_id IS NOT NULL AND fsclmoy BETWEEN 1 AND 12 GROUP BY ALL"""


def actuals_and_baseline_sql(origin: date) -> str:
    week_units = (
        "CASE WHEN date BETWEEN week_start AND week_start + 6 THEN sales_units END"
    )
    trailing_year_units = (
        f"CASE WHEN DATE '{origin}' - date BETWEEN 1 AND 364 THEN sales_units END"
    )
    return f"""
        SELECT pos_site_id, dept_id, week_start, {sum_money_or_zero(week_units)} AS actual_units,
            {sum_money_or_zero(trailing_year_units)}::DOUBLE / 52 AS baseline_units
        FROM (SELECT *, DATE '{origin}' + 7 * unnest(range(13))::INT AS week_start
              FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT})
        WHERE sales_units > 0 AND pos_site_id IS NOT NULL AND dept_id IS NOT NULL
        GROUP BY pos_site_id, dept_id, week_start HAVING min(date) < DATE '{origin}'"""


def new_lines_sql(cutoff: datetime) -> str:
    return f"""
        SELECT order_id, line_id, EXISTS (
            FROM fact_transactions r
            WHERE r.sales_units < 0 AND r.original_order_id = s.order_id AND r.original_line_id = s.line_id)
        FROM fact_transactions s WHERE sales_units > 0 AND {HAS_LINE_KEY}
        GROUP BY order_id, line_id HAVING min(delivered_at) >= TIMESTAMP '{cutoff}'"""


def test_elasticity_recovers_known_slope_across_style_levels(spark, tmp_path):
    rows = [
        make_sale(
            sku_id=sku,
            fscldt_id=day,
            sales_dollars=paid,
            discount_dollars=100 - paid,
            sales_units=level * lift,
        )
        for sku, level in {1: 3, 2: 40}.items()
        for day, (paid, lift) in enumerate([(100, 1), (50, 4), (25, 16)][: sku + 1])
    ]
    dataset = DataSet.write(
        tmp_path,
        fact_transactions=rows,
        hier_clnd=[{"fscldt_id": day, "fsclwk_id": day} for day in range(3)],
        hier_prod=[{"sku_id": sku, "styl_id": sku, "cat_id": 7} for sku in (1, 2)],
    )
    assert tuple(price_elasticity(spark, dataset.path).first()) == (
        7,
        5,
        2,
        pytest.approx(-2),
    )


def test_forecast_outperforms_flat_baseline(spark, large):
    forecast_df = weekly_demand_forecast(spark, large.path)
    assert_same_rows(
        forecast_df.drop("forecast_units"),
        large.table(actuals_and_baseline_sql(date(2024, 11, 3))),
    )
    error_exprs = [
        f"sum(pow({column} - actual_units, 2))"
        for column in ("forecast_units", "baseline_units")
    ]
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.95 * baseline_error


def test_forecast_ignores_sales_on_or_after_origin(spark, awkward, tmp_path):
    origin = date(2024, 3, 24)
    forecast_df = weekly_demand_forecast(spark, awkward.path, origin)
    assert_same_rows(
        forecast_df.drop("forecast_units"),
        awkward.table(actuals_and_baseline_sql(origin)),
    )
    assert all(
        isfinite(row.forecast_units) and row.forecast_units >= 0
        for row in forecast_df.collect()
    )

    past_sales = awkward.table(
        f"FROM fact_transactions {JOIN_DAY} WHERE date < DATE '{origin}'"
    ).to_pylist()
    truncated = DataSet.write(
        tmp_path, **awkward.tables() | {"fact_transactions": past_sales}
    )
    truncated_forecast_df = weekly_demand_forecast(spark, truncated.path, origin)
    assert_same_rows(
        truncated_forecast_df.drop("actual_units"),
        forecast_df.drop("actual_units").toArrow(),
    )


def test_forecast_scales_up_new_site_and_is_zero_for_closed_site(spark, tmp_path):
    origin = date(2024, 11, 3)
    open_weeks = {1: range(-60, 0), 2: range(-10, 0), 3: range(-60, -10)}
    dataset = DataSet.write(
        tmp_path,
        fact_transactions=[
            make_sale(pos_site_id=site, fscldt_id=week, sales_units=100)
            for site, weeks in open_weeks.items()
            for week in weeks
        ],
        hier_clnd=[
            {"fscldt_id": week, "date": origin + timedelta(weeks=week)}
            for week in range(-60, 0)
        ],
        hier_prod=[{"sku_id": 1, "dept_id": 1}],
    )
    forecast_df = weekly_demand_forecast(spark, dataset.path, origin, horizon=1).select(
        "pos_site_id", "forecast_units"
    )
    assert dict(forecast_df.collect()) == pytest.approx({1: 100, 2: 100, 3: 0})


def test_return_propensity_meets_auc_and_calibration_thresholds(spark, medium):
    scored = return_propensity(spark, medium.path).toArrow().to_pandas()
    num_positive = scored.was_returned.sum()
    num_negative = (~scored.was_returned).sum()
    rank_sum = scored.return_probability.rank()[scored.was_returned].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.68
    assert abs(scored.return_probability.mean() - scored.was_returned.mean()) <= 0.02


def test_return_propensity_trains_only_on_rows_before_cutoff(spark, awkward, tmp_path):
    cutoff = datetime(2024, 2, 4)
    scored_df = return_propensity(spark, awkward.path, cutoff)
    assert bag(scored_df, "order_id", "line_id", "was_returned") == Counter(
        awkward.rows(new_lines_sql(cutoff))
    )
    assert (
        scored_df.where("return_probability BETWEEN 0 AND 1").count()
        == scored_df.count()
    )

    subset_sql = f"FROM fact_transactions WHERE delivered_at < '{cutoff}' OR (sales_units > 0 AND line_id = 1)"
    subset = DataSet.write(
        tmp_path,
        **awkward.tables()
        | {"fact_transactions": awkward.table(subset_sql).to_pylist()},
    )
    expected = scored_df.where("line_id = 1").drop("was_returned").toArrow()
    assert_same_rows(
        return_propensity(spark, subset.path, cutoff).drop("was_returned"), expected
    )


@pytest.mark.parametrize(
    ("query", "weights_sql", "size", "clusters", "slack", "share_left"),
    [
        (site_clusters, SITE_WEIGHTS, "medium", 5, 0.001, 0.25),
        (site_clusters, SITE_WEIGHTS, "awkward", 5, 0.001, 0.25),
        (sku_season_clusters, SKU_WEIGHTS, "large", 8, 0.01, 0.72),
        (sku_season_clusters, SKU_WEIGHTS, "awkward", 8, 0.01, 0.72),
    ],
    ids=["sites", "awkward sites", "skus", "awkward skus"],
)
def test_clusters_converge_with_low_inertia(
    spark, request, query, weights_sql, size, clusters, slack, share_left
):
    dataset = request.getfixturevalue(size)
    weights = (
        dataset.table(weights_sql)
        .to_pandas()
        .pivot(index="member", columns="axis", values="weight")
        .fillna(0)
    )
    profiles = weights.div(weights.sum(axis=1), axis=0)
    result = pd.DataFrame(
        query(spark, dataset.path).collect(),
        columns=["member", "weight", "cluster", "distance"],
    )
    result = result.set_index("member").sort_index()
    assert list(result.index) == list(profiles.index)
    assert set(result.cluster) <= set(range(clusters))
    np.testing.assert_allclose(result.weight.astype(float), weights.sum(axis=1))

    centroids = profiles.groupby(result.cluster).mean()
    assigned_sq_dist = (
        (profiles.to_numpy() - centroids.loc[result.cluster].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    np.testing.assert_allclose(result.distance, assigned_sq_dist, atol=1e-12)
    assert (assigned_sq_dist - nearest_sq_dist).max() <= slack
    assert (
        assigned_sq_dist.sum()
        <= share_left * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
