"""Demand models: price elasticity and weekly demand forecasting."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from math import fsum
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.constants import typed_literal
from tillroll.functions.measures import ratio, sales_totals, total, total_or_zero
from tillroll.functions.predicates import all_not_null
from tillroll.operators.lookups import StarSchema
from tillroll.sources.tables import store

# Minimum sum of squared log-price deviations; below this, the fitted slope would be noise.
MIN_PRICE_VARIATION = 0.000001

YEAR_WEEKS = 52
# Prior weight: a site's own department mix outweighs the chain's once it has sold this many units.
MIX_PRIOR_UNITS = 50
# An inactive site is treated as closed once its expected units since its last sale exceed this threshold.
CLOSURE_THRESHOLD_UNITS = 50


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity per category by regressing weekly log units on the log net-to-gross price ratio.

    Each style has its own intercept (fixed effect). The least-squares slope is then the ratio of two sums of
    within-style moments, so two aggregations fit all categories at once.
    """
    star = StarSchema.at(spark, data_dir)
    group_cols = ["cat_id", "styl_id", "fsclwk_id"]
    sales = star.transactions.filter(
        "sales_units > 0 AND sales_dollars > 0 AND discount_dollars >= 0"
    )
    valid_sales = star.look_up(sales, *group_cols).filter(all_not_null(group_cols))
    observations = valid_sales.groupBy(group_cols).agg(*sales_totals())

    net_sales = F.col("total_sales_dollars")
    log_units = F.ln("total_sales_units")
    log_price = F.ln(ratio(net_sales, net_sales + F.col("total_discount_dollars")))
    slope = F.when(
        F.sum("xx") >= MIN_PRICE_VARIATION, F.try_divide(F.sum("xy"), F.sum("xx"))
    )
    return (
        observations.groupBy("cat_id", "styl_id")
        .agg(
            F.count("*").alias("weeks"),
            F.regr_sxx(log_units, log_price).alias("xx"),
            F.regr_sxy(log_units, log_price).alias("xy"),
        )
        .groupBy("cat_id")
        .agg(
            F.sum("weeks").alias("observation_count"),
            F.count("*").alias("style_count"),
            slope.alias("elasticity"),
        )
    )


def weekly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2024, 11, 3),
    horizon: int = 13,
    max_growth: float = 2.0,
) -> DataFrame:
    """Forecast ``horizon`` weeks of units per site and department, with actuals and a flat baseline.

    A single site-department series is too noisy to estimate seasonality, so the forecast is built top-down from
    sales before ``origin``: the chain's seasonal total, times the site's share of the chain while it has
    been open, times the site's department mix. The baseline is the weekly mean over the last year.

    Last year's chain growth factor is carried forward, capped at ``max_growth``, because a year in which
    feeds were still being onboarded shows apparent growth that will not recur.
    """
    star = StarSchema.at(spark, data_dir)
    series_keys = ["pos_site_id", "dept_id"]
    origin_date = F.to_date(F.lit(origin.isoformat()))
    weekly = (
        star.look_up(star.transactions.filter("sales_units > 0"), "date", "dept_id")
        .filter(all_not_null([*series_keys, "date"]))
        .groupBy(
            *series_keys,
            F.floor(F.datediff("date", origin_date) / 7).cast("int").alias("week"),
        )
        .agg(total("sales_units").alias("units"))
    )
    weekly = store(weekly, "weekly_units")
    history = weekly.filter("week < 0").withColumn(
        "recent_units", F.when(F.col("week") >= -YEAR_WEEKS, F.col("units"))
    )

    chain_by_week = {
        week: float(units)
        for week, units in history.groupBy("week").sum("units").collect()
    }
    chain_forecast = typed_literal(
        _forecast_chain_units(chain_by_week, horizon, max_growth), "array<double>"
    )
    forecasts = (
        _department_mix(history, fsum(chain_by_week.values()))
        .join(_site_shares(history, chain_by_week), "pos_site_id")
        .select("*", F.posexplode(chain_forecast).alias("week", "chain_units"))
    )
    return forecasts.join(weekly, [*series_keys, "week"], "left").select(
        *series_keys,
        F.date_add(origin_date, 7 * F.col("week")).alias("week_start"),
        F.zeroifnull("units").alias("actual_units"),
        ratio("year_units", F.lit(YEAR_WEEKS)).alias("baseline_units"),
        (F.col("chain_units") * F.col("site_share") * F.col("mix")).alias(
            "forecast_units"
        ),
    )


def _forecast_chain_units(
    chain_by_week: Mapping[int, float], horizon: int, max_growth: float
) -> list[float]:
    """Forecast weekly chain units from the same week in prior years, scaled by the latest year-over-year growth.

    ``chain_by_week`` maps week offsets (-1 is the most recent) to units. Weeks with no prior-year match,
    for example with under a year of history, fall back to the weekly mean.
    """
    first_week = min(chain_by_week, default=-1)

    def sum_year_units(years_back: int) -> float:
        return sum(
            chain_by_week.get(week - years_back * YEAR_WEEKS, 0.0)
            for week in range(YEAR_WEEKS)
        )

    has_two_years = first_week <= -2 * YEAR_WEEKS and sum_year_units(2) > 0
    growth = (
        min(sum_year_units(1) / sum_year_units(2), max_growth) if has_two_years else 1.0
    )
    weekly_mean = sum_year_units(1) / min(-first_week, YEAR_WEEKS)

    def forecast_week(week: int) -> float:
        prior_weeks = {years: week - years * YEAR_WEEKS for years in (1, 2)}
        return fmean(
            [
                chain_by_week[w] * growth**years
                for years, w in prior_weeks.items()
                if w in chain_by_week
            ]
            or [weekly_mean]
        )

    return [forecast_week(week) for week in range(horizon)]


def _site_shares(history: DataFrame, chain_by_week: Mapping[int, float]) -> DataFrame:
    """Compute each site's share of chain units over the last year, or since opening if later; 0 if closed."""
    trailing_totals = [
        sum(chain_by_week.get(week, 0.0) for week in range(-weeks, 0))
        for weeks in range(YEAR_WEEKS + 1)
    ]
    trailing_units = typed_literal(trailing_totals, "array<double>")
    max_weeks = F.lit(YEAR_WEEKS)
    chain_units_since_open = F.get(trailing_units, F.least(-F.min("week"), max_weeks))
    chain_units_since_last_sale = F.get(
        trailing_units, F.least(-F.max("week") - 1, max_weeks)
    )
    share = F.zeroifnull(ratio(total("recent_units"), chain_units_since_open))
    site_share = F.when(
        share * chain_units_since_last_sale > CLOSURE_THRESHOLD_UNITS, 0.0
    ).otherwise(share)
    return history.groupBy("pos_site_id").agg(site_share.alias("site_share"))


def _department_mix(history: DataFrame, chain_units: float) -> DataFrame:
    """Compute each department's share of site units, shrunk toward the chain-wide share for low-volume sites."""
    chain_mix = ratio(
        F.sum("sold").over(Window.partitionBy("dept_id")), F.lit(chain_units)
    )
    site_units = F.sum("sold").over(Window.partitionBy("pos_site_id"))
    return (
        history.groupBy("pos_site_id", "dept_id")
        .agg(
            total("units").alias("sold"),
            total_or_zero("recent_units").alias("year_units"),
        )
        .withColumn(
            "mix",
            (F.col("sold") + MIX_PRIOR_UNITS * chain_mix)
            / (site_units + MIX_PRIOR_UNITS),
        )
    )
