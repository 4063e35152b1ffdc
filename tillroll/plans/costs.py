"""Landed costs and margins. Costs are deduplicated per SKU and day by latest delivery, then highest cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import COSTS
from tillroll.functions.measures import TOTAL_TYPE, total, total_or_zero
from tillroll.functions.predicates import all_not_null
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_skewed
from tillroll.operators.lookups import StarSchema
from tillroll.sources.tables import store

_MARGIN_TYPE = "decimal(30,6)"


def weekly_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin by week and category from same-day landed costs, reporting uncosted sales separately.

    A transaction is costed if its cost, units and dollars are all non-null. Both sides are aggregated to one
    row per SKU and day, so the join has no skew and needs no extra shuffle.
    """
    star = StarSchema.at(spark, data_dir)
    join_keys = ["sku_id", "fscldt_id"]
    sales = (
        star.transactions.withColumn(
            "complete", all_not_null(["sales_units", "sales_dollars"]).cast("int")
        )
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("all_rows"),
            total("sales_dollars").alias("all_dollars"),
            F.sum("complete").alias("complete_rows"),
            total("sales_dollars", times="complete").alias("complete_dollars"),
            total("sales_units", times="complete").alias("complete_units"),
        )
    )
    sales_with_costs = sales.join(
        _latest_costs(_valid_costs(star), join_keys), join_keys, "left"
    )

    costed_rows = F.sum(F.col("complete_rows") * F.col("has_cost"))
    costed_dollars = total_or_zero("complete_dollars", times="has_cost")
    landed_cost = F.zeroifnull(
        F.sum(F.col("complete_units") * F.col("unit_cost"))
    ).cast(_MARGIN_TYPE)
    return (
        star.look_up(sales_with_costs, "fsclwk_id", "cat_id", skewed=False)
        .withColumn("has_cost", F.isnotnull("unit_cost").cast("int"))
        .groupBy("fsclwk_id", "cat_id")
        .agg(
            costed_rows.alias("costed_rows"),
            (F.sum("all_rows") - costed_rows).alias("uncosted_rows"),
            costed_dollars.alias("costed_dollars"),
            (total_or_zero("all_dollars") - costed_dollars)
            .cast(TOTAL_TYPE)
            .alias("uncosted_dollars"),
            landed_cost.alias("landed_cost"),
            (costed_dollars - landed_cost).cast(_MARGIN_TYPE).alias("gross_margin"),
        )
    )


def line_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each transaction to its SKU's latest landed cost on or before the sale date.

    Costs are forward-filled at the SKU and date grain, so the calendar bounds the size of each window
    partition. The result is then equi-joined back to the transactions.
    """
    star = StarSchema.at(spark, data_dir)
    join_keys = ["sku_id", "date"]
    sales = star.look_up(star.transactions, "date")
    sale_dates = (
        sales.filter(all_not_null(join_keys))
        .select(join_keys)
        .distinct()
        .withColumn("is_sale", F.lit(True))
    )
    costs = _daily_costs(star).withColumns(
        {"is_sale": F.lit(False), "cost_date": F.col("date")}
    )

    fill_window = (
        Window.partitionBy("sku_id")
        .orderBy("date", "is_sale")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_costs = (
        union_all([costs, sale_dates])
        .withColumns(
            {
                column: F.last(column, ignorenulls=True).over(fill_window)
                for column in ("cost_date", "unit_cost")
            }
        )
        .filter("is_sale AND unit_cost IS NOT NULL")
    )
    margin = F.col("sales_dollars") - F.col("sales_units") * F.col("unit_cost")
    return join_skewed(sales, effective_costs, join_keys).select(
        "order_id",
        "line_id",
        "sku_id",
        "fscldt_id",
        "sales_units",
        "sales_dollars",
        "cost_date",
        "unit_cost",
        margin.cast("decimal(22,6)").alias("line_margin"),
    )


def cost_change_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each SKU's cost history as an SCD Type 2 table with one period per landed cost change.

    ``valid_to`` is exclusive, and null for the current period. Days without a cost do not end a period.
    """
    sku_window = Window.partitionBy("sku_id")
    date_window = sku_window.orderBy("date")
    daily_costs = _daily_costs(StarSchema.at(spark, data_dir)).withColumns(
        {
            "previous_cost": F.lag("unit_cost").over(date_window),
            "day_no": F.row_number().over(date_window),
            "days": F.count("*").over(sku_window),
        }
    )
    next_day_no = F.coalesce(F.lead("day_no").over(date_window), F.col("days") + 1)
    history = daily_costs.filter("unit_cost IS DISTINCT FROM previous_cost").select(
        "sku_id",
        F.col("date").alias("valid_from"),
        F.lead("date").over(date_window).alias("valid_to"),
        "unit_cost",
        "previous_cost",
        (next_day_no - F.col("day_no")).alias("observed_days"),
    )
    return store(history, "cost_history", output_dir)


def _valid_costs(star: StarSchema) -> DataFrame:
    costs = star.costs.withColumnRenamed("average_unit_landedcost", "unit_cost")
    return costs.filter(all_not_null([*COSTS.key, "unit_cost"]))


def _daily_costs(star: StarSchema) -> DataFrame:
    return _latest_costs(
        star.look_up(_valid_costs(star), "date").filter("date IS NOT NULL"),
        ["sku_id", "date"],
    )


def _latest_costs(costs: DataFrame, group_by: list[str]) -> DataFrame:
    return costs.groupBy(group_by).agg(
        F.max(F.struct("delivered_at", "unit_cost"))["unit_cost"].alias("unit_cost")
    )
