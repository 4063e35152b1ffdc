"""Cluster sites and SKUs by sales pattern for assortment and seasonal planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import typed_literal
from tillroll.functions.measures import total
from tillroll.functions.predicates import all_not_null
from tillroll.operators.clustering import cluster_profiles
from tillroll.operators.lookups import StarSchema
from tillroll.sources.tables import store


def site_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster sites by the share of their sold lines in each department."""
    star = StarSchema.at(spark, data_dir)
    group_by = ["pos_site_id", "dept_id"]
    sales = star.look_up(star.transactions.filter("sales_units > 0"), "dept_id").filter(
        all_not_null(group_by)
    )
    counts = store(sales.groupBy(group_by).count(), "site_departments")
    departments = sorted(
        row.dept_id for row in counts.select("dept_id").distinct().collect()
    )

    # Each site's map has one entry per department, the top level of the product hierarchy.
    lines_by_department = F.map_from_entries(
        F.collect_list(F.struct("dept_id", "count"))
    )
    sites = counts.groupBy("pos_site_id").agg(
        F.sum("count").alias("row_count"), lines_by_department.alias("lines")
    )
    shares = F.transform(
        typed_literal(departments, "array<bigint>"),
        lambda department: F.zeroifnull(F.try_element_at("lines", department))
        / F.col("row_count"),
    )
    profiles = sites.withColumn("profile", shares).drop("lines")
    return cluster_profiles(profiles, clusters, tolerance=0.0005, starts=4, seed=seed)


def sku_season_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster all SKUs by the share of their units sold in each month of the fiscal year."""
    star = StarSchema.at(spark, data_dir)
    month = F.col("fsclmoy")
    weight = (F.col("sales_units") * 100).cast("bigint")
    shares = [
        F.sum(F.when(month == month_no, weight).otherwise(0)) / F.sum(weight)
        for month_no in range(1, 13)
    ]
    profiles = (
        star.look_up(
            star.transactions.filter("sales_units > 0 AND sku_id IS NOT NULL"),
            "fsclmoy",
        )
        .filter(month.between(1, 12))
        .groupBy("sku_id")
        .agg(total("sales_units").alias("sold_units"), F.array(shares).alias("profile"))
    )
    return cluster_profiles(profiles, clusters, tolerance=0.005, starts=3, seed=seed)
