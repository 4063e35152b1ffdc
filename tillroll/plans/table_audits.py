"""Audits of the stored tables against their declared primary key, column and foreign key constraints."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import (
    CALENDAR,
    COSTS,
    FACTS,
    PRICE_STATES,
    PRODUCT_LEVELS,
    PRODUCTS,
    SITES,
    STORES,
    TRANSACTIONS,
    Feed,
)
from tillroll.operators import constraints
from tillroll.operators.cleaning import drop_null_keys
from tillroll.operators.constraints import feed_name
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_skewed
from tillroll.operators.lookups import FOREIGN_KEYS, StarSchema
from tillroll.operators.profiling import profile_columns
from tillroll.sources.tables import STORED_FEEDS, read_table, store

# Source columns for the weekly table's grouping keys, which must not be null.
WEEKLY_REQUIRED_COLUMNS = {
    TRANSACTIONS: ["pos_site_id", "sku_id", "price_substate_id", "type"],
    CALENDAR: ["fsclwk_id"],
}

# The hierarchies that each fact table references.
REFERENCED_HIERARCHIES = {
    TRANSACTIONS: (CALENDAR, PRODUCTS, SITES, PRICE_STATES),
    COSTS: (CALENDAR, PRODUCTS),
}

# The id columns of each hierarchy, from the lowest level to the highest.
HIERARCHY_LEVEL_COLUMNS = {
    PRODUCTS: tuple(f"{level}_id" for level in PRODUCT_LEVELS),
    CALENDAR: ("fscldt_id", "fsclwk_id", "fsclmth_id", "fsclqrtr_id", "fsclyr_id"),
    SITES: ("site_id", "subchnl_id", "chnl_id"),
    STORES: ("str", "dstr", "rgn"),
}


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored feed as a basic post-load check."""
    return union_all(
        read_table(spark, data_dir, feed).agg(
            feed_name(feed), F.count("*").alias("row_count")
        )
        for feed in STORED_FEEDS
    )


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write values that exceed their staging column's max length to a load-error table, to be fixed before loading.

    Rows with a null in any key column are excluded, since cleaning drops them first.
    """
    rejects = union_all(
        constraints.overlong_cells(
            drop_null_keys(read_table(spark, data_dir, feed), feed), feed
        )
        for feed in STORED_FEEDS
        if feed.limited_fields
    )
    return store(rejects.drop("error_no"), "load_rejects", output_dir)


def required_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column required by a feed or the weekly table, including zero counts."""

    def count_required_nulls(feed: Feed) -> DataFrame:
        columns = feed.required_columns + WEEKLY_REQUIRED_COLUMNS.get(feed, [])
        required_by = F.when(
            F.col("column_name").isin(feed.required_columns), "feed"
        ).otherwise("weekly_table")
        return constraints.count_nulls_by_column(
            read_table(spark, data_dir, feed), columns
        ).select(
            feed_name(feed),
            "column_name",
            required_by.alias("required_by"),
            "row_count",
            "null_rows",
        )

    return union_all(map(count_required_nulls, STORED_FEEDS))


def pk_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    return union_all(
        constraints.find_duplicate_keys(read_table(spark, data_dir, feed), feed)
        for feed in STORED_FEEDS
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact foreign keys that match zero or multiple hierarchy rows, where a join would drop or duplicate rows."""
    star = StarSchema.at(spark, data_dir)
    join_keys = ["column_name", "id_value"]

    def count_foreign_keys(feed: Feed) -> DataFrame:
        foreign_keys = [
            FOREIGN_KEYS[hierarchy] for hierarchy in REFERENCED_HIERARCHIES[feed]
        ]
        ids = star.read(feed).select(
            F.posexplode(F.array(*foreign_keys)).alias("place", "id_value")
        )
        counts = ids.groupBy("place", "id_value").agg(F.count("*").alias("fact_rows"))
        column_name = F.get(F.lit(foreign_keys), "place").alias("column_name")
        return counts.select(feed_name(feed), column_name, "id_value", "fact_rows")

    def get_dimension_keys(hierarchy: Feed) -> DataFrame:
        return star.keyed_rows(hierarchy).unpivot([], None, *join_keys)

    dim_key_counts = (
        union_all(map(get_dimension_keys, REFERENCED_HIERARCHIES[TRANSACTIONS]))
        .groupBy(join_keys)
        .count()
    )
    return (
        union_all(map(count_foreign_keys, FACTS))
        .join(dim_key_counts, join_keys, "left")
        .select(
            "feed",
            *join_keys,
            F.zeroifnull("count").alias("hierarchy_rows"),
            "fact_rows",
        )
        .filter("hierarchy_rows <> 1")
    )


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchy members with more than one parent, which makes rollups ambiguous.

    Returns one row per conflicting child-parent pair, with the number of source rows that contain it.
    """

    def build_edge(child: str, parent: str) -> Column:
        ids = F.col(child).alias("child_id"), F.col(parent).alias("parent_id")
        return F.struct(F.lit(child).alias("child_column"), *ids)

    def read_edges(feed: Feed) -> DataFrame:
        edge_array = F.array(
            *(
                build_edge(child, parent)
                for child, parent in pairwise(HIERARCHY_LEVEL_COLUMNS[feed])
            )
        )
        return read_table(spark, data_dir, feed).select(
            feed_name(feed), F.inline(edge_array)
        )

    child_keys = ["feed", "child_column", "child_id"]
    edges = union_all(map(read_edges, HIERARCHY_LEVEL_COLUMNS)).dropna()
    conflict_flags = edges.groupBy(child_keys).agg(
        (F.min("parent_id") < F.max("parent_id")).alias("has_several")
    )
    conflicts = join_skewed(
        edges, conflict_flags.filter("has_several"), child_keys, "left_semi"
    )
    return conflicts.groupBy(*child_keys, "parent_id").agg(
        F.count("*").alias("row_count")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both fact tables' declared columns: nulls, exact distinct counts, ranges and ids that overflow INT."""
    return union_all(
        profile_columns(read_table(spark, data_dir, feed).drop("delivered_at")).select(
            feed_name(feed), "*"
        )
        for feed in FACTS
    )
