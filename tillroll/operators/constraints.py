"""Checks for the constraints that feeds declare and Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import Feed
from tillroll.functions.constants import typed_literal
from tillroll.functions.predicates import any_longer_than
from tillroll.operators.cleaning import drop_null_keys
from tillroll.operators.frames import row_hash, union_all


def feed_name(feed: Feed) -> Column:
    """Return a literal ``feed`` column that identifies the feed in multi-feed reports."""
    return F.lit(feed.name).alias("feed")


def row_key(feed: Feed) -> Column:
    """Return a ``row_key`` column of pipe-delimited key values in declared order."""
    return F.concat_ws("|", *feed.key).alias("row_key")


def has_overlong_text(feed: Feed) -> Column:
    """Check whether any string in a row exceeds its maximum length, measured in code points including spaces."""
    return any_longer_than(feed.text_limits)


def overlong_cells(
    df: DataFrame, feed: Feed, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per cell that exceeds its maximum length. ``error_no`` starts at 1 for each input row."""
    max_lengths = feed.text_limits
    cells = F.arrays_zip(
        typed_literal(list(max_lengths), "array<string>").alias("column_name"),
        typed_literal(list(max_lengths.values()), "array<int>").alias("max_length"),
        F.array(*max_lengths).alias("cell_value"),
    )
    violations = F.filter(
        cells, lambda cell: F.length(cell.cell_value) > cell.max_length
    )
    return (
        df.filter(has_overlong_text(feed))
        .select("*", F.posexplode(violations).alias("place", "cell"))
        .select(
            feed_name(feed),
            row_key(feed),
            "cell.column_name",
            "cell.max_length",
            F.length("cell.cell_value").alias("value_length"),
            "cell.cell_value",
            (F.col("place") + 1).alias("error_no"),
            *extra_columns,
        )
    )


def count_nulls_by_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``column_name``, ``null_rows`` and the total ``row_count`` for each of ``columns``, in a single scan."""
    null_counts = [F.count_if(F.isnull(column)).alias(column) for column in columns]
    return df.agg(F.count("*").alias("row_count"), *null_counts).unpivot(
        "row_count", columns, "column_name", "null_rows"
    )


def find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct row versions.

    Only the key and a 64-bit row hash are shuffled. The hash only needs to distinguish versions of the same key.
    """
    versions = (
        drop_null_keys(df, feed)
        .groupBy(*feed.key, row_hash(feed.columns).alias("version"))
        .count()
    )
    return (
        versions.groupBy(*feed.key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
        .select(feed_name(feed), row_key(feed), "row_count", "version_count")
    )


def count_rows_and_keys(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys`` for each non-empty cleaned table."""
    keys = union_all(
        df.select(feed_name(feed), row_key(feed)) for feed, df in tables.items()
    )
    return keys.groupBy("feed").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row_key").alias("distinct_keys"),
    )
