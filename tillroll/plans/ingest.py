"""Queries that read, clean and export the feeds.

Cleaning casts each column to its declared type, drops records with a null in any key column, and fills
nulls: numbers with 0, strings with UNKNOWN and booleans with false. Rows are not deduplicated, and strings
are neither trimmed nor truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, COSTS, HIERARCHIES, PRODUCTS, TRANSACTIONS, Feed
from tillroll.functions.parsing import parse
from tillroll.jobs.ingest import clean_deliveries, read_cleaned, summaries_to_df
from tillroll.operators.cleaning import (
    FillPolicy,
    clean,
    drop_null_keys,
    cast_to_declared_types,
)
from tillroll.operators.constraints import feed_name, row_key
from tillroll.operators.frames import union_all
from tillroll.operators.headers import parse_records_by_header
from tillroll.plans.inputs import restore_deliveries
from tillroll.session import work_folder
from tillroll.sources.csv_folders import read_csv, write_csv
from tillroll.sources.deliveries import find_files, read_records
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import read_table, store


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export all ten feeds, and reconcile records read against rows dropped and written.

    Returns one row per feed, including empty feeds. ``cells_filled`` counts the nulls replaced with a default.
    """
    cleaned_dir = work_folder(spark, "cleaned")
    summaries = clean_deliveries(
        spark, restore_deliveries(spark, data_dir), cleaned_dir
    )
    written_df = union_all(
        read_cleaned(spark, cleaned_dir, feed).select(feed_name(feed))
        for feed in ALL_FEEDS
    )
    return (
        summaries_to_df(spark, summaries)
        .join(written_df.groupBy("feed").count(), "feed", "left")
        .select(
            "feed",
            "records_read",
            "rows_dropped",
            F.zeroifnull("count").alias("rows_written"),
            "cells_filled",
        )
    )


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export the delivered transaction files, and read the output back."""
    return read_cleaned(
        spark, _export_cleaned_feeds(spark, data_dir, [TRANSACTIONS]), TRANSACTIONS
    )


def ingest_average_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export the delivered daily cost files, and read the output back."""
    return read_cleaned(spark, _export_cleaned_feeds(spark, data_dir, [COSTS]), COSTS)


def ingest_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export the eight hierarchies, and unpivot the output to string values with their row keys."""
    cleaned_dir = _export_cleaned_feeds(spark, data_dir, HIERARCHIES)

    def unpivot_feed(feed: Feed) -> DataFrame:
        string_cols = [F.col(column).cast("string") for column in feed.columns]
        df = read_cleaned(spark, cleaned_dir, feed).select(
            feed_name(feed), row_key(feed), *string_cols
        )
        return df.unpivot(["feed", "row_key"], None, "column_name", "cell_value")

    return union_all(map(unpivot_feed, HIERARCHIES))


def ingest_by_header(
    spark: SparkSession, data_dir: str, feed: Feed = TRANSACTIONS
) -> DataFrame:
    """Clean a feed's records, resolving columns by header name to handle files with reordered columns.

    Positional parsing would load such a file's discounts as sales. Rows keep their ``file_path`` and ``line_no``.
    """
    return clean(parse_records_by_header(read_landing(spark, data_dir), feed), feed)


def scan_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered transaction files into a typed table without dropping rows or filling nulls."""
    files = find_files(spark, restore_deliveries(spark, data_dir, [TRANSACTIONS]))
    records = cast_to_declared_types(
        read_records(spark, files, TRANSACTIONS).select(TRANSACTIONS.columns),
        TRANSACTIONS,
    )
    return store(records, "delivered_transactions", output_dir)


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products as gzip CSV and read them back. Lossless except that empty strings become null."""
    export_dir = work_folder(spark, "exported_products")
    write_csv(read_table(spark, data_dir, PRODUCTS), export_dir)
    return read_csv(spark, export_dir, PRODUCTS.schema)


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw POS timestamp and its parsed UTC value, which is null for invalid input."""
    return read_table(spark, data_dir, TRANSACTIONS).select(
        "order_id",
        "line_id",
        F.col("dt").alias("dt_text"),
        parse("dt", "timestamp_ntz").alias("dt"),
    )


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a null in any key column, leaving the rest unchanged."""
    return drop_null_keys(read_table(spark, data_dir, TRANSACTIONS), TRANSACTIONS)


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions, filling numeric nulls with 0 and a null ``type`` with UNKNOWN."""
    return clean(
        read_table(spark, data_dir, TRANSACTIONS).drop("delivered_at"),
        TRANSACTIONS,
        FillPolicy.TYPED,
    )


def fill_strings_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions, filling a null ``type`` with UNKNOWN and leaving missing IDs and amounts null."""
    raw_df = read_table(spark, data_dir, TRANSACTIONS).drop("delivered_at")
    return clean(raw_df, TRANSACTIONS, FillPolicy.STRINGS_ONLY)


def _export_cleaned_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> str:
    cleaned_dir = work_folder(spark, "cleaned")
    clean_deliveries(
        spark, restore_deliveries(spark, data_dir, feeds), cleaned_dir, feeds
    )
    return cleaned_dir
