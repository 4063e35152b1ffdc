"""Shared inputs and setup helpers for the queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, Feed
from tillroll.functions.periods import timestamp_literal
from tillroll.jobs.staging import Staging
from tillroll.jobs.weekly import open_weekly_table
from tillroll.operators.joins import semi_join
from tillroll.session import unique_name, work_folder
from tillroll.sources.deliveries import restore_files
from tillroll.sources.landing import filter_lines_by_feed, read_landing
from tillroll.sources.tables import read_table
from tillroll.sources.versioned_table import VersionedTable

# Default timestamps of the current and previous runs, fixed to keep the queries reproducible.
RUN_TIME = datetime(2025, 2, 3, 4)
CUTOFF = datetime(2025, 1, 15)


def restore_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> str:
    """Restore the landed files of ``feeds`` as gzip files and return their root directory."""
    root = work_folder(spark, "deliveries")
    restore_files(filter_lines_by_feed(read_landing(spark, data_dir), feeds), root)
    return root


def filter_landed_before(
    files: DataFrame, lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Filter ``files`` to those that landed before ``cutoff``."""
    return semi_join(
        files,
        lines.filter(F.col("landed_at") < timestamp_literal(cutoff)),
        ["file_path"],
    )


def create_empty_staging(
    spark: SparkSession, feeds: Sequence[Feed] = ALL_FEEDS
) -> Staging:
    return Staging(
        spark, work_folder(spark, "warehouse"), unique_name("staging"), feeds
    )


def create_empty_weekly_table(spark: SparkSession) -> VersionedTable:
    return open_weekly_table(spark, work_folder(spark, "weekly_sales"))


def create_prior_weekly_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a weekly table seeded with the previous run's output."""
    table = create_empty_weekly_table(spark)
    table.current().overwrite(read_table(spark, data_dir, "weekly_sales_prior"))
    return table
