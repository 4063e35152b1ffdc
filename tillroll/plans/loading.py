"""Staging table loads and load validation queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, CALENDAR, COSTS, TRANSACTIONS
from tillroll.functions.measures import total
from tillroll.functions.periods import delivered_before, timestamp_literal
from tillroll.jobs.ingest import clean_deliveries, clean_landed_lines, summaries_to_df
from tillroll.jobs.new_files import load_new_files, loaded_files
from tillroll.jobs.nightly import run_nightly
from tillroll.jobs.upsert import KeyedCosts, KeyedTransactions
from tillroll.jobs.warehouse import Warehouse
from tillroll.operators.cleaning import clean
from tillroll.operators.constraints import count_rows_and_keys
from tillroll.plans.inputs import (
    CUTOFF,
    RUN_TIME,
    create_empty_staging,
    filter_landed_before,
    restore_deliveries,
)
from tillroll.session import unique_name, work_folder
from tillroll.sources.deliveries import list_files, restore_files
from tillroll.sources.landing import filter_lines_by_feed, read_landing
from tillroll.sources.tables import read_table
from tillroll.sources.versioned_table import Version


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ten staging tables from cleaned CSV directories and count input, rejected and loaded rows.

    A row with a string over its length limit is rejected and logged. Key uniqueness is not enforced, so
    ``distinct_keys`` can be less than ``rows_loaded``.
    """
    cleaned_dir = work_folder(spark, "cleaned")
    summaries = clean_deliveries(
        spark, restore_deliveries(spark, data_dir), cleaned_dir
    )
    staging = create_empty_staging(spark)
    staging.load_cleaned(cleaned_dir, batch=1)

    input_counts = summaries_to_df(spark, summaries).selectExpr(
        "feed", "records_read - rows_dropped AS rows_offered"
    )
    rejected_counts = (
        staging.rejected_rows().groupBy("feed").agg(F.count("*").alias("rows_rejected"))
    )
    loaded_counts = count_rows_and_keys(
        {feed: staging.read(feed) for feed in ALL_FEEDS}
    ).withColumnRenamed("row_count", "rows_loaded")
    return (
        input_counts.join(rejected_counts, "feed", "left")
        .join(loaded_counts, "feed", "left")
        .fillna(0)
    )


def staging_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all ten feeds, and return the error log linking each rejected record to its source line.

    A record with an incomplete key gets a ``missing_key`` or ``invalid_key`` error per null key column. Other
    records get a ``too_long`` error per oversized value. The load fails unless every record is staged or logged.
    """
    cleaned_dir = work_folder(spark, "cleaned")
    staging = create_empty_staging(spark)
    clean_landed_lines(read_landing(spark, data_dir), cleaned_dir)
    staging.load_cleaned(cleaned_dir, batch=1)
    columns = (
        "file_path",
        "line_no",
        "column_name",
        "feed",
        "landed_at",
        "reason",
        "cell_value",
        "line_text",
    )
    return staging.errors().select(*columns)


def verify_staged_transactions(
    spark: SparkSession, data_dir: str, preview_rows: int = 10
) -> DataFrame:
    """Stage the transactions and return a preview of the staging table with its exact row count."""
    staging = create_empty_staging(spark, [TRANSACTIONS])
    raw_transactions = read_table(spark, data_dir, TRANSACTIONS).drop("delivered_at")
    staging.load(TRANSACTIONS, clean(raw_transactions, TRANSACTIONS), batch=1)
    staged = staging.read(TRANSACTIONS)
    preview_no = (
        F.row_number().over(Window.orderBy(*TRANSACTIONS.key)).alias("preview_no")
    )
    return staged.limit(preview_rows).select(
        preview_no, F.lit(staged.count()).cast("bigint").alias("staged_rows"), "*"
    )


def raw_files_to_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job end to end on the landed files and return the resulting weekly table.

    Defaults for missing values are grouped like any other value: 0 for site, SKU, substate or week, UNKNOWN for type.
    """
    version = run_nightly(
        spark,
        restore_deliveries(spark, data_dir),
        work_folder(spark, "cleaned"),
        work_folder(spark, "warehouse"),
        schema=unique_name("staging"),
    )
    return version.read().drop("last_updated")


def load_new_files_once(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Load the transaction files in three incremental runs and report each file's run, row counts and sales total.

    The first run sees the files that landed before ``first_run_at``. The other two see all files,
    so the third must be a no-op.
    """
    lines = filter_lines_by_feed(
        read_table(spark, data_dir, "landing_lines"), [TRANSACTIONS]
    )
    landing_dir = work_folder(spark, "deliveries")
    staging = create_empty_staging(spark, [TRANSACTIONS])
    restore_files(lines, landing_dir)
    files = list_files(spark, landing_dir)
    for available_files in (
        filter_landed_before(files, lines, first_run_at),
        files,
        files,
    ):
        load_new_files(staging, TRANSACTIONS, available_files)

    total_dollars = total("sales_dollars").alias("total_sales_dollars")
    loaded_totals = (
        staging.table(TRANSACTIONS)
        .read()
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_loaded"), total_dollars)
    )
    rejected_counts = (
        staging.rejected_rows()
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_rejected"))
    )
    file_runs = (
        loaded_files(staging, TRANSACTIONS)
        .groupBy("file_path")
        .agg(F.min("run").alias("loaded_in_run"))
    )
    report = (
        file_runs.join(loaded_totals, "file_path", "left")
        .join(rejected_counts, "file_path", "left")
        .fillna(0)
    )
    return report.select(
        "file_path",
        "loaded_in_run",
        "rows_loaded",
        "rows_rejected",
        "total_sales_dollars",
    )


def back_out_delivery(
    spark: SparkSession,
    data_dir: str,
    landed_from: datetime = datetime(2024, 12, 1),
    landed_until: datetime = datetime(2025, 1, 1),
    loaded_at: datetime = RUN_TIME,
    run_time: datetime = datetime(2025, 2, 10, 4),
) -> DataFrame:
    """Load sales and the calendar, roll back the transaction files landed in a period, and return the weekly table.

    The totals match a load without those files. ``last_updated`` shows which weeks were rebuilt.
    """
    landing_dir = restore_deliveries(spark, data_dir, [TRANSACTIONS, CALENDAR])
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    warehouse.load(list_files(spark, landing_dir), loaded_at)
    landed_files = (
        read_landing(spark, data_dir)
        .groupBy("file_path")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    in_period = (F.col("landed_at") >= timestamp_literal(landed_from)) & (
        F.col("landed_at") < timestamp_literal(landed_until)
    )
    return warehouse.withdraw(landed_files.filter(in_period), run_time).weekly.read()


def upsert_transactions(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert order lines delivered at or after ``cutoff`` into a table of earlier lines, one row per key.

    The latest delivery replaces the entire row. ``action`` records whether the row was kept, updated or inserted.
    """
    source = read_table(spark, data_dir, TRANSACTIONS)
    target = KeyedTransactions(spark, work_folder(spark, "keyed_transactions"))
    initial_version = target.merge(source.filter(delivered_before(cutoff)), batch=1)
    merged_version = target.merge(source.filter(~delivered_before(cutoff)), batch=2)
    return merged_version.read().select(
        *source.columns, _merge_action(initial_version, cutoff)
    )


def upsert_average_costs(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert costs delivered at or after ``cutoff`` into a table of earlier costs, one row per day and SKU.

    Each of the two cost columns takes its latest non-null value, so a restatement never nulls out a known cost.
    """
    source = read_table(spark, data_dir, COSTS)
    target = KeyedCosts(spark, work_folder(spark, "keyed_costs"))
    initial_version = target.merge(source.filter(delivered_before(cutoff)))
    merged_version = target.merge(source.filter(~delivered_before(cutoff)))
    last_delivered_at = F.col("delivered_at").alias("last_delivered_at")
    return merged_version.read().select(
        *COSTS.columns, last_delivered_at, _merge_action(initial_version, cutoff)
    )


def _merge_action(initial_version: Version, cutoff: datetime) -> Column:
    existed_before_merge = F.col("inserted_in") <= initial_version.number
    return (
        F.when(delivered_before(cutoff), "kept")
        .when(existed_before_merge, "updated")
        .otherwise("inserted")
        .alias("action")
    )
