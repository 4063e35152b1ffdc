"""Recovery drills: inject a failure mid-write, restart the job, and report the state visible to readers."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, CALENDAR, COSTS, TRANSACTIONS, Feed
from tillroll.functions.measures import total, sum_amounts
from tillroll.functions.periods import delivered_before
from tillroll.jobs import weekly
from tillroll.jobs.ingest import clean_deliveries, read_cleaned, summaries_to_df
from tillroll.jobs.warehouse import WarehouseSnapshot, Warehouse
from tillroll.operators.constraints import count_rows_and_keys
from tillroll.operators.frames import literal_rows, union_all
from tillroll.plans.inputs import (
    CUTOFF,
    filter_landed_before,
    create_prior_weekly_table,
    restore_deliveries,
)
from tillroll.session import work_folder
from tillroll.sources.deliveries import list_files
from tillroll.sources.folders import escape_glob
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import read_table, store


class InjectedFailure(Exception):
    """Raised deliberately to interrupt a job during a recovery drill."""


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, failing_feed: Feed = COSTS
) -> DataFrame:
    """Fail the cleaning job while it writes ``failing_feed``, rerun it, and report which run completed each feed.

    The first run is sequential, so exactly the feeds before ``failing_feed`` are committed. Counts
    are read from the output directories and must match those of an uninterrupted run.
    """
    deliveries_dir = restore_deliveries(spark, data_dir)
    cleaned_dir = work_folder(spark, "cleaned")

    def fail_on_feed(feed: Feed) -> None:
        if feed == failing_feed:
            raise InjectedFailure

    with suppress(InjectedFailure):
        clean_deliveries(
            spark, deliveries_dir, cleaned_dir, workers=1, before_commit=fail_on_feed
        )
    summaries = summaries_to_df(
        spark, clean_deliveries(spark, deliveries_dir, cleaned_dir)
    )
    output_counts = count_rows_and_keys(
        {feed: read_cleaned(spark, cleaned_dir, feed) for feed in ALL_FEEDS}
    )
    report = (
        summaries.select("feed", "run").join(output_counts, "feed", "left").fillna(0)
    )
    return report.withColumnsRenamed(
        {"run": "finished_in_run", "row_count": "rows_written"}
    )


def weekly_sales_refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a refresh before it commits, rerun it, and return the weekly totals visible after each attempt.

    The failure must leave the table unchanged, and the restart must need no manual repair.
    """
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    calendar = read_table(spark, data_dir, CALENDAR)
    table = create_prior_weekly_table(spark, data_dir)
    with suppress(InjectedFailure):
        weekly.refresh(table, transactions, calendar, before_commit=_inject_failure)
    after_failure = table.read().withColumn("moment", F.lit("after_stop"))
    weekly.refresh(table, transactions, calendar)
    after_restart = table.read().withColumn("moment", F.lit("after_restart"))
    return (
        after_failure.union(after_restart)
        .groupBy("moment", "fsclwk_id")
        .agg(F.count("*").alias("row_count"), *sum_amounts("total_sales_dollars"))
    )


def weekly_sales_reclaim_space(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Refresh the weekly table twice, fail a third refresh, and expire all but the current version.

    The first expiration retains two versions, and the ``previous`` metrics are read after it. The second retains one.
    ``stored_rows`` counts each week's rows across all remaining data files and must equal ``current_rows``.
    """
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    calendar = read_table(spark, data_dir, CALENDAR)
    table = create_prior_weekly_table(spark, data_dir)
    previous = weekly.refresh(
        table, transactions.filter(delivered_before(cutoff)), calendar
    )
    weekly.refresh(table, transactions, calendar)
    with suppress(InjectedFailure):
        weekly.refresh(table, transactions, calendar, before_commit=_inject_failure)

    def aggregate_by_week(df: DataFrame, prefix: str) -> DataFrame:
        agg_exprs = F.count("*").alias(f"{prefix}_rows"), total(
            "total_sales_dollars"
        ).alias(f"{prefix}_dollars")
        return df.groupBy("fsclwk_id").agg(*agg_exprs)

    table.expire(keep=2)
    previous_totals = store(
        aggregate_by_week(table.version(previous.number).read(), "previous"),
        "previous_weeks",
    )
    table.expire(keep=1)
    stored_df = spark.read.schema(table.stored_schema).parquet(
        escape_glob(table.folder.path), recursiveFileLookup=True
    )
    weeks = (
        read_table(spark, data_dir, "weekly_sales_prior").select("fsclwk_id").distinct()
    )
    for totals in (
        previous_totals,
        aggregate_by_week(table.read(), "current"),
        aggregate_by_week(stored_df, "stored").drop("stored_dollars"),
    ):
        weeks = weeks.join(totals, "fsclwk_id", "full")
    return weeks.fillna(0, ["previous_rows", "current_rows", "stored_rows"])


def nightly_run_on_object_store(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    first_run_at: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Run the nightly job twice without directory renames, fail the second run midway, and restart it.

    The first run loads the files that landed before ``first_run_at``. After the failure, readers must see all
    eleven tables exactly as that run left them, even though the second run has already written staged rows.
    """
    files = list_files(spark, restore_deliveries(spark, data_dir))
    root = store_root or work_folder(spark, "warehouse")
    Warehouse(spark, root).load(
        filter_landed_before(files, read_landing(spark, data_dir), first_run_at)
    )
    with suppress(InjectedFailure):
        Warehouse(spark, root).load(files, before_refresh=_inject_failure)
    after_failure = _table_totals(Warehouse(spark, root).current(), "after_stop")
    Warehouse(spark, root).load(files)
    return after_failure.union(
        _table_totals(Warehouse(spark, root).current(), "after_restart")
    )


def _table_totals(snapshot: WarehouseSnapshot, phase: str) -> DataFrame:
    tables = {feed.name: snapshot.staged(feed) for feed in ALL_FEEDS}
    tables["weekly_sales"] = snapshot.weekly.read().withColumnRenamed(
        "total_sales_dollars", "sales_dollars"
    )
    names_df = literal_rows(
        snapshot.weekly.table.spark,
        ({"table_name": name} for name in tables),
        "table_name string",
    )
    tagged_dfs = [
        table.selectExpr(
            f"'{name}' AS table_name",
            "true AS is_row",
            *{"sales_dollars"}.intersection(table.columns),
        )
        for name, table in tables.items()
    ]
    return (
        union_all([names_df, *tagged_dfs])
        .groupBy(F.lit(phase).alias("moment"), "table_name")
        .agg(
            F.count("is_row").alias("row_count"),
            total("sales_dollars").alias("total_sales_dollars"),
        )
    )


def _inject_failure(*_written: object) -> None:
    raise InjectedFailure
