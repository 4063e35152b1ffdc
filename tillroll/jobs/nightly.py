"""End-to-end batch pipeline: clean delivered files to CSV, load the staging tables and refresh weekly sales."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.feeds import ALL_FEEDS, CALENDAR, TRANSACTIONS, Feed
from tillroll.jobs import weekly
from tillroll.jobs.ingest import clean_deliveries
from tillroll.jobs.staging import Staging
from tillroll.operators.cleaning import FillPolicy
from tillroll.operators.joins import semi_join
from tillroll.sources.versioned_table import Version, VersionedTable

logger = logging.getLogger(__name__)

WEEKLY_SALES = "weekly_sales"


def run_nightly(
    spark: SparkSession,
    input_root: str,
    cleaned_root: str,
    warehouse_root: str,
    *,
    batch: int = 1,
    feeds: Sequence[Feed] = ALL_FEEDS,
    schema: str = "staging",
    policy: FillPolicy = FillPolicy.TYPED,
    run_time: datetime | None = None,
) -> Version:
    """Take one night's files of ``feeds`` from ``input_root`` all the way to the view ``<schema>.weekly_sales``.

    Each night has its own ``batch`` number. Every step skips what is already done for that number, so
    after a stop the job is restarted with the same arguments.
    """
    cleaned_path = f"{cleaned_root}/batch-{batch}"
    clean_deliveries(spark, input_root, cleaned_path, feeds, policy=policy, traced=True)

    staging = Staging(spark, warehouse_root, schema)
    staging.load_cleaned(cleaned_path, batch, feeds)
    return refresh_from_staging(staging, run_time)


def refresh_from_staging(
    staging: Staging, run_time: datetime | None = None, *, full: bool = False
) -> Version:
    """Refresh the weekly table from the staging tables, and point its view at the result.

    An incremental refresh recomputes only the weeks affected by transactions or calendar rows staged since
    the last refresh, and reads only the batches containing days in those weeks. A ``full`` refresh recomputes
    every week that has staged transactions. Both produce the same totals.
    """
    table = weekly_table(staging)
    current_version = table.current()
    new_sales_batches = current_version.pending(
        TRANSACTIONS.name, staging.table(TRANSACTIONS).batches()
    )
    new_calendar_batches = current_version.pending(
        CALENDAR.name, staging.table(CALENDAR).batches()
    )
    calendar_df = staging.read(CALENDAR)

    if current_version.number == 0 or full:
        weekly.refresh(
            table,
            staging.read(TRANSACTIONS),
            calendar_df,
            run_time,
            batches=new_sales_batches + new_calendar_batches,
        )
    else:
        new_sales_df = staging.table(TRANSACTIONS).read(
            batch.number for batch in new_sales_batches
        )
        new_days_df = staging.table(CALENDAR).read(
            batch.number for batch in new_calendar_batches
        )
        _warn_on_duplicate_days(calendar_df, new_days_df)
        changed_df = new_sales_df.union(staging.transactions_on(new_days_df))
        weekly_df, affected_weeks = weekly.recompute_affected_weeks(
            changed_df, staging.transactions_on, calendar_df, run_time
        )
        current_version.overwrite(
            weekly_df, affected_weeks, batches=new_sales_batches + new_calendar_batches
        )
    return publish_weekly_view(staging)


def compact_weekly_table(staging: Staging) -> Version:
    """Compact the data folders written by successive refreshes into one, and point the view at it."""
    weekly_table(staging).compact()
    return publish_weekly_view(staging)


def publish_weekly_view(staging: Staging) -> Version:
    """Point the view ``<schema>.weekly_sales`` at the table's current version, and return that version."""
    version = weekly_table(staging).current()
    version.publish_view(staging.name_of(WEEKLY_SALES))
    return version


def weekly_table(staging: Staging) -> VersionedTable:
    """Open the weekly table stored under the same root as the staging tables."""
    return weekly.open_weekly_table(staging.spark, (staging.folder / WEEKLY_SALES).path)


def _warn_on_duplicate_days(calendar_df: DataFrame, new_days_df: DataFrame) -> None:
    duplicate_count = semi_join(
        calendar_df.groupBy("fscldt_id").count().filter("count > 1"),
        new_days_df,
        ["fscldt_id"],
    ).count()
    if duplicate_count:
        logger.warning(
            "%d newly staged calendar days are listed more than once, which multiplies sales.",
            duplicate_count,
        )
