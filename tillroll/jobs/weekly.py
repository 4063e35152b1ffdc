"""Build and incrementally refresh the weekly sales table.

Every update overwrites whole week partitions in one atomic commit, so readers never see a partial update and
unaffected weeks are not rewritten. ``run_time`` is written to ``last_updated`` and defaults to the current UTC time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.feeds import TRANSACTIONS
from tillroll.functions.periods import timestamp_literal
from tillroll.functions.predicates import null_safe_isin
from tillroll.jobs.upsert import KeyedTransactions
from tillroll.operators.rollup import (
    WEEKLY_GROUP,
    WeekLayout,
    add_to_totals,
    diff_calendars,
    pruned_to_days,
    sales_profile,
    collect_week_ids,
    plan_week_layout,
    weekly_totals,
)
from tillroll.sources.batch_table import BatchTable
from tillroll.sources.tables import WEEKLY_SCHEMA, received_schema, store
from tillroll.sources.versioned_table import (
    Batch,
    BeforeCommit,
    Version,
    VersionedTable,
)


def open_weekly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the weekly table at ``path``, creating it if missing. Nulls in any grouping column are rejected."""
    return VersionedTable(
        spark, path, WEEKLY_SCHEMA, partition="fsclwk_id", required=WEEKLY_GROUP
    )


def open_staged_deliveries(spark: SparkSession, path: str) -> BatchTable:
    """Open the staging table used by :func:`stage_and_refresh`, which stores transactions as received."""
    return BatchTable(
        spark, path, received_schema(TRANSACTIONS), indexed_by="fscldt_id"
    )


def build(
    table: VersionedTable,
    transactions: DataFrame,
    calendar: DataFrame,
    run_time: datetime | None = None,
) -> Version:
    """Overwrite the entire table with the weekly rollup of ``transactions``."""
    return table.current().overwrite(
        weekly_totals_with_timestamp(transactions, calendar, run_time)
    )


def refresh(
    table: VersionedTable,
    transactions: DataFrame,
    calendar: DataFrame,
    run_time: datetime | None = None,
    *,
    changed: DataFrame | None = None,
    batches: Sequence[Batch] = (),
    before_commit: BeforeCommit | None = None,
) -> Version:
    """Fully recompute the affected weeks from ``transactions``, leaving other weeks unchanged.

    The affected weeks are those containing ``changed`` rows or, by default, all weeks with transactions. Weeks whose
    transactions were purged are therefore retained, while a week whose rows all have a null grouping column is emptied.
    """
    current, layout = table.current(), None
    if changed is None:
        with (table.folder / "profile").scratch() as scratch:
            profile = store(sales_profile(transactions), "profile", scratch.path)
            weeks, layout = collect_week_ids(profile, calendar), plan_week_layout(
                profile, calendar
            )
        totals = weekly_totals_with_timestamp(transactions, calendar, run_time, layout)
    else:
        totals, weeks = recompute_affected_weeks(
            changed, partial(pruned_to_days, transactions), calendar, run_time
        )
    return current.overwrite(
        totals,
        weeks,
        gathered=layout is not None,
        batches=batches,
        before_commit=before_commit,
    )


def add_deliveries(
    table: VersionedTable,
    deliveries: DataFrame,
    calendar: DataFrame,
    batch: Batch,
    run_time: datetime | None = None,
) -> Version:
    """Add new transactions to the existing totals. Use this when historical transactions are no longer available.

    Addition is not idempotent, so ``batch`` is recorded in the commit to ensure it is applied only once.
    """
    current = table.current()
    if current.has_applied(batch):
        return current
    weeks = collect_week_ids(deliveries, calendar)
    totals = add_to_totals(
        current.read(weeks), deliveries, calendar, _run_timestamp(run_time)
    )
    return current.overwrite(totals, weeks, batches=[batch])


def stage_and_refresh(
    staging: BatchTable,
    table: VersionedTable,
    deliveries: DataFrame,
    calendar: DataFrame,
    run: int,
    run_time: datetime | None = None,
) -> Version:
    """Execute one scheduled run: stage ``deliveries`` as batch ``run`` and recompute the affected weeks.

    Runs are idempotent. Batches left pending by an earlier interrupted run are also applied.
    """
    staging.append(deliveries, run)
    current = table.current()
    pending = current.pending("staging", staging.batches())
    changed = staging.read(batch.number for batch in pending)
    totals, weeks = recompute_affected_weeks(
        changed,
        lambda days: pruned_to_days(staging.holding(days), days),
        calendar,
        run_time,
    )
    return current.overwrite(totals, weeks, batches=pending)


def apply_corrections(
    order_lines: KeyedTransactions,
    table: VersionedTable,
    deliveries: DataFrame,
    calendar: DataFrame,
    batch: int,
    run_time: datetime | None = None,
) -> Version:
    """Upsert ``deliveries`` into ``order_lines`` and recompute the old and new weeks of the affected lines.

    The weekly table commits first. The replaced rows remain stored until the upsert also commits, so retrying
    a run that failed between the two commits recomputes the same weeks.
    """

    def refresh_weeks(merged: Version, replaced_df: DataFrame) -> None:
        changed = replaced_df.select("fscldt_id").union(
            order_lines.delivered_days(batch)
        )
        table.current().overwrite(
            *recompute_affected_weeks(
                changed, partial(order_lines.on_days, merged), calendar, run_time
            )
        )

    order_lines.merge(deliveries, batch, before_commit=refresh_weeks)
    return table.current()


def apply_calendar_change(
    table: VersionedTable,
    transactions: DataFrame,
    old_calendar: DataFrame,
    new_calendar: DataFrame,
    run_time: datetime | None = None,
) -> Version:
    """Migrate the table from ``old_calendar`` to ``new_calendar``, recomputing only weeks that gain or lose sales."""
    current = table.current()
    changes = diff_calendars(old_calendar, new_calendar)
    weeks = collect_week_ids(pruned_to_days(transactions, changes), changes)
    days = new_calendar.filter(null_safe_isin("fsclwk_id", weeks))
    return current.overwrite(
        weekly_totals_with_timestamp(
            pruned_to_days(transactions, days), days, run_time
        ),
        weeks,
    )


def recompute_affected_weeks(
    changed: DataFrame,
    read_transactions: Callable[[DataFrame], DataFrame],
    calendar: DataFrame,
    run_time: datetime | None = None,
) -> tuple[DataFrame, list[int]]:
    """Return the recomputed totals and the IDs of the weeks that contain ``changed`` rows.

    ``read_transactions`` is called with only the days of those weeks and must return all their transactions.
    """
    weeks = collect_week_ids(changed, calendar)
    days = calendar.filter(null_safe_isin("fsclwk_id", weeks))
    return weekly_totals_with_timestamp(read_transactions(days), days, run_time), weeks


def weekly_totals_with_timestamp(
    transactions: DataFrame,
    calendar: DataFrame,
    run_time: datetime | None = None,
    layout: WeekLayout | None = None,
) -> DataFrame:
    return weekly_totals(transactions, calendar, layout).withColumn(
        "last_updated", _run_timestamp(run_time)
    )


def _run_timestamp(run_time: datetime | None) -> Column:
    return timestamp_literal(run_time or datetime.now(timezone.utc))
