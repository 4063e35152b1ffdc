"""Tests for incremental updates to the weekly table and keyed fact tables across multiple runs."""

import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    DataSet,
    assert_same_rows,
    bag,
    create_df,
    make_sale,
    stopped_before,
)
from tillroll.feeds import CALENDAR, COSTS, FACTS, TRANSACTIONS
from tillroll.jobs import weekly
from tillroll.jobs.upsert import KeyedCosts, KeyedTransactions
from tillroll.operators.rollup import sales_profile, plan_week_layout
from tillroll.plans import drills_sql, loading_sql, weekly_sql
from tillroll.plans.common_sql import HAS_LINE_KEY
from tillroll.plans.drills import weekly_sales_reclaim_space
from tillroll.plans.inputs import RUN_TIME
from tillroll.plans.weekly import (
    sales_with_calendar,
    weekly_sales_initial,
    weekly_sales_merge_delta,
)
from tillroll.sources.batch_table import ReusedBatchError
from tillroll.sources.tables import read_table
from tillroll.sources.versioned_table import Batch

MONDAY = datetime(2024, 4, 1)
TUESDAY = datetime(2024, 4, 2)


@pytest.fixture
def calendar(spark):
    return create_df(
        spark,
        "hier_clnd",
        [{"fscldt_id": day, "fsclwk_id": 10 + day} for day in (1, 2, 3)],
    )


@pytest.fixture
def sales(spark):
    return lambda *rows: create_df(spark, "fact_transactions", rows)


@pytest.fixture
def table(spark, tmp_path):
    return weekly.open_weekly_table(spark, str(tmp_path / "weekly"))


@pytest.fixture
def written_plans(spark, monkeypatch, capsys) -> list[str]:
    """Capture the final physical plans of versioned table writes at the ``observe`` call that records row locations."""
    df_class = type(spark.range(0))
    plans, observe = [], df_class.observe

    def explain_and_observe(df, *args):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out.partition("== Initial Plan ==")[0])
        return observe(df, *args)

    monkeypatch.setattr(df_class, "observe", explain_and_observe)
    return plans


@pytest.fixture(scope="module")
def sparse(awkward, tmp_path_factory) -> DataSet:
    """Extend the edge-case dataset with enough sales of distinct SKUs that most groups contain one sale."""
    tables = awkward.tables()
    days = [row["fscldt_id"] for row in tables["hier_clnd"]]
    tables["fact_transactions"] += [
        make_sale(sku_id=sku, fscldt_id=days[sku % len(days)]) for sku in range(8_000)
    ]
    return DataSet.write(tmp_path_factory.mktemp("sparse"), **tables)


@pytest.fixture
def small_tasks(set_conf):
    """Set the advisory partition size to about 1,000 sales rows per task."""
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "96k")


def dollars_by_week(table) -> list[tuple]:
    return sorted(bag(table.read(), "fsclwk_id", "total_sales_dollars").elements())


def track_rows_read(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_duplicate_calendar_day_counts_twice_and_unmatched_day_is_dropped(
    table, sales, calendar
):
    staged_df = sales(
        make_sale(), make_sale(fscldt_id=9), make_sale(fscldt_id=2, sales_dollars=None)
    )
    weekly.build(table, staged_df, calendar.union(calendar))
    assert bag(table.read(), "fsclwk_id", "total_sales_dollars") == Counter(
        [(11, 20), (12, None)]
    )


def test_last_updated_defaults_to_now(table, sales, calendar):
    last_updated = (
        weekly.build(table, sales(make_sale()), calendar).read().first().last_updated
    )
    assert abs(
        last_updated.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_refresh_keeps_purged_weeks_clears_null_key_weeks_and_is_idempotent(
    table, sales, calendar
):
    weekly.build(
        table, sales(*(make_sale(fscldt_id=day) for day in (1, 2, 3))), calendar, MONDAY
    )
    staged_df = sales(
        make_sale(fscldt_id=2, sku_id=None), make_sale(fscldt_id=3, sales_dollars=7)
    )
    for _ in range(2):
        weekly.refresh(table, staged_df, calendar, TUESDAY)
        actual = bag(table.read(), "fsclwk_id", "total_sales_dollars", "last_updated")
        assert actual == Counter([(11, 10, MONDAY), (13, 7, TUESDAY)])


def test_refresh_of_small_groups_shuffles_sales_once(
    spark, table, sparse, small_tasks, written_plans
):
    transactions_df, calendar_df = (
        read_table(spark, sparse.path, feed) for feed in (TRANSACTIONS, CALENDAR)
    )
    refreshed = weekly.refresh(table, transactions_df, calendar_df, RUN_TIME)
    assert_same_rows(refreshed.read(), sparse.table(weekly_sql.WEEKLY_SALES_INITIAL))
    shuffles = re.findall(r"\bExchange .*", written_plans[-1])
    assert len([shuffle for shuffle in shuffles if "fscldt_id" not in shuffle]) == 1


def test_reclaims_space_without_shuffle(
    spark, sparse, small_tasks, as_if_large, written_plans
):
    result_df = weekly_sales_reclaim_space(spark, sparse.path)
    assert_same_rows(result_df, sparse.table(drills_sql.WEEKLY_SALES_RECLAIM_SPACE))
    assert "Exchange" not in written_plans[-1]


def test_refresh_splits_skewed_week_and_keeps_small_week_in_one_file(
    table, sales, calendar, small_tasks
):
    skewed_rows = [make_sale(fscldt_id=2, pos_site_id=site) for site in range(8_000)]
    weekly.build(table, sales(make_sale(fscldt_id=3)), calendar)
    refreshed = weekly.refresh(
        table,
        sales(make_sale(), *skewed_rows, make_sale(fscldt_id=3, type=None)),
        calendar,
    )
    assert bag(refreshed.read(), "fsclwk_id") == {(11,): 1, (12,): 8_000}
    assert max(bag(refreshed.read().selectExpr("input_file_name()")).values()) < 1_200
    assert len(refreshed.read([11]).inputFiles()) == 1
    assert not [name for name in table.folder.names() if name.startswith("_draft")]


@pytest.mark.parametrize(
    "skus",
    [[], [None], [*range(2_000)] * 5, [*range(16_000)] + [1] * 4_000],
    ids=["no sales", "no groups", "many sales per group", "one huge group"],
)
def test_aggregates_first_when_repartitioning_raw_sales_is_not_beneficial(
    sales, calendar, small_tasks, skus
):
    assert (
        plan_week_layout(
            sales_profile(sales(*(make_sale(sku_id=sku) for sku in skus))), calendar
        )
        is None
    )


def test_late_arriving_row_fully_recomputes_only_its_week(
    spark, table, sales, calendar
):
    existing_rows = [make_sale(), make_sale(fscldt_id=2)]
    late_row = make_sale(sales_dollars=5)
    initial_version = weekly.build(table, sales(*existing_rows), calendar)
    version = weekly.refresh(
        table, sales(*existing_rows, late_row), calendar, changed=sales(late_row)
    )
    assert dollars_by_week(table) == [(11, 15), (12, 10)]
    (new_dir,) = version.served.keys() - initial_version.served.keys()
    written_df = spark.read.parquet((table.folder / new_dir).path)
    assert bag(written_df, "fsclwk_id") == Counter([(11,)])


def test_add_deliveries_is_idempotent(table, sales, calendar):
    weekly.build(table, sales(make_sale()), calendar)
    for batch_name in ("night 2", "night 1", "night 2"):
        weekly.add_deliveries(
            table, sales(make_sale(sales_dollars=1)), calendar, Batch(batch_name)
        )
    assert dollars_by_week(table) == [(11, 12)]


def test_scheduled_runs_are_idempotent_and_recover_interrupted_run(
    spark, table, sales, calendar, tmp_path
):
    staging_table = weekly.open_staged_deliveries(spark, str(tmp_path / "staged"))
    for _ in range(2):
        weekly.stage_and_refresh(
            staging_table, table, sales(make_sale()), calendar, run=1
        )
    staging_table.append(sales(make_sale(fscldt_id=2)), 2)
    weekly.stage_and_refresh(
        staging_table, table, sales(make_sale(fscldt_id=3)), calendar, run=3
    )
    assert dollars_by_week(table) == [(11, 10), (12, 10), (13, 10)]


@pytest.mark.parametrize("unreached", ["weekly/v", "lines/v"])
def test_corrected_line_moves_to_new_week_after_interrupted_run(
    spark, table, sales, calendar, tmp_path, unreached
):
    lines = KeyedTransactions(spark, str(tmp_path / "keyed"))
    weekly.apply_corrections(lines, table, sales(make_sale()), calendar, batch=1)
    correction_df = sales(make_sale(fscldt_id=2, delivered_at=TUESDAY))
    with stopped_before(unreached):
        weekly.apply_corrections(lines, table, correction_df, calendar, batch=2)
    weekly.apply_corrections(lines, table, correction_df, calendar, batch=2)
    assert dollars_by_week(table) == [(12, 10)]


def test_corrections_are_read_once_and_recompute_all_weeks_in_batch(
    spark, table, sales, calendar, tmp_path
):
    lines = KeyedTransactions(spark, str(tmp_path / "keyed"))
    initial_df = sales(
        *(
            make_sale(order_id=day, fscldt_id=day, delivered_at=MONDAY)
            for day in (1, 2, 3)
        )
    )
    weekly.apply_corrections(lines, table, initial_df, calendar, 1, MONDAY)
    null_key = make_sale(order_id=None)
    stale = make_sale(order_id=2, fscldt_id=2)
    null_date = make_sale(order_id=4, fscldt_id=None)
    batch_df, rows_read = track_rows_read(sales(null_key, stale, stale, null_date))
    weekly.apply_corrections(lines, table, batch_df, calendar, 2, TUESDAY)
    assert rows_read.value == 4
    assert weekly.apply_corrections(lines, table, sales(), calendar, 3).number == 2
    actual = bag(table.read(), "fsclwk_id", "total_sales_dollars", "last_updated")
    assert actual == Counter([(11, 10, TUESDAY), (12, 10, TUESDAY), (13, 10, MONDAY)])


def test_calendar_change_reassigns_sales_to_new_week(spark, table, sales, calendar):
    staged_df = sales(make_sale(), make_sale(fscldt_id=2), make_sale(fscldt_id=3))
    weekly.build(table, staged_df, calendar, MONDAY)
    new_calendar = create_df(
        spark,
        "hier_clnd",
        [{"fscldt_id": day, "fsclwk_id": max(10 + day, 12)} for day in (1, 2, 3)],
    )
    weekly.apply_calendar_change(table, staged_df, calendar, new_calendar, TUESDAY)
    actual = bag(table.read(), "fsclwk_id", "total_sales_dollars", "last_updated")
    assert actual == Counter([(12, 20, TUESDAY), (13, 10, MONDAY)])


def test_merges_are_order_independent_and_idempotent(spark, table, awkward, tmp_path):
    lines = KeyedTransactions(spark, str(tmp_path / "lines"))
    costs = KeyedCosts(spark, str(tmp_path / "costs"))
    transactions_df, costs_df, calendar_df = (
        read_table(spark, awkward.path, feed) for feed in (*FACTS, CALENDAR)
    )
    for bucket in (1, 0, 1):
        bucket_filter = f"pmod(hash(delivered_at, sku_id), 2) = {bucket}"
        weekly.apply_corrections(
            lines,
            table,
            transactions_df.filter(bucket_filter),
            calendar_df,
            batch=bucket,
        )
        costs.merge(costs_df.filter(bucket_filter))

    expected_lines = awkward.table(loading_sql.UPSERT_TRANSACTIONS).drop_columns(
        "action"
    )
    assert_same_rows(lines.table.read().select(transactions_df.columns), expected_lines)
    expected_costs = awkward.table(loading_sql.UPSERT_AVERAGE_COSTS).select(
        COSTS.columns
    )
    assert_same_rows(costs.table.read().select(COSTS.columns), expected_costs)
    assert_same_rows(
        lines.keyless.read(),
        awkward.table(f"FROM fact_transactions WHERE NOT ({HAS_LINE_KEY})"),
    )
    assert_same_rows(
        table.read().drop("last_updated"),
        awkward.table(weekly_sql.WEEKLY_SALES_AFTER_CORRECTIONS),
    )


def test_merge_reads_and_rewrites_only_affected_partitions(
    spark, table, sales, calendar, tmp_path
):
    lines = KeyedTransactions(spark, str(tmp_path / "keyed"), orders_per_range=10)
    weekly.apply_corrections(lines, table, sales(make_sale()), calendar, batch=1)
    (unrelated_file,) = lines.table.read().inputFiles()
    weekly.apply_corrections(
        lines, table, sales(make_sale(order_id=20, fscldt_id=2)), calendar, batch=2
    )
    assert (
        unrelated_file
        not in lines.on_days(
            lines.table.current(), calendar.filter("fscldt_id = 2")
        ).inputFiles()
    )

    # Deliberately corrupt the first order's file so the merge fails if it reads it.
    Path(urlparse(unrelated_file).path).write_bytes(b"spoilt" * 10)
    correction_df = sales(make_sale(order_id=20, fscldt_id=3, delivered_at=TUESDAY))
    weekly.apply_corrections(lines, table, correction_df, calendar, batch=3)
    assert dollars_by_week(table) == [(11, 10), (13, 10)]
    assert unrelated_file in lines.table.read().inputFiles()


def test_merge_reads_source_once_and_leaves_no_temp_files(spark, sales, tmp_path):
    lines = KeyedTransactions(spark, str(tmp_path))
    lines.merge(sales(make_sale(), make_sale(order_id=2)), batch=1)
    update = make_sale(sales_dollars=None, type=None, delivered_at=TUESDAY)
    null_key = make_sale(line_id=None)
    batch_df, rows_read = track_rows_read(
        sales(update, update, null_key, null_key, make_sale(order_id=3, fscldt_id=None))
    )
    merged = lines.merge(batch_df, batch=2)
    assert rows_read.value == 5
    assert lines.merge(sales(), batch=3) == merged
    actual = bag(merged.read(), "order_id", "type", "sales_dollars", "inserted_in")
    assert actual == Counter(
        [(1, None, None, 1), (2, "SALE", 10, 1), (3, "SALE", 10, 2)]
    )
    assert bag(lines.keyless.read()) == bag(sales(null_key, null_key))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "day_ranges",
        "keyless",
        "lines",
    ]


def test_large_merge_scans_target_table_once(
    spark, sales, as_if_large, written_plans, tmp_path
):
    lines = KeyedTransactions(spark, str(tmp_path))
    lines.merge(sales(make_sale(), make_sale(order_id=2)), batch=1)
    lines.merge(sales(make_sale(delivered_at=TUESDAY)), batch=2)
    assert len(re.findall("FileScan .*inserted_in", written_plans[-1])) == 1


def test_rejects_null_key_rows_with_reused_batch_id(spark, sales, tmp_path):
    lines = KeyedTransactions(spark, str(tmp_path))
    lines.merge(sales(make_sale(order_id=None)), batch=1)
    with pytest.raises(ReusedBatchError):
        lines.merge(sales(make_sale(line_id=None)), batch=1)


def test_merge_action_is_independent_of_current_time(spark, tmp_path):
    cutoff = datetime(2999, 1, 1)
    rows = [
        make_sale(sku_id=1),
        make_sale(sku_id=2),
        make_sale(sku_id=2, delivered_at=cutoff),
        make_sale(sku_id=3, delivered_at=cutoff),
    ]
    dataset = DataSet.write(
        tmp_path, fact_transactions=rows, hier_clnd=[{"fscldt_id": 1, "fsclwk_id": 11}]
    )
    actual = bag(
        weekly_sales_merge_delta(spark, dataset.path, cutoff),
        "sku_id",
        "total_sales_dollars",
        "action",
    )
    assert actual == Counter([(1, 10, "kept"), (2, 20, "updated"), (3, 10, "inserted")])


def test_sales_calendar_join_reconciles_with_weekly_totals(spark, awkward):
    totals_df = (
        sales_with_calendar(spark, awkward.path)
        .groupBy("fsclwk_id")
        .sum("sales_dollars")
    )
    assert bag(totals_df) == bag(
        weekly_sales_initial(spark, awkward.path)
        .groupBy("fsclwk_id")
        .sum("total_sales_dollars")
    )
