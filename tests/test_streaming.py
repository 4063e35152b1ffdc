"""Tests that streaming jobs recover from failures around commit boundaries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    bag,
    create_df,
    make_sale,
    stopped_before,
    list_data_files,
)
from tillroll.feeds import CALENDAR
from tillroll.plans.ingest_sql import SCAN_DELIMITED
from tillroll.session import temporary_settings
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming import results_sql
from tillroll.streaming.over_returns import OverReturnedLines
from tillroll.streaming.runner import read_table_stream, replay_table_as_stream
from tillroll.streaming.staging import (
    TransactionDeduplicator,
    TransactionIngest,
    stream_ingest_transactions,
)
from tillroll.streaming.totals import HourlySiteSalesAggregator, WeeklySalesAggregator


def run_with_restarts(job_factory, stream_df, output_dir, last_commit_path: str):
    """Fail before a batch's last commit, then between commit and checkpoint, then run to completion."""
    with stopped_before(last_commit_path, StreamingQueryException):
        job_factory().follow(stream_df).awaitTermination()

    job = job_factory()
    apply_batch = job.apply_batch

    def fail_after_second_batch(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        assert batch_id < 1

    job.apply_batch = fail_after_second_batch
    with pytest.raises(StreamingQueryException):
        job.follow(stream_df).awaitTermination()

    job_factory().follow(stream_df).awaitTermination()
    files_before = list_data_files(output_dir)
    job_factory().follow(stream_df).awaitTermination()
    assert list_data_files(output_dir) == files_before
    return job_factory()


@pytest.fixture
def transactions(spark, awkward):
    return replay_table_as_stream(spark, awkward.path, "fact_transactions")


def test_each_record_is_staged_or_quarantined_exactly_once(spark, awkward, tmp_path):
    lines_df = replay_table_as_stream(spark, awkward.path, "landing_lines")
    job = run_with_restarts(
        lambda: TransactionIngest(spark, str(tmp_path)),
        lines_df,
        tmp_path,
        "staged/batch",
    )
    assert_same_rows(
        job.staged.read(), awkward.table(results_sql.STREAM_INGEST_TRANSACTIONS)
    )
    line_counts = bag(job.staged.read(), "file_path", "line_no") + bag(
        job.quarantine.read(), "file_path", "line_no"
    )
    assert (
        len(line_counts)
        == line_counts.total()
        == awkward.table(SCAN_DELIMITED).num_rows
    )
    assert set(bag(job.quarantine.read(), "reason")) == {
        ("missing_key",),
        ("text_too_long",),
    }
    assert job.quarantine.read().filter("line_text IS NULL").isEmpty()


def test_deduplicates_across_restarts(spark, awkward, transactions, tmp_path):
    job = run_with_restarts(
        lambda: TransactionDeduplicator(spark, str(tmp_path)),
        transactions,
        tmp_path,
        "passed/",
    )
    assert [job.passed.has(batch_id) for batch_id in range(4)] == [
        True,
        True,
        True,
        False,
    ]
    job.apply_batch(job.passed.read(), 3)
    assert_same_rows(
        job.passed.read(), awkward.table(results_sql.STREAM_DROP_RESENT_ROWS)
    )


def test_weekly_totals_count_each_batch_once(spark, awkward, transactions, tmp_path):
    calendar_df = read_table(spark, awkward.path, CALENDAR)
    job = run_with_restarts(
        lambda: WeeklySalesAggregator(spark, str(tmp_path), calendar_df),
        transactions,
        tmp_path,
        "sales/v",
    )
    assert_same_rows(
        job.table.read().drop("last_updated"),
        awkward.table(results_sql.STREAM_WEEKLY_SALES),
    )


def test_hourly_totals_count_each_batch_once(spark, awkward, transactions, tmp_path):
    job = run_with_restarts(
        lambda: HourlySiteSalesAggregator(spark, str(tmp_path)),
        transactions,
        tmp_path,
        "sales/v",
    )
    assert_same_rows(job.read(), awkward.table(results_sql.STREAM_HOURLY_SITE_SALES))


def test_over_returned_lines_persist_across_restarts(
    spark, awkward, transactions, tmp_path
):
    job = run_with_restarts(
        lambda: OverReturnedLines(spark, str(tmp_path)),
        transactions,
        tmp_path,
        "listed/",
    )
    assert_same_rows(
        job.listed.read(), awkward.table(results_sql.STREAM_OVER_RETURNED_LINES)
    )


def test_late_arriving_sale_retracts_over_returned_line(spark, tmp_path):
    job = OverReturnedLines(spark, str(tmp_path))
    return_row = make_sale(
        order_id=2, sales_units=-2, original_order_id=1, original_line_id=1
    )
    steps = [
        ([return_row, return_row], [(1, 1, 0, 2, 1)]),
        ([make_sale(sales_units=2), return_row], []),
        ([return_row | {"order_id": 3}], [(1, 1, 2, 4, 2)]),
    ]
    for batch_id, (rows, expected) in enumerate(steps):
        job.apply_batch(create_df(spark, "fact_transactions", rows), batch_id)
        assert list(bag(job.listed.read()).elements()) == expected


@pytest.mark.parametrize(
    "job_type",
    [
        WeeklySalesAggregator,
        HourlySiteSalesAggregator,
        TransactionDeduplicator,
        OverReturnedLines,
    ],
)
def test_small_batch_does_not_read_or_rewrite_existing_files(spark, tmp_path, job_type):
    source_dir = tmp_path / "fact_transactions.parquet"
    output_dir = tmp_path / "job"
    calendar_df = spark.range(50).selectExpr("id AS fscldt_id", "id DIV 7 AS fsclwk_id")
    job = job_type(
        spark,
        str(output_dir),
        *([calendar_df] if job_type is WeeklySalesAggregator else []),
    )

    def run_batch(rows: list[dict]) -> set[Path]:
        create_df(spark, "fact_transactions", rows).write.mode("append").parquet(
            str(source_dir)
        )
        job.follow(
            read_table_stream(spark, str(tmp_path), "fact_transactions")
        ).awaitTermination()
        return {
            path for path in list_data_files(output_dir) if path.suffix == ".parquet"
        }

    def make_return(order_id: int, day: int) -> dict:
        original_line_key = {"original_order_id": order_id + 1, "original_line_id": 1}
        return make_sale(
            order_id=order_id,
            pos_site_id=order_id,
            fscldt_id=day,
            sales_units=-1,
            **original_line_key,
        )

    existing_files = {
        path: path.read_bytes()
        for path in run_batch([make_return(i, i % 40) for i in range(2_000)])
    }
    # Deliberately corrupt the existing files so the batch fails if it reads any of them.
    for path in existing_files:
        path.write_bytes(b"spoilt" * 10)
    new_files = run_batch([make_return(5_000_000, 41)]) - existing_files.keys()
    assert 1 <= sum(pq.read_metadata(path).num_rows for path in new_files) <= 2

    for path, content in existing_files.items():
        path.write_bytes(content)
    assert job.read().count() == 2_001


def test_large_micro_batch_sort_is_split_across_tasks(spark, small, tmp_path):
    source = TransactionIngest.SOURCE
    read_table(spark, small.path, source).repartition(18).write.parquet(
        table_path(str(tmp_path), source)
    )
    # With an 8 MB open cost per file, the session config would pack a micro-batch's six files into one task.
    with temporary_settings(
        spark,
        {"spark.sql.files.openCostInBytes": "8m", "spark.sql.files.minPartitionNum": 1},
    ):
        staged_df = stream_ingest_transactions(spark, str(tmp_path))
    assert len(staged_df.inputFiles()) == 9
    assert_same_rows(staged_df, small.table(results_sql.STREAM_INGEST_TRANSACTIONS))
