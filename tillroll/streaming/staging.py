"""Streaming jobs that stage transactions: clean incoming landing lines and deduplicate resent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.feeds import TRANSACTIONS
from tillroll.functions.predicates import all_not_null
from tillroll.operators.cleaning import drop_null_keys
from tillroll.operators.frames import SORT_TASK_BYTES, row_hash, union_all
from tillroll.operators.load_errors import cannot_be_staged, clean_with_lineage
from tillroll.session import small_scan_tasks, work_folder
from tillroll.sources.batch_table import BatchTable
from tillroll.sources.clustered import slot_sql
from tillroll.sources.landing import filter_lines_by_feed, parse_records
from tillroll.sources.running_table import MergeOnReadTable
from tillroll.sources.tables import store, unparsed_schema
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming.runner import start, replay_table_as_stream


class TransactionIngest:
    """Parses a stream of landing lines into ``staged`` transactions. Rejected records go to ``quarantine``."""

    SOURCE = "landing_lines"

    def __init__(self, spark: SparkSession, root: str):
        lineage_ddl = "file_path string, line_no bigint"
        self.root = root
        self.staged = BatchTable(
            spark, f"{root}/staged", f"{lineage_ddl}, {TRANSACTIONS.schema}"
        )
        self.quarantine = BatchTable(
            spark,
            f"{root}/quarantine",
            f"{lineage_ddl}, reason string, line_text string",
        )

    def read(self) -> DataFrame:
        return self.staged.read()

    def follow(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        cleaned_df = clean_with_lineage(
            parse_records(filter_lines_by_feed(lines, [TRANSACTIONS]), TRANSACTIONS),
            TRANSACTIONS,
        )
        has_null_key = ~all_not_null(TRANSACTIONS.key)
        reason = F.when(has_null_key, "missing_key").when(
            cannot_be_staged(TRANSACTIONS), "text_too_long"
        )
        return start(
            cleaned_df.withColumn("reason", reason).drop("landed_at"),
            self.root,
            self.apply_batch,
            trigger_interval,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def quarantine(rejected_df: DataFrame) -> None:
            self.quarantine.append(
                rejected_df.select("file_path", "line_no", "reason", "line_text"),
                batch_id,
            )

        self.staged.append_accepted(
            batch_df, batch_id, F.isnotnull("reason"), quarantine
        )


class TransactionDeduplicator:
    """Appends each distinct transaction to ``passed`` once, no matter how late its duplicates arrive.

    Duplicates match on every declared column, so a micro-batch reads only the files for its own fiscal days and is
    compared only against rows with a matching hash. Corrections differ from the original row and are kept.
    """

    SOURCE = TRANSACTIONS.name

    def __init__(self, spark: SparkSession, root: str):
        schema = unparsed_schema(TRANSACTIONS)
        day_slot = slot_sql("fscldt_id")
        self.root = root
        self.passed = MergeOnReadTable(
            VersionedTable(spark, f"{root}/passed", schema, "day_slot", rule=day_slot)
        )

    def read(self) -> DataFrame:
        return self.passed.read()

    def follow(
        self, transactions: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        valid_df = drop_null_keys(transactions, TRANSACTIONS).select(
            TRANSACTIONS.columns
        )
        return start(valid_df, self.root, self.apply_batch, trigger_interval)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.passed.has(batch_id):
            return
        content_hash = row_hash(TRANSACTIONS.columns).alias("content")
        with self.passed.table.folder.scratch() as scratch:
            # Materialize the hashes so Spark knows their size and can broadcast a small batch to avoid a shuffle.
            hashes_df = store(
                batch_df.select("fscldt_id", content_hash).distinct(),
                "hashes",
                scratch.path,
            )
            existing_df = self.passed.read(
                self.passed.table.partitions_of(hashes_df)
            ).select("*", content_hash)
            combined_df = union_all(
                [batch_df, existing_df.join(hashes_df, "content", "left_semi")]
            )
            match_counts = combined_df.groupBy(TRANSACTIONS.columns).agg(
                F.count("content").alias("passes")
            )
            self.passed.append(match_counts.filter("passes = 0"), batch_id)


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed transaction lines into staging and return the staging table once the stream finishes.

    Records with a missing key or overlong text go to a quarantine table with the rejection reason and raw text.
    """
    job = TransactionIngest(spark, work_folder(spark, "transaction_ingest"))
    # Limit task size at the scan: a micro-batch is split into tasks before the staging write, which sorts each task.
    with small_scan_tasks(spark, SORT_TASK_BYTES):
        job.follow(
            replay_table_as_stream(spark, data_dir, job.SOURCE)
        ).awaitTermination()
    return job.read()


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions and return the distinct rows, dropping resent duplicates and keeping corrections."""
    job = TransactionDeduplicator(spark, work_folder(spark, "first_occurrences"))
    job.follow(
        replay_table_as_stream(spark, data_dir, job.SOURCE, TRANSACTIONS.columns)
    ).awaitTermination()
    return job.read()
