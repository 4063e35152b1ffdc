"""Staging layer: one typed table per feed, plus an error log for rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, TRANSACTIONS, Feed
from tillroll.jobs.ingest import read_ingest_summary, read_stored
from tillroll.operators.constraints import feed_name
from tillroll.operators.frames import empty_df, union_all
from tillroll.operators.load_errors import (
    ERROR_COLUMNS,
    TOO_LONG,
    cannot_be_staged,
    load_errors,
)
from tillroll.operators.rollup import pruned_to_days
from tillroll.session import run_in_parallel
from tillroll.sources import catalog
from tillroll.sources.batch_table import BatchTable
from tillroll.sources.folders import Folder, escape_glob
from tillroll.sources.gzip_files import balance_scan_tasks
from tillroll.sources.tables import LANDING_SCHEMA, table_path

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = {"file_path": "string", "line_no": "bigint"}
_ERROR_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ERROR_COLUMNS.items()
)


def index_column(feed: Feed) -> str | None:
    """Return the feed's index column, if any. Transactions are indexed by day because refreshes filter on it."""
    return "fscldt_id" if feed == TRANSACTIONS else None


def newest_error_first() -> list[Column]:
    return [
        F.desc("landed_at"),
        F.asc("file_path"),
        F.desc("line_no"),
        F.asc("column_name"),
    ]


class RowCountError(RuntimeError):
    """Raised when the staged and rejected row counts do not add up to the input row count."""


class Staging:
    """Staging tables for ``feeds``, stored under ``root`` and registered in the catalog as ``<schema>.<feed>``.

    The schema and tables are created if missing. Each load appends a numbered batch. Reloading a batch is a no-op
    if the rows are the same and fails if they differ. Key uniqueness is not enforced, so duplicate rows are loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = "staging",
        feeds: Sequence[Feed] = ALL_FEEDS,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.feeds = feeds
        self._error_folder = self.folder / "load_errors"
        catalog.create_schema(schema, self.folder)
        columns = {**ERROR_COLUMNS, "feed": "string", "batch": "bigint"}
        catalog.create_table(
            self.name_of("load_errors"), columns, self._error_folder, ["feed", "batch"]
        )
        self._tables = dict(
            zip(feeds, run_in_parallel(spark, self._create_table, feeds))
        )

    def name_of(self, table: str) -> str:
        return catalog.identifier(self.schema, table)

    def table(self, feed: Feed) -> BatchTable:
        """Return the feed's staging table, including the nullable lineage columns ``file_path`` and ``line_no``."""
        return self._tables[feed]

    def read(self, feed: Feed) -> DataFrame:
        return self.table(feed).read().drop(*_LINEAGE_COLUMNS)

    def transactions_on(self, days: DataFrame) -> DataFrame:
        """Return the staged transactions for ``days``, skipping batches that contain none of those days."""
        return pruned_to_days(self.table(TRANSACTIONS).holding(days), days)

    def errors(self) -> DataFrame:
        """Return the load error log, with one row per invalid field of each dropped or rejected record."""
        reader = self.spark.read.schema(f"{_ERROR_SCHEMA}, feed string, batch bigint")
        return reader.parquet(escape_glob(self._error_folder.path))

    def rejected_rows(self) -> DataFrame:
        """Return the first error for each row that has a key but exceeded a length limit."""
        return self.errors().filter(f"error_no = 1 AND reason = '{TOO_LONG}'")

    def latest_errors(self, count: int = 5, reason: str | None = None) -> DataFrame:
        """Return the ``count`` most recent errors by landing time, optionally filtered by ``reason``."""
        errors = (
            self.errors().filter(F.col("reason") == reason) if reason else self.errors()
        )
        return errors.orderBy(*newest_error_first()).limit(count)

    def load(self, feed: Feed, df: DataFrame, batch: int) -> None:
        """Append cleaned rows, routing those with an incomplete key or overlong text to the error log.

        If ``df`` has lineage columns, both the table and the error log can be traced back to the source lines.
        """
        if "file_path" not in df.columns:
            df = union_all([df, empty_df(self.spark, LANDING_SCHEMA)])
        self.table(feed).append_accepted(
            df,
            batch,
            cannot_be_staged(feed),
            lambda rejected_df: self._keep_errors(feed, rejected_df, batch),
        )
        self._register(feed, [batch])
        logger.info("Batch %d of %s is staged.", batch, feed.name)

    def load_cleaned(
        self, cleaned_root: str, batch: int, feeds: Sequence[Feed] | None = None
    ) -> None:
        """Load the cleaned data for ``feeds`` (default: all) and reconcile row counts with the ingest summaries."""

        def load_feed(feed: Feed) -> tuple[str, int]:
            self.load(
                feed, read_stored(self.spark, cleaned_root, feed).drop("dropped"), batch
            )
            return (
                feed.name,
                read_ingest_summary(self.spark, cleaned_root, feed).rows_stored,
            )

        with balance_scan_tasks(self.spark):
            expected_counts = run_in_parallel(
                self.spark, load_feed, self.feeds if feeds is None else feeds
            )
        self.check_counts(dict(expected_counts), batch)

    def check_counts(self, expected: Mapping[str, int], batch: int) -> None:
        """Raise unless each feed's staged and rejected rows in ``batch`` add up to its ``expected`` count."""
        staged_dfs = [
            self.table(feed).read([batch]).select(feed_name(feed))
            for feed in self.feeds
        ]
        rejected_df = (
            self.errors()
            .filter(f"error_no = 1 AND batch = {int(batch)}")
            .select("feed")
        )
        actual = dict(
            union_all([*staged_dfs, rejected_df]).groupBy("feed").count().collect()
        )
        mismatches = {
            feed: (n, actual.get(feed, 0))
            for feed, n in expected.items()
            if n != actual.get(feed, 0)
        }
        if mismatches:
            raise RowCountError(
                f"Rows offered and rows found in batch {batch} differ: {mismatches}"
            )

    def _create_table(self, feed: Feed) -> BatchTable:
        schema = ", ".join([feed.schema, *map(" ".join, _LINEAGE_COLUMNS.items())])
        table = BatchTable(
            self.spark,
            table_path(self.folder.path, feed.name),
            schema,
            index_column(feed),
        )
        feed_columns = {field.name: field.storage_type for field in feed.fields}
        columns = {**feed_columns, **_LINEAGE_COLUMNS, "batch": "bigint"}
        comment = f"Key, not enforced: {', '.join(feed.key)}"
        batches = table.batches()
        # If the table is already in the catalog, only the latest batch can be unregistered (after an interrupted run).
        is_registered = batches and self.spark.catalog.tableExists(
            self.name_of(feed.name)
        )
        catalog.create_table(
            self.name_of(feed.name), columns, table.folder, ["batch"], comment
        )
        self._register(feed, batches[-1:] if is_registered else batches)
        return table

    def _keep_errors(self, feed: Feed, rejected_df: DataFrame, batch: int) -> None:
        table = BatchTable(
            self.spark, (self._error_folder / f"feed={feed.name}").path, _ERROR_SCHEMA
        )
        table.append(load_errors(rejected_df, feed), batch)
        logger.warning(
            "Batch %d of %s has records that cannot be staged. They are in load_errors.",
            batch,
            feed.name,
        )

    def _register(self, feed: Feed, batches: Sequence[int]) -> None:
        partitions = [f"batch = {int(batch)}" for batch in batches]
        catalog.add_partitions(self.spark, self.name_of(feed.name), partitions)
        error_partitions = [
            f"feed = {catalog.text_literal(feed.name)}, {partition}"
            for partition in partitions
        ]
        catalog.add_partitions(
            self.spark, self.name_of("load_errors"), error_partitions
        )
