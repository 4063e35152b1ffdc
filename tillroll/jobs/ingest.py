"""Ingest job that cleans delivered files and writes one folder of gzipped CSV per feed."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, Feed
from tillroll.functions.predicates import all_not_null, null_count
from tillroll.operators.cleaning import (
    FillPolicy,
    drop_null_keys,
    fill_missing,
    get_fill_values,
    cast_to_declared_types,
)
from tillroll.operators.frames import literal_rows
from tillroll.operators.load_errors import clean_with_lineage
from tillroll.session import run_in_parallel
from tillroll.sources.csv_folders import read_csv, write_csv
from tillroll.sources.deliveries import find_files, read_records
from tillroll.sources.folders import Folder
from tillroll.sources.landing import LINE_COLUMNS, filter_lines_by_feed, parse_records
from tillroll.sources.tables import LANDING_SCHEMA

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestSummary:
    """Metrics from the ingest run that completed a feed, stored in the feed's output folder."""

    feed: str
    run: int
    records_read: int
    rows_dropped: int
    cells_filled: int
    traced: bool = False

    @property
    def rows_stored(self) -> int:
        """The number of rows that a load of the folder must either stage or log as errors."""
        return (
            self.records_read if self.traced else self.records_read - self.rows_dropped
        )


def clean_deliveries(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    *,
    policy: FillPolicy = FillPolicy.TYPED,
    traced: bool = False,
    workers: int = len(ALL_FEEDS),
    before_commit: Callable[[Feed], None] | None = None,
) -> list[IngestSummary]:
    """Clean every file of ``feeds`` under ``input_root`` and write the results to ``output_root/<feed>``.

    Each feed's folder is committed atomically, together with its summary. Rerunning with the same roots
    skips completed feeds, so an interrupted run can resume. If a completed feed's input files or the
    ``policy`` have changed, the call fails and a new ``output_root`` is required. Up to ``workers`` feeds are
    cleaned concurrently. The ``before_commit`` hook runs after a feed is written but before it is visible,
    and can abort the commit by raising.

    By default the output has only the declared columns, as other warehouses' loaders expect. ``traced`` output
    also includes each row's source line lineage and stores dropped records separately, so a load can log them.
    """
    delivered_files = find_files(spark, input_root, feeds)
    run = _IngestRun(
        Folder(spark, output_root), input_root, policy, traced, before_commit
    )

    def clean_feed(feed: Feed) -> IngestSummary:
        files = [file for file in delivered_files if file.belongs_to(feed)]
        return run.finish(
            feed,
            [(file.uri, file.size) for file in files],
            lambda: read_records(spark, files, feed),
        )

    return run_in_parallel(spark, clean_feed, feeds, workers)


def clean_landed_lines(
    lines_df: DataFrame,
    output_root: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    policy: FillPolicy = FillPolicy.TYPED,
) -> list[IngestSummary]:
    """Like :func:`clean_deliveries` with ``traced=True``, but for files already loaded into landing tables."""
    input_files = sorted(lines_df.inputFiles())
    run = _IngestRun(
        Folder(lines_df.sparkSession, output_root),
        "landing tables",
        policy,
        traced=True,
    )

    def clean_feed(feed: Feed) -> IngestSummary:
        return run.finish(
            feed,
            input_files,
            lambda: parse_records(filter_lines_by_feed(lines_df, [feed]), feed),
        )

    return run_in_parallel(lines_df.sparkSession, clean_feed, feeds)


def read_ingest_summary(
    spark: SparkSession, output_root: str, feed: Feed
) -> IngestSummary:
    return IngestSummary(
        **(Folder(spark, output_root) / feed.name).read_note("receipt")
    )


def read_stored(spark: SparkSession, output_root: str, feed: Feed) -> DataFrame:
    """Read all of a feed's committed output. Traced output includes dropped records and the ``LINE_COLUMNS``."""
    lineage_schema = (
        f", {LANDING_SCHEMA}, dropped boolean"
        if read_ingest_summary(spark, output_root, feed).traced
        else ""
    )
    return read_csv(spark, f"{output_root}/{feed.name}", feed.schema + lineage_schema)


def read_cleaned(spark: SparkSession, output_root: str, feed: Feed) -> DataFrame:
    """Read the cleaned rows from a feed's committed output, using the declared schema."""
    df = read_stored(spark, output_root, feed)
    return (
        df.filter("NOT dropped").select(feed.columns) if "dropped" in df.columns else df
    )


def summaries_to_df(
    spark: SparkSession, summaries: Sequence[IngestSummary]
) -> DataFrame:
    schema = "feed string, run int, records_read bigint, rows_dropped bigint, cells_filled bigint"
    return literal_rows(spark, map(asdict, summaries), schema)


class _IngestRun:
    def __init__(
        self,
        output: Folder,
        source: str,
        policy: FillPolicy,
        traced: bool,
        before_commit: Callable[[Feed], None] | None = None,
    ):
        self.output = output
        self.policy = policy
        self.traced = traced
        self.before_commit = before_commit
        self.number = output.begin_run({"input": str(source)})

    def finish(
        self, feed: Feed, files: list, get_records: Callable[[], DataFrame]
    ) -> IngestSummary:
        """Clean and commit the feed, unless an earlier run already did so with the same ``files`` and settings."""
        folder = self.output / feed.name
        fingerprint = [
            self.policy.value,
            self.traced,
            hashlib.sha256(repr(files).encode()).hexdigest(),
        ]
        if not folder.exists():
            logger.info(
                "Run %d is cleaning %d files for %s.",
                self.number,
                len(files),
                feed.name,
            )
            with folder.publishing() as temp_folder:
                metrics = self._export(get_records(), feed, temp_folder.path)
                if self.before_commit:
                    self.before_commit(feed)
                temp_folder.write_note("origin", fingerprint)
                temp_folder.write_note(
                    "receipt",
                    {
                        "feed": feed.name,
                        "run": self.number,
                        "traced": self.traced,
                        **metrics,
                    },
                )
        if folder.read_note("origin") != fingerprint:
            raise ValueError(
                f"{folder.path} was cleaned from other files or under another policy."
            )
        return read_ingest_summary(folder.spark, self.output.path, feed)

    def _export(self, records_df: DataFrame, feed: Feed, path: str) -> dict[str, int]:
        """Write the cleaned records and return metrics, observed in the write stage so retried tasks count once."""
        has_key = all_not_null(feed.key)
        observation = Observation()
        typed_df = cast_to_declared_types(
            records_df if self.traced else records_df.drop(*LINE_COLUMNS), feed
        ).observe(
            observation,
            F.count("*").alias("records_read"),
            F.count_if(~has_key).alias("rows_dropped"),
            F.zeroifnull(
                F.sum(F.when(has_key, null_count(get_fill_values(feed, self.policy))))
            ).alias("cells_filled"),
        )
        if self.traced:
            write_csv(
                clean_with_lineage(typed_df, feed, self.policy).withColumn(
                    "dropped", ~has_key
                ),
                path,
                "dropped",
            )
        else:
            write_csv(
                fill_missing(drop_null_keys(typed_df, feed), feed, self.policy), path
            )
        return observation.get
