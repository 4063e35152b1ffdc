"""Atomic publishing of the staging tables, file ledger and weekly sales on any storage backend.

Each run writes new folders at their final location, then commits a small manifest listing the folders of
every table. Until the manifest exists, readers see only the previous snapshot. No folders are moved, so the
only requirement is an atomic single-file write, which object stores provide.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, CALENDAR, TRANSACTIONS, Feed
from tillroll.jobs import weekly
from tillroll.jobs.new_files import FILES_PER_LOAD, select_pending_files
from tillroll.jobs.staging import index_column
from tillroll.operators.cleaning import FillPolicy
from tillroll.operators.constraints import feed_name
from tillroll.operators.frames import union_all
from tillroll.operators.joins import semi_join, join_lookup
from tillroll.operators.load_errors import (
    cannot_be_staged,
    clean_with_lineage,
    load_errors,
)
from tillroll.operators.rollup import pruned_to_days
from tillroll.session import run_in_parallel
from tillroll.sources.batch_table import split_folders, write_split
from tillroll.sources.clustered import prune_folders
from tillroll.sources.deliveries import (
    FILE_SCHEMA,
    DeliveredFile,
    filter_files_by_feed,
    read_records,
)
from tillroll.sources.folders import Folder, escape_glob
from tillroll.sources.tables import LANDING_SCHEMA, store
from tillroll.sources.versioned_table import Version

_LEDGER_TABLE = "loaded_files"


@dataclass(frozen=True)
class WarehouseSnapshot:
    """A snapshot of all tables as of one run. Staged loads are the folders attached to the ``weekly`` version."""

    weekly: Version

    def staged(self, feed: Feed) -> DataFrame:
        """Return the feed's staged rows with the lineage columns ``file_path``, ``line_no`` and ``landed_at``."""
        return self.rows_in(
            feed, [split_folders(load)[0] for load in self.loads(feed.name)]
        ).drop("line_text")

    def transactions_on(self, days: DataFrame) -> DataFrame:
        """Return the staged transactions for ``days``, skipping loads that contain none of those days."""
        loads = prune_folders(
            (split_folders(load)[0] for load in self.loads(TRANSACTIONS.name)),
            days,
            "fscldt_id",
        )
        return pruned_to_days(self.rows_in(TRANSACTIONS, loads), days)

    def errors(self) -> DataFrame:
        """Return the load error log, with the reasons each unstaged record was rejected."""

        def read_feed_errors(feed: Feed) -> DataFrame:
            rejected = [
                folder
                for load in self.loads(feed.name)
                if (folder := split_folders(load)[1]).exists()
            ]
            return load_errors(self.rows_in(feed, rejected), feed).select(
                "*", feed_name(feed)
            )

        return union_all(map(read_feed_errors, ALL_FEEDS))

    def loaded_files(self) -> DataFrame:
        """Return the ledger of loaded files. Withdrawn files remain listed so they are not reloaded."""
        return self._scan(FILE_SCHEMA, self.loads(_LEDGER_TABLE))

    def loads(self, table: str) -> list[Folder]:
        return [
            self.weekly.table.folder / name
            for name in self.weekly.attached.get(table, [])
        ]

    def rows_in(self, feed: Feed, folders: Sequence[Folder]) -> DataFrame:
        return self._scan(f"{feed.schema}, {LANDING_SCHEMA}", folders)

    def with_loads(self, loads: dict[str, list[str]]) -> WarehouseSnapshot:
        """Return an unpublished copy of this snapshot with the given tables' loads replaced by ``loads``."""
        return WarehouseSnapshot(
            replace(self.weekly, attached=self.weekly.attached | loads)
        )

    def adding(self, loads: dict[str, str]) -> WarehouseSnapshot:
        return self.with_loads(
            {
                table: [*self.weekly.attached.get(table, []), load]
                for table, load in loads.items()
            }
        )

    def _scan(self, schema: str, folders: Sequence[Folder]) -> DataFrame:
        return self.weekly.table.spark.read.schema(schema).parquet(
            *(escape_glob(folder.path) for folder in folders)
        )


class Warehouse:
    """Warehouse tables under ``root``, initially empty. Interrupted calls can be retried without any cleanup."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = weekly.open_weekly_table(spark, root)

    def current(self) -> WarehouseSnapshot:
        return WarehouseSnapshot(self.table.current())

    def load(
        self,
        files: DataFrame,
        run_time: datetime | None = None,
        *,
        feeds: Sequence[Feed] = ALL_FEEDS,
        policy: FillPolicy = FillPolicy.TYPED,
        files_per_load: int = FILES_PER_LOAD,
        before_refresh: Callable[[], object] | None = None,
    ) -> WarehouseSnapshot:
        """Stage any ``files`` not yet loaded, refresh the affected weeks, and publish the result atomically.

        ``before_refresh`` is called after the staged rows are written and can raise to abort the run.
        """
        previous = staged = self.current()
        delta, file_count = WarehouseSnapshot(Version(self.table)), files_per_load
        while file_count == files_per_load:
            ledger_folder = self.table.new_folder()
            select_pending_files(
                filter_files_by_feed(files, feeds),
                staged.loaded_files(),
                files_per_load,
            ).write.parquet(ledger_folder.path)
            new_files = [
                DeliveredFile(*row)
                for row in delta.with_loads({_LEDGER_TABLE: [ledger_folder.name]})
                .loaded_files()
                .collect()
            ]
            file_count = len({file.file_path for file in new_files})
            if new_files:
                loads = {
                    _LEDGER_TABLE: ledger_folder.name,
                    **self._stage(new_files, policy),
                }
                staged, delta = staged.adding(loads), delta.adding(loads)
            else:
                ledger_folder.remove()
        if staged == previous:
            return previous
        if before_refresh:
            before_refresh()
        backfill_days = previous.transactions_on(delta.staged(CALENDAR)).select(
            "fscldt_id"
        )
        return self._publish(
            staged,
            delta.staged(TRANSACTIONS).select("fscldt_id").union(backfill_days),
            run_time,
        )

    def withdraw(
        self, file_paths: DataFrame, run_time: datetime | None = None
    ) -> WarehouseSnapshot:
        """Remove the transaction files in ``file_paths.file_path`` from staging and recompute the affected weeks.

        Identical rows from other files are retained. Only the loads and weeks that contained withdrawn rows are
        rewritten. Withdrawing a file that has no staged rows, or was already withdrawn, is a no-op.
        """
        previous = self.current()
        load_name = F.element_at(F.split("_metadata.file_path", "/"), -3).alias("load")
        df = previous.rows_in(
            TRANSACTIONS,
            [split_folders(load)[0] for load in previous.loads(TRANSACTIONS.name)],
        )
        file_days = df.select(load_name, "file_path", "fscldt_id").distinct()
        withdrawn_days = store(
            semi_join(file_days, file_paths, ["file_path"]), "withdrawn_days"
        )
        affected_loads = [
            name for (name,) in withdrawn_days.select("load").distinct().collect()
        ]
        if not affected_loads:
            return previous

        def rewrite_load(name: str) -> str:
            load_df = previous.rows_in(TRANSACTIONS, [self.table.folder / name]).drop(
                "rejected"
            )
            remaining = join_lookup(
                load_df,
                withdrawn_days.select("file_path").distinct(),
                ["file_path"],
                "left_anti",
            )
            return self._store(remaining, TRANSACTIONS)

        rewritten_loads = dict(
            zip(
                affected_loads,
                run_in_parallel(self.spark, rewrite_load, affected_loads),
            )
        )
        loads = [
            rewritten_loads.get(name, name)
            for name in previous.weekly.attached[TRANSACTIONS.name]
        ]
        return self._publish(
            previous.with_loads({TRANSACTIONS.name: loads}), withdrawn_days, run_time
        )

    def _stage(
        self, files: Sequence[DeliveredFile], policy: FillPolicy
    ) -> dict[str, str]:
        def stage_feed(feed: Feed) -> tuple[str, str]:
            return feed.name, self._store(
                clean_with_lineage(read_records(self.spark, files, feed), feed, policy),
                feed,
            )

        delivered_feeds = [
            feed for feed in ALL_FEEDS if any(file.belongs_to(feed) for file in files)
        ]
        return dict(run_in_parallel(self.spark, stage_feed, delivered_feeds))

    def _store(self, df: DataFrame, feed: Feed) -> str:
        folder = self.table.new_folder()
        write_split(df, cannot_be_staged(feed), folder, index_column(feed))
        return folder.name

    def _publish(
        self, staged: WarehouseSnapshot, changed: DataFrame, run_time: datetime | None
    ) -> WarehouseSnapshot:
        totals, weeks = weekly.recompute_affected_weeks(
            changed, staged.transactions_on, staged.staged(CALENDAR), run_time
        )
        return WarehouseSnapshot(
            staged.weekly.overwrite(totals, weeks, attach=staged.weekly.attached)
        )
