"""Incrementally load delivered files, staging each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import Feed
from tillroll.jobs.staging import Staging
from tillroll.operators.cleaning import FillPolicy
from tillroll.operators.load_errors import clean_with_lineage
from tillroll.sources.batch_table import BatchTable
from tillroll.sources.deliveries import (
    FILE_SCHEMA,
    DeliveredFile,
    filter_files_by_feed,
    read_records,
)

# Maximum files per batch when loading a backlog. This limits the number of paths passed to a single scan.
FILES_PER_LOAD = 10_000


def load_new_files(
    staging: Staging,
    feed: Feed,
    files_df: DataFrame,
    policy: FillPolicy = FillPolicy.TYPED,
    files_per_load: int = FILES_PER_LOAD,
) -> int:
    """Clean and stage the feed's unprocessed files, and return the run number.

    ``files_df`` is a listing from ``list_files``. Each batch of files is first recorded in a ledger and then
    staged under the same batch ID. If a run fails between these steps, the next run finds the unstaged ledger
    batch and loads exactly those files.
    """
    ledger = _open_ledger(staging, feed)
    staged_batches = staging.table(feed).batches()
    ledger_batches = ledger.batches()

    def load_batch(batch_id: int) -> int:
        batch_files = [
            DeliveredFile(*row) for row in ledger.read([batch_id]).drop("run").collect()
        ]
        staging.load(
            feed,
            clean_with_lineage(
                read_records(staging.spark, batch_files, feed), feed, policy
            ),
            batch_id,
        )
        return len({file.file_path for file in batch_files})

    for batch_id in sorted(set(ledger_batches) - set(staged_batches)):
        load_batch(batch_id)

    run_number, batch_id, loaded_count = (
        ledger.folder.begin_run({}),
        max([0, *ledger_batches, *staged_batches]),
        files_per_load,
    )
    while loaded_count == files_per_load:
        batch_id += 1
        pending_df = select_pending_files(
            filter_files_by_feed(files_df, [feed]), ledger.read(), files_per_load
        )
        ledger.append(pending_df.withColumn("run", F.lit(run_number)), batch_id)
        loaded_count = load_batch(batch_id)
    return run_number


def select_pending_files(
    files_df: DataFrame, ledger_df: DataFrame, max_files: int
) -> DataFrame:
    """Return the first ``max_files`` files by path that are not in ``ledger_df``, with all their stored parts."""
    pending_paths_df = (
        files_df.select("file_path")
        .distinct()
        .join(ledger_df, "file_path", "left_anti")
    )
    return files_df.join(
        pending_paths_df.orderBy("file_path").limit(max_files), "file_path", "left_semi"
    )


def loaded_files(staging: Staging, feed: Feed) -> DataFrame:
    """Return the ledger, which lists each stored file and the ``run`` that recorded it."""
    return _open_ledger(staging, feed).read()


def _open_ledger(staging: Staging, feed: Feed) -> BatchTable:
    return BatchTable(
        staging.spark,
        (staging.folder / "loaded_files" / feed.name).path,
        f"{FILE_SCHEMA}, run int",
    )
