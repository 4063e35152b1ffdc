"""An append-only Parquet table with exactly-once writes per batch ID."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.operators.frames import SORT_TASK_BYTES, fingerprint
from tillroll.session import small_scan_tasks
from tillroll.sources.clustered import prune_folders, noting_slots
from tillroll.sources.folders import Folder, escape_glob


class ReusedBatchError(ValueError):
    """Raised when an existing batch ID is reused with different rows."""


class BatchTable:
    """A table with one ``batch=<id>`` partition per append. Its folder is created if missing.

    Appends are atomic and idempotent: repeating a batch with the same rows is a no-op, so an interrupted job
    can safely be rerun. Reusing an ID with different rows raises :class:`ReusedBatchError`. With ``indexed_by``,
    each batch is sorted and indexed by that column so that :meth:`holding` can prune batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, indexed_by: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.schema = schema
        self.indexed_by = indexed_by

    def batches(self) -> list[int]:
        return self.folder.numbered("batch=")

    def has(self, batch_id: int) -> bool:
        return self._partition(batch_id).exists()

    def read_with_batch(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            escape_glob(self.folder.path)
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the table. If ``batch_ids`` is given, only those partitions are listed and scanned."""
        if batch_ids is None:
            return self.read_with_batch().drop("batch")
        return self._scan(
            self._partition(batch_id) for batch_id in batch_ids if self.has(batch_id)
        )

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Read only the batches that may contain an ``indexed_by`` value from ``keys_df``."""
        if self.indexed_by is None:
            raise ValueError(f"{self.folder.path} is not indexed.")
        return self._scan(
            prune_folders(
                map(self._partition, self.batches()), keys_df, self.indexed_by
            )
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self._already_has(df, batch_id):
            return
        sorted_df = df.sortWithinPartitions(self.indexed_by) if self.indexed_by else df
        with self._partition(batch_id).publishing() as staging, noting_slots(
            sorted_df, self.indexed_by, staging
        ) as out:
            with (
                small_scan_tasks(self.spark, SORT_TASK_BYTES)
                if self.indexed_by
                else nullcontext()
            ):
                out.write.mode("append").parquet(staging.path)

    def append_accepted(
        self,
        df: DataFrame,
        batch_id: int,
        is_rejected: Column,
        on_rejected: Callable[[DataFrame], None],
    ) -> None:
        """Append accepted rows and pass any rejected rows to ``on_rejected``, scanning the input once.

        ``on_rejected`` runs before the commit, so it runs again on retry if the job fails in between.
        """
        if self._already_has(df.filter(~is_rejected.eqNullSafe(True)), batch_id):
            return
        partition = self._partition(batch_id)
        with partition.scratch() as temp_folder:
            accepted, rejected = write_split(
                df, is_rejected, temp_folder / "rows", self.indexed_by
            )
            if rejected.exists():
                on_rejected(
                    self.spark.read.schema(df.schema).parquet(
                        escape_glob(rejected.path)
                    )
                )
            staging = partition.draft()
            staging.adopt(accepted)
            partition.adopt(staging)

    def _already_has(self, df: DataFrame, batch_id: int) -> bool:
        if not self.has(batch_id):
            return False
        existing_df = self.read([batch_id])
        if fingerprint(df.to(existing_df.schema)) != fingerprint(existing_df):
            raise ReusedBatchError(
                f"Batch {batch_id} of {self.folder.path} holds other rows. Use a new number."
            )
        return True

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(folder.path) for folder in folders)
        )

    def _partition(self, batch_id: int) -> Folder:
        return self.folder / f"batch={int(batch_id)}"


def write_split(
    df: DataFrame, is_rejected: Column, folder: Folder, indexed_by: str | None
) -> tuple[Folder, Folder]:
    """Write ``df`` to accepted and rejected partitions of ``folder`` in one scan (see :func:`split_folders`).

    Even without an index, each task sorts its entire input by the partition column, so scan tasks are kept small.
    """
    accepted, rejected = split_folders(folder)
    flagged_df = df.withColumn("rejected", is_rejected.eqNullSafe(True))
    sorted_df = (
        flagged_df.sortWithinPartitions("rejected", indexed_by)
        if indexed_by
        else flagged_df
    )
    with small_scan_tasks(df.sparkSession, SORT_TASK_BYTES), noting_slots(
        sorted_df, indexed_by, accepted
    ) as out:
        out.write.partitionBy("rejected").parquet(folder.path)
    return accepted.create(), rejected


def split_folders(folder: Folder) -> tuple[Folder, Folder]:
    """Return the accepted and rejected partition folders. The latter exists only if rows were rejected."""
    return folder / "rejected=false", folder / "rejected=true"
