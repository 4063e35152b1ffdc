"""Parquet folders with a sidecar index for data skipping, so readers open only the files they need."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Set
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.frames import distinct_periods
from tillroll.sources.folders import Folder, escape_glob

# Feed IDs map to a fixed number of hash slots, which bounds the index size even with dirty IDs.
# A prime modulus reduces collisions between IDs with decimal patterns.
NUM_SLOTS = 8191


def slot_sql(expr: str) -> str:
    """Return SQL that maps an integer expression to its hash slot. Null maps to -1."""
    return f"coalesce(pmod({expr}, {NUM_SLOTS}), -1)"


class ClusteredFolder:
    """A Parquet folder clustered by one column. Each value spans few files, though skewed values may span several."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @classmethod
    def write(
        cls, rows: DataFrame, folder: Folder, column: str, gathered: bool = False
    ) -> ClusteredFolder:
        """Write ``rows`` clustered by ``column``. Set ``gathered`` to skip the shuffle and sort if already clustered."""
        metrics = Observation()
        clustered_df = (
            rows
            if gathered
            else rows.hint("rebalance", column).sortWithinPartitions(column)
        )
        tagged_df = clustered_df.withColumn("writing_task", F.spark_partition_id())
        out = tagged_df.observe(
            metrics,
            F.collect_set(F.concat_ws(" ", column, "writing_task")).alias("places"),
        )
        out.drop("writing_task").write.parquet(folder.path)
        folder.write_note(
            "places",
            sorted([*map(int, entry.split())] for entry in metrics.get["places"]),
        )
        return cls(folder)

    @cached_property
    def values(self) -> set[int]:
        return {value for value, _ in self._places}

    def paths(self, values: Set[int]) -> list[str]:
        """Return globs for files containing any of ``values``. Spark names each file by its task's partition ID."""
        if self.values and self.values <= values:
            return [escape_glob(self.folder.path)]
        partition_ids = sorted(
            {
                f"{partition_id:05d}"
                for value, partition_id in self._places
                if value in values
            }
        )
        return (
            [f"{escape_glob(self.folder.path)}/part-{{{','.join(partition_ids)}}}-*"]
            if partition_ids
            else []
        )

    @cached_property
    def _places(self) -> list[list[int]]:
        return self.folder.read_note("places")


@contextmanager
def noting_slots(
    rows: DataFrame, column: str | None, folder: Folder
) -> Iterator[DataFrame]:
    """Yield ``rows`` for a single write, then save the hash slot index of ``column``, if given, in ``folder``."""
    if column is None:
        yield rows
        return
    metrics = Observation()
    yield rows.observe(metrics, F.collect_set(F.expr(slot_sql(column))).alias("slots"))
    folder.write_note("slots", sorted(metrics.get["slots"]))


def prune_folders(
    folders: Iterable[Folder], keys_df: DataFrame, column: str
) -> list[Folder]:
    """Return the ``folders`` that may contain a key from ``keys_df``, using the index from :func:`noting_slots`."""
    slots = set(distinct_periods(keys_df, F.expr(slot_sql(column))))
    return [
        folder for folder in folders if not slots.isdisjoint(folder.read_note("slots"))
    ]
