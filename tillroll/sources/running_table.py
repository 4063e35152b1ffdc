"""A merge-on-read table for streaming, where append cost depends on batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from tillroll.sources.clustered import ClusteredFolder
from tillroll.sources.versioned_table import Batch, Version, VersionedTable

COMPACTION_INTERVAL = 24


class MergeOnReadTable:
    """Stores each batch as a delta alongside the base ``table`` and merges them on read with ``merge_func``.

    Once ``fold_every`` deltas accumulate, they are compacted into the affected partitions, and storage that this
    run wrote before the previous compaction is reclaimed. ``merge_func`` must accept its own output as input.
    """

    def __init__(
        self,
        table: VersionedTable,
        merge_func: Callable[[DataFrame], DataFrame] = lambda df: df,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.table = table
        self.combine = merge_func
        self.fold_every = fold_every

    def has(self, batch_id: int) -> bool:
        return self.table.current().has_applied(Batch("stream", batch_id))

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the merged rows, optionally restricted to ``partitions``."""
        return self.combine(self.stored_rows(partitions))

    def stored_rows(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but without merging, for callers that filter the rows first."""
        return self._rows(self.table.current(), partitions)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` in a single commit, unless ``batch_id`` has already been applied."""
        version = self.table.current()
        if not version.has_applied(Batch("stream", batch_id)):
            deltas = [
                *version.attached.get("added", []),
                self.table.write(df).folder.name,
            ]
            version = version.overwrite(
                self.table.empty,
                [],
                batches=[Batch("stream", batch_id)],
                attach={"added": deltas},
            )
        if len(version.attached["added"]) >= self.fold_every:
            self._fold(version)

    def _fold(self, version: Version) -> None:
        partitions = sorted(
            set().union(*(folder.values for folder in self._added(version)))
        )
        version.overwrite(
            self.combine(self._rows(version, partitions)),
            partitions,
            attach={"added": []},
        )
        self.table.expire(keep=2, min_dead_share=0.5)

    def _rows(self, version: Version, partitions: Iterable[int] | None) -> DataFrame:
        return version.read(partitions).union(
            self.table.scan(self._added(version), partitions)
        )

    def _added(self, version: Version) -> list[ClusteredFolder]:
        return [self.table.data(name) for name in version.attached.get("added", [])]
