"""A versioned Parquet table with atomic partition overwrites.

Parquet has no DELETE, and a dynamic partition overwrite is neither atomic nor able to empty a partition.
Each commit therefore writes its rows to a new data folder, then writes a manifest ``v<number>`` that maps
folders to their live partitions. Folders are never moved, so the table also works on an object store.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.predicates import (
    all_not_null,
    null_safe_isin,
    null_safe_isin_sql,
)
from tillroll.operators.frames import distinct_periods, empty_df_sql
from tillroll.sources.catalog import identifier
from tillroll.sources.clustered import ClusteredFolder
from tillroll.sources.folders import Folder, UniqueFolder, escape_glob

logger = logging.getLogger(__name__)

BeforeCommit = Callable[["Version"], object]


class Batch(NamedTuple):
    """Idempotency key for an input batch that must be applied only once."""

    source: str
    number: int = 0


class VersionedTable:
    """A versioned table at ``path``, created empty if it does not exist.

    ``partition`` is an integer column with at most a few thousand distinct values. If ``rule`` is given, the column
    is derived from that SQL expression. A commit fails on a null in the partition column or any ``required`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        required: Sequence[str] = (),
        rule: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.partition = partition
        self.rule = rule or partition
        self.stored_schema = f"{schema}, {partition} bigint" if rule else schema
        self.required = list(dict.fromkeys([partition, *required]))
        self.empty_query = empty_df_sql(schema)
        self.empty = spark.sql(self.empty_query)
        self.typed_columns = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.empty.dtypes
        ]
        self._last_seen = 0
        self._made: dict[str, UniqueFolder] = {}

    def current(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so it is found without listing the manifests."""
        step = 1
        while step:
            if self.folder.has_note(_manifest_name(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        return self.version(self._last_seen)

    def version(self, number: int) -> Version:
        """Return the snapshot as of commit ``number``. Version 0 is the empty table."""
        if number == 0:
            return Version(self)
        manifest = self.folder.read_note(_manifest_name(number))
        if (rule := manifest.pop("rule")) != self.rule:
            raise ValueError(
                f"{self.folder.path} is partitioned by {rule}, not by {self.rule}."
            )
        return Version(self, number, **manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.current().read()

    def partitions_of(self, df: DataFrame) -> list[int]:
        return distinct_periods(df, F.expr(self.rule))

    def compact(self) -> Version:
        """Rewrite the current snapshot into a single data folder, so new readers need none of the older folders."""
        current = self.current()
        return current.overwrite(current.read())

    def new_folder(self) -> UniqueFolder:
        """Allocate a new data folder, which is invisible to readers until a version references it."""
        folder = UniqueFolder(self.folder, "data")
        self._made[folder.name] = folder
        return folder

    def write(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None = None,
        *,
        gathered: bool = False,
    ) -> ClusteredFolder:
        """Write ``df`` to a new data folder, failing on a null required column or a row outside ``partitions``."""
        is_valid = all_not_null(self.required)
        if partitions is not None:
            is_valid &= null_safe_isin(self.partition, partitions)
        error = F.raise_error(
            f"A row lacks one of {', '.join(self.required)} or is outside the replaced partitions."
        )
        typed_df = df.selectExpr(*self.typed_columns)
        if self.rule != self.partition:
            typed_df = typed_df.withColumn(
                self.partition, F.expr(self.rule).cast("bigint")
            )
        validated_df = typed_df.withColumn(
            self.partition, F.when(is_valid, F.col(self.partition)).otherwise(error)
        )
        return ClusteredFolder.write(
            validated_df, self.new_folder(), self.partition, gathered
        )

    def data(self, name: str) -> ClusteredFolder:
        """Resolve the data folder ``name``, following any redirects left when :meth:`expire` rewrote it."""
        while self.folder.has_note(f"moved_{name}"):
            name = self.folder.read_note(f"moved_{name}")
        return ClusteredFolder(self.folder / name)

    def scan(
        self,
        folders: Sequence[ClusteredFolder],
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read ``folders``. If ``partitions`` is given, return only their rows and prune all other files."""
        available = set().union(*(folder.values for folder in folders))
        selected = (
            available if partitions is None else available.intersection(partitions)
        )
        paths = [path for folder in folders for path in folder.paths(selected)]
        if not paths:
            return self.empty
        df = self.spark.read.schema(self.stored_schema).parquet(*paths)
        return (
            df
            if selected == available
            else df.filter(null_safe_isin(self.partition, selected))
        ).selectExpr(*self.typed_columns)

    def expire(self, keep: int, min_dead_share: float = 0.0) -> list[str]:
        """Delete data not referenced by the latest ``keep`` versions, and return the removed folder names.

        Only folders written by this instance are removed; :meth:`unused_folders` lists those left by earlier runs.
        A partly live folder is first rewritten without its dead partitions if their share is at least
        ``min_dead_share``. Retained versions return the same rows, but existing DataFrames and views must be recreated.
        """
        live_partitions, attached = self._in_use(keep)
        removed = []
        for name in [name for name in self._made if name not in attached]:
            if name in live_partitions:
                data_folder = self.data(name)
                dead_count = len(data_folder.values - live_partitions[name])
                if not dead_count or dead_count < min_dead_share * len(
                    data_folder.values
                ):
                    continue
                rewritten = self.write(
                    self.scan([data_folder], live_partitions[name]), gathered=True
                )
                self.folder.commit_note(f"moved_{name}", rewritten.folder.name)
            self._made.pop(name).remove()
            removed.append(name)
        return removed

    def unused_folders(self, keep: int) -> list[str]:
        """List paths not referenced by the latest ``keep`` versions. They are safe to delete while no writer runs."""
        live_partitions, attached = self._in_use(keep)
        names = (name for name in self.folder.names() if name.startswith("data_"))
        return [
            (self.folder / name).path
            for name in names
            if name not in live_partitions and name not in attached
        ]

    def _in_use(self, keep: int) -> tuple[dict[str, set[int]], set[str]]:
        if keep < 1:
            raise ValueError("The current version must be kept.")
        latest_number = self.current().number
        live_partitions: dict[str, set[int]] = {}
        attached: set[str] = set()
        for version in map(
            self.version, range(max(latest_number - keep, 0) + 1, latest_number + 1)
        ):
            attached.update(*version.attached.values())
            for name, partitions in version.served.items():
                live_partitions.setdefault(self.data(name).folder.name, set()).update(
                    partitions
                )
        return live_partitions, attached


@dataclass(frozen=True)
class Version:
    """A table snapshot. A commit based on it fails if another writer commits first (optimistic concurrency).

    ``served`` maps each data folder to its live partitions, and ``applied`` maps each source to its batch numbers
    as inclusive ranges. ``attached`` holds named lists of additional data folders committed along with the rows.
    """

    table: VersionedTable
    number: int = 0
    served: dict[str, list[int]] = field(default_factory=dict)
    applied: dict[str, list[list[int]]] = field(default_factory=dict)
    attached: dict[str, list[str]] = field(default_factory=dict)

    def has_applied(self, batch: Batch) -> bool:
        return any(
            first <= batch.number <= last
            for first, last in self.applied.get(batch.source, ())
        )

    def pending(self, source: str, batch_ids: Iterable[int]) -> list[Batch]:
        """Return the batches of ``source`` in ``batch_ids`` that have not been committed yet."""
        return [
            Batch(source, batch_id)
            for batch_id in batch_ids
            if not self.has_applied(Batch(source, batch_id))
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read this snapshot, optionally restricted to ``partitions``."""
        selected = (
            set().union(*self.served.values())
            if partitions is None
            else set(partitions)
        )
        by_folder = {
            name: selected.intersection(values) for name, values in self.served.items()
        }
        dfs = [
            self.table.scan([self.table.data(name)], values)
            for name, values in by_folder.items()
            if values
        ]
        return reduce(DataFrame.union, dfs) if dfs else self.table.empty

    def written_since(self, base_version: Version) -> list[int]:
        """Return the partitions whose rows were written after ``base_version``."""
        return [
            value
            for name, values in self.served.items()
            if name not in base_version.served
            for value in values
        ]

    def overwrite(
        self,
        df: DataFrame,
        partitions: Sequence[int] | None = None,
        *,
        gathered: bool = False,
        batches: Sequence[Batch] = (),
        attach: Mapping[str, list[str]] | None = None,
        before_commit: BeforeCommit | None = None,
    ) -> Version:
        """Atomically overwrite the whole table, or only ``partitions``, with ``df``.

        All rows of ``df`` must fall within ``partitions``. The same commit records ``batches`` as applied and sets
        the lists in ``attach``. If ``partitions`` is empty and there is nothing to record, this is a no-op.
        ``before_commit`` receives the pending version and can abort the commit by raising. Set ``gathered`` to skip
        the shuffle when each partition's rows are already co-located in a few tasks.
        """
        should_write = partitions is None or len(partitions) > 0
        if not (should_write or batches or attach):
            return self
        inherited = {} if partitions is None else self.served
        live_partitions = {
            name: sorted(set(values).difference(partitions))
            for name, values in inherited.items()
        }
        if should_write:
            written = self.table.write(df, partitions, gathered=gathered)
            live_partitions[written.folder.name] = sorted(written.values)
        state = {
            "served": {
                name: values for name, values in live_partitions.items() if values
            },
            "applied": self._applied_with(batches),
            "attached": {**self.attached, **(attach or {})},
        }
        version = Version(self.table, self.number + 1, **state)
        if before_commit:
            before_commit(version)
        self.table.folder.commit_note(
            _manifest_name(version.number), {"rule": self.table.rule, **state}
        )
        replaced = "all" if partitions is None else len(partitions)
        logger.info(
            "Version %d of %s replaces %s partitions.",
            version.number,
            self.table.folder.path,
            replaced,
        )
        return version

    def publish_view(self, name: str) -> None:
        """Create or replace the catalog view ``name`` over this version, for SQL consumers."""
        table, selects = self.table, []
        for folder, partitions in self.served.items():
            relation = identifier(
                "parquet", escape_glob(table.data(folder).folder.qualified_path)
            )
            condition = null_safe_isin_sql(table.partition, partitions)
            selects.append(
                f"SELECT {', '.join(table.typed_columns)} FROM {relation} WHERE {condition}"
            )
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects) or table.empty_query}"
        )

    def _applied_with(self, batches: Sequence[Batch]) -> dict[str, list[list[int]]]:
        applied = {source: list(ranges) for source, ranges in self.applied.items()}
        for source, batch_id in sorted(batches):
            ranges = applied.setdefault(source, [])
            first = (
                ranges.pop()[0]
                if ranges and ranges[-1][1] == batch_id - 1
                else batch_id
            )
            ranges.append([first, batch_id])
        return applied


def _manifest_name(number: int) -> str:
    return f"v{number:06d}"
