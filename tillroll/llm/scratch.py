"""Temporary tables for an operator's intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.operators.graph import CheckpointFn
from tillroll.session import unique_name, work_folder
from tillroll.sources.folders import Folder
from tillroll.sources.tables import store


@contextmanager
def scratch_tables(
    spark: SparkSession, max_files: int | None = None
) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to a new shared directory, which is deleted on exit."""
    with Folder(spark, work_folder(spark, "scratch")).scratch() as folder:
        yield lambda df, name: store(
            df.coalesce(max_files) if max_files else df, unique_name(name), folder.path
        )
