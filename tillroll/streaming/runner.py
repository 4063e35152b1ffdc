"""Helpers for starting streaming queries and reading stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import work_folder
from tillroll.sources.tables import SCHEMAS, read_table, table_path

MIN_ROWS_PER_FILE = 30_000
MAX_FILES_PER_BATCH = 10_000


def start(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, checkpointing under ``root`` alongside the job's tables.

    ``trigger_interval`` is a duration such as ``"5 minutes"``. If None, the query processes available data and stops.
    """
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the existing and newly added files in a table's folder as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    return reader.parquet(table_path(data_dir, name))


def replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``columns`` of a stored table as a stream of about ``num_batches`` micro-batches.

    A file source never splits a file across batches, so a table with too few files is first rewritten into
    enough files to give each core one per batch.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < num_batches:
        batch_rows = max(ceil(df.count() / num_batches), 1)
        file_rows = max(
            ceil(batch_rows / spark.sparkContext.defaultParallelism),
            min(batch_rows, MIN_ROWS_PER_FILE),
        )
        path = work_folder(spark, f"{name}_inbox")
        df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", max(ceil(num_files / num_batches), 1)
    )
    return reader.parquet(path)
