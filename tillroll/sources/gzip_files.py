"""Settings for gzip files, which are not splittable: each is compressed or decompressed by a single task."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import empty_df
from tillroll.session import temporary_settings

MAX_LINES_PER_FILE = 2_000_000

# These files are read only once. The lowest compression level is three times as fast, with output a third larger.
WRITE_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def balance_scan_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily balance scan tasks by file size rather than file count.

    Spark bin-packs files into tasks largest first, with a default open cost of 4 MB per file. That far exceeds
    the size of most gzip files, so all the large files of a skewed delivery would end up in the first task.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.minPartitionNum": 2 * spark.sparkContext.defaultParallelism,
    }
    return temporary_settings(spark, settings)


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines as ``uri``, ``modified_at``, 1-based ``position`` in the file and ``line_text``, without a shuffle.

    Lines are split on LF only, and one trailing CR is stripped. Each file is read into its own partition, so the
    position is the row number within the partition: the lower 33 bits of ``monotonically_increasing_id``.
    """
    lines = _task_per_file_session(spark).read.text(list(paths), lineSep="\n")
    numbered_lines = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time",
        f"monotonically_increasing_id() % {2**33} + 1",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
    )
    # The union binds the result to the caller's session.
    return empty_df(
        spark, "uri string, modified_at timestamp, position bigint, line_text string"
    ).union(numbered_lines)


@lru_cache(maxsize=1)
def _task_per_file_session(spark: SparkSession) -> SparkSession:
    """Return a separate session that reads one file per task. Scans use their originating session's split settings."""
    session = spark.newSession()
    fs_settings = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    split_settings = {
        "spark.sql.files.openCostInBytes": "1g",
        "spark.sql.files.maxPartitionBytes": "128m",
    }
    for key, value in (fs_settings | split_settings).items():
        session.conf.set(key, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
