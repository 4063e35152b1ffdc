"""DataFrame helpers and size estimates for choosing query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import typed_literal

# Maximum input file bytes per sort task. The rows are about 15 times larger in memory.
SORT_TASK_BYTES = 16 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals inside the JVM, to avoid starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(empty_df_sql(schema))


def empty_df_sql(schema: str) -> str:
    return f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. ``xxhash64`` skips nulls, so null flags distinguish (1, null) from (null, 1)."""
    return F.expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )


def fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum. Collisions are possible but very unlikely."""
    return tuple(
        df.agg(F.count("*"), F.sum(row_hash(df.columns).cast("decimal(28,0)"))).first()
    )


def distinct_periods(df: DataFrame, period: Column | str) -> list[int | None]:
    """Collect the distinct weeks, years or slots in ``df``. Their cardinality does not grow with the row count."""
    return [value for (value,) in df.select(period).distinct().collect()]


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` without running a job. ``df`` must be no larger than its source files.

    This is the statistic that ``explain("cost")`` prints and that Spark uses to choose broadcast joins. Spark
    estimates a join as the product of both sides' sizes, so the result is capped at the total input size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return min(
        _size(plan), sum(_size(leaves.apply(index)) for index in range(leaves.size()))
    )


def estimate_sort_tasks(source: DataFrame, sorts: int) -> int:
    """Estimate the task count for data derived from ``source``, given ``sorts`` concurrent sorts per task."""
    required_tasks = ceil(estimated_bytes(source) * sorts / SORT_TASK_BYTES)
    return max(required_tasks, source.sparkSession.sparkContext.defaultParallelism)


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
