"""Sharded top-k search: run every query block against every shard and merge the per-shard results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.workers import prepare_workers
from tillroll.session import shuffle_partitions

# These tasks are CPU-heavy on small inputs, so they are partitioned by id and not coalesced by size.
_TASKS_PER_SHUFFLE_PARTITION = 16


def assign_groups(
    df: DataFrame, id_column: str, group_size: int, group_column: str
) -> tuple[DataFrame, int]:
    """Hash rows into groups of about ``group_size``. Return ``df`` with ``group_column`` added, and the group count.

    Rows are deduplicated deterministically by ``id_column``.
    """
    prepare_workers(df.sparkSession)
    row_count, id_count = df.agg(F.count("*"), F.count_distinct(id_column)).first()
    if id_count < row_count:
        # Each task deduplicates locally before the shuffle, so no task receives all rows of a hot id.
        row_number = F.row_number().over(
            Window.partitionBy(id_column).orderBy(F.xxhash64(*df.columns))
        )
        df = df.withColumn("choice", row_number).filter("choice = 1").drop("choice")
    group_count = id_count // group_size + 1
    return (
        df.withColumn(
            group_column, F.pmod(F.xxhash64(id_column), F.lit(group_count)).cast("int")
        ),
        group_count,
    )


def repartition_by_group(
    df: DataFrame, group_column: str, group_count: int
) -> DataFrame:
    partition_count = min(
        group_count, _TASKS_PER_SHUFFLE_PARTITION * shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(partition_count, group_column)


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring matches per query, breaking ties by the smaller id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def search_shards(
    shards: DataFrame,
    shard_count: int,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    *,
    k: int,
    score_type: str,
    block_size: int,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` across ``shards``.

    ``search_fn`` receives one shard and one query block, so neither side is broadcast or has to fit in one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, block_count = assign_groups(queries, "query_id", block_size, "block")

    def replicate_and_group(df: DataFrame, other_column: str, other_count: int):
        replicated = df.withColumn(
            other_column, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        )
        keyed = replicated.withColumn(
            "pairing", F.col("shard") * block_count + F.col("block")
        )
        return repartition_by_group(
            keyed, "pairing", shard_count * block_count
        ).groupBy("pairing")

    def search_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard, block.sort_by("query_id"))
            if len(shard) and len(block)
            else pa.table({})
        )

    pairs = replicate_and_group(shards, "block", block_count).cogroup(
        replicate_and_group(queries, "shard", shard_count)
    )
    candidates = pairs.applyInArrow(
        search_pair, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
