"""Partition documents into size-bounded blocks that exchange packed messages with the shards of a hash space.

A corpus has as many windows or shingles as words, and one Spark row for each would be several times the size of the
text. Instead, a block sends each shard one packed binary value and receives one in reply. Block assignment is
independent of row order, so a retried task sends and expects the same messages.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import is_run_start, to_binary
from tillroll.llm.workers import prepare_workers
from tillroll.operators.joins import MAX_HOT_KEYS
from tillroll.session import shuffle_partitions

# A shard stores only a few bytes per word, so one shard can cover the text of several blocks.
_BLOCKS_PER_SHARD = 3
_BYTES_PER_ROW = 16
_ROW_ORDER = [("doc_id", "ascending"), ("text", "ascending")]


class TextBlocks:
    """Assigns each document to a ``block`` of about ``block_bytes`` of text. All passes in a query share one shuffle."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        prepare_workers(docs.sparkSession)
        # Hash both columns to avoid skew: the ID distributes duplicate texts, and the text distributes null IDs.
        row_hash = F.xxhash64("doc_id", "text")
        total_bytes, hot_keys = _measure_size_and_skew(docs, row_hash, block_bytes)
        if hot_keys:
            # Salt hot keys (same ID and text) with the input partition ID, which is stable across task retries.
            row_hash = F.when(
                row_hash.isin(hot_keys), F.xxhash64(row_hash, F.spark_partition_id())
            ).otherwise(row_hash)
        self.full_blocks = total_bytes // block_bytes + 1
        num_blocks = max(self.full_blocks, shuffle_partitions(docs.sparkSession))
        self.shards = num_blocks // _BLOCKS_PER_SHARD + 1
        self.rows = docs.withColumn("block", F.pmod(row_hash, F.lit(num_blocks)))

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, with its rows sorted by document ID."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(block.sort_by(_ROW_ORDER)), schema
        )

    def map_with(
        self,
        replies_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like :meth:`map`, but ``func`` also receives the block's rows from ``replies_df``."""
        cogrouped = self.rows.groupBy("block").cogroup(replies_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, replies: func(block.sort_by(_ROW_ORDER), replies), schema
        )


def build_shard_messages(
    block: pa.Table, shards: np.ndarray, **payloads: np.ndarray
) -> pa.Table:
    """Build one row per shard: ``block``, ``shard`` and a binary column per payload. ``shards`` must be ascending."""
    starts = np.flatnonzero(is_run_start(shards))
    payload_columns = {
        name: to_binary(values, np.append(starts, len(shards)))
        for name, values in payloads.items()
    }
    block_ids = pa.repeat(block["block"][0], len(starts))
    return pa.table(
        {
            "block": block_ids,
            "shard": shards[starts].astype(np.int64),
            **payload_columns,
        }
    )


def _measure_size_and_skew(
    docs: DataFrame, row_hash: Column, block_bytes: int
) -> tuple[int, list[int]]:
    """Return the size of ``docs`` in bytes and the most skewed ``row_hash`` values whose duplicates overflow a block."""
    row_sizes = docs.select(
        row_hash, _BYTES_PER_ROW + F.zeroifnull(F.octet_length("text"))
    ).toDF("content", "bytes")
    key_stats = row_sizes.rollup("content").agg(
        F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
    )
    skew_stats = key_stats.filter(
        f"content IS NULL OR (copies > 1 AND bytes > {block_bytes})"
    )
    key_sizes = dict(
        skew_stats.select("content", "bytes")
        .orderBy(F.desc("bytes"), "content")
        .take(1 + MAX_HOT_KEYS)
    )
    return key_sizes.pop(None, 0), list(key_sizes)
