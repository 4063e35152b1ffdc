"""A count-min sketch that scales with the corpus because it is sharded and never broadcast.

Each document block builds a sparse sketch whose entries pair a 32-bit code, which selects one counter in every
row of a shard, with the count to add. Each shard's task merges these sketches into dense counters and returns
to each block the minimum counter for each of its codes. Counts are never underestimated, and about 1% of the
items that occur once are overestimated, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import from_binary, mix, to_binary
from tillroll.llm.blocks import TextBlocks, build_shard_messages

DEPTH = 3
CELLS_PER_ENTRY = 4


def build_merged_estimates(
    blocks: TextBlocks, digest_fn: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Estimate the counts of 64-bit digests across all blocks and return the replies read by :func:`magnitudes`."""
    shards = blocks.shards

    def build_sparse_sketch(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _pack_shard_keys(digest_fn(block), shards), return_counts=True
        )
        return build_shard_messages(
            block,
            keys >> 32,
            codes=keys.astype(np.uint32),
            counts=counts.astype(np.uint32),
        )

    sketches = blocks.map(
        build_sparse_sketch, "block long, shard long, codes binary, counts binary"
    )
    return sketches.groupBy("shard").applyInArrow(
        _merge_shard, "block long, shard long, magnitudes binary"
    )


def magnitudes(digests: np.ndarray, replies: pa.Table, shards: int) -> np.ndarray:
    """Return the bit length of the estimated count for each digest in a block. A result of 1 guarantees uniqueness."""
    _, inverse_indices = np.unique(
        _pack_shard_keys(digests, shards), return_inverse=True
    )
    return from_binary(replies.sort_by("shard")["magnitudes"])[0][inverse_indices]


def _pack_shard_keys(digests: np.ndarray, shards: int) -> np.ndarray:
    """Map digests to keys with the shard ID in the high 32 bits and the code in the low 32 bits."""
    return digests % np.uint64(shards << 32)


def _merge_shard(sketches: pa.Table) -> pa.Table:
    codes, offsets = from_binary(sketches["codes"], np.uint32)
    counts = from_binary(sketches["counts"], np.uint32)[0]
    counts = counts.astype(np.min_scalar_type(counts.sum()), copy=False)
    width = CELLS_PER_ENTRY * len(codes)
    estimates = np.full_like(counts, counts.sum())
    for row in range(DEPTH):
        buckets = (mix(codes + np.uint64(row << 32)) % width).view(np.int64)
        counters = np.zeros(width, counts.dtype)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    bit_lengths = np.frexp(estimates)[1].astype(np.uint8)
    return sketches.select(["block", "shard"]).append_column(
        "magnitudes", to_binary(bit_lengths, offsets)
    )
