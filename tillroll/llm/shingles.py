"""Per-document sets of word n-grams (shingles), sorted by ascending corpus frequency for prefix filtering."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tillroll.llm import count_min
from tillroll.llm.arrays import mix, lengths_to_offsets, is_run_start
from tillroll.llm.blocks import TextBlocks
from tillroll.llm.words import Words, window_digests

# A token packs a shingle's digest into this many low bits and its count magnitude above, so tokens sort rarest first.
_DIGEST_BITS = 57
_SCHEMA = "doc_id long, size long, set_no long, set_id long, copies long, shared long, prefix array<long>, tokens binary"


def ordered_sets(blocks: TextBlocks, ngram: int, threshold: Fraction) -> DataFrame:
    """Return one row per document, with the ``size`` of its shingle set.

    Within a block, documents with the same non-empty set share a ``set_no``; ``copies`` is their count and
    ``set_id`` their smallest id. In that document's row, ``tokens`` holds the shingles that may also occur in
    other sets, sorted ascending, and ``shared`` is their count. Any sufficiently similar set contains a token
    from their ``prefix``. These three columns are null in all other rows, and when too few shingles are shared
    to reach ``threshold``.
    """
    estimates = count_min.build_merged_estimates(
        blocks, lambda block: _BlockShingleSets(block, ngram).shingles
    )
    return blocks.map_with(
        estimates,
        partial(
            _order_shingles, ngram=ngram, threshold=threshold, shards=blocks.shards
        ),
        _SCHEMA,
    )


class _BlockShingleSets:
    """A block's deduplicated shingle sets. ``shingles`` holds the set of each row that is its own ``first_copy``."""

    def __init__(self, block: pa.Table, ngram: int):
        words = Words(pc.ascii_lower(block["text"]))
        digests = words.digests()[0]
        windows = window_digests(digests, ngram)
        self.sizes, self.first_copy = np.zeros((2, len(block)), np.int64)
        first_row_by_digest, distinct_sets = {}, []
        for row, (start, count) in enumerate(
            zip(words.offsets.tolist(), words.counts.tolist())
        ):
            if count >= ngram:
                shingles = windows[start : start + count - ngram + 1]
            else:
                # Digests of different window widths can collide, so mix in the length of a short text.
                shingles = mix(
                    window_digests(digests[start : start + count], count) + count
                )
            shingles = np.sort(shingles >> (64 - _DIGEST_BITS))
            shingles = shingles[is_run_start(shingles)]
            self.sizes[row] = len(shingles)
            self.first_copy[row] = (
                first_row_by_digest.setdefault(xxh3_128_digest(shingles), row)
                if count
                else row
            )
            if self.first_copy[row] == row:
                distinct_sets.append(shingles)
        self.shingles = np.concatenate(distinct_sets)


def _order_shingles(
    block: pa.Table, estimates: pa.Table, ngram: int, threshold: Fraction, shards: int
) -> pa.Table:
    sets = _BlockShingleSets(block, ngram)
    magnitudes = count_min.magnitudes(sets.shingles, estimates, shards)
    all_tokens = magnitudes.astype(np.int64) << _DIGEST_BITS | sets.shingles.view(
        np.int64
    )
    first_rows = np.unique(sets.first_copy)
    shared_counts, prefixes, tokens = ([None] * len(block) for _ in range(3))
    for row, start in zip(first_rows, lengths_to_offsets(sets.sizes[first_rows])):
        row_slice = slice(start, start + sets.sizes[row])
        shared_tokens = all_tokens[row_slice][magnitudes[row_slice] > 1]
        min_overlap = -(-sets.sizes[row] * threshold.numerator // threshold.denominator)
        if len(shared_tokens) >= min_overlap > 0:
            shared_tokens.sort()
            shared_counts[row], tokens[row] = (
                len(shared_tokens),
                shared_tokens.tobytes(),
            )
            prefixes[row] = shared_tokens[: len(shared_tokens) - min_overlap + 1]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sets.sizes,
            "set_no": block["block"].to_numpy() << 32 | sets.first_copy,
            "set_id": block["doc_id"].take(sets.first_copy),
            "copies": np.bincount(sets.first_copy)[sets.first_copy],
            "shared": pa.array(shared_counts, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(tokens, pa.binary()),
        }
    )
