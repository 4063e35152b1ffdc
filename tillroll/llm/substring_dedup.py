"""Substring deduplication with a count-min prefilter: remove passages that occur in an earlier document.

1. Merge the per-block sketches of window counts. A window with an estimated count of one is certainly unique.
2. Group only the remaining windows exactly, by a 128-bit digest: first within each block, so that even a
   passage in a third of the corpus is shuffled once per block, and then across blocks.
3. In each block, remove the windows that are not in their group's first document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.llm import count_min
from tillroll.llm.arrays import (
    count_per_row,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    to_binary,
    to_lists,
)
from tillroll.llm.blocks import TextBlocks, build_shard_messages
from tillroll.llm.columns import PassthroughColumns
from tillroll.llm.words import Words, window_digests
from tillroll.llm.workers import BATCH_BYTES

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
)
# A candidate for the first occurrence of a window. ``word`` is the index of its first word within the block.
_CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("word", "<u4"), ("doc_id", "<i8")]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove from ``text`` each run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched against the
    original input. Whitespace after a removed span is removed too; all other bytes are preserved. Every row is
    returned with its columns, plus ``n_words`` before removal, ``n_removed`` and the ``removed_spans`` of word
    positions. These three replace input columns of the same names.

    A null text stays null and has no words. Duplicates within a document, or between rows with the same id,
    are kept. A row with a null id is left unchanged and causes no removals elsewhere. Texts are never truncated
    to fit ``block_bytes``, which only controls how much data a task holds at once.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks = TextBlocks(passthrough.rows, block_bytes)
    estimates = count_min.build_merged_estimates(
        blocks, lambda block: _hash_windows(block, window, halves=1)[2][0]
    )
    emit_candidates = partial(
        _emit_candidate_windows, width=window, shards=blocks.shards
    )
    candidates = blocks.map_with(
        estimates, emit_candidates, "block long, shard long, claims binary, lost binary"
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _resolve_duplicate_windows, "block long, lost binary"
    )
    added = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    schema = StructType([*passthrough.rows.schema.toNullable(), *added])
    return passthrough.restore(
        blocks.map_with(
            duplicates, partial(_remove_duplicate_windows, width=window), schema
        ),
        *added.names,
    )


def _hash_windows(
    block: pa.Table, width: int, halves: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, document id and digest of each window."""
    words = Words(block["text"])
    window_counts = (
        np.maximum(words.counts - width + 1, 0) * block["doc_id"].is_valid().to_numpy()
    )
    starts = concat_ranges(words.offsets[:-1], window_counts)
    digests = np.stack(
        [window_digests(half, width)[starts] for half in words.digests(halves)]
    )
    return (
        starts,
        np.repeat(block["doc_id"].fill_null(0).to_numpy(), window_counts),
        digests,
    )


def _emit_candidate_windows(
    block: pa.Table, estimates: pa.Table, width: int, shards: int
) -> pa.Table:
    """Emit windows that pass the prefilter: as candidates if first in this block, otherwise as known duplicates."""
    starts, doc_ids, (high, low) = _hash_windows(block, width, halves=2)
    maybe_duplicate = count_min.magnitudes(high, estimates, shards) > 1
    candidates = np.rec.fromarrays(
        [column[maybe_duplicate] for column in (high, low, starts, doc_ids)],
        dtype=_CANDIDATE_DTYPE,
    )
    is_duplicate = _has_earlier_duplicate(candidates)
    duplicates = candidates["word"][is_duplicate]
    candidates = candidates[~is_duplicate]
    candidates = candidates[np.argsort(candidates["low"] % shards, kind="stable")]
    unresolved = build_shard_messages(
        block, candidates["low"] % shards, claims=candidates
    )
    resolved = build_shard_messages(
        block,
        np.full(len(duplicates), block["block"][0].as_py() % shards),
        lost=duplicates,
    )
    return pa.concat_tables([unresolved, resolved], promote_options="default")


def _resolve_duplicate_windows(inbox: pa.Table) -> pa.Table:
    candidates, offsets = from_binary(inbox["claims"], _CANDIDATE_DTYPE)
    is_duplicate = _has_earlier_duplicate(candidates)
    packed_starts = to_binary(
        candidates["word"][is_duplicate],
        lengths_to_offsets(count_per_row(is_duplicate, offsets)),
    )
    resolved = pa.table({"block": inbox["block"], "lost": packed_starts})
    duplicates = pa.concat_tables([resolved, inbox.select(["block", "lost"])])
    return duplicates.filter(pc.greater(pc.binary_length(duplicates["lost"]), 0))


def _has_earlier_duplicate(candidates: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates whose digest also occurs with a smaller ``doc_id``."""
    order = np.lexsort((candidates["low"], candidates["high"]))
    is_first = is_run_start(candidates["high"][order], candidates["low"][order])
    doc_ids = candidates["doc_id"][order]
    is_duplicate = np.empty(len(candidates), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]
    )
    return is_duplicate


def _remove_duplicate_windows(
    block: pa.Table, losses: pa.Table, width: int
) -> pa.Table:
    words = Words(block["text"])
    window_starts = np.sort(from_binary(losses["lost"], "<u4")[0]).astype(np.int64)
    rows = np.searchsorted(words.offsets, window_starts, "right") - 1
    is_span_start = is_run_start(rows) | (np.diff(window_starts, prepend=0) > width)
    rows = rows[is_span_start]
    starts = window_starts[is_span_start]
    stops = window_starts[np.roll(is_span_start, -1)] + width
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))

    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[stops], words.bounds[rows + 1]
        )
        - byte_starts
    )
    retained_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    texts = to_binary(
        retained_bytes, words.bounds - lengths_to_offsets(byte_lengths)[span_offsets]
    ).view(pa.string())

    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], stops - words.offsets[rows]], ["start", "stop"]
    )
    return pa.table(
        {name: block[name] for name in block.column_names if name != "block"}
        | {
            "text": pc.if_else(block["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
            "removed_spans": to_lists(spans, span_offsets),
        }
    )
