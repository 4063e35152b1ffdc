"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal free space. Best-fit decreasing
therefore runs on counts, with time and memory that depend on the capacity rather than the corpus size. Each
piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from tillroll.llm.columns import PassthroughColumns
from tillroll.llm.tokenizing import ID_TYPE, Tokenizer
from tillroll.llm.workers import prepare_workers, text_slices, sanitise_text
from tillroll.sources.tables import store

# Number of salt buckets (lanes) for ranking pieces of the same length, so no single task has to hold them all.
RANK_LANES = 1024


class SlotRun(NamedTuple):
    """A run of ``slots`` pieces of equal ``length``, starting at ``first_rank``, assigned to consecutive sequences."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns one row per piece: ``doc_id``, 0-based ``piece``, ``start`` offset in the document, ``length``, and
    ``ids`` as little-endian uint32 values. The first piece holds the remainder and the others are full.
    A null or empty text yields only ``end_id``. Rows with duplicate or null ids each produce their own pieces.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield _split_documents(
                    batch[row_slice], broadcast_tokenizer.value, capacity, end_id
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are numbered from 0 and have no gaps.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``. Other columns are preserved unless they collide with
    the two added ones. Duplicate rows each get a slot. A piece whose length is null or outside 1 to ``capacity``
    is left unassigned, with both columns null. The result does not depend on the input partitioning.
    """
    passthrough = PassthroughColumns(pieces, "doc_id", "piece", "length")
    salted = store(
        passthrough.rows.withColumn(
            "lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_LANES))
        ),
        "pieces",
    )
    has_valid_length = F.col("length").between(1, capacity)

    # Safe to hold on the driver: the sizes of the histogram and the plan are bounded by the capacity.
    histogram = dict(
        salted.filter(has_valid_length).groupBy("length").count().collect()
    )
    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan = pieces.sparkSession.createDataFrame(pa.table(list(runs.T), SlotRun._fields))
    plan = plan.withColumnRenamed("length", "slot_length")

    cumulative_window = Window.partitionBy("length").orderBy("lane")
    lanes = salted.groupBy("length", "lane").count()
    lanes = lanes.select(
        "length",
        "lane",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("before"),
    )
    rank_in_lane = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    ranked = salted.join(lanes, ["length", "lane"], "left").withColumn(
        "rank", F.col("before") + rank_in_lane - 1
    )

    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + slots"
    )
    packed = ranked.join(F.broadcast(plan), join_condition, "left").withColumns(
        {
            "sequence_id": F.expr(
                "first_sequence + (rank - first_rank) DIV per_sequence"
            ),
            "offset": F.expr(
                "first_offset + (rank - first_rank) % per_sequence * length"
            ),
        }
    )
    return passthrough.restore(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.length AS lengths"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a length-to-count ``histogram``. Uses as many sequences as packing each piece in turn."""
    runs: list[SlotRun] = []
    # Groups of consecutive sequences with equal free space, as (free space, first sequence, count), sorted ascending.
    groups: list[tuple[int, int, int]] = []
    num_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx == len(groups):
                num_needed = -(-(count - rank) // (capacity // length))
                groups.append((capacity, num_opened, num_needed))
                num_opened += num_needed
            free_space, first_sequence, num_sequences = groups.pop(best_fit_idx)
            # Adding a piece only reduces a sequence's free space, so it remains the best fit until no more pieces fit.
            per_sequence = free_space // length
            slots = min(count - rank, num_sequences * per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    slots,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += slots
            num_filled, remainder = divmod(slots, per_sequence)
            num_partial = int(remainder > 0)
            for pieces_added, group_size in (
                (per_sequence, num_filled),
                (remainder, num_partial),
                (0, num_sequences - num_filled - num_partial),
            ):
                if group_size and free_space > pieces_added * length:
                    insort(
                        groups,
                        (
                            free_space - pieces_added * length,
                            first_sequence,
                            group_size,
                        ),
                    )
                first_sequence += group_size
    return runs


def _split_documents(
    docs: pa.RecordBatch, tokenizer: Tokenizer, capacity: int, end_id: int
) -> pa.RecordBatch:
    encoded = [tokenizer.encode(text) for text in docs["text"].to_pylist()]
    doc_lengths = np.array([len(ids) + 1 for ids in encoded])
    end_token = np.array([end_id], ID_TYPE)
    ids = np.concatenate(
        [part for token_ids in encoded for part in (token_ids, end_token)],
        dtype=ID_TYPE,
    )

    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end_offsets = (
        doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    lengths = np.minimum(end_offsets, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end_offsets - lengths,
            "length": lengths,
            "ids": to_binary(ids, lengths_to_offsets(lengths)),
        }
    )
