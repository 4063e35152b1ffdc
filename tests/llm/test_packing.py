"""Test histogram-based packing against a reference best-fit decreasing algorithm that places one piece at a time."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, create_documents_df
from tests.support import bag
from tillroll.llm.packing import (
    assemble_sequences,
    pack,
    plan_slots,
    tokenize_into_pieces,
)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def validate_and_get_loads(slots) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 24)
        for sequence_index, position in (
            divmod(slot, run.per_sequence) for slot in range(run.slots)
        )
    ]
    assert Counter(length for *_, length in slots) == histogram
    assert validate_and_get_loads(slots) == best_fit_loads(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**12) for length in range(1, 2_049)}, 2_048
            )
        )
        < 5 * 2_048
    )


def test_every_token_is_packed_exactly_once(spark, tokenizer, library_ids):
    rng = random.Random(2)
    texts = (
        [generate_prose(rng, rng.randrange(70)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + [" a" * 63, " a" * 64, " a" * 127]
    )
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, enumerate(texts), length=["clashes"]),
        tokenizer,
        64,
        end_id=0,
    )
    packed_df = pack(pieces_df, 64).cache()

    token_ids_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(token_ids_by_doc[piece.doc_id]) and (
            piece.length == 64 or piece.piece == 0
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts)
    }

    slots = packed_df.select("sequence_id", "offset", "length").collect()
    assert validate_and_get_loads(slots) == best_fit_loads(
        [slot.length for slot in slots], 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_assigns_slots_to_duplicate_and_null_id_pieces_but_not_invalid_lengths(spark):
    rows = [(1, 0, 3), (1, 0, 3), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 9)]
    rows += [(doc_id, 0, 1) for doc_id in range(5, 45)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length int"
    ).selectExpr("*", "'mine' AS rank")
    packed_df = pack(pieces_df, 8)
    assert bag(packed_df, "doc_id", "piece", "length", "rank") == Counter(
        (*row, "mine") for row in rows
    )
    assert bag(
        packed_df.filter("sequence_id IS NULL AND offset IS NULL"), "doc_id"
    ) == Counter([(2,), (3,), (4,)])
    assert (
        validate_and_get_loads(
            packed_df.select("sequence_id", "offset", "length").dropna().collect()
        )
        == [8] * 6
    )
    assert bag(pack(pieces_df.repartition(5), 8)) == bag(packed_df)
