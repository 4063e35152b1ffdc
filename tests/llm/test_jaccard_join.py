"""Test the prefix-tree Jaccard join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    create_documents_df,
    words_of,
)
from tests.support import bag
from tillroll.llm import jaccard_join
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tillroll.llm.prefix_tree import PrefixTree


def brute_force_similarity_classes(
    rows: list[tuple], ngram: int, threshold: Fraction
) -> list[tuple]:
    rows = [
        (doc_id, words_of((text or "").encode().lower().decode()))
        for doc_id, text in rows
        if doc_id is not None
    ]
    shingle_sets = [
        {
            tuple(words[start : start + ngram])
            for start in range(max(len(words) - ngram, 0) + 1)
        }
        - {()}
        for _, words in rows
    ]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    link_counts = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts.update((i, j))
            merged = components[rows[i][0]] | components[rows[j][0]]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[i]), min(components[doc_id]), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows for deduplication tests.

    Includes a large near-duplicate cluster, a chain of successive edits, short texts with a small
    vocabulary, exact duplicates and edge cases.
    """
    rng = random.Random(seed)
    base_text = generate_prose(rng, 90)
    edit_chain = [generate_prose(rng, 80)]
    long_text = generate_prose(rng, 3_000)
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(130)]
        + edit_chain
        + [generate_prose(rng, 20)] * 30
    )
    texts += [" ".join(rng.choices("abAB", k=rng.randrange(1, 14))) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 20),
        long_text[:9_000],
    ]
    rows = list(zip(rng.sample(range(-99, 2_000), len(texts)), texts))
    return [*rows, rows[0], (rows[1][0], edit_chain[7]), (None, base_text)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 10),
)
def test_prefix_tree_join_matches_brute_force(set_specs, threshold_tenths):
    sets = [shared for shared, _ in set_specs]
    sizes = np.array([len(shared) + num_unique for shared, num_unique in set_specs])
    tokens = np.concatenate([sorted(shared) for shared in sets])
    set_ids = np.arange(len(sets))
    tree = PrefixTree(
        tokens,
        lengths_to_offsets([len(shared) for shared in sets]),
        sizes,
        set_ids[::2],
    )
    actual_pairs = [
        (member, probe)
        for member, probes in tree.join(set_ids, Fraction(threshold_tenths, 10))
        for probe in probes
    ]
    overlaps = {(i, j): len(sets[i] & sets[j]) for i in set_ids[::2] for j in set_ids}
    expected_pairs = [
        pair
        for pair, overlap in overlaps.items()
        if 10 * overlap >= threshold_tenths * (sizes[list(pair)].sum() - overlap)
    ]
    assert sorted(actual_pairs) == expected_pairs


@pytest.mark.parametrize(
    ("ngram", "threshold", "count_links"),
    [(3, "0.9", False), (2, "0.6", False), (5, "0.8", True)],
)
def test_classes_and_link_counts_match_brute_force_across_many_tiles(
    spark, ngram, threshold, count_links
):
    rows = generate_near_duplicate_corpus(seed=ngram)
    docs = create_documents_df(spark, rows, size=["clashes"], digest=["clashes"])
    result_df = similarity_classes(
        docs, ngram, float(threshold), count_links=count_links, tile_weight=4_000
    )
    expected = brute_force_similarity_classes(rows, ngram, Fraction(threshold))
    assert bag(result_df) == Counter(
        row if count_links else row[:3] for row in expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    text = generate_prose(random.Random(1), 100)
    original_join_tiles = jaccard_join._PrefixTreeJoin._join_tiles
    shuffle_counts = []

    def spy_join_tiles(self, sets_df, assignments_df):
        shuffle_counts.append(
            assignments_df.selectExpr(
                "sum(if(stored, lanes, 0) + if(roams, tiles, 0))"
            ).first()[0]
            or 0
        )
        return original_join_tiles(self, sets_df, assignments_df)

    monkeypatch.setattr(jaccard_join._PrefixTreeJoin, "_join_tiles", spy_join_tiles)
    docs = create_documents_df(
        spark, ((doc_id, f"{text} {doc_id}") for doc_id in range(2_000))
    )
    assert bag(similarity_classes(docs, tile_weight=20_000), "component_id") == Counter(
        {(0,): 2_000}
    )
    assert sum(shuffle_counts) < 2_400


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    words = generate_prose(random.Random(2), 15).split()
    # The first text shares 8 of the second's 10 shingles (exactly the threshold). The third shares only 7 of its 11.
    texts = [
        " ".join(words[:12]),
        " ".join(words[:14]),
        " ".join([*words[:11], "a", "b", "c", "d"]),
    ]
    rows = [
        (5, texts[0]),
        (5, texts[0]),
        (7, texts[1]),
        (8, texts[2]),
        (None, texts[0]),
        (1, ""),
        (2, None),
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, rows, component_id=["mine"], repeat=[0])
    )
    assert bag(deduped_df) == Counter((*row, "mine", 0) for row in [rows[0], *rows[3:]])
