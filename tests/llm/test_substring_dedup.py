"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    create_documents_df,
    words_of,
)
from tests.support import bag
from tillroll.llm.blocks import TextBlocks
from tillroll.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(doc_id, text) -> list[tuple]:
        words = words_of(text) if doc_id is not None else []
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        dup_starts = [
            start
            for start, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos for start in dup_starts for pos in range(start, start + window)
        }
        remaining_words = tuple(
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        )
        expected[
            doc_id,
            len(remaining_words) + len(removed_positions),
            len(removed_positions),
            remaining_words,
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 10**6), (5, 20_000), (13, 10**6), (50, 20_000)]
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, window, block_bytes
):
    rng = random.Random(window)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 30_000)
    texts = [
        f"{generate_prose(rng, rng.randrange(30))} {apply_random_edits(rng, passage, rng.randrange(3))}"
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-2_000:],
        "la " * 200,
        "la " * 60,
        *[generate_prose(rng, 60)] * 40,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, passage),
        (None, passage),
        (2**62, passage),
    ]

    results = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in results
    )
    assert actual == brute_force_dedup(rows, window)


def test_preserves_remaining_text_and_passthrough_columns_with_any_name(spark):
    rows = [
        (1, " a b\tc  a b c "),
        (2, "x\n\na  b c\ny z a b c"),
        (3, "A b c"),
        (4, None),
    ]
    docs_df = create_documents_df(
        spark, rows, block=["mine"], n_words=["replaced"], **{"a.`b": [[1.5]]}
    )
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "a.`b",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert sorted(deduped_df.collect()) == [
        (1, " a b\tc  a b c ", "mine", [1.5], 6, 0, []),
        (2, "x\n\ny z ", "mine", [1.5], 9, 6, [(1, 4), (6, 9)]),
        (3, "A b c", "mine", [1.5], 3, 0, []),
        (4, None, "mine", [1.5], 0, 0, []),
    ]


def test_all_three_passes_reuse_one_text_shuffle(spark, small, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small.path}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_heavily_duplicated_row_is_spread_across_blocks_and_deduplicated(spark):
    docs_df = spark.range(3_000, numPartitions=10).selectExpr(
        "if(id % 3 = 1, 1, id) AS doc_id"
    )
    docs_df = docs_df.selectExpr("doc_id", "concat('a b c ', doc_id) AS text")
    assert max(bag(TextBlocks(docs_df, block_bytes=2_000).rows, "block").values()) < 400
    results = remove_repeated_passages(docs_df, window=3, block_bytes=2_000).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in results
    )
    assert actual == brute_force_dedup(docs_df.collect(), 3)
