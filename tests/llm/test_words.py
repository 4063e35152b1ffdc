"""Test the array helpers used by the operators against pure-Python implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, words_of
from tillroll.llm import count_min
from tillroll.llm.arrays import iter_batch_slices
from tillroll.llm.blocks import TextBlocks
from tillroll.llm.words import Words, window_digests
from tillroll.llm.workers import BATCH_BYTES, map_texts


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0\x00")),
    st.integers(0, 2),
)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts, slice_offset):
    words = Words(pa.array(texts, pa.string())[slice_offset:])
    decoded_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    words_by_text = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [*map(words_of, texts[slice_offset:])]
    assert (
        len(set(zip(decoded_words, *words.digests(2))))
        == len(set(decoded_words))
        == len(set(words.digests()[0]))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from("ab"), max_size=200), st.integers(1, 14))
def test_window_digests_match_iff_words_match(words, width):
    digests = window_digests(Words(pa.array([" ".join(words)])).digests()[0], width)
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert len(digests) == len(windows)
    assert len(set(zip(windows, digests))) == len(set(windows)) == len(set(digests))


def test_digests_differ_when_words_differ_by_one_byte_or_in_length():
    words = {
        "a" * before + char + "a" * after
        for before in range(40)
        for after in range(40)
        for char in "ab\x00"
    }
    for digest_half in Words(pa.array([" ".join(words)] * 2)).digests(2):
        assert len(set(digest_half)) == len(words)


def test_batch_slices_are_size_bounded_but_never_split_a_row():
    assert list(iter_batch_slices(np.array([0, 3, 5, 5, 20, 21]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_workers_receive_size_bounded_batches_of_valid_utf8(spark):
    df = spark.range(30, numPartitions=1).selectExpr(
        "repeat('x', 500000) || string(X'FF') AS text"
    )

    def get_batch_size(batch: pa.Array) -> pa.Array:
        assert all(text.endswith("x\ufffd") for text in batch.to_pylist())
        return pa.repeat(batch.nbytes, len(batch))

    assert (
        max(
            size
            for (size,) in df.select(
                map_texts(get_batch_size, "long", "text")
            ).collect()
        )
        < 1.3 * BATCH_BYTES
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates_singletons(
    spark,
):
    texts = [
        " ".join(f"{doc}-{pos} shared-{doc * pos % 997} hot" for pos in range(200))
        for doc in range(90)
    ]
    blocks = TextBlocks(
        create_documents_df(spark, enumerate(texts)), block_bytes=20_000
    )
    num_shards = blocks.shards

    def estimate_magnitudes(block: pa.Table, block_estimates: pa.Table) -> pa.Table:
        bits = count_min.magnitudes(
            Words(block["text"]).digests()[0], block_estimates, num_shards
        )
        return pa.table(
            {
                "word": " ".join(block["text"].to_pylist()).split(),
                "bits": bits.astype(np.int64),
            }
        )

    merged_estimates = count_min.build_merged_estimates(
        blocks, lambda block: Words(block["text"]).digests()[0]
    )
    estimates = (
        blocks.map_with(merged_estimates, estimate_magnitudes, "word string, bits long")
        .distinct()
        .collect()
    )
    exact_counts = Counter(" ".join(texts).split())
    assert num_shards > 3 and len(estimates) == len(exact_counts)
    assert all(bits >= exact_counts[word].bit_length() for word, bits in estimates)
    assert (
        np.mean([bits > 1 for word, bits in estimates if exact_counts[word] == 1])
        < 0.02
    )
