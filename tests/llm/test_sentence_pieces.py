"""Test suffix-array encoding and round-trip decoding against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, create_documents_df
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.queries import PIECE_MODEL
from tillroll.llm.sentence_pieces import SentencePieces, decode_ids, encode_texts
from tillroll.llm.suffix_array import SuffixArray
from tillroll.llm.tokenizing import vocabulary_path


def build_synthetic_model(
    model_type: int, names: list[str], piece_type: int = 1
) -> bytes:
    """Serialise a SentencePiece model with the given pieces, random scores and no byte-fallback pieces."""

    def field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def piece(name: str, score: float, type_id: int) -> bytes:
        return field(
            1,
            field(1, name.encode())
            + b"\x15"
            + np.float32(score).tobytes()
            + bytes([0x18, type_id]),
        )

    scores = random.Random(model_type).sample(range(64, 640), len(names))
    pieces = [
        piece("<unk>", 0, 2),
        *(piece(name, -score / 64, piece_type) for name, score in zip(names, scores)),
    ]
    return (
        b"".join(pieces)
        + field(2, bytes([0x18, model_type]))
        + field(3, field(1, b"identity"))
    )


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = encode_texts(model, pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decode_ids(model, ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.text("12", min_size=1, max_size=80),
    st.lists(st.text("12", min_size=1, max_size=9), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    # With an alphabet this large, a chunk holds only two symbols, so most patterns span multiple chunks.
    suffix_array = SuffixArray(np.array([*map(int, text)]), alphabet=2**21, depth=9)
    padded_patterns = np.array(
        [[*map(int, pattern.ljust(9, "0"))] for pattern in patterns]
    )
    for pattern, low, high in zip(
        patterns, *suffix_array.find(padded_patterns, np.array([*map(len, patterns)]))
    ):
        assert sorted(suffix_array.order[low:high]) == [
            i for i in range(len(text)) if text.startswith(pattern, i)
        ]


def test_pretrained_bpe_model_matches_sentencepiece():
    model_proto = vocabulary_path(PIECE_MODEL).read_bytes()
    rng = random.Random(1)
    pieces = list(PieceModel(model_proto).ids)
    edge_cases = [
        "a",
        "b",
        " ",
        " ",
        "  ",
        "the",
        "\n",
        "▁",
        "é",
        "梦",
        "😀",
        "\x00",
        "=",
        "-",
        "1",
        "<s>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(20)))
        for parts in (pieces, edge_cases)
        for _ in range(3_000)
    ]
    assert_matches_sentencepiece(
        model_proto,
        texts + [" " * width + "x" for width in range(70)] + EDGE_CASE_TEXTS[1:],
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("across_words", [[], ["a▁", "b▁a"]])
def test_small_models_without_byte_fallback_match_sentencepiece(
    model_type, across_words
):
    names = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "cab",
        "bcab",
        "ad",
        "aa",
        "cccc",
        *across_words,
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aabbcc  dé", k=rng.randrange(25))) for _ in range(2_000)
    ]
    assert_matches_sentencepiece(build_synthetic_model(model_type, names), texts)


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="learned pieces"):
        PieceModel(build_synthetic_model(2, ["a"], piece_type=4))


def test_columns_are_encoded_and_decoded_row_by_row(spark):
    path = vocabulary_path(PIECE_MODEL)
    codec = SentencePieces(spark, path)
    reference = SentencePieceProcessor(str(path))
    texts = [
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        generate_prose(random.Random(3), 150_000),
    ]
    docs_df = create_documents_df(
        spark, ((None, text) for text in texts), ids=["replaced"]
    )
    rows = (
        docs_df.withColumn("ids", codec.encode("text"))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    assert [row.ids for row in rows] == reference.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]

    ids_df = spark.sql(
        "VALUES (NULL), (array(1, 264, 2)), (array(NULL, -1, 32000)), (array(230, 264)) AS odd (ids)"
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "a",
        " ⁇ " * 3,
        "\ufffd a",
    ]
