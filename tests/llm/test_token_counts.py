"""Test token counts against the reference tokenizer libraries, and test the token count cache."""

import sys
import unicodedata
from collections import Counter

import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import bag, stopped_before, list_data_files
from tillroll.llm.queries import PIECE_MODEL
from tillroll.llm.token_counts import TokenCountCache, count_tokens
from tillroll.llm.tokenizing import Tokenizer, vocabulary_path


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from([" ", "\n", "'s", "'LL", "the", "12", "<|endoftext|>", "<|"])
    )
)
def test_byte_level_token_ids_match_reference(tokenizer, library_ids, parts):
    assert tokenizer.encode("".join(parts)).tolist() == library_ids("".join(parts))


def test_character_classes_match_reference_for_all_assigned_code_points(
    tokenizer, library_ids
):
    characters = map(chr, range(sys.maxunicode))
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    for start in range(0, len(assigned_chars), 20_000):
        text = "".join(
            f"{char}'s{char}\n\n" for char in assigned_chars[start : start + 20_000]
        )
        assert tokenizer.encode(text).tolist() == library_ids(text)


def test_encodes_a_million_repeated_characters(tokenizer, library_ids):
    for character in " a7=":
        assert (
            len(tokenizer.encode(character * 64 * 17_000))
            == len(library_ids(character * 64)) * 17_000
        )


def test_other_tokenizers_delegate_to_their_own_libraries():
    bpe_path = vocabulary_path("word_bpe_49k.json")
    sp_path = vocabulary_path(PIECE_MODEL)
    text = EDGE_CASE_TEXTS[6]
    expected_bpe_ids = (
        tokenizers.Tokenizer.from_file(str(bpe_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Tokenizer(bpe_path).encode(text).tolist() == expected_bpe_ids
    assert Tokenizer(sp_path).encode(
        text
    ).tolist() == sentencepiece.SentencePieceProcessor(str(sp_path)).encode(text)


def test_only_distinct_cache_misses_are_encoded_and_cached(
    spark, tokenizer, library_ids, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)

    def assert_token_counts(rows: list[tuple]) -> None:
        df = count_tokens(
            create_documents_df(spark, rows, digest=["clashes"], n_tokens=[-1]),
            tokenizer,
            str(tmp_path),
        )
        assert bag(df) == Counter(
            (key, len((text or "").encode()), len(library_ids(text)))
            for key, text in rows
        )

    rows = [
        *enumerate(EDGE_CASE_TEXTS + ["a copy"] * 40),
        (9, "a copy"),
        (None, "no id"),
        (3, "a second text"),
    ]
    assert_token_counts(rows)
    assert cache.read().count() == len({text or "" for _, text in rows})

    files_before = list_data_files(tmp_path)
    assert_token_counts(rows[::2])
    with stopped_before("counts_"):
        assert_token_counts([(1, "new")])
    assert list_data_files(tmp_path) == files_before
    assert_token_counts([(1, "new"), (2, "new"), (3, "a copy")])
    assert cache.read().count() == len({text or "" for _, text in rows}) + 1


def test_cache_is_keyed_by_tokenizer_and_normalised_text(spark, tokenizer, tmp_path):
    docs_df = create_documents_df(spark, [(1, "12345"), (2, "12345  ")])
    sp_tokenizer = Tokenizer(vocabulary_path(PIECE_MODEL))
    assert bag(count_tokens(docs_df, tokenizer, str(tmp_path), F.trim)) == Counter(
        [(1, 5, 2), (2, 5, 2)]
    )
    assert bag(count_tokens(docs_df, sp_tokenizer, str(tmp_path), F.trim)) == Counter(
        [(1, 5, 6), (2, 5, 6)]
    )
    assert TokenCountCache(spark, str(tmp_path), sp_tokenizer).read().count() == 1
