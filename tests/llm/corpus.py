"""Helpers for building small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words\n",
    "no\u00a0break\u2003space\x1f\x85 nul\x00 inside",
    "É é İ ß 梦 😀 ▁ <s> <|endoftext|> it's",
    "x" * 30_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    syllables = [
        "an",
        "be",
        "co",
        "di",
        "el",
        "fa",
        "gu",
        "ho",
        "ki",
        "lu",
        "me",
        "no",
        "pé",
        "ra",
        "su",
        "te",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_prose(rng, rng.randint(0, 2))
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    **extra_columns: Sequence,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` in three partitions, cycling extra column values to fill all rows."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    cycled_columns = {
        name: pa.array(list(values) * (len(rows) + 1))[: len(rows)]
        for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns | cycled_columns)).coalesce(3)
