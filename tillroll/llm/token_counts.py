"""Token counting with a content-addressed cache, so each distinct text is encoded once across rows and runs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokenizing import Tokenizer
from tillroll.llm.workers import map_texts, sanitise_text
from tillroll.operators.joins import join_skewed
from tillroll.session import unique_name
from tillroll.sources.folders import Folder, escape_glob
from tillroll.sources.tables import store


class TokenCountCache:
    """A persistent cache of ``n_tokens`` keyed by content ``digest``, with one directory per tokenizer version.

    Appends are atomic. Concurrent jobs may share a cache: at worst both encode the same new text.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._folder = (Folder(spark, path) / f"tokenizer={tokenizer.version}").create()

    def read(self) -> DataFrame:
        reader = self._folder.spark.read.schema("digest binary, n_tokens long").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(self._folder.path))

    def append(self, counts: DataFrame) -> None:
        with (self._folder / unique_name("counts")).publishing() as staging_dir:
            counts.write.mode("append").parquet(staging_dir.path)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for the full normalised ``text`` of each row.

    Normalisation replaces null with an empty string and repairs invalid UTF-8. ``normalise`` adds custom steps,
    such as unifying line endings. The digest and the count use the same content, so cached counts are exact.
    Only distinct texts missing from the cache at ``cache_dir`` are encoded, and their counts are appended to it.
    Duplicate rows and rows with a null id are counted like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(spark, cache_dir, tokenizer)
    content = sanitise_text(normalise(F.col("text")) if normalise else "text")
    hashed_docs = docs.select("doc_id", content.alias("content")).withColumns(
        {"digest": F.unhex(F.sha2("content", 256)), "holder": F.xxhash64("doc_id")}
    )
    digests = store(
        hashed_docs.select(
            "doc_id", "digest", "holder", F.octet_length("content").alias("n_bytes")
        ),
        "digests",
    )

    misses = (
        digests.groupBy("digest")
        .agg(F.min("holder").alias("holder"))
        .join(cache.read(), "digest", "left_anti")
    )
    misses = store(misses, "misses")
    if not misses.isEmpty():
        # Salting the join key with ``holder`` spreads a large duplicate group across tasks; only one copy is encoded.
        texts = hashed_docs.join(
            misses, ["digest", "holder"], "left_semi"
        ).dropDuplicates(["digest", "holder"])
        cache.append(
            texts.select(
                "digest", _token_count(spark, tokenizer, "content").alias("n_tokens")
            )
        )

    counts = cache.read().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_skewed(digests, counts, ["digest"]).select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens"
    )


def _token_count(spark: SparkSession, tokenizer: Tokenizer, text_column: str) -> Column:
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(broadcast_tokenizer.value.encode(text)) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(count_batch_tokens, "long", text_column)
