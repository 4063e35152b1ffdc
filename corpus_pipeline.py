"""Pipeline from raw documents to packed training sequences: two filters, two deduplication stages, then packing.

Each stage takes ``(spark, docs, sf_dir)``. The classifiers are trained on the ``documents`` and ``labels`` tables
in ``sf_dir`` and applied to ``docs``. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import PassthroughColumns
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.packing import pack, tokenize_into_pieces
from tillroll.llm.quality import QualityClassifier, drop_low_quality
from tillroll.llm.queries import (
    BYTE_TOKENIZER,
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_corpus_table,
)
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.tokenizing import Tokenizer, vocabulary_path
from tillroll.llm.toxicity import ToxicityModel, drop_toxic
from tillroll.sources.tables import store

PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality given their source and language, including null and blank texts."""
    return drop_low_quality(
        docs,
        QualityClassifier.train(*_read_documents_and_labels(spark, sf_dir)),
        host="source",
        path="lang",
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are scored as neutral."""
    return drop_toxic(
        docs, ToxicityModel.train(*_read_documents_and_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, ngram=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in its first document. Drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null text, are unchanged.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    deduped_df = remove_repeated_passages(passthrough.rows, PASSAGE_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return passthrough.restore(deduped_df.withColumn("n_chars", n_chars))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a packed sequence.

    A null text produces only the end-of-document token.
    """
    pieces_df = tokenize_into_pieces(
        docs,
        Tokenizer(vocabulary_path(BYTE_TOKENIZER)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name, output_dir)
    return docs


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(
        spark, sf_dir, "labels"
    )
