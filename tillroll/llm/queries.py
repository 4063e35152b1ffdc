"""Queries that run each operator over the full ``documents``, ``labels``, ``embeddings`` or ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import toxicity
from tillroll.llm.jaccard_join import similarity_classes
from tillroll.llm.max_score import quantise_vector, top_k_inner_products
from tillroll.llm.nearest_neighbours import GraphIndex
from tillroll.llm.packing import pack, tokenize_into_pieces
from tillroll.llm.quality import QUALITY_COLUMNS, QualityClassifier, score_quality
from tillroll.llm.sentence_pieces import SentencePieces
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.tokenizing import Tokenizer, vocabulary_path
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tillroll.session import work_folder
from tillroll.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKEN_LIMIT = 1024
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 50 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return GraphIndex.build(vectors).search(queries, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the 25% ``held_out`` split from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.ToxicityModel.train(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids`` and whether they decode to the original text."""
    tokenizer = SentencePieces(spark, vocabulary_path(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", "text", tokenizer.round_trip("text").alias("coded")
    ).selectExpr(
        "doc_id",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = coalesce(text, '') AS round_trip",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking those with three-word shingle Jaccard similarity >= 0.9."""
    return similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), ngram=3, threshold=0.9
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum in place of its ids."""
    tokenizer = Tokenizer(vocabulary_path(BYTE_TOKENIZER, tokenizer_dir))
    chunks = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on the URLs those rules match."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so priors are grouped by ``source`` and ``lang``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, QualityClassifier.train(docs, labels), host="source", path="lang"
    )
    return scored.select("doc_id", *QUALITY_COLUMNS)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 inner products of quantised embeddings for every 20th id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", *quantise_vector("embedding", scale=64)
    )
    return top_k_inner_products(
        vectors,
        vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"),
        k=20,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a digest of the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", digest
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document. Without a persistent ``cache_dir``, the cache starts empty."""
    tokenizer = Tokenizer(vocabulary_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, tokenizer, cache_dir or work_folder(spark, "token_counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
