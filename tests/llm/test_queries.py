"""Test the corpus queries and pipeline on full and empty tables."""

import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, create_documents_df
from tests.support import assert_same_rows, bag
from tillroll.llm import queries, queries_sql
from tillroll.llm.substring_dedup import remove_repeated_passages

TABLES = ("documents", "labels", "embeddings", "pages")
QUERIES = (
    corpus_pipeline.run,
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.sentence_piece_ids,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.quality_scores,
    queries.top_inner_products,
    queries.repeated_passages,
    queries.document_token_counts,
)


def read(dataset, name: str) -> pa.Table:
    return pq.read_table(f"{dataset.path}/{name}.parquet")


def write(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.repeated_passages,
        queries.top_inner_products,
    ],
)
def test_query_matches_reference_sql(spark, medium, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.register(name, read(medium, name))
    assert_same_rows(
        query(spark, medium.path),
        pa.table(connection.sql(getattr(queries_sql, query.__name__.upper()))),
    )


def test_empty_tables_produce_empty_results(spark, small, tmp_path):
    folder = write(tmp_path, **{name: read(small, name)[:0] for name in TABLES})
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, folder).collect(), QUERIES)
        ) == [[]] * len(QUERIES)


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, large):
    table = read(large, "embeddings")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rankings = np.argsort(-vectors[ids % 50 == 0] @ vectors.T)
    expected = {
        (query_id, vec_id)
        for query_id, ranking in zip(ids[ids % 50 == 0], rankings)
        for vec_id in ids[ranking[1:6]]
    }
    actual = bag(queries.nearest_embeddings(spark, large.path), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.9 * len(
        expected
    )


def test_toxicity_predictions_are_accurate_without_label_leakage(
    spark, large, tmp_path
):
    labels = read(large, "labels").to_pandas().set_index("doc_id")
    held_out_ids = [
        doc_id for doc_id in labels.index if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    scores = queries.toxicity_scores(spark, large.path).toPandas().set_index("doc_id")
    y_true = labels.toxic[held_out_ids]
    y_pred = scores.predicted[held_out_ids]
    assert scores.held_out[held_out_ids].all()
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.9

    labels.loc[held_out_ids, "toxic"] = 1 - y_true
    flipped_labels_dir = write(
        tmp_path,
        documents=read(large, "documents"),
        labels=pa.table(labels.reset_index()),
    )
    rerun_scores = (
        queries.toxicity_scores(spark, flipped_labels_dir)
        .toPandas()
        .set_index("doc_id")
    )
    assert rerun_scores.sort_index().equals(scores.sort_index())


def test_sentence_piece_round_trips_every_document(spark, small):
    assert bag(queries.sentence_piece_ids(spark, small.path), "round_trip") == {
        (True,): len(read(small, "documents"))
    }


def test_token_counts_and_checksums_match_reference_tokenizer(
    spark, small, library_ids
):
    token_ids_by_doc = {
        row["doc_id"]: library_ids(row["text"])
        for row in read(small, "documents").to_pylist()
    }
    counts = bag(
        queries.document_token_counts(spark, small.path),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    assert counts == Counter(
        (doc_id, len(token_ids), len(token_ids) > 1024)
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    pieces = queries.packed_sequences(spark, small.path).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in token_ids_by_doc.values()
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array([*token_ids_by_doc[piece.doc_id], 0], "<u4")[piece.start :][
                : piece.length
            ]
        )


def test_each_pipeline_stage_removes_its_injected_bad_data(
    spark, medium, library_ids, tmp_path
):
    documents, labels = read(medium, "documents"), read(medium, "labels")
    labelled_rows = (
        documents.join(labels, "doc_id", join_type="inner")
        .sort_by("doc_id")
        .to_pylist()
    )
    clean_texts = [
        row["text"]
        for row in labelled_rows
        if (row["quality"], row["toxic"], row["lang"]) == (1, 0, "en")
    ]
    rng = random.Random(1)
    vocabulary = " ".join(clean_texts).split()
    original, other = (" ".join(rng.choices(vocabulary, k=300)) for _ in range(2))
    # Synthetic documents: one clean, one for each of the four cleaning stages, an exact duplicate and a null.
    injected_texts = {
        -9: original,
        -8: other.replace(" ", "!! ").upper(),
        -7: " ".join(rng.choices(vocabulary, k=200)) + " idiot moron stupid loser scum",
        -6: apply_random_edits(rng, original, 2),
        -5: f"{other}\n{' '.join(original.split()[100:160])}",
        -4: original,
        -3: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in injected_texts.items()
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(rows, documents.schema)]
    )
    for conflicting_col in ("score", "keep", "n_removed", "component_id", "block"):
        documents = documents.append_column(
            conflicting_col, pa.repeat("mine", len(documents))
        )
    pieces_df = corpus_pipeline.run(
        spark, write(tmp_path / "in", documents=documents, labels=labels), str(tmp_path)
    )

    stage_outputs = [
        pq.read_table(tmp_path / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.schema.equals(documents.schema) for output in stage_outputs)
    retained_ids = [
        set(output["doc_id"].to_pylist()) & injected_texts.keys()
        for output in stage_outputs
    ]
    assert retained_ids == [{-9, -7, -6, -5, -4}, {-9, -6, -5, -4}, {-9, -5}, {-9, -5}]
    final_docs = {
        row["doc_id"]: (row["text"], row["n_chars"], row["score"])
        for row in stage_outputs[-1].to_pylist()
    }
    assert (final_docs[-9], final_docs[-5]) == (
        (original, len(original), "mine"),
        (f"{other}\n", len(other) + 1, "mine"),
    )
    assert bag(pieces_df.groupBy("doc_id").sum("length")) == Counter(
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, (text, *_) in final_docs.items()
    )
    clean_ids = {
        row["doc_id"]
        for row in labelled_rows
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    assert len(clean_ids & set(stage_outputs[1]["doc_id"].to_pylist())) >= 0.98 * len(
        clean_ids
    )


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    docs = create_documents_df(
        spark, ((doc_id, f"a b c {doc_id}") for doc_id in range(40))
    )
    deduped_df = remove_repeated_passages(
        docs.mapInArrow(fail_first_attempt, docs.schema), window=3
    ).select("doc_id", "text")
    expected = [(0, "a b c 0"), *((doc_id, str(doc_id)) for doc_id in range(1, 40))]
    assert bag(deduped_df.mapInArrow(fail_first_attempt, deduped_df.schema)) == Counter(
        expected
    )
