"""Test the toxicity, quality and URL filters for held-out accuracy. All texts, insults and URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, create_documents_df
from tests.support import bag
from tillroll.llm.quality import QualityClassifier, drop_low_quality, score_quality
from tillroll.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, classify_urls

INSULTS = ["zorblax", "quiggwump", "vyxtrosh"]


def generate_toxic_text(
    rng: random.Random, insults: list[str], num_words: int = 100
) -> str:
    words = [
        *generate_prose(rng, num_words).split(),
        *rng.choices(insults, k=num_words // 25),
    ]
    return " ".join(rng.sample(words, len(words)))


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(20, 120)).split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            f"{words[0]} " * len(words),
        ]
    )


def create_labels_df(spark, label_col: str, values: list):
    return spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(values)), label_col: pa.array(values, pa.int32())}
        )
    )


@pytest.fixture(scope="module")
def toxicity_examples(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_prose(rng, rng.randint(5, 200))
            if doc_id % 6
            else generate_toxic_text(rng, INSULTS)
        )
        for doc_id in range(400)
    ]
    labels = [int(doc_id % 6 == 0) for doc_id in range(400)] + [0, 0, None, 7]
    return create_documents_df(
        spark, enumerate(texts + EDGE_CASE_TEXTS), label=["clashes"]
    ), create_labels_df(spark, "toxic", labels)


@pytest.fixture(scope="module")
def toxicity(toxicity_examples) -> ToxicityModel:
    return ToxicityModel.train(*toxicity_examples)


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(toxicity):
    rng = random.Random(2)

    def compute_flagged_rate(generate_text) -> float:
        return np.mean(
            toxicity.chances(pa.array([generate_text() for _ in range(200)]))
            >= THRESHOLD
        )

    assert (
        compute_flagged_rate(lambda: generate_prose(rng, rng.randint(1, 300))) <= 0.01
    )
    assert compute_flagged_rate(lambda: generate_toxic_text(rng, INSULTS)) >= 0.99
    assert (
        compute_flagged_rate(
            lambda: generate_toxic_text(rng, ["ZORBLAXX", "kwiggwump!", "vyxtrossh"])
        )
        >= 0.9
    )


def test_toxicity_model_scores_each_full_text_independently(spark, toxicity):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000) + " zorblax" * 1_500,
        "same",
        "same",
    ]
    docs = create_documents_df(spark, ((None, text) for text in texts), score=["mine"])
    unbatched_scores = [toxicity.chances(pa.array([text or ""]))[0] for text in texts]
    assert [
        score for (score,) in docs.select(toxicity.score("text")).collect()
    ] == unbatched_scores
    assert bag(drop_toxic(docs, toxicity)) == Counter(
        (None, text, "mine") for text in [*EDGE_CASE_TEXTS, "same", "same"]
    )


def test_training_is_independent_of_ids_and_partitioning(toxicity_examples, toxicity):
    docs, labels = (
        df.withColumn("doc_id", 1_000 - F.col("doc_id")).repartition(5)
        for df in toxicity_examples
    )
    assert np.array_equal(
        ToxicityModel.train(docs, labels.union(labels)).embeddings, toxicity.embeddings
    )


def test_model_trained_without_toxic_examples_flags_nothing(toxicity_examples):
    docs, labels = toxicity_examples
    assert (
        ToxicityModel.train(docs, labels.filter("toxic = 0"), max_rows=20)
        .chances(pa.array(INSULTS))
        .max()
        < 0.01
    )


def test_quality_filter_drops_held_out_low_quality_text_and_keeps_prose(spark):
    rng = random.Random(4)
    texts = [
        (
            generate_low_quality_text(rng)
            if doc_id % 5 == 0
            else generate_prose(rng, rng.randint(3, 300))
        )
        for doc_id in range(700)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, generate_prose(rng, 400)),
        (701, None),
        (702, " \n"),
    ]
    docs = create_documents_df(
        spark, rows, source=["a", "b", None], lang=["en", None], keep=["mine"], site=[0]
    )
    classifier = QualityClassifier.train(
        docs,
        create_labels_df(
            spark, "quality", [int(doc_id % 5 > 0) for doc_id in range(300)]
        ),
    )
    filtered_df = drop_low_quality(docs, classifier, "source", "lang")
    assert filtered_df.columns == docs.columns
    expected_ids = [doc_id for doc_id in range(700) if doc_id % 5] + [1, None]
    assert bag(filtered_df, "doc_id", "keep") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )
    evidence_rows = (
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        .select(classifier.evidence("text"))
        .collect()
    )
    assert [
        evidence is not None and math.isfinite(evidence)
        for (evidence,) in evidence_rows
    ] == [False] * 3 + [True] * 5


class StubClassifier:
    """Classifier stub that parses each text as its log-likelihood ratio."""

    base_rate = 0.5

    def evidence(self, text_col):
        return F.col(text_col).cast("double")


def test_site_priors_resolve_ambiguous_documents_and_sparse_sites_shrink_to_corpus_mean(
    spark,
):
    def make_pages(host: str, path: str, num_good: int, num_bad: int) -> list[tuple]:
        return [
            (host, path, text) for text in ["8"] * num_good + ["-8"] * num_bad + ["0"]
        ]

    rng = random.Random(5)
    rows = make_pages("good", "/", 190, 10) + make_pages("spam", "/", 10, 190)
    rows += make_pages("sparse", "/", 0, 1) + make_pages("new", "/", 0, 0)
    rows += (
        make_pages("mixed", "/blog", 280, 20)
        + make_pages("mixed", "/ads", 5, 95)
        + make_pages("mixed", "/new", 0, 0)
    )
    for i in range(60):
        num_good = rng.randint(5, 19)
        rows += make_pages(f"host {i}", "/a", num_good, 20 - num_good) + make_pages(
            f"host {i}", "/b", num_good - 4, 24 - num_good
        )
    docs = spark.createDataFrame(rows, "host string, path string, text string")
    scored_rows = score_quality(docs, StubClassifier(), "host", "path").collect()

    ambiguous_scores = {
        row.host + row.path: row.score for row in scored_rows if row.text == "0"
    }
    corpus_mean = np.mean([1 / (1 + math.exp(-float(text))) for *_, text in rows])
    assert ambiguous_scores["new/"] == pytest.approx(corpus_mean, abs=0.001)
    assert (
        ambiguous_scores["spam/"]
        < 0.1
        < corpus_mean - 0.2
        < ambiguous_scores["sparse/"]
        < corpus_mean
        < 0.9
        < ambiguous_scores["good/"]
    )
    assert (
        ambiguous_scores["mixed/ads"]
        < 0.5
        < corpus_mean
        < ambiguous_scores["mixed/new"]
        < ambiguous_scores["mixed/blog"]
    )
    assert all(row.keep == (row.text == "8") for row in scored_rows if row.text != "0")


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule(ALLOW, "com"),
        Rule(BLOCK, "example.com", "/en/"),
        Rule(ALLOW, "www.example.com", "/en/"),
    ]
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://xwww.example.com/en/": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?u=http://example.com/en/": ("example.com", "", None, None),
        "a/b://É.example.com:80/en/\nx": ("É.example.com:80", "/en/\nx", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        spark.createDataFrame([(url,) for url in expected], "url string"), rules
    )
    assert {url: tuple(rest) for url, *rest in result_df.collect()} == expected


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    rng = random.Random(6)
    topics = {
        ALLOW: ["garden", "history", "recipe", "library"],
        BLOCK: ["casino", "pills", "jackpot", "w1n-big"],
    }

    def generate_url(verdict: str, domain: str) -> str:
        return f"https://{domain}/{'/'.join(rng.choices(topics[verdict], k=rng.randint(2, 6)))}/{rng.randrange(999)}"

    matched = [
        (generate_url(verdict, f"{verdict[0]}.example"), verdict)
        for verdict in topics
        for _ in range(150)
    ]
    unmatched = [
        (generate_url(verdict, "c.example"), verdict)
        for verdict in topics
        for _ in range(50)
    ]
    edge_cases = [
        (generate_url(BLOCK, "a.example"), ALLOW),
        ("https://c.example/" + "casino/" * 9_000, BLOCK),
        unmatched[0],
    ]
    pages_df = spark.createDataFrame(
        [*matched, *unmatched, *edge_cases, (None, None), ("", None)],
        "url string, accepted string",
    )
    rules = [Rule(ALLOW, "a.example"), Rule(BLOCK, "b.example")]
    classified_rows = classify_urls(
        pages_df.withColumn("host", F.lit(0)), rules
    ).collect()
    assert Counter(
        (row.url, row.verdict) for row in classified_rows if row.url
    ) == Counter([*matched, *unmatched, *edge_cases])
    blank_url_rows = {row.url: row for row in classified_rows if not row.url}
    assert (
        len(classified_rows) == pages_df.count()
        and blank_url_rows[None][1:] == blank_url_rows[""][1:]
        and 0 < blank_url_rows[""].score < 1
    )


def test_scores_are_calibrated_for_uninformative_urls(spark):
    rng = random.Random(7)
    rows = [
        (f"https://a.example/{rng.randrange(10**9)}", rng.choice([ALLOW] * 4 + [BLOCK]))
        for _ in range(2_500)
    ]
    train_df = spark.createDataFrame(rows[:2_000], "url string, verdict string")
    held_out_df = spark.createDataFrame(rows[2_000:], "url string, verdict string")
    scores = [row.score for row in classify_urls(held_out_df, [], train_df).collect()]
    assert 0.7 < np.quantile(scores, 0.05) and np.quantile(scores, 0.95) < 0.9
    assert bag(
        classify_urls(held_out_df, [Rule(BLOCK, "b.example")]), "verdict"
    ) == Counter({(ALLOW,): 500})
