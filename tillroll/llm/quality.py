"""Score document quality with hierarchical empirical Bayes, combining text evidence with host and path priors.

A classifier maps each text's shape features to a log-likelihood ratio. The resulting probabilities are summed by
group to give a beta posterior for each host, shrunk towards the corpus, and for each path, shrunk towards its host.
Shrinkage at each level is estimated from the between-group variance. A borderline page is therefore dropped on a
spam site but kept on a high-quality one, while the prior for a site with few pages stays close to the corpus rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_binary, to_binary
from tillroll.llm.columns import PassthroughColumns
from tillroll.llm.learning import fit_logistic, sample_labelled_docs
from tillroll.llm.text_shape import NUM_FEATURES, extract_shape_features
from tillroll.llm.workers import map_texts
from tillroll.operators.joins import find_hot_keys, join_skewed
from tillroll.sources.tables import store

QUALITY_COLUMNS = ("evidence", "host_rate", "path_rate", "score", "keep")

# Prior strength is a pseudo-count between one document and this cap, which applies when groups do not differ.
_MAX_PRIOR_STRENGTH = 1e6
_SUM_COLUMNS = ("documents", "good", "good_squared")


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on text shape features. ``base_rate`` is the fraction of good texts in the training data."""

    coefficients: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, *, max_rows: int = 100_000
    ) -> QualityClassifier:
        """Fit on up to ``max_rows`` documents whose ``labels.quality`` is 1 (good) or 0.

        If either class is missing from the sample, the classifier's evidence is always 0.
        """

        def extract_packed_features(texts: pa.Array) -> pa.Array:
            features, has_words = extract_shape_features(texts)
            return to_binary(
                features[has_words].ravel(),
                NUM_FEATURES * np.append(0, np.cumsum(has_words)),
            )

        features_col = map_texts(extract_packed_features, "binary", "text").alias(
            "features"
        )
        sample = sample_labelled_docs(docs, labels, "quality", max_rows, features_col)
        examples = sample.filter("length(features) > 0").toArrow().sort_by("text_hash")
        features = from_binary(examples["features"], float)[0].reshape(-1, NUM_FEATURES)
        targets = examples["label"].to_numpy()
        base_rate = float((targets.sum() + 1) / (len(targets) + 2))
        if targets.all() or not targets.any():
            return cls(np.zeros(NUM_FEATURES), _logit(base_rate), base_rate)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        weights = fit_logistic(
            (features - mean) / scale, targets, np.ones(len(targets)), ridge=1.0
        )
        return cls(
            weights[:-1] / scale,
            float(weights[-1] - weights[:-1] @ (mean / scale)),
            base_rate,
        )

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of good to bad for the full ``text``, or null if it has no words."""

        def compute_evidence(texts: pa.Array) -> pa.Array:
            features, has_words = extract_shape_features(texts)
            logits = (features * self.coefficients).sum(axis=1) + self.intercept
            return pa.array(logits - _logit(self.base_rate), mask=~has_words)

        return map_texts(compute_evidence, "double", text)


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: str,
    path: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``evidence``, ``host_rate``, ``path_rate``, ``score`` and ``keep`` columns.

    ``host`` and ``path`` name the two grouping columns, such as a site and the first segment of the URL path.
    ``score`` is the posterior probability of being good, and ``keep`` is true if it is at least ``threshold``.
    ``host_rate`` and ``path_rate`` are leave-one-out priors over ``docs``, so a row's own evidence is not counted
    twice. Duplicate rows are counted separately.

    A null host or path forms its own group. A null or blank text has null evidence, scores 0, and is excluded from
    the priors. Input columns are preserved unless their names collide with the five added columns. The texts are
    scanned twice and are not shuffled as long as the path table fits within Spark's broadcast threshold.
    """
    passthrough = PassthroughColumns(docs, "text")
    internal_names = dict(zip(docs.columns, passthrough.rows.columns))
    site_key = F.struct(
        F.col(internal_names[host]).alias("host"),
        F.col(internal_names[path]).alias("path"),
    )
    keyed_docs = passthrough.rows.withColumn("site", site_key)
    doc_prob = _posterior(F.col("evidence"), F.lit(classifier.base_rate))

    doc_evidence = keyed_docs.select(
        "site", classifier.evidence("text").alias("evidence")
    ).withColumn("good", doc_prob)
    agg_exprs = (F.count("good"), F.sum("good"), F.sum(F.col("good") ** 2))
    path_stats = store(
        doc_evidence.groupBy("site")
        .agg(F.count("*"), *agg_exprs)
        .toDF("site", "rows", *_SUM_COLUMNS)
        .fillna(0),
        "paths",
    )
    site_stats, corpus_rate, host_strength, path_strength = _fit_priors(
        path_stats, classifier.base_rate
    )

    joined = join_skewed(
        keyed_docs,
        site_stats,
        ["site"],
        hot=find_hot_keys(site_stats, ["site"], "rows"),
    )
    scored = joined.withColumn("evidence", classifier.evidence("text"))

    def compute_leave_one_out_rate(
        sum_col: str, count_col: str, prior: Column | float, strength: float
    ) -> Column:
        other_count = F.col(count_col) - F.col("evidence").isNotNull().cast("int")
        return _shrink_to_prior(
            F.col(sum_col) - F.coalesce(doc_prob, F.lit(0.0)),
            other_count,
            prior,
            strength,
        )

    scored = (
        scored.withColumn(
            "host_rate",
            compute_leave_one_out_rate(
                "host_good", "host_documents", corpus_rate, host_strength
            ),
        )
        .withColumn(
            "path_rate",
            compute_leave_one_out_rate(
                "good", "documents", F.col("host_rate"), path_strength
            ),
        )
        .withColumn(
            "score",
            F.coalesce(_posterior(F.col("evidence"), F.col("path_rate")), F.lit(0.0)),
        )
        .withColumn("keep", F.col("score") >= threshold)
    )
    return passthrough.restore(scored, *QUALITY_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: str,
    path: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``keep``, with their original columns."""
    passthrough = PassthroughColumns(docs, "text", host, path)
    return passthrough.restore(
        score_quality(passthrough.rows, classifier, host, path, threshold).filter(
            "keep"
        )
    )


def _fit_priors(
    path_stats: DataFrame, base_rate: float
) -> tuple[DataFrame, float, float, float]:
    """Return ``path_stats`` joined with host totals, the corpus rate, and the host and path prior strengths."""
    path_stats = path_stats.withColumn("host", F.struct("site.host"))
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"), *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    doc_count, good_sum = host_stats.agg(F.sum("documents"), F.sum("good")).first()
    corpus_rate = ((good_sum or 0) + 2 * base_rate) / ((doc_count or 0) + 2)
    host_strength = _estimate_prior_strength(host_stats, F.lit(corpus_rate), F.lit(0.0))

    host_sums = host_stats.selectExpr(
        "host", "documents AS host_documents", "good AS host_good"
    )
    site_stats = store(
        join_skewed(
            path_stats,
            host_sums,
            ["host"],
            hot=find_hot_keys(host_stats, ["host"], "paths"),
        ).drop("host"),
        "sites",
    )
    other_count = F.col("host_documents") - F.col("documents")
    host_rate = _shrink_to_prior(
        F.col("host_good") - F.col("good"), other_count, corpus_rate, host_strength
    )
    return (
        site_stats,
        corpus_rate,
        host_strength,
        _estimate_prior_strength(
            site_stats, host_rate, 1 / (other_count + host_strength + 1)
        ),
    )


def _estimate_prior_strength(
    group_stats: DataFrame, parent_rate: Column, parent_uncertainty: Column
) -> float:
    """Estimate the pseudo-count of the parent rate from the intraclass correlation.

    Uses the method of moments for a beta-binomial. ``parent_uncertainty`` is the correlation caused by uncertainty
    in the parent rate alone. Groups are weighted roughly equally, so one large site cannot dominate the estimate.
    """
    doc_count = F.col("documents")
    good_sum = F.col("good")
    deviation = good_sum - doc_count * parent_rate
    sum_sq_deviations = (
        F.col("good_squared") - 2 * parent_rate * good_sum + doc_count * parent_rate**2
    )
    covariance = (deviation**2 - sum_sq_deviations) / (doc_count * (doc_count - 1.0))
    variance = parent_rate * (1 - parent_rate)
    weight = (doc_count - 1) / (doc_count + 10)
    excess_cov, max_excess_cov = (
        group_stats.filter("documents > 1")
        .agg(
            F.sum(weight * (covariance - variance * parent_uncertainty)),
            F.sum(weight * variance * (1 - parent_uncertainty)),
        )
        .first()
    )
    return (
        min(max(max_excess_cov / excess_cov - 1, 1.0), _MAX_PRIOR_STRENGTH)
        if excess_cov and excess_cov > 0
        else _MAX_PRIOR_STRENGTH
    )


def _shrink_to_prior(
    good_sum: Column, doc_count: Column, prior: Column | float, strength: float
) -> Column:
    rate = (good_sum + strength * prior) / (doc_count + strength)
    return F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))


def _posterior(evidence: Column, prior: Column) -> Column:
    return prior / (prior + (1 - prior) * F.exp(-evidence))


def _logit(rate: float) -> float:
    return float(np.log(rate / (1 - rate)))
