"""Rule-based URL filtering, with a likelihood-ratio classifier for URLs that match no rule.

Accepted and rejected URLs each get a character-level variable-order Markov model. A URL's ``log_ratio`` is the
difference between its two per-character log-likelihoods. Platt scaling, fitted on the held-out ratios of all
examples, converts that into the probability that the URL would be accepted.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import PassthroughColumns
from tillroll.llm.learning import fit_logistic
from tillroll.llm.markov_ratio import MODELS, compute_log_ratios
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.workers import sanitise_text
from tillroll.operators.joins import join_skewed
from tillroll.session import shuffle_partitions
from tillroll.sources.tables import store

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    The result is empty if the URL is null or has no ``://``.
    """
    return F.translate(
        F.regexp_extract(sanitise_text(url), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(sanitise_text(url), _URL_PATTERN, 2)


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules take precedence among matches of equal length. The rules compile to a single expression, which
    suits hand-maintained lists.
    """
    host, path = F.col("host"), F.col("path")
    match_exprs = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {rule.verdict}.")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(F.when(is_match, rule_struct))
    best_match = F.coalesce(*match_exprs)
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def score_urls(urls: DataFrame, order: int = 6) -> DataFrame:
    """Return one row per distinct ``url``, with its ``log_ratio`` and its probability of being allowed as ``score``.

    The models use contexts of up to ``order`` characters and train on all distinct URLs whose ``verdict`` is allow
    or block. A URL with both verdicts counts for both classes. If either class is absent, every score is 1. A null
    URL is scored and returned as an empty string, and is excluded from training. Other columns are ignored.
    """
    label_flags = (
        F.col("url").isNotNull() & F.col("verdict").eqNullSafe(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    labelled = urls.select(
        sanitise_text("url"), *(flag.cast("int") for flag in label_flags)
    ).toDF("text", *MODELS)
    distinct_urls = labelled.groupBy("text").agg(
        *(F.max(model).alias(model) for model in MODELS)
    )
    # Each URL explodes to one row per character, so split even a small table into enough files to use all cores.
    distinct_urls = distinct_urls.repartition(
        shuffle_partitions(urls.sparkSession), F.xxhash64("text")
    )
    with scratch_tables(urls.sparkSession) as materialise:
        texts = materialise(
            distinct_urls.withColumn("text_no", F.monotonically_increasing_id()), "urls"
        )
        scored = store(
            texts.join(
                compute_log_ratios(texts, order, materialise).hint("merge"), "text_no"
            ),
            "url_ratios",
        )
    return scored.select(
        F.col("text").alias("url"),
        "log_ratio",
        _fit_platt_scaling(scored).alias("score"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    examples: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign each ``url`` the ``verdict`` of its matching rule, or else allow it if ``score`` reaches ``threshold``.

    The models train on the ``url`` and ``verdict`` of ``examples``, which defaults to the URLs that match a rule.
    ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``score`` are added, replacing columns of the same
    names. A null URL is treated as an empty string, URLs are never truncated, and duplicate rows get the same
    verdict. Rows are joined to their scores by URL, so drop any wide columns you do not need first.
    """
    passthrough = PassthroughColumns(pages, "url")
    rule_results = apply_rules(passthrough.rows, rules)
    urls = (
        rule_results
        if examples is None
        else examples.select("url", "verdict").union(
            rule_results.selectExpr("url", "NULL")
        )
    )
    scores = score_urls(urls).withColumnRenamed("url", "text")
    scored = join_skewed(
        rule_results.withColumn("text", sanitise_text("url")), scores, ["text"]
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    )
    classified = scored.withColumn("verdict", verdict)
    return passthrough.restore(
        classified, "host", "path", "rule", "verdict", "log_ratio", "score"
    )


def _fit_platt_scaling(scored: DataFrame) -> Column:
    """Return ``log_ratio`` as a Platt-scaled probability, fitted on a histogram bounded in size by the ratio range."""
    bins = (
        scored.filter("accepted + rejected > 0")
        .groupBy(F.round("held_out_ratio", 2))
        .sum(*MODELS)
    )
    ratios, accepted, rejected = (
        np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    if not (accepted.any() and rejected.any()):
        return F.lit(1.0)
    targets = (
        accepted * (accepted.sum() + 1) / (accepted.sum() + 2)
        + rejected / (rejected.sum() + 2)
    ) / (accepted + rejected)
    slope, intercept = fit_logistic(
        ratios[:, None], targets, accepted + rejected, ridge=1e-3
    ).tolist()
    return 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
