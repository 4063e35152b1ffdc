"""Log-likelihood ratio of two variable-order character Markov models, stored as DataFrames.

Every n-gram in the training examples is counted without pruning, so the models grow with the input and are never
collected to the driver. Witten-Bell interpolation is computed once per distinct n-gram, from the lowest order up.
No window partition or join key in that step has more rows than the alphabet size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.graph import CheckpointFn

MODELS = ("accepted", "rejected")
MAX_BROADCAST_NGRAMS = 100_000

START, END = "\x02", "\x03"
# Logarithms are summed as fixed-point integers at this scale, so the result does not depend on row order.
_UNITS_PER_NAT = 10**7


def compute_log_ratios(
    texts: DataFrame,
    order: int,
    checkpoint: CheckpointFn,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Score each ``text`` with models trained on the rows selected by the 0/1 flags ``accepted`` and ``rejected``.

    ``texts`` must be materialised and have a unique ``text_no``. Returns one row per text, where ``log_ratio`` is the
    log-likelihood difference per character, including the end marker. ``held_out_ratio`` is the leave-one-out version:
    each character of a training example is excluded from the counts in turn, to estimate the score of unseen text.

    N-grams with a relative frequency of at least ``1 / broadcast_grams`` are broadcast, so at most ``broadcast_grams``
    qualify. The rest use a shuffle join and cannot be hot keys. The split does not affect the result.
    """
    occurrences = _places(texts, order)
    counts = checkpoint(_count_ngrams(occurrences, order), "gram_counts")
    unigrams = counts.filter("length(gram) = 1")
    num_known_chars, total_occurrences = unigrams.selectExpr(
        "count_if(accepted + rejected > 0)", "sum(places)"
    ).first()
    weights = _compute_smoothed_probabilities(
        counts, order, alphabet=num_known_chars + 1
    ).select(
        "gram",
        (F.col("places") >= (total_occurrences or 0) / broadcast_grams).alias(
            "is_frequent"
        ),
        _fixed_point_log_ratio("accepted_chance", "rejected_chance").alias("ratio"),
        *(
            _fixed_point_log_ratio(f"{model}_chance", f"{model}_held_out").alias(
                f"{model}_gain"
            )
            for model in MODELS
        ),
    )
    weights = checkpoint(weights, "gram_weights")

    frequent = F.broadcast(weights.filter("is_frequent"))
    rare = weights.filter("NOT is_frequent").hint("merge")
    weighted = occurrences.join(frequent, "gram").unionByName(
        occurrences.join(frequent, "gram", "left_anti").join(rare, "gram")
    )
    held_out_ratio = F.expr(
        "ratio - accepted * accepted_gain + rejected * rejected_gain"
    )
    normaliser = F.count("*") * _UNITS_PER_NAT
    return weighted.groupBy("text_no").agg(
        (F.sum("ratio") / normaliser).alias("log_ratio"),
        (F.sum(held_out_ratio) / normaliser).alias("held_out_ratio"),
    )


def _places(texts: DataFrame, order: int) -> DataFrame:
    """Explode texts into one row per character or end marker. ``gram`` includes the ``order`` preceding characters."""
    padded = F.concat(F.lit(START * order), "text", F.lit(END))
    ngrams = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{order + 1}}}))."))
    return texts.select("text_no", *MODELS, F.explode(ngrams).alias("gram"))


def _count_ngrams(occurrences: DataFrame, order: int) -> DataFrame:
    """Count n-grams of every length per model, along with each context's total and distinct successor counts."""
    sums = [F.sum(name).alias(name) for name in ("places", *MODELS)]
    max_order_counts = (
        occurrences.withColumn("places", F.lit(1)).groupBy("gram").agg(*sums)
    )
    suffixes = F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 2)))
    )
    context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))
    totals = {f"{model}_total": F.sum(model).over(context_window) for model in MODELS}
    successor_counts = {
        f"{model}_followers": F.count_if(F.col(model) > 0).over(context_window)
        for model in MODELS
    }
    return (
        max_order_counts.withColumn("gram", suffixes)
        .groupBy("gram")
        .agg(*sums)
        .withColumns(totals | successor_counts)
    )


def _compute_smoothed_probabilities(
    counts: DataFrame, order: int, alphabet: int
) -> DataFrame:
    """Return the n-grams with ``order`` characters of context, and each model's probability of the last character."""
    column_specs = {f"{model}_chance": (model, 0) for model in MODELS} | {
        f"{model}_held_out": (model, 1) for model in MODELS
    }
    ngrams = counts.filter(F.length("gram") == order + 1)
    if order:
        lower_order = _compute_smoothed_probabilities(
            counts, order - 1, alphabet
        ).select(F.col("gram").alias("ending"), *column_specs)
        ngrams = ngrams.withColumn("ending", F.right("gram", F.lit(order))).join(
            lower_order.hint("merge"), "ending"
        )
    else:
        ngrams = ngrams.withColumns(dict.fromkeys(column_specs, F.lit(1 / alphabet)))
    return ngrams.withColumns(
        {
            name: _interpolate_probability(name, *spec)
            for name, spec in column_specs.items()
        }
    )


def _interpolate_probability(
    backoff_column: str, model: str, num_held_out: int
) -> Column:
    """Apply Witten-Bell interpolation. Unseen contexts back off to the lower-order probability, so the order varies."""
    excluded = f"least({model}, {num_held_out})"
    count = f"({model} - {excluded})"
    total = f"({model}_total - {excluded})"
    successors = f"({model}_followers - int({model} > 0 AND {count} = 0))"
    return F.expr(
        f"if({successors} > 0, ({count} + {successors} * {backoff_column}) / ({total} + {successors}), {backoff_column})"
    )


def _fixed_point_log_ratio(numerator: str, denominator: str) -> Column:
    return F.rint(F.log(F.col(numerator) / F.col(denominator)) * _UNITS_PER_NAT).cast(
        "long"
    )
