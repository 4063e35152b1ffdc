"""A fastText-style toxicity classifier: averaged character n-gram embeddings followed by a linear softmax.

A misspelt insult shares most of its n-grams with the correct spelling, so their embeddings are similar. As in
a pruned fastText model, only discriminative n-grams get an embedding. All others map to the zero vector and
only add to the denominator of the average, which keeps the model from overfitting its training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    byte_offsets,
    from_binary,
    concat_ranges,
    iter_batch_slices,
    to_binary,
)
from tillroll.llm.learning import sample_labelled_docs, sigmoid
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.subwords import BUCKET_BITS, subword_buckets
from tillroll.llm.workers import map_texts, prepare_workers

THRESHOLD = 0.3

# Critical value of the likelihood-ratio statistic at p = 0.001.
_MIN_ASSOCIATION = 10.83
# Smooth each bag's average with this many neutral n-grams, so one unusual word cannot dominate a short text.
_NEUTRAL_GRAMS = 200
# Insults are a small fraction of a text. Scale averages by this factor to keep the embeddings near unit length.
_AVERAGE_SCALE = 1000
_MINIBATCH_SIZE = 256
_BAG_BYTES = 2**19
_BAG_ENTRY_DTYPE = np.dtype([("slot", "<u4"), ("share", "<f4")])


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has a row per entry of ``buckets``. ``output`` and ``bias`` give the (clean, toxic) logits."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 20_000,
        max_ngrams: int = 8192,
        max_entries: int = 4_000_000,
        dimensions: int = 8,
        steps: int = 500,
        learning_rate: float = 0.05,
        sparsity: float = 0.1,
    ) -> ToxicityModel:
        """Fit on the full texts of up to ``max_rows`` documents whose ``labels.toxic`` is 1 or 0.

        Spark counts the n-grams and builds the bags. The vocabulary is the ``max_ngrams`` most discriminative
        n-grams, truncated to at most ``max_entries`` bag entries to bound the data collected to the driver.
        ``sparsity`` shrinks the embeddings of the less discriminative ones. If a class has no examples, every
        text scores the base rate.
        """
        prepare_workers(docs.sparkSession)
        with scratch_tables(docs.sparkSession) as materialise:
            sample = materialise(
                sample_labelled_docs(docs, labels, "toxic", max_rows, "text"), "sample"
            )
            vocabulary = _select_toxic_buckets(sample, max_ngrams)
            vocabulary = vocabulary.filter(
                np.cumsum(vocabulary["texts"].to_numpy()) <= max_entries
            )
            buckets = vocabulary["bucket"].to_numpy()
            association = vocabulary["association"].to_numpy()
            bag = map_texts(
                lambda texts: _build_ngram_bags(texts, buckets), "binary", "text"
            )
            examples = (
                sample.select("text_hash", "label", bag.alias("bag"))
                .toArrow()
                .sort_by("text_hash")
            )

        targets = examples["label"].to_numpy()
        rng = np.random.default_rng(0)
        model = cls(
            buckets,
            embeddings=rng.normal(0, 0.01, (len(buckets), dimensions)),
            output=rng.normal(0, 0.3, (dimensions, 2)),
            bias=np.log(np.bincount(targets, minlength=2) + [1, 0.1]),
        )
        if len(buckets):
            shrinkage = sparsity * association.max() / association / len(targets)
            model._descend(
                examples,
                shrinkage,
                np.linspace(learning_rate, 0, steps, endpoint=False),
                rng,
            )
        return model

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is toxic. A null text or one with no words scores as neutral."""
        return map_texts(lambda texts: pa.array(self.chances(texts)), "double", text)

    def chances(self, texts: pa.Array) -> np.ndarray:
        # Averaging and the output layer are both linear, so apply the layer to each embedding up front.
        logit_weights = np.append(
            0, self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        slot_lookup = _build_slot_lookup(self.buckets)
        logit_sums, ngram_counts = np.zeros((2, len(texts)))
        for rows, buckets in subword_buckets(texts):
            slots = slot_lookup[buckets]
            in_vocabulary = np.flatnonzero(slots)
            logit_sums += np.bincount(
                rows[in_vocabulary], logit_weights[slots[in_vocabulary]], len(texts)
            )
            ngram_counts += np.diff(
                np.searchsorted(rows, np.arange(len(texts) + 1, dtype=rows.dtype))
            )
        return sigmoid(
            logit_sums * _AVERAGE_SCALE / (ngram_counts + _NEUTRAL_GRAMS)
            + self.bias[1]
            - self.bias[0]
        )

    def _descend(
        self,
        examples: pa.Table,
        shrinkage: np.ndarray,
        learning_rates: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimise the softmax loss with Adam, updating the embeddings and the output layer jointly."""
        (entries, offsets), targets = (
            from_binary(examples["bag"], _BAG_ENTRY_DTYPE),
            examples["label"].to_numpy(),
        )
        parameters = (self.embeddings, self.output, self.bias)
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        for step, rate in enumerate(learning_rates, 1):
            batch_indices = rng.integers(len(targets), size=_MINIBATCH_SIZE)
            sizes = offsets[batch_indices + 1] - offsets[batch_indices]
            batch_entries = entries[concat_ranges(offsets[batch_indices], sizes)]
            features = np.zeros((len(batch_indices), len(self.buckets)), np.float32)
            features[
                np.repeat(np.arange(len(batch_indices)), sizes),
                batch_entries["slot"] - 1,
            ] = batch_entries["share"]
            gradients = self._gradients(features, targets[batch_indices], shrinkage)
            for parameter, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                parameter -= (
                    rate
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )

    def _gradients(
        self, features: np.ndarray, targets: np.ndarray, shrinkage: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden = features @ self.embeddings.astype(np.float32)
        logits = hidden @ self.output + self.bias
        errors = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - np.eye(2)[targets]
        ) / len(targets)
        directions = self.embeddings / (
            np.linalg.norm(self.embeddings, axis=1, keepdims=True) + 0.01
        )
        return (
            features.T @ (errors @ self.output.T).astype(np.float32)
            + shrinkage[:, None] * directions,
            hidden.T @ errors + shrinkage.min() * self.output,
            errors.sum(axis=0),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. Scoring is per row, with no shuffle."""
    return docs.filter(model.score("text") < threshold)


def _select_toxic_buckets(sample: DataFrame, limit: int) -> pa.Table:
    """Return the buckets overrepresented in toxic texts, by descending likelihood-ratio ``association``."""
    text_count, toxic_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_document_frequencies, "bucket int, texts int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    present = (F.col("toxic"), F.col("texts"))
    absent = (toxic_count - F.col("toxic"), text_count - F.col("texts"))
    association = 2 * (
        log_likelihood(*present)
        + log_likelihood(*absent)
        - log_likelihood(F.lit(toxic_count), F.lit(text_count))
    )
    return (
        counts.filter(F.col("toxic") * text_count > F.col("texts") * toxic_count)
        .withColumn("association", association)
        .filter(F.col("association") >= _MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "bucket")
        .limit(limit)
        .toArrow()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's document frequency within a partition, over all texts and over toxic texts."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for batch_slice in iter_batch_slices(byte_offsets(batch["text"]), _BAG_BYTES):
            ngrams = subword_buckets(batch["text"][batch_slice])
            keys = [
                row.astype(np.int64) << BUCKET_BITS | bucket for row, bucket in ngrams
            ]
            row, bucket = np.divmod(
                np.unique_counts(np.concatenate(keys)).values, 1 << BUCKET_BITS
            )
            np.add.at(
                doc_freqs.ravel(),
                batch["label"][batch_slice].to_numpy()[row] << BUCKET_BITS | bucket,
                np.int32(1),
            )
    seen = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": seen,
            "texts": doc_freqs[0, seen] + doc_freqs[1, seen],
            "toxic": doc_freqs[1, seen],
        }
    )


def _build_slot_lookup(buckets: np.ndarray) -> np.ndarray:
    """Map each bucket to its 1-based vocabulary index, or to 0 if it is out of vocabulary."""
    slots = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(len(buckets)))
    slots[buckets] = np.arange(1, len(buckets) + 1)
    return slots


def _build_ngram_bags(texts: pa.Array, buckets: np.ndarray) -> pa.Array:
    """Encode each text as a bag of in-vocabulary n-grams, with their weights in the text's average embedding."""
    slot_lookup = _build_slot_lookup(buckets)
    ngram_counts = np.zeros(len(texts))
    key_batches = []
    for rows, ngram_buckets in subword_buckets(texts):
        ngram_counts += np.bincount(rows, minlength=len(texts))
        key_batches.append(
            (rows.astype(np.int64) << 32 | slot_lookup[ngram_buckets])[
                slot_lookup[ngram_buckets] > 0
            ]
        )
    keys, counts = np.unique(np.concatenate(key_batches), return_counts=True)
    rows, slots = np.divmod(keys, 1 << 32)
    entries = np.rec.fromarrays(
        [slots, counts * _AVERAGE_SCALE / (ngram_counts[rows] + _NEUTRAL_GRAMS)],
        dtype=_BAG_ENTRY_DTYPE,
    )
    return to_binary(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))
