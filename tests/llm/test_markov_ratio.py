"""Test the DataFrame-based Markov models against a dict-based reference that recomputes counts for each character."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.support import bag
from tillroll.llm.markov_ratio import END, START, compute_log_ratios
from tillroll.sources.tables import store

ORDER = 2


def extract_ngrams(text: str) -> list[str]:
    padded = START * ORDER + text + END
    return [padded[start : start + ORDER + 1] for start in range(len(text) + 1)]


def estimate_probability(
    ngram_counts: Counter, ngram: str, alphabet_size: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for observed_ngram, count in ngram_counts.items():
        for start in range(ORDER + 1):
            counts_by_context[observed_ngram[start:-1]][observed_ngram[-1]] += count
    probability = 1 / alphabet_size
    for start in reversed(range(ORDER + 1)):
        if char_counts := counts_by_context[ngram[start:-1]]:
            probability = (char_counts[ngram[-1]] + len(char_counts) * probability) / (
                char_counts.total() + len(char_counts)
            )
    return probability


def test_smoothed_probabilities_sum_to_one_in_any_context():
    ngram_counts = Counter(extract_ngrams("abracadabra"))
    alphabet = "abcdrz" + END
    for context in ("ab", "ra", "zz", "za"):
        assert sum(
            estimate_probability(ngram_counts, context + char, len(alphabet))
            for char in alphabet
        ) == pytest.approx(1)
    p_trigram, p_bigram, p_unigram, p_unseen = (
        estimate_probability(ngram_counts, ngram, len(alphabet))
        for ngram in ("abr", "zbr", "zzr", "zzz")
    )
    assert p_trigram > p_bigram > p_unigram > p_unseen > 0


def test_log_ratios_use_all_ngrams_regardless_of_broadcast_limit(spark):
    rng = random.Random(1)
    label_pairs = [(1, 0), (1, 0), (0, 1), (0, 0), (1, 1)]
    examples = [
        (
            "".join(rng.choices("aaabbc/é😀\n", k=rng.randrange(12))),
            *rng.choice(label_pairs),
        )
        for _ in range(50)
    ]
    examples += [("", 0, 0), ("unseen", 0, 0), ("ab" * 40, 1, 0)]
    rows = [(text_no, *row) for text_no, row in enumerate(examples)]
    texts_df = store(
        spark.createDataFrame(
            rows, "text_no long, text string, accepted int, rejected int"
        ),
        "texts",
    )

    models = [
        Counter(
            ngram
            for row in examples
            if row[label_index]
            for ngram in extract_ngrams(row[0])
        )
        for label_index in (1, 2)
    ]
    alphabet_size = len({ngram[-1] for model in models for ngram in model}) + 1

    def compute_expected_ratio(ngram: str, held_out_counts) -> float:
        p_accepted, p_rejected = (
            estimate_probability(model - Counter({ngram: count}), ngram, alphabet_size)
            for model, count in zip(models, held_out_counts)
        )
        return math.log(p_accepted / p_rejected)

    actual = bag(compute_log_ratios(texts_df, ORDER, store, broadcast_grams=60))
    assert sorted(text_no for text_no, *_ in actual.elements()) == list(
        range(len(examples))
    )
    for text_no, *ratios in actual:
        text, *labels = examples[text_no]
        expected = [
            fmean(
                compute_expected_ratio(ngram, held_out_counts)
                for ngram in extract_ngrams(text)
            )
            for held_out_counts in ((0, 0), labels)
        ]
        assert ratios == pytest.approx(expected, abs=1e-6)
    assert bag(compute_log_ratios(texts_df.repartition(5), ORDER, store)) == actual
