"""Tests for the log-ratio terms against two dense reference Kneser-Ney models."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from wildclime.llm.kneser_ney import ANY, by_class, fit_log_ratio_terms

NUM_UNITS = 30
INSULT = 7
COURTESY = 9
PHRASE = (3, 4)
UNSEEN = NUM_UNITS - 1


def generate_counts():
    """Generate document counts indexed by class, context and unit. The last unit never occurs."""
    counts = np.random.default_rng(0).poisson(0.7, (2, NUM_UNITS, NUM_UNITS))
    counts[0, :, INSULT], counts[1, ::2, INSULT] = 0, 2
    counts[0, :, COURTESY], counts[1, :, COURTESY] = 1, 0
    counts[:, *PHRASE] = 0, 40
    counts[:, UNSEEN], counts[:, :, UNSEEN] = 0, 0
    return counts


def class_weights(class_totals, counts, support, fallback_weight):
    priors = (class_totals + 1) / (class_totals.sum() + 2)
    confidence = 0
    for class_order in ([0, 1], [1, 0]):
        observed = np.array([support[class_order[0]], counts[class_order[1]]])
        rates = observed / priors[class_order]
        g_statistic = 2 * sum(
            n * np.log(rate / observed.sum()) for n, rate in zip(observed, rates) if n
        )
        if observed[0] >= 3 and rates[0] > 4 * rates[1] and g_statistic >= 6.6:
            confidence = 1 / (1 + np.exp((15.1 - g_statistic) / 2))
    return (
        confidence * (counts / priors + 1) / (counts.sum() + 1)
        + (1 - confidence) * fallback_weight
    )


def compute_probabilities(counts):
    pooled_counts = counts.sum(axis=0)
    masses = np.zeros(counts.shape)
    continuations = (pooled_counts > 0).sum(axis=0)
    discount_mass = 0.75 * np.count_nonzero(continuations)
    lower_order_probs = (
        np.maximum(continuations - 0.75, 0) + discount_mass / len(pooled_counts)
    ) / continuations.sum()
    for context, unit in product(range(len(pooled_counts)), repeat=2):
        unit_counts = counts[:, :, unit]
        bigram_counts = counts[:, context, unit]
        support = (unit_counts > 0).sum(axis=1)
        unit_weight = class_weights(
            counts.sum(axis=(1, 2)), unit_counts.sum(axis=1), support, 1
        )
        bigram_weight = class_weights(
            counts[:, context].sum(axis=1), bigram_counts, bigram_counts, unit_weight
        )
        backoff_mass = 0.75 * np.count_nonzero(pooled_counts[context]) or 1
        bigram_mass = bigram_weight * max(pooled_counts[context, unit] - 0.75, 0)
        masses[:, context, unit] = (
            bigram_mass + backoff_mass * unit_weight * lower_order_probs[unit]
        )
    return masses / masses.sum(axis=2, keepdims=True)


def compute_log_ratios(frame, counts, broadcast_rows):
    """Return log ratios indexed by sample, context and unit. The second sample swaps the classes."""
    rows = [
        (c + 1, u + 1, *counts[:, c, u]) for c, u in np.argwhere(counts.sum(axis=0))
    ]
    counts_df = frame(
        "context int, unit int, ordinary bigint, toxic bigint", np.array(rows).tolist()
    )
    swapped = by_class(lambda name: F.col("ordinary") + F.col("toxic") - F.col(name))
    ratios = np.zeros((2, NUM_UNITS, NUM_UNITS))
    for row in fit_log_ratio_terms(
        counts_df, [by_class(F.col), swapped], broadcast_rows
    ).collect():
        indices = (slice(None) if n == ANY else n - 1 for n in (row.context, row.unit))
        ratios[row.sample, *indices] += row.term
    return ratios


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_terms_sum_to_log_ratio_of_reference_models(
    frame, no_broadcasts, broadcast_rows
):
    counts = generate_counts()
    ordinary_probs, toxic_probs = compute_probabilities(counts)
    ratios, swapped = compute_log_ratios(frame, counts, broadcast_rows)
    assert np.allclose(ratios, np.log(toxic_probs / ordinary_probs)) and np.allclose(
        swapped, -ratios
    )
    assert (
        ratios[UNSEEN, INSULT] > 2
        and ratios[UNSEEN, COURTESY] < -1
        and ratios[PHRASE] > 2
    )
