"""Estimate the probability that a species is threatened.

The model is logistic: the log-odds for a species' population trend, plus regularized effects for
its scope and genus. Effects are computed as aggregate tables and applied with joins, so the model
scales to any number of genera. Species are hashed into cross-validation folds, and each is scored
by the model trained on the other folds.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.plans.listings import latest_listings
from wildclime.scratch import materialize
from wildclime.vocabulary import SECURE_CATEGORIES, THREATENED_CATEGORIES

logger = logging.getLogger(__name__)

# Pseudo-count used to smooth each trend's threatened rate toward the overall rate.
_TREND_PRIOR = 10.0
# Ridge penalty for each additional effect, in fitting order.
_PENALTIES = {"scope": 8.0, "genus": 2.0}
_SCORE_BINS = 1000


@dataclass(frozen=True)
class ModelMetrics:
    """Held-out evaluation metrics. ROC AUC is None unless both classes are present."""

    labelled: int
    auc: float | None
    brier_score: float | None


def score_threat(
    listings: DataFrame, num_folds: int = 5
) -> tuple[DataFrame, ModelMetrics]:
    """Return each species' ``label`` and out-of-fold ``score``, along with the model metrics.

    ``label`` is 1 for threatened, 0 for secure and null otherwise.
    """
    category = F.col("red_list_category")
    species = materialize(
        latest_listings(listings).select(
            "scientific_name",
            "population_status",
            "scope",
            F.regexp_extract("scientific_name", r"(?U)\S+", 0).alias("genus"),
            F.when(category.isin(*THREATENED_CATEGORIES), 1)
            .when(category.isin(*SECURE_CATEGORIES), 0)
            .alias("label"),
            F.pmod(F.xxhash64("scientific_name"), F.lit(num_folds))
            .cast("int")
            .alias("model"),
        )
    )
    other_models = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("model")
    )
    intercept = _overall_log_odds(species, num_folds)
    scoring = species.withColumn("log_odds", intercept)
    training = (
        species.where(F.isnotnull("label"))
        .withColumn("model", F.explode(other_models))
        .withColumn("log_odds", intercept)
    )

    effects = _trend_effects(training)
    scoring = _add_effect(scoring, effects)
    for feature, penalty in _PENALTIES.items():
        training = _add_effect(training, effects)
        effects = _residual_effects(training, feature, penalty)
        scoring = _add_effect(scoring, effects)

    scores = materialize(
        scoring.select("scientific_name", "label", _probability().alias("score"))
    )
    metrics = _evaluate_held_out(scores)
    logger.info("threat model: %s", metrics)
    return scores, metrics


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))


def _overall_log_odds(species: DataFrame, num_folds: int) -> Column:
    """Return the smoothed baseline log-odds for each row's ``model``, using the other folds."""
    counts = species.groupBy("model", "label").count().collect()

    def smoothed_count(model: int, target_label: int) -> int:
        return 1 + sum(
            count
            for fold, label, count in counts
            if fold != model and label == target_label
        )

    log_odds = [
        math.log(smoothed_count(model, 1) / smoothed_count(model, 0))
        for model in range(num_folds)
    ]
    return F.get(F.lit(log_odds), "model")


def _trend_effects(training: DataFrame) -> DataFrame:
    """Compute the offset from the overall log-odds for each model and population trend."""
    smoothed_rate = (F.sum("label") + _TREND_PRIOR * F.max(_probability())) / (
        F.count("*") + _TREND_PRIOR
    )
    offset = F.log(smoothed_rate / (1 - smoothed_rate)) - F.max("log_odds")
    return materialize(
        training.groupBy("model", "population_status").agg(offset.alias("effect"))
    )


def _residual_effects(training: DataFrame, feature: str, penalty: float) -> DataFrame:
    """Fit the residuals with one penalized Newton step per model and feature value."""
    p = _probability()
    step = F.sum(F.col("label") - p) / (F.sum(p * (1 - p)) + penalty)
    # Round off floating-point noise that depends on summation order.
    return materialize(
        training.groupBy("model", feature).agg(F.round(step, 6).alias("effect"))
    )


def _add_effect(rows: DataFrame, effects: DataFrame) -> DataFrame:
    joined = null_safe_join(rows, effects, effects.columns[:-1], "left")
    return joined.withColumn(
        "log_odds", F.col("log_odds") + F.zeroifnull("effect")
    ).drop("effect")


def _evaluate_held_out(scores: DataFrame) -> ModelMetrics:
    """Compute ROC AUC and the Brier score from a score histogram to avoid a global sort."""
    bins = (
        scores.where(F.isnotnull("label"))
        .groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(
            F.sum("label"),
            F.count("*"),
            F.sum(F.pow(F.col("label") - F.col("score"), 2)),
        )
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_positives, bin_count, bin_squared_error in sorted(bins.collect()):
        concordant_pairs += bin_positives * (
            negatives + (bin_count - bin_positives) / 2
        )
        positives += bin_positives
        negatives += bin_count - bin_positives
        squared_error += bin_squared_error
    labelled_count = positives + negatives
    return ModelMetrics(
        labelled_count,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
        squared_error / labelled_count if labelled_count else None,
    )
