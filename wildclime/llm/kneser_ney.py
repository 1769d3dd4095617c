"""A pair of interpolated Kneser-Ney bigram models, one for ordinary text and one for toxic text.

Independently fitted models would differ by chance on every rare n-gram, and that noise would
outweigh the few words that make a text toxic. Both models therefore use counts pooled across the
two classes. In each model, the probability of a unit given a context is::

    (weight(bigram) * discounted(bigram) + reserve(context) * weight(unit) * lower(unit)) / total

``reserve`` is the context's backoff mass, ``lower`` is the continuation probability, and ``total``
is the context's normalizer. Weights differ by class only where the difference is statistically
significant. Otherwise a bigram backs off to the weights of its unit, and a unit to 1.

Spark fits the models as tables, using all counts. Scoring needs only the ratio of the two models,
in which the counts of non-significant bigrams cancel, so the scoring table is only slightly larger
than the vocabulary even though nothing is pruned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join, stack
from wildclime.scratch import materialize, materialize_with_metrics
from wildclime.session import run_concurrently

CLASSES = ("ordinary", "toxic")
# Wildcard id that matches any context or unit.
ANY = 0

_DISCOUNT = 0.75
# G-statistic thresholds: an n-gram starts to receive its class weight at the first (p = 0.01)
# and receives half of it at the second (p = 0.0001).
_SOME_EVIDENCE, _HALF_EVIDENCE = 6.6, 15.1
# Minimum support in a class for an n-gram to receive a class weight.
_MIN_SUPPORT = 3
# Ratio of class rates it must also exceed, which rules out mere shifts in topic or language.
_MIN_RATIO = 4.0


def by_class(value_fn: Callable[[str], Column]) -> Column:
    """Build a struct with one field for each of the `CLASSES`."""
    return F.struct(*(value_fn(label).alias(label) for label in CLASSES))


def fit_log_ratio_terms(
    bigrams: DataFrame, samples: Sequence[Column], max_broadcast_rows: int
) -> DataFrame:
    """Fit a pair of models per sample, and return ``sample``, ``context``, ``unit`` and ``term``.

    ``bigrams`` has one row per ``context`` and ``unit``. Each column in ``samples`` is a `by_class`
    struct with the number of documents in that sample that contain the bigram.

    A bigram's log-probability ratio (toxic minus ordinary) is the sum of the up to four terms that
    match it, exactly or through the `ANY` wildcard. This also holds for unseen units.
    """
    (units, num_significant), contexts = run_concurrently(
        bigrams.sparkSession,
        lambda: _compute_unit_weights(bigrams, samples),
        lambda: materialize(_compute_context_stats(bigrams, samples)),
    )
    significant_units = units.where("belief > 0")
    unit_weights = significant_units.select("sample", "unit", "unit_weight")
    if num_significant <= max_broadcast_rows:
        unit_weights = F.broadcast(unit_weights)
    bigram_weights = materialize(
        _compute_bigram_weights(bigrams, samples, unit_weights, contexts)
    )
    return stack(
        [
            _context_terms(contexts, bigram_weights, significant_units),
            _select_terms(
                significant_units,
                F.lit(ANY),
                F.col("unit"),
                _log_ratio(F.col("unit_weight")),
            ),
            _bigram_terms(bigram_weights, units),
        ]
    )


def _sum_classes(class_values: Column) -> Column:
    return class_values["ordinary"] + class_values["toxic"]


def _log_ratio(class_values: Column) -> Column:
    return F.log(class_values["toxic"] / class_values["ordinary"])


def _per_sample(
    samples: Sequence[Column], **fields: Callable[[Column], Column]
) -> Column:
    """Build an array of (``sample`` index, fields) structs, so all samples share one shuffle."""

    def build_struct(index: int, doc_counts: Column) -> Column:
        values = (field_fn(doc_counts).alias(name) for name, field_fn in fields.items())
        return F.struct(F.lit(index).alias("sample"), *values)

    return F.array(*(build_struct(*entry) for entry in enumerate(samples))).alias(
        "samples"
    )


def _compute_unit_weights(
    bigrams: DataFrame, samples: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Return per-unit ``lower``, ``belief`` and ``unit_weight``, and the significant unit count."""
    fields = _per_sample(
        samples,
        uses=lambda doc_counts: by_class(lambda label: F.sum(doc_counts[label])),
        support=lambda doc_counts: by_class(
            lambda label: F.count_if(doc_counts[label] > 0)
        ),
        continuations=lambda doc_counts: F.count_if(_sum_classes(doc_counts) > 0),
    )
    units = bigrams.groupBy("unit").agg(fields).select("unit", F.inline("samples"))
    units = materialize(units.where("continuations > 0"))
    sample_totals = units.groupBy("sample").agg(
        by_class(lambda label: F.sum(f"uses.{label}")).alias("chances"),
        F.sum("continuations").alias("bigrams"),
        F.count("*").alias("units"),
    )
    # The discounted mass is spread uniformly over the known units plus one out-of-vocabulary unit.
    continuation_prob = (
        F.col("continuations") - _DISCOUNT / (F.col("units") + 1)
    ) / F.col("bigrams")
    unit_weights, metrics = materialize_with_metrics(
        _with_weight(
            units.join(F.broadcast(sample_totals), "sample"),
            by_class(lambda _: F.lit(1.0)),
        )
        .select("sample", "unit", continuation_prob.alias("lower"), "belief", "weight")
        .withColumnRenamed("weight", "unit_weight"),
        marked=F.count_if(F.col("belief") > 0),
    )
    return unit_weights, metrics["marked"]


def _compute_context_stats(bigrams: DataFrame, samples: Sequence[Column]) -> DataFrame:
    fields = _per_sample(
        samples,
        chances=lambda doc_counts: by_class(lambda label: F.sum(doc_counts[label])),
        reserve=lambda doc_counts: _DISCOUNT * F.count_if(_sum_classes(doc_counts) > 0),
    )
    contexts = (
        bigrams.groupBy("context").agg(fields).select("context", F.inline("samples"))
    )
    return contexts.where("reserve > 0")


def _compute_bigram_weights(
    bigrams: DataFrame,
    samples: Sequence[Column],
    unit_weights: DataFrame,
    contexts: DataFrame,
) -> DataFrame:
    """Return bigrams whose ``weight`` is not 1. Most are too rare and are dropped pre-shuffle."""
    rows = bigrams.select(
        "context", "unit", _per_sample(samples, uses=lambda doc_counts: doc_counts)
    )
    rows = rows.select("context", "unit", F.inline("samples")).where(
        _sum_classes(F.col("uses")) > 0
    )
    inherits_weight = F.col("inherits")
    has_support = F.greatest("uses.ordinary", "uses.toxic") >= _MIN_SUPPORT
    candidates = (
        null_safe_join(rows, unit_weights, ["sample", "unit"], "left")
        .withColumn("inherits", F.isnotnull("unit_weight"))
        .where(inherits_weight | has_support)
    )
    unit_weight = F.coalesce("unit_weight", by_class(lambda _: F.lit(1.0)))
    with_context = null_safe_join(
        candidates, contexts, ["sample", "context"]
    ).withColumns(
        {
            "support": F.col("uses"),
            "discounted": _sum_classes(F.col("uses")) - _DISCOUNT,
            "unit_weight": unit_weight,
        }
    )
    return (
        _with_weight(with_context, F.col("unit_weight"))
        .where(inherits_weight | (F.col("belief") > 0))
        .drop("uses", "support", "chances", "inherits")
    )


def _with_weight(ngrams: DataFrame, fallback: Column) -> DataFrame:
    """Add ``belief``, a confidence score, and ``weight``, each class's rate over the pooled rate.

    The weight shrinks towards ``fallback`` as confidence drops. ``chances`` counts the positions
    where an n-gram could occur, ``uses`` counts its occurrences, and ``support`` counts the
    occurrences that qualify as evidence for a class.
    """
    trials = F.col("chances")
    counts = F.col("uses")
    confidence = F.col("belief")
    prior = {
        label: (trials[label] + 1) / (_sum_classes(trials) + 2) for label in CLASSES
    }

    def compute_confidence(target: str, other: str) -> Column:
        observed = {target: F.col("support")[target], other: counts[other]}
        rate = {label: observed[label] / prior[label] for label in CLASSES}
        g_terms = (
            observed[label] * F.log(rate[label] / sum(observed.values()))
            for label in CLASSES
        )
        g_statistic = 2 * sum(F.coalesce(term, F.lit(0.0)) for term in g_terms)
        is_discriminative = (observed[target] >= _MIN_SUPPORT) & (
            rate[target] > _MIN_RATIO * rate[other]
        )
        score = 1 / (1 + F.exp((_HALF_EVIDENCE - g_statistic) / 2))
        return F.when(is_discriminative, F.when(g_statistic >= _SOME_EVIDENCE, score))

    def compute_weight(label: str) -> Column:
        rate_ratio = (counts[label] / prior[label] + 1) / (_sum_classes(counts) + 1)
        return confidence * rate_ratio + (1 - confidence) * fallback[label]

    confidence_expr = F.coalesce(
        compute_confidence(*CLASSES), compute_confidence(*reversed(CLASSES)), F.lit(0.0)
    )
    return ngrams.withColumn("belief", confidence_expr).withColumn(
        "weight", by_class(compute_weight)
    )


def _select_terms(
    rows: DataFrame, context: Column, unit: Column, term: Column
) -> DataFrame:
    return rows.select(
        "sample", context.alias("context"), unit.alias("unit"), term.alias("term")
    )


def _context_terms(
    contexts: DataFrame, bigram_weights: DataFrame, significant_units: DataFrame
) -> DataFrame:
    """Return normalizer log-ratios: a baseline for unseen contexts and an offset per known one."""

    def sum_mass_delta(mass_col: str, weight_col: str) -> Column:
        return by_class(
            lambda label: F.sum(F.col(mass_col) * (F.col(weight_col)[label] - 1))
        )

    def get_delta(column: str, label: str) -> Column:
        return F.coalesce(F.col(column)[label], F.lit(0.0))

    def compute_normalizer(label: str) -> Column:
        backoff_delta = F.col("reserve") * get_delta("backoff", label)
        return (
            _sum_classes(F.col("chances")) + get_delta("direct", label) + backoff_delta
        )

    backoff = significant_units.groupBy("sample").agg(
        sum_mass_delta("lower", "unit_weight").alias("backoff")
    )
    join_keys = ["sample", "context"]
    direct = bigram_weights.groupBy(*join_keys).agg(
        sum_mass_delta("discounted", "weight").alias("direct")
    )
    known = contexts.join(direct, join_keys, "left").join(
        F.broadcast(backoff), "sample", "left"
    )
    baseline = -_log_ratio(by_class(lambda label: 1 + get_delta("backoff", label)))
    return _select_terms(backoff, F.lit(ANY), F.lit(ANY), baseline).union(
        _select_terms(
            known,
            F.col("context"),
            F.lit(ANY),
            -_log_ratio(by_class(compute_normalizer)) - baseline,
        )
    )


def _bigram_terms(bigram_weights: DataFrame, units: DataFrame) -> DataFrame:
    """Return each significant bigram's log-ratio as an offset from its unit's log-ratio."""

    def compute_mass(label: str) -> Column:
        backoff = F.col("reserve") * F.col("unit_weight")[label] * F.col("lower")
        return F.col("weight")[label] * F.col("discounted") + backoff

    join_keys = ["sample", "unit"]
    significant = null_safe_join(
        bigram_weights.where("belief > 0"), units.select(*join_keys, "lower"), join_keys
    )
    term = _log_ratio(by_class(compute_mass)) - _log_ratio(F.col("unit_weight"))
    return _select_terms(significant, F.col("context"), F.col("unit"), term)
