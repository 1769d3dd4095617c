"""Mine collocations: phrases whose parts occur together far more often than separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildclime.llm.frames import workspace
from wildclime.llm.itemset_counting import find_frequent_phrases
from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize
from wildclime.session import configured

SCORE_SCALE = 1_000_000

_STEPS_PER_DOUBLING = 8


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
    top: int = 2000,
    shards: int = 3,
) -> DataFrame:
    """Return the ``top`` phrases of two to ``max_words`` words per ``lang``, with their ``rank``.

    A phrase with count ``a`` (at least ``min_count``) is split into two parts with counts ``l``
    and ``r`` among the ``n`` words of its language. Its ``score`` is a^2 / (l * r) in integer
    millionths, taken at the first lowest-scoring split. A phrase is dropped if a longer frequent
    phrase accounts for at least ``subsumption_percent`` of its occurrences. Ties are broken by
    descending count, then by the phrase's byte order.

    Input handling follows `find_frequent_phrases`: null text is empty, a null language is 'und',
    duplicate rows are each counted, and other columns are ignored. Empty input yields no phrases.
    """
    spark = docs.sparkSession
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    # Enable window group limit pushdown so each task prunes rows before the shuffle by language.
    group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    with workspace(spark) as persist_result, configured(spark, group_limit_conf):
        counts = find_frequent_phrases(docs, min_count, max_words, shards=shards)
        word_totals = counts.where("words = 0").select(
            "lang", F.col("count").alias("n")
        )
        ranked = (
            _prune_top_k_candidates(
                score_phrases(
                    _drop_subsumed_phrases(counts, subsumption_percent), counts
                ),
                top,
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= top)
        )
        return persist_result(
            null_safe_join(ranked, word_totals, ["lang"]).select(
                "lang",
                F.col("rank").cast("long"),
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
        )


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``a``, ``l``, ``r`` and ``score`` exactly at each phrase's lowest-scoring split."""
    split = F.col("cut")
    parts = F.array(_first_words(split), _last_words(F.col("words") - split))
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    ).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        split,
        F.posexplode(parts).alias("side", "part"),
    )
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "count")
    left, right = (
        F.max(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)
    )
    numerator = SCORE_SCALE * _as_decimal("a") * _as_decimal("a")
    denominator = _as_decimal("l") * _as_decimal("r")
    return (
        null_safe_join(splits, part_counts, ["lang", "part"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", split)
        .agg(left.alias("l"), right.alias("r"))
        .withColumn("score", F.call_function("div", numerator, denominator))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", split, "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _prune_top_k_candidates(scored: DataFrame, top: int) -> DataFrame:
    """Use a coarse per-language histogram to drop phrases that cannot rank within ``top``."""
    score = F.col("score")
    score_bin = F.floor(F.log2(F.col("score") + 1) * _STEPS_PER_DOUBLING)
    # Each low score has its own bin, so its many ties can safely be subdivided by count.
    count_bin = F.when(score < _STEPS_PER_DOUBLING, F.floor(F.log2("a"))).otherwise(0)
    scored = materialize(scored.withColumn("level", score_bin * 64 + count_bin))
    cumulative_window = Window.partitionBy("lang").orderBy(F.desc("level"))
    histogram = scored.groupBy("lang", "level").count()
    cutoffs = (
        histogram.withColumn(
            "ahead", F.sum("count").over(cumulative_window) - F.col("count")
        )
        .where(F.col("ahead") < top)
        .groupBy("lang")
        .agg(F.min("level").alias("cutoff"))
    )
    return null_safe_join(scored, cutoffs, ["lang"]).where(
        F.col("level") >= F.col("cutoff")
    )


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Drop phrases with at least ``percent`` of their occurrences inside one longer phrase.

    Only one-word extensions are checked, since longer ones cannot be more frequent.
    """
    sub_len = F.col("words") - 1
    subphrase = F.explode(F.array(_first_words(sub_len), _last_words(sub_len))).alias(
        "phrase"
    )
    extension_counts = (
        counts.where("words > 2")
        .select("lang", subphrase, "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("around"))
    )
    joined = counts.where("words > 1").join(
        extension_counts, ["lang", "phrase"], "left"
    )
    return joined.where(
        F.isnull("around")
        | (100 * _as_decimal("around") < percent * _as_decimal("count"))
    )


def _as_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(19, 0)")


def _first_words(n_words: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _last_words(n_words: Column) -> Column:
    return _first_words(-n_words)
