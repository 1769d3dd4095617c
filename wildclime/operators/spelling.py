"""Exact nearest-word search within an edit distance of two, without comparing every pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.operators.survivors import keep_first
from wildclime.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2

# Words up to this length use deletion variants as blocking keys; longer words use segments.
_LONG_WORD_LENGTH = 14
_WILDCARD = " "

# Each edit is (number of characters to remove, text to insert), applied at one position.
_REPLACE = (1, _WILDCARD)
_INSERT = (0, _WILDCARD)
_DELETE = (1, "")


def nearest_words(
    words: DataFrame, dictionary: DataFrame, max_bucket_size: int = 1000
) -> DataFrame:
    """Return the ``label`` and ``distance`` of the nearest ``entry`` for each distinct ``word``.

    Uses Levenshtein distance over code points. Ties are broken by the lowest label, and words
    with no dictionary entry within `MAX_EDITS` are dropped. Neither words nor entries may contain
    a space.

    Each word is compared with the entries that share one of its blocking keys. Keys with more than
    ``max_bucket_size`` entries use wildcard patterns instead, which give the same result without
    pairwise comparisons.
    """
    entries = materialize(_entry_keys(dictionary))
    buckets = entries.groupBy("key").agg(
        (F.count("*") > max_bucket_size).alias("crowded")
    )
    probes, metrics = materialize_with_metrics(
        null_safe_join(word_keys(words), buckets, ["key"]), crowded=F.bool_or("crowded")
    )
    distance = F.levenshtein("word", "entry", MAX_EDITS)
    pairs = null_safe_join(probes.where("NOT crowded"), entries, ["key"])
    matches = pairs.where(distance >= 0).select(
        "word", "label", distance.alias("distance")
    )
    if metrics["crowded"]:
        hot_probes = probes.where("crowded")
        hot_entries = null_safe_join(
            entries, hot_probes.select("key").distinct(), ["key"], "left_semi"
        )
        matches = matches.union(
            _match_patterns(
                hot_probes.select("word").distinct(), hot_entries.drop("key").distinct()
            )
        )
    return keep_first(matches, ["word"], ["distance", "label"])


def word_keys(words: DataFrame) -> DataFrame:
    """Generate blocking keys for each ``word``, at most about a hundred per word.

    Every entry within `MAX_EDITS` shares a key with the word, because the two become equal after
    deleting at most `MAX_EDITS` characters from each. Long words have too many deletion variants
    and use segments instead: two edits leave at least one of an entry's three segments intact, so
    each segment is looked up at every offset to which the edits could have shifted it.
    """
    is_long = F.length("word") > _LONG_WORD_LENGTH
    offsets = F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)))
    shifted = (
        words.where(is_long).withColumn("growth", offsets).withColumn("shift", offsets)
    )
    segments = _segment_keys(
        F.col("word"), F.length("word") + F.col("growth"), F.col("shift")
    )
    return _deletion_keys(words.where(~is_long), "word").union(
        shifted.select("word", segments)
    )


def _entry_keys(dictionary: DataFrame) -> DataFrame:
    dictionary = dictionary.select("entry", "label")
    length = F.length("entry")
    short_entry_keys = _deletion_keys(
        dictionary.where(length <= _LONG_WORD_LENGTH + MAX_EDITS), "entry"
    )
    long_entries = dictionary.where(length > _LONG_WORD_LENGTH - MAX_EDITS)
    return short_entry_keys.union(
        long_entries.select("*", _segment_keys(F.col("entry"), length, F.lit(0)))
    )


def _deletion_keys(rows: DataFrame, column: str) -> DataFrame:
    deletions = _generate_edit_patterns(
        rows.withColumn("pattern", F.col(column)), [_DELETE]
    )
    return deletions.select(*rows.columns, F.xxhash64("pattern").alias("key"))


def _segment_keys(text: Column, entry_length: Column, shift: Column) -> Column:
    size = F.floor(entry_length / (MAX_EDITS + 1)).cast("int")
    keys = (
        F.xxhash64(
            entry_length,
            F.lit(segment),
            F.substr(text, segment * size + 1 + shift, size),
        )
        for segment in range(MAX_EDITS + 1)
    )
    return F.explode(F.array(*keys)).alias("key")


def _match_patterns(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join words to entries on patterns with a wildcard for each inserted or replaced character.

    All entries that match a pattern are within the number of edits used to derive it from the
    word, so only their lowest label is kept and each word pattern joins to at most one row.
    """
    entry_patterns = _generate_edit_patterns(
        dictionary.select("label", F.col("entry").alias("pattern")), [_REPLACE]
    )
    min_labels = entry_patterns.groupBy("pattern").agg(F.min("label").alias("label"))
    probes = _generate_edit_patterns(
        words.withColumn("pattern", F.col("word")), [_REPLACE, _INSERT, _DELETE]
    )
    # Force a sort-merge join: the optimizer underestimates exploded rows and might broadcast them.
    return null_safe_join(probes, min_labels.hint("merge"), ["pattern"]).select(
        "word", "label", "distance"
    )


def _generate_edit_patterns(rows: DataFrame, edits: list[tuple[int, str]]) -> DataFrame:
    """Apply up to `MAX_EDITS` edits to each ``pattern``, left to right, counted in ``distance``."""

    def build_edit(num_removed: int, text: str, cost: int) -> Column:
        return F.struct(
            F.lit(num_removed).alias("removed"),
            F.lit(text).alias("text"),
            F.lit(cost).alias("cost"),
        )

    edit_ops = F.array(
        build_edit(0, "", 0),
        *(build_edit(num_removed, text, 1) for num_removed, text in edits),
    )
    position = F.col("at")
    end = F.length("pattern") + 1
    is_valid_edit = F.when(F.col("cost") == 0, position == end).otherwise(
        position + F.col("removed") <= end
    )
    passthrough_cols = [column for column in rows.columns if column != "pattern"]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(parallelism).withColumns(
        {"distance": F.lit(0), "next": F.lit(1)}
    )
    for _ in range(MAX_EDITS):
        rows = (
            rows.withColumn("at", F.explode(F.sequence("next", end)))
            .select("*", F.inline(edit_ops))
            .where(is_valid_edit)
            .select(
                *passthrough_cols,
                F.overlay("pattern", "text", "at", "removed").alias("pattern"),
                (F.col("distance") + F.col("cost")).alias("distance"),
                (position + F.length("text")).alias("next"),
            )
        )
    return rows.drop("next")
