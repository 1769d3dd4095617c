"""Batch substring search: find the first text that contains each search string (needle).

The inverted index maps character n-grams of a few fixed lengths to texts, so it grows linearly with
the texts. A needle that is itself an indexed n-gram is resolved from the n-gram statistics alone.
Any other needle is compared only with the texts that contain its rarest n-gram.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join, prefilter_by_keys
from wildclime.scratch import materialize, materialize_with_metrics
from wildclime.session import run_concurrently

# There are few short n-grams, so their posting lists grow with the corpus. Longer ones stay rare.
GRAM_SIZES = (0, 1, 2, 3, 4, 6, 8, 12)

# Any n-gram of a needle finds all its matches, so only this many are probed to pick the rarest.
_MAX_PROBES = 32
# Needles are broadcast up to this size. Above it, only their n-gram hashes are broadcast.
_BROADCAST_BYTES, _ROW_OVERHEAD = 64 << 20, 128


@dataclass(frozen=True)
class GramIndex:
    """An inverted n-gram index of distinct ``texts`` and their ``postings``.

    ``grams`` holds each n-gram's document frequency (``holders``) and minimum text id (``lowest``).
    """

    texts: DataFrame
    postings: DataFrame
    grams: DataFrame


@dataclass(frozen=True)
class _Probes:
    """Rows of ``needle`` and ``gram`` to join to an index without shuffling the whole index.

    ``count`` and ``size`` are upper bounds on the row count and the total size in bytes.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def stored(cls, rows: DataFrame) -> "_Probes":
        size_bytes = F.zeroifnull(F.sum(F.octet_length("needle") + _ROW_OVERHEAD))
        rows, metrics = materialize_with_metrics(
            rows, count=F.count("*"), size=size_bytes
        )
        return cls(rows, **metrics)

    def reduced_to(self, subset: DataFrame) -> "_Probes":
        """Return a subset, materialized and measured only if the full set is too big to broadcast."""
        return (
            replace(self, rows=subset)
            if self.size <= _BROADCAST_BYTES
            else self.stored(subset)
        )

    def narrowed(self, index: DataFrame) -> DataFrame:
        return prefilter_by_keys(index, self.rows, ["gram"], self.count)

    def joined(self, index: DataFrame, probe_filter: Column) -> DataFrame:
        rows = self.rows.where(probe_filter)
        if self.size <= _BROADCAST_BYTES:
            return null_safe_join(index, F.broadcast(rows), ["gram"])
        return null_safe_join(
            prefilter_by_keys(index, rows, ["gram"], self.count), rows, ["gram"]
        )


def substring_index(texts: DataFrame) -> GramIndex:
    """Build a reusable n-gram index from rows of ``id`` and ``text``."""
    texts = materialize(_deduplicate_texts(texts))
    postings = _build_postings(texts)
    materialized = run_concurrently(
        texts.sparkSession,
        lambda: materialize(postings),
        lambda: materialize(_gram_stats(postings)),
    )
    return GramIndex(texts, *materialized)


def search_with_temp_index(needles: DataFrame, texts: DataFrame) -> DataFrame:
    """Search like `find_first_containing`, using a temporary index of only the needles' n-grams."""
    probes = _build_probes(needles)
    if not probes.count:
        return _empty_matches(texts)
    postings = materialize(probes.narrowed(_build_postings(_deduplicate_texts(texts))))
    return _search_index(probes, GramIndex(texts, postings, _gram_stats(postings)))


def find_first_containing(needles: DataFrame, index: GramIndex) -> DataFrame:
    """Return the lowest ``id`` whose text contains each distinct ``needle``, if there is one."""
    probes = _build_probes(needles)
    return _search_index(probes, index) if probes.count else _empty_matches(index.texts)


def _empty_matches(texts: DataFrame) -> DataFrame:
    return texts.select(F.col("text").alias("needle"), "id").limit(0)


def _search_index(probes: _Probes, index: GramIndex) -> DataFrame:
    rarest = probes.reduced_to(
        probes.joined(index.grams, F.lit(True))
        .groupBy("needle", "probes")
        .agg(
            F.min(F.struct("holders", "gram", "lowest")).alias("rarest"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") >= F.col("probes"))
        .select("needle", "rarest.*")
    )
    is_exact = F.col("gram") == F.col("needle")
    candidates = null_safe_join(
        rarest.joined(index.postings, ~is_exact), index.texts, ["id"]
    )
    verified = (
        candidates.where(F.contains("text", "needle")).groupBy("needle").min("id")
    )
    return (
        rarest.rows.where(is_exact)
        .select("needle", F.col("lowest").alias("id"))
        .union(verified)
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    distinct_texts = (
        texts.where(F.isnotnull("text")).groupBy("text").agg(F.min("id").alias("id"))
    )
    return distinct_texts.repartition(parallelism)


def _extract_ngrams(text_col: str, size: Column, max_grams: Column) -> Column:
    """Return the distinct n-grams at the first ``max_grams`` positions.

    The n-gram length ``size`` must not exceed the length of the text.
    """
    num_grams = F.when(
        size > 0, F.least(F.length(text_col) - size + 1, max_grams)
    ).otherwise(1)
    grams = F.transform(
        F.sequence(F.lit(1), num_grams), lambda start: F.substr(text_col, start, size)
    )
    return F.array_distinct(grams)


def _applicable_gram_sizes(text_col: str) -> Column:
    return F.filter(F.lit(list(GRAM_SIZES)), lambda size: size <= F.length(text_col))


def _build_postings(texts: DataFrame) -> DataFrame:
    with_sizes = texts.withColumn("size", F.explode(_applicable_gram_sizes("text")))
    grams = _extract_ngrams("text", F.col("size"), F.length("text"))
    return with_sizes.select(F.explode(grams).alias("gram"), "id")


def _gram_stats(postings: DataFrame) -> DataFrame:
    return postings.groupBy("gram").agg(
        F.count("*").alias("holders"), F.min("id").alias("lowest")
    )


def _build_probes(needles: DataFrame) -> _Probes:
    """Build probes from each needle's longest n-grams. A matching text contains all of them."""
    return _Probes.stored(
        needles.dropna(subset="needle")
        .withColumn("size", F.array_max(_applicable_gram_sizes("needle")))
        .withColumn(
            "grams", _extract_ngrams("needle", F.col("size"), F.lit(_MAX_PROBES))
        )
        .select(
            "needle", F.size("grams").alias("probes"), F.explode("grams").alias("gram")
        )
    )
