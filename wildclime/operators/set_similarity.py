"""Find pairs of sets with a high Jaccard similarity.

Three steps keep the cost roughly proportional to the input size plus the output size:

1. Identical sets are deduplicated to a single representative.
2. MinHash LSH generates candidate pairs. Oversized buckets, e.g. when one element is in most sets,
   use lossless prefix filtering: sets are paired only if they share one of their rarest elements.
3. Exact similarities are computed with joins. No set is ever collected into a single row or task.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize, materialize_with_metrics

_BAND_SIZE = 5
_MISS_RATE = 0.01
_SLICE_SIZE = 10_000
_TILE_SIZE = 1000
_TIE_CLASSES = 1024
_EPSILON = 1e-9


def similar_sets(
    members: DataFrame, threshold: float, max_bucket_size: int = 64
) -> DataFrame:
    """Return similar pairs of sets as ``set_a`` < ``set_b``, ``shared`` and ``similarity``.

    ``members`` has ``set_id`` and ``element`` columns. The returned values are exact and identical
    sets are always found. The false negative rate is at most 1% at the threshold, and lower for
    more similar pairs. Buckets larger than ``max_bucket_size`` are prefix-filtered before pairing,
    which does not affect the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    members = materialize(members.select("set_id", "element").distinct())
    sets = materialize(_sets_with_representatives(members))
    representatives = sets.where(F.col("set_id") == F.col("leader")).select(
        "set_id", "size"
    )
    members = materialize(null_safe_join(members, representatives, ["set_id"]))
    scored = _compute_similarity(
        materialize(candidate_pairs(members, threshold, max_bucket_size)), members
    )
    return _expand_representative_pairs(
        scored.where(F.col("similarity") >= threshold), sets
    )


def candidate_pairs(
    members: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Generate candidate pairs from rows of ``set_id``, ``element`` and the set's ``size``."""
    num_bands = math.ceil(math.log(_MISS_RATE) / math.log(1 - threshold**_BAND_SIZE))
    buckets, metrics = materialize_with_metrics(
        _shared_buckets(members, num_bands), most=F.max("crowd")
    )
    small_buckets = buckets.where(F.col("crowd") <= max_bucket_size)
    candidates = _pairs(small_buckets, small_buckets, ["bucket"])
    if (metrics["most"] or 0) > max_bucket_size:
        oversized = buckets.where(F.col("crowd") > max_bucket_size).select(
            "set_id", "bucket"
        )
        candidates = candidates.union(
            _prefix_filter_pairs(members, oversized, threshold)
        )
    size_filter = F.col("small.size") >= threshold * F.col("large.size") - _EPSILON
    return candidates.where(size_filter).distinct()


def _sets_with_representatives(members: DataFrame) -> DataFrame:
    """Return each set's size, representative (lowest id among identical sets) and copy count."""
    fingerprint_cols = ["size", "digest_1", "digest_2"]
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "element")).alias(name)
            for name in fingerprint_cols[1:]
        ),
    )
    groups = sets.groupBy(*fingerprint_cols).agg(
        F.min("set_id").alias("leader"), F.count("*").alias("copies")
    )
    return null_safe_join(sets, groups, fingerprint_cols).select(
        "set_id", "size", "leader", "copies"
    )


def _shared_buckets(members: DataFrame, num_bands: int) -> DataFrame:
    """Return each set's MinHash buckets and their sizes, excluding singleton buckets."""
    hashed = members.select("set_id", "size", F.xxhash64("element").alias("hash"))
    # Colocate each set's elements in bounded slices so its bands are aggregated map-side.
    hashed = hashed.repartition(
        "set_id", F.pmod("hash", F.ceil(F.col("size") / _SLICE_SIZE))
    )
    banded = hashed.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    minhashes = (
        F.min(F.xxhash64("hash", "band", F.lit(row))) for row in range(_BAND_SIZE)
    )
    buckets = banded.groupBy("set_id", "size", "band").agg(
        F.xxhash64(*minhashes).alias("bucket")
    )
    bucket_sizes = buckets.groupBy("bucket").agg(F.count("*").alias("crowd"))
    shared = bucket_sizes.where(F.col("crowd") > 1).hint("merge")
    return null_safe_join(buckets.drop("band"), shared, ["bucket"])


def _pairs(smaller: DataFrame, larger: DataFrame, keys: list[str]) -> DataFrame:
    """Join sets on ``keys`` into ``small`` and ``large`` structs, ordered by size and id."""
    set_struct = F.struct("size", "set_id")
    smaller = smaller.select(*keys, set_struct.alias("small"))
    joined = smaller.join(larger.select(*keys, set_struct.alias("large")), keys)
    return joined.where(F.col("small") < F.col("large")).drop(*keys)


def _prefix_filter_pairs(
    members: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Use prefix filtering to find every pair in a bucket that can reach the threshold.

    With elements sorted rarest first, such a pair's rarest shared element is in both prefixes.
    Elements are ranked in a bounded number of rarity classes, which bounds the window per set.
    """
    rarity = F.floor(F.log2(F.count("*")) * 4) * _TIE_CLASSES + F.pmod(
        F.xxhash64("element"), F.lit(_TIE_CLASSES)
    )
    members = null_safe_join(
        members, buckets.select("set_id").distinct(), ["set_id"], "left_semi"
    )
    rarity_classes = members.groupBy("element").agg(rarity.alias("rarity"))
    ranked = materialize(null_safe_join(members, rarity_classes, ["element"]))
    running_count = F.sum("count").over(Window.partitionBy("set_id").orderBy("rarity"))
    rarer_counts = (
        ranked.groupBy("set_id", "rarity")
        .count()
        .select("set_id", "rarity", (running_count - F.col("count")).alias("rarer"))
    )
    positions = null_safe_join(ranked, rarer_counts, ["set_id", "rarity"])
    suffix_ratio = 1 - F.col("rarer") / F.col("size") + _EPSILON
    larger_set_prefixes = null_safe_join(
        positions.where(suffix_ratio >= threshold), buckets, ["set_id"]
    )
    smaller_set_prefixes = larger_set_prefixes.where(
        suffix_ratio >= 2 * threshold / (1 + threshold)
    )
    return _pairs(smaller_set_prefixes, larger_set_prefixes, ["bucket", "element"])


def _compute_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity by looking up the smaller set's elements in the larger."""
    flat_pairs = pairs.select(
        F.col("small.set_id").alias("leader_a"),
        F.col("large.set_id").alias("leader_b"),
        (F.col("small.size") + F.col("large.size")).alias("sizes"),
    )
    smaller = members.select(F.col("set_id").alias("leader_a"), "element")
    larger = members.select(F.col("set_id").alias("leader_b"), "element")
    probes = null_safe_join(smaller, flat_pairs, ["leader_a"])
    intersection = null_safe_join(probes, larger, ["leader_b", "element"], "left_semi")
    overlap = F.count("*")
    return (
        intersection.groupBy("leader_a", "leader_b", "sizes")
        .agg(
            overlap.alias("shared"),
            (overlap / (F.col("sizes") - overlap)).alias("similarity"),
        )
        .drop("sizes")
    )


def _expand_representative_pairs(
    representative_pairs: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand representative pairs to all their identical sets, splitting large groups into tiles."""
    duplicated = sets.where(
        (F.col("set_id") == F.col("leader")) & (F.col("copies") > 1)
    )
    pairs = representative_pairs.union(
        duplicated.select("leader", "leader", "size", F.lit(1.0))
    )
    num_tiles = F.ceil(F.col("copies") / _TILE_SIZE)
    left = sets.select(F.col("leader").alias("leader_a"), F.col("set_id").alias("one"))
    right = sets.select(
        F.col("leader").alias("leader_b"),
        F.col("set_id").alias("other"),
        F.pmod(F.xxhash64("set_id"), num_tiles).alias("tile"),
    )
    tile_keys = ["leader_b", "tile"]
    tiled = null_safe_join(pairs, right.select(*tile_keys).distinct(), ["leader_b"])
    # Tiles are small but fan out in the join, so Spark must not coalesce their partitions.
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    rows = (
        null_safe_join(left, tiled, ["leader_a"])
        .repartition(parallelism, *tile_keys)
        .join(right, tile_keys)
    )
    is_unique_pair = (F.col("leader_a") != F.col("leader_b")) | (
        F.col("one") < F.col("other")
    )
    return rows.where(is_unique_pair).select(
        F.least("one", "other").alias("set_a"),
        F.greatest("one", "other").alias("set_b"),
        "shared",
        "similarity",
    )
