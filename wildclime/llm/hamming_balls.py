"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Each fingerprint generates all variants within ceil(radius / 2) bit flips; those within
floor(radius / 2) are its inner variants. Two fingerprints are within the radius if and only if they
share a variant that is an inner variant of one of them. The number of fingerprints per variant is
bounded by the size of the Hamming ball, so there are no hot keys.

A radius of 3 gives 2,081 variants, too many to shuffle as individual rows. Variants are therefore
sharded by a linear hash, the parities of their bit groups, which maps a fingerprint's variants to a
few dozen shards. One row is shuffled per fingerprint and shard, then expanded into its variants.
"""

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.arrays import GOLDEN_RATIO_64, Ragged, run_offsets
from wildclime.llm.frames import group_count
from wildclime.scratch import materialize_with_metrics

BITS = 64
# A Hamming ball of radius 3 has 43,745 points; one of radius 4 has fifteen times as many.
MAX_RADIUS = 6

# Enough bit groups to spread near-duplicates across shards, even if only a few bits vary.
_MIN_GROUPS = 10
# A bitmap prefilter with about 2 ** _SPARE_BITS slots per inner variant rejects most variants.
_SPARE_BITS = 5


def find_hamming_edges(
    rows: DataFrame, radius: int, variants_per_shard: int = 1 << 20
) -> DataFrame:
    """Return ``fingerprint`` edges that form the same components as all pairs within ``radius``.

    Each shard returns a spanning forest of its verified pairs, so even a dense cluster yields only
    a few dozen edges per fingerprint. ``variants_per_shard`` only controls memory use per task.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct, metrics = materialize_with_metrics(
        rows.select("fingerprint").distinct(), count=F.count("*")
    )
    masks = _masks(-(-radius // 2))
    num_shards = group_count(spark, metrics["count"] * len(masks), variants_per_shard)
    ball = _HammingBall(masks, radius, max(_MIN_GROUPS, (num_shards - 1).bit_length()))

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        pairs = ball.colliding_pairs(fingerprints, shard["shard"][0].as_py())
        src, dst = _spanning_forest(pairs.view(np.int64))
        return pa.table({"one": src, "other": dst})

    routes = F.from_json(F.lit(str(ball.routes.tolist())), "array<bigint>")
    return (
        distinct.repartition(num_partitions, "fingerprint")
        .withColumn("home", ball.shard_column(F.col("fingerprint")))
        .withColumn("route", F.explode(routes))
        .select("fingerprint", F.col("home").bitwiseXOR(F.col("route")).alias("shard"))
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "one long, other long")
    )


def _masks(max_flips: int) -> np.ndarray:
    """Return all XOR masks with at most ``max_flips`` bits set."""
    bits = [1 << bit for bit in range(BITS)]
    return np.array(
        [sum(c) for n in range(max_flips + 1) for c in combinations(bits, n)], np.uint64
    )


class _HammingBall:
    """Masks that generate a fingerprint's variants, grouped by route (XOR offset of the shard)."""

    def __init__(self, masks: np.ndarray, radius: int, num_groups: int) -> None:
        self._radius = radius
        self._shifts = range(0, BITS, num_groups)
        self._last_shard = 2**num_groups - 1
        routes = self.shard_of(masks)
        order = np.argsort(routes, kind="stable")
        self.routes = np.unique(routes)
        self._masks = Ragged(masks[order], run_offsets(routes[order]))

    def shard_of(self, values: np.ndarray) -> np.ndarray:
        folded = reduce(np.bitwise_xor, (values >> shift for shift in self._shifts))
        return folded & self._last_shard

    def shard_column(self, value: Column) -> Column:
        parts = (F.shiftrightunsigned(value, shift) for shift in self._shifts)
        return reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
            self._last_shard
        )

    def colliding_pairs(self, fingerprints: np.ndarray, shard: int) -> np.ndarray:
        """Match variants to inner variants; return distinct, verified fingerprint pairs (2 x N)."""
        masks = self._masks.take(
            np.searchsorted(self.routes, self.shard_of(fingerprints) ^ shard)
        )
        variants = np.repeat(fingerprints, masks.lengths) ^ masks.values
        inner_idx = np.flatnonzero(np.bitwise_count(masks.values) <= self._radius // 2)
        matches, inner_matches = _find_match_indices(variants, variants[inner_idx])
        count = len(fingerprints)
        pair_keys = np.unique(
            masks.row_at(matches) * count + masks.row_at(inner_idx[inner_matches])
        )
        pairs = fingerprints[np.stack(np.divmod(pair_keys, count))]
        distances = np.bitwise_count(pairs[0] ^ pairs[1])
        return pairs[:, (distances > 0) & (distances <= self._radius)]


def _find_match_indices(
    values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values found in ``targets``, and each one's first index there."""
    keys, first_indices = np.unique(targets, return_index=True)
    bits = len(keys).bit_length() + _SPARE_BITS
    bitmap = np.zeros(1 << bits, bool)
    bitmap[(keys * GOLDEN_RATIO_64 >> BITS - bits).view(np.int64)] = True
    candidates = np.flatnonzero(
        bitmap[(values * GOLDEN_RATIO_64 >> BITS - bits).view(np.int64)]
    )
    positions = np.minimum(np.searchsorted(keys, values[candidates]), len(keys) - 1)
    is_match = keys[positions] == values[candidates]
    return candidates[is_match], first_indices[positions[is_match]]


def _spanning_forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given 2 x N edges, return the non-root nodes and their roots (each component's minimum)."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]
