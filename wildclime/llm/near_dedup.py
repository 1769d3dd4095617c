"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

1. Deduplicate identical texts and compute the document frequency of every shingle.
2. Prune texts with too much weight in unique shingles to reach the threshold, since those shingles
   never contribute to an intersection. MinHash the remaining texts and band them into LSH buckets.
3. Merge buckets with the same pivot (most representative text) into a candidate group. Comparing
   each member with the pivot connects any number of duplicates in linear time.
4. For groups that still span several classes (duplicate clusters), repeat the pruning of step 2
   with shingles unique to one class. This separates large classes that are similar but distinct.
5. Compare the remaining members outside each group's largest class with all members of the group,
   in tiles. No pair that shares a bucket and could merge two classes is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildclime.llm.arrays import Batches, Ragged
from wildclime.llm.census import Extractor, find_shared_features
from wildclime.llm.frames import (
    add_lookup_columns,
    unique_column_name,
    valid_utf8_text,
    workspace,
)
from wildclime.llm.weighted_minhash import (
    TOLERANCE,
    Shingler,
    consistent_samples,
    find_spanning_edges,
)
from wildclime.operators.components import connected_components
from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize, materialize_with_metrics

# Sentinel key for a text's shingle count. Every text emits it, so it is returned as a shared feature.
_LENGTH_KEY = 0
_BYTES_PER_WORD = 6
# Approximate cap on texts per tile, which bounds the number of pairs even for very short texts.
_TILE_MEMBERS = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Each shingle of ``words`` words is weighted by its term frequency times its inverse document
    frequency, which ranges from 1 (in one text) down to ``idf_floor`` (in all texts). With a floor
    of 0, a large cluster of duplicates would be missed, as its shared shingles would have no weight.

    A pair at the ``threshold`` shares no bucket with probability
    ``(1 - threshold ** rows) ** bands``, by default 1 in 20,000. ``tile_shingles`` only controls
    how much data one task compares at a time.
    """

    threshold: float = 0.8
    words: int = 5
    idf_floor: float = 0.5
    bands: int = 25
    rows: int = 5
    tile_shingles: int = 100_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError("threshold must be in (0, 1] and idf_floor in [0, 1]")
        if min(self.words, self.bands, self.rows, self.tile_shingles) < 1:
            raise ValueError("words, bands, rows and tile_shingles must be at least 1")

    def idf(self, frequencies: np.ndarray, num_texts: int) -> np.ndarray:
        normalized_idf = 1 - np.log(frequencies) / np.log(num_texts + 1)
        return self.idf_floor + (1 - self.idf_floor) * normalized_idf


def label_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest document id in each connected component of near-duplicates.

    Case, punctuation and whitespace are ignored, and frequencies count distinct texts. A text
    shorter than a shingle is treated as one shingle. Texts without words match only exact
    duplicates; null is treated as empty. Labels depend only on the text, so duplicate rows share a
    class, and ``class_id`` is null only if no member has an id.
    """
    return add_lookup_columns(
        docs,
        _find_duplicate_classes(docs, similarity),
        {"digest": _digest()},
        lambda match: {"class_id": match["class_id"]},
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class found by `label_near_duplicates`.

    Null ids sort last. Ties are broken by row content, and exactly one row is kept even among
    identical rows. The schema is unchanged.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    representatives = _find_duplicate_classes(docs, similarity).where("is_first")
    keys_to_keep = representatives.select(
        F.concat_ws(" ", F.hex("digest"), "class_id").alias(key_col)
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    return (
        docs.withColumn(key_col, F.concat_ws(" ", F.hex(_digest()), "doc_id"))
        .join(keys_to_keep, key_col, "left_semi")
        .withColumn(rank_col, tiebreaker)
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _digest() -> Column:
    return F.unhex(F.sha2(valid_utf8_text(), 256))


def _find_duplicate_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each text ``digest`` to its ``class_id``; ``is_first`` marks the class representative."""
    with workspace(docs.sparkSession) as persist_result:
        texts, metrics = materialize_with_metrics(
            docs.groupBy(valid_utf8_text().alias("text"))
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumns(
                {"digest": _digest(), "node": F.monotonically_increasing_id()}
            ),
            count=F.count("*"),
            size=F.sum(F.octet_length("text")),
        )
        shared_shingles = find_shared_features(
            texts.select(F.col("node").alias("owner"), "text"),
            partial(_shingle_extractor, similarity.words),
            expected_features=(metrics["size"] or 0) // _BYTES_PER_WORD,
        )
        weighted_sets = materialize(
            materialize(shared_shingles).mapInArrow(
                partial(_build_weighted_sets, similarity, metrics["count"]),
                "node long, size long, mass double, unshared double, "
                "buckets array<long>, keys binary, weights binary",
            )
        )
        labelled = materialize(
            _with_component_labels(
                texts.drop("text"),
                _find_connected_components(weighted_sets, similarity),
            )
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
        representatives = labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
        return persist_result(
            null_safe_join(labelled, representatives, ["label"]).select(
                "digest",
                F.col("first.doc_id").alias("class_id"),
                (F.col("first.digest") == F.col("digest")).alias("is_first"),
            )
        )


def _shingle_extractor(words: int) -> Extractor:
    shingler = Shingler(words)

    def extract(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        keys, counts = shingler(texts)
        starts = keys.offsets[:-1]
        lengths = Ragged(counts, keys.offsets).sums()
        offsets = keys.offsets + np.arange(len(keys) + 1)
        keys_with_length = Ragged(np.insert(keys.values, starts, _LENGTH_KEY), offsets)
        return keys_with_length, np.insert(counts, starts, lengths)

    return extract


def _build_weighted_sets(
    similarity: SimilarityConfig, num_texts: int, batches: Batches
) -> Batches:
    """Yield the weighted shingle set and LSH buckets of each text that could reach the threshold.

    Only shared shingles are listed and sampled. Omitting unique shingles can only increase the
    collision probability, and their weight is still included in ``mass`` when texts are compared.
    """
    for batch in batches:
        keys, counts, frequencies = (
            Ragged.from_lists(batch[name]) for name in ("keys", "values", "frequencies")
        )
        is_shingle = keys.values != _LENGTH_KEY
        offsets = keys.offsets - np.arange(len(keys) + 1)
        tf_idf = counts.values[is_shingle] * similarity.idf(
            frequencies.values[is_shingle], num_texts
        )
        weights = Ragged(tf_idf.astype(np.float32), offsets)
        unshared_weight = (
            counts.values[~is_shingle]
            - Ragged(counts.values[is_shingle], offsets).sums()
        )
        total_weight = weights.sums() + unshared_weight
        candidate_rows = np.flatnonzero(
            weights.sums() > (similarity.threshold - TOLERANCE) * total_weight
        )
        keys = Ragged(keys.values[is_shingle], offsets).take(candidate_rows)
        weights = weights.take(candidate_rows)
        signatures = np.empty(
            (len(candidate_rows), similarity.bands * similarity.rows), np.uint64
        )
        for row in range(len(candidate_rows)):
            signatures[row] = consistent_samples(
                keys[row], weights[row], signatures.shape[1]
            )
        buckets = signatures.reshape(-1, similarity.rows).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "node": batch["owner"].take(candidate_rows),
                "size": keys.lengths,
                "mass": pa.array(total_weight[candidate_rows], pa.float64()),
                "unshared": pa.array(unshared_weight[candidate_rows], pa.float64()),
                "buckets": Ragged(
                    buckets, np.arange(len(candidate_rows) + 1) * similarity.bands
                ).to_lists(),
                "keys": keys.to_binary(),
                "weights": weights.to_binary(),
            }
        )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("lowest", "node")).drop("lowest")


def _find_connected_components(
    weighted_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize(_build_candidate_groups(weighted_sets, similarity.threshold))
    singletons = members.withColumns(
        {"label": F.col("node"), "probe": F.col("node") == F.col("group")}
    )
    components = connected_components(_links(singletons, weighted_sets, similarity))

    unresolved, metrics = materialize_with_metrics(
        _filter_mixed_groups(_with_component_labels(members, components)),
        count=F.count("*"),
    )
    if not metrics["count"]:
        return components
    unresolved = materialize(
        _filter_mixed_groups(
            _filter_cross_class_candidates(unresolved, weighted_sets, similarity)
        )
    )
    edges, metrics = materialize_with_metrics(
        _links(unresolved, weighted_sets, similarity), count=F.count("*")
    )
    return (
        connected_components(components.union(edges))
        if metrics["count"]
        else components
    )


def _filter_mixed_groups(members: DataFrame) -> DataFrame:
    """Keep groups with multiple classes, flagging members outside the largest class as ``probe``."""
    members = materialize(members.select("group", "node", "size", "label"))
    mixed_groups = (
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "label")).alias("largest"),
            F.count("*").alias("classes"),
        )
        .where("classes > 1")
    )
    is_probe = (F.col("label") != F.col("largest.label")).alias("probe")
    return null_safe_join(members, mixed_groups, ["group"]).select(
        *members.columns, is_probe
    )


def _filter_cross_class_candidates(
    members: DataFrame, weighted_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingle weight with other classes to possibly match one."""
    nodes = weighted_sets.join(members.select("node", "label").distinct(), "node")
    shingles = materialize(
        nodes.select("node", "label", "mass", "keys", "weights").mapInArrow(
            _explode_shingles,
            "node long, label long, mass double, key long, weight float",
        )
    )
    cross_class_flags = shingles.groupBy("key").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    cross_class_weights = (
        null_safe_join(
            shingles, cross_class_flags.where("several"), ["key"], "left_semi"
        )
        .groupBy("node", "mass")
        .agg(F.sum("weight").alias("common"))
    )
    weighted_members = materialize(members.join(cross_class_weights, "node"))
    min_unshared = weighted_members.groupBy("group").agg(
        F.min(F.col("mass") - F.col("common")).alias("least")
    )
    upper_bound = F.col("common") / (F.col("mass") + F.col("least"))
    return null_safe_join(weighted_members, min_unshared, ["group"]).where(
        upper_bound >= similarity.threshold - TOLERANCE
    )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in batches:
        keys = Ragged.from_binary(batch["keys"], np.int64)
        node_columns = {
            name: batch[name].take(keys.rows) for name in ("node", "label", "mass")
        }
        weights = Ragged.from_binary(batch["weights"], np.float32).values
        yield pa.record_batch({**node_columns, "key": keys.values, "weight": weights})


def _build_candidate_groups(weighted_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the members that could match within a bucket, with the bucket's pivot as ``group``.

    The pivot is the member with the lowest unshared weight. Any match adds at least that much to
    the union, which prunes the many templated texts that are similar but below the threshold.
    """
    members = weighted_sets.select(
        F.explode("buckets").alias("bucket"), "node", "size", "mass", "unshared"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min(F.struct("unshared", "node")).alias("least"),
        F.count("*").alias("members"),
    )
    upper_bound = (F.col("mass") - F.col("unshared")) / (
        F.col("mass") + F.col("least.unshared")
    )
    return (
        null_safe_join(members, bucket_stats.where("members > 1"), ["bucket"])
        .where(upper_bound >= threshold - TOLERANCE)
        .select(F.col("least.node").alias("group"), "node", "size")
        .distinct()
    )


def _links(
    members: DataFrame, weighted_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``probe`` with the members of its ``group`` and return label pairs to merge.

    Each group is partitioned into cells that pair one tile of probes with one tile of members.
    Groups with few probes use smaller tiles, since their probes are cheap to replicate.
    """

    def count_tiles(size: Column, limit: Column) -> Column:
        required_tiles = F.greatest(F.sum(size) / limit, F.count(size) / _TILE_MEMBERS)
        return F.least(F.ceil(required_tiles), F.count(size))

    def build_cell_ids(
        count_col: str, to_cell_id: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), to_cell_id)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        edges = find_spanning_edges(
            Ragged.from_binary(cell["keys"], np.int64),
            Ragged.from_binary(cell["weights"], np.float32).values,
            cell["mass"].to_numpy(),
            cell["label"].to_numpy(),
            np.flatnonzero(cell["probe"].to_numpy()),
            similarity.threshold,
        )
        src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})

    max_tile_size = F.lit(similarity.tile_shingles)
    probe_size = F.when(F.col("probe"), F.col("size"))
    member_tile_size = F.least(
        F.greatest(4 * F.sum(probe_size), max_tile_size / 8), max_tile_size
    )
    group_stats = members.groupBy("group").agg(
        count_tiles(probe_size, max_tile_size).alias("probe_tiles"),
        count_tiles(F.col("size"), member_tile_size).alias("tiles"),
        F.count("*").alias("members"),
    )
    probe_tile, member_tile = (
        F.pmod(F.xxhash64("node"), F.col(name)) for name in ("probe_tiles", "tiles")
    )
    member_cells = build_cell_ids(
        "probe_tiles", lambda i: i * F.col("tiles") + member_tile
    )
    probe_cells = build_cell_ids("tiles", lambda i: probe_tile * F.col("tiles") + i)
    all_cells = F.when(
        F.col("probe"), F.array_union(member_cells, probe_cells)
    ).otherwise(member_cells)
    return (
        null_safe_join(
            members, group_stats.where("members > 1 AND probe_tiles > 0"), ["group"]
        )
        .join(weighted_sets.select("node", "mass", "keys", "weights"), "node")
        .withColumn("cell", F.explode(all_cells))
        .withColumn("probe", F.col("probe") & (F.expr("cell div tiles") == probe_tile))
        .select("group", "cell", "label", "probe", "mass", "keys", "weights")
        .groupBy("group", "cell")
        .applyInArrow(find_cell_edges, "one long, other long")
    )
