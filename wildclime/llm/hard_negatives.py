"""Mine hard negatives: vectors with a different label that score just below an anchor's positive.

Vectors are range-partitioned on their first coordinate, the first split of Sort-Tile-Recursive
packing, and each partition (slab) is packed into an R-tree of bounded size. Anchors search every
tree one block at a time, first for positives and then for negatives. A large forest is searched in
waves of increasing size, each pruned by the kth-best results of earlier waves. The search is exact.
No broadcast is forced, and tasks emit only top-k candidates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wildclime.llm.arrays import Batches, Ragged, concat_ranges
from wildclime.llm.frames import workspace
from wildclime.llm.rtree import (
    HIGHEST,
    LOWEST,
    TREE_COLUMNS,
    Points,
    RTree,
    TopKSearch,
    ScoreWindows,
)
from wildclime.operators.joins import stack
from wildclime.schemas import Table
from wildclime.scratch import (
    AppendOnlyScratchTable,
    materialize,
    materialize_with_metrics,
)

_LARGEST_COMPONENT = math.nextafter(2.0**63, 0)
_ANCHORS_PER_QUEUE = 2048
_WAVE_GROWTH = 8
_RESULTS = Table(
    "results", anchor_id="long", key="long", id="long", score="long", rank="int"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining the top ``positives`` per anchor and the top ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of the positive's score;
    anything higher is likely mislabelled. Components are quantized by multiplying by ``scale`` and
    rounding down. The other fields only affect performance: they set the number of components per
    tree and per anchor block, and the tree node sizes.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    tree_components: int = 1 << 21
    block_components: int = 1 << 21
    leaf_size: int = 128
    fanout: int = 16

    def __post_init__(self) -> None:
        sizes = (
            self.positives,
            self.negatives,
            self.tree_components,
            self.block_components,
        )
        if min(*sizes, self.scale, self.leaf_size, self.fanout - 1) < 1:
            raise ValueError(
                "counts and sizes must be at least 1, and fanout at least 2"
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must ascend from 0 to 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return one row per (``anchor_id``, ``positive_id``, ``negative_id``), with both scores.

    ``embeddings`` needs integer ``vec_id`` and ``label`` columns and an ``embedding``; other
    columns are not returned. A score is the integer inner product with the anchor. ``rank`` orders
    each pair's negatives from 1 by descending score, with ties broken by the smaller id. Positives
    are other rows with the anchor's label. Pairs without negatives are omitted, and empty input
    gives an empty result.

    Rows with a null id, label, vector or component, or with a non-finite component, are dropped.
    Overflow never drops a row: scaled components and scores saturate at the 64-bit limit and are
    otherwise exact. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated
    by id, keeping the smallest by label and vector.
    """
    with workspace(embeddings.sparkSession) as save_result:
        points, metrics = materialize_with_metrics(
            _prepare_points(embeddings, is_anchor, mining.scale),
            count=F.count("*"),
            anchors=F.count_if("anchor"),
            dimensions=F.max(F.size("vector")),
        )
        forest = _RTreeForest(points, mining, **metrics)
        anchors = points.where("anchor").drop("anchor")
        unbounded_windows = F.array(
            _score_window(F.col("id"), F.lit(LOWEST), F.lit(HIGHEST))
        )
        positives = forest.best(
            anchors.withColumn("windows", unbounded_windows),
            mining.positives,
            same_label=True,
        ).selectExpr("anchor_id", "id AS positive_id", "score AS positive_score")
        negatives = forest.best(
            anchors.join(_negative_score_windows(positives, mining), "id"),
            mining.negatives,
            same_label=False,
        ).toDF("anchor_id", "positive_id", "negative_id", "negative_score", "rank")
        join_keys = ["anchor_id", "positive_id"]
        return save_result(
            negatives.join(positives, join_keys).select(
                *join_keys, "rank", "negative_id", "positive_score", "negative_score"
            )
        )


def _prepare_points(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    def quantize(component: Column) -> Column:
        limit = F.lit(_LARGEST_COMPONENT)
        return F.floor(F.greatest(F.least(component * scale, limit), -limit))

    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long"),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    # Spark orders NaN above every number, so this check rejects NaN as well as infinities.
    max_abs = F.greatest(
        F.array_max("embedding"), -F.array_min("embedding"), F.lit(0.0)
    )
    is_finite = max_abs < math.inf
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    vector = F.transform("embedding", quantize).alias("vector")
    return (
        rows.dropna()
        .where(is_finite & has_no_nulls)
        .groupBy("id")
        .agg(F.min(F.struct("label", vector, "anchor")).alias("point"))
        .select("id", "point.*")
    )


def _score_window(key: Column, low: Column, high: Column) -> Column:
    last_id = F.lit(HIGHEST).alias("last_id")
    return F.struct(key.alias("key"), low.alias("low"), high.alias("high"), last_id)


def _narrow_windows(anchors: DataFrame, kth_results: DataFrame) -> DataFrame:
    """Narrow each score window that has a kth result to the rows that would outrank that result."""

    def narrow_window(window: Column) -> Column:
        kth = F.try_element_at("kth", window["key"])
        narrowed = window.withField("low", kth["score"]).withField("last_id", kth["id"])
        return F.when(kth.isNull(), window).otherwise(narrowed)

    kth_by_key = F.map_from_entries(
        F.collect_list(F.struct("key", F.struct("score", "id")))
    )
    bounds = kth_results.groupBy("anchor_id").agg(kth_by_key).toDF("id", "kth")
    windows = F.transform("windows", narrow_window)
    return anchors.join(bounds, "id", "left").withColumn("windows", windows).drop("kth")


def _negative_score_windows(positives: DataFrame, mining: MiningConfig) -> DataFrame:
    """Return the integer score range for each positive's negatives, grouped by anchor ``id``."""
    score = F.col("positive_score").cast("decimal(19, 0)")
    low = F.ceil(score * mining.min_percent / 100).cast("long")
    high = F.floor(score * mining.max_percent / 100).cast("long")
    return (
        positives.where(low <= high)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(
            F.collect_list(_score_window(F.col("positive_id"), low, high)).alias(
                "windows"
            )
        )
    )


class _RTreeForest:
    """Materialized R-trees of all points. Partitioning also on id splits up duplicate vectors."""

    def __init__(
        self,
        points: DataFrame,
        mining: MiningConfig,
        count: int,
        anchors: int,
        dimensions: int | None,
    ) -> None:
        cores = points.sparkSession.sparkContext.defaultParallelism
        self._dimensions = dimensions or 1
        num_partitions = max(
            cores, math.ceil(count * self._dimensions / mining.tree_components)
        )
        self._block_count = max(
            1, math.ceil(anchors * self._dimensions / mining.block_components)
        )
        slabs = points.repartitionByRange(num_partitions, F.get("vector", 0), "id")
        self._trees, metrics = materialize_with_metrics(
            slabs.withColumn("tree", F.spark_partition_id()).mapInArrow(
                partial(_build_slab_tree, mining, self._dimensions),
                f"tree int, {TREE_COLUMNS}",
            ),
            count=F.zeroifnull(F.max("tree")) + 1,
        )
        self._tree_count = metrics["count"]
        self._first_stride = 1
        while self._tree_count > 2 * cores * self._first_stride:
            self._first_stride *= _WAVE_GROWTH

    def best(self, anchors: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top k (``id``, ``score``, ``rank``) per ``anchor_id`` and window ``key``.

        Replicating one anchor block at a time keeps shuffle disk usage at the size of the forest.
        """
        results = AppendOnlyScratchTable(anchors.sparkSession, _RESULTS)
        for block_id in range(self._block_count):
            block = anchors.where(
                F.pmod(F.hash("id"), F.lit(self._block_count)) == block_id
            )
            results.add(self._best_of_every(1, block, k, same_label))
        return results.read()

    def _best_of_every(
        self, stride: int, block: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top k from every ``stride``-th tree, searching a sparser wave of trees first.

        The sparser wave samples the whole forest, so few remaining rows outrank its results. The
        candidates per window then grow with the number of waves rather than the number of trees.
        """
        dimensions, tree = self._dimensions, F.col("tree")
        in_wave, prior_results = tree % stride == 0, []
        if stride < self._first_stride:
            prior_stride = stride * _WAVE_GROWTH
            prior_top_k = materialize(
                self._best_of_every(prior_stride, block, k, same_label)
            )
            block = _narrow_windows(block, prior_top_k.where(F.col("rank") == k))
            in_wave, prior_results = in_wave & (tree % prior_stride != 0), [
                prior_top_k.drop("rank")
            ]

        def search(tree: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tree(tree, block, dimensions, k, same_label)

        def group_by_tree(rows: DataFrame) -> GroupedData:
            # AQE sizes partitions by bytes, which would give too few tasks for this CPU-bound work.
            num_partitions = math.ceil(self._tree_count / stride)
            return (
                rows.where(in_wave).repartition(num_partitions, "tree").groupBy("tree")
            )

        tree_ids = F.explode(
            F.sequence(F.lit(0), F.lit(self._tree_count - 1), F.lit(stride))
        )
        cogrouped = group_by_tree(self._trees).cogroup(
            group_by_tree(block.withColumn("tree", tree_ids))
        )
        candidates = cogrouped.applyInArrow(
            search, "anchor_id long, key long, id long, score long"
        )
        rank_window = Window.partitionBy("anchor_id", "key").orderBy(
            F.desc("score"), "id"
        )
        ranked = stack([candidates, *prior_results]).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked.where(F.col("rank") <= k)


def _as_points(rows: pa.Table, dimensions: int) -> Points:
    """Convert rows to `Points`, using the narrowest signed dtype that fits the vectors."""
    components = Ragged.from_lists(rows["vector"].combine_chunks())
    max_abs = int(np.abs(components.values).max(initial=0))
    vectors = np.zeros((len(rows), dimensions), np.min_scalar_type(-max_abs - 1))
    vectors[components.rows, concat_ranges(0, components.lengths)] = components.values
    return Points(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)


def _build_slab_tree(
    mining: MiningConfig, dimensions: int, batches: Batches
) -> Batches:
    if slab := list(batches):
        points = _as_points(pa.Table.from_batches(slab), dimensions)
        tree = RTree.pack(points, mining.leaf_size, mining.fanout)
        yield pa.record_batch({"tree": slab[0]["tree"][:1], **tree.to_row()})


def _search_tree(
    tree: pa.Table, block: pa.Table, dimensions: int, k: int, same_label: bool
) -> pa.Table:
    column_names = ["anchor_id", "key", "id", "score"]
    if not len(tree) or not len(block):
        return pa.table(dict.fromkeys(column_names, np.empty(0, np.int64)))
    rtree = RTree.from_row(tree, dimensions)
    results = []
    for start in range(0, len(block), _ANCHORS_PER_QUEUE):
        rows = block.slice(start, _ANCHORS_PER_QUEUE)
        anchors, window_lists = (
            _as_points(rows, dimensions),
            rows["windows"].combine_chunks(),
        )
        keys, *bounds = (field.to_numpy() for field in window_lists.flatten().flatten())
        windows = ScoreWindows(
            np.repeat(np.arange(len(rows)), window_lists.value_lengths()), *bounds
        )
        window_idx, ids, scores = TopKSearch(
            rtree, anchors, windows, k, same_label
        ).results()
        anchor_ids = anchors.ids[windows.anchor[window_idx]]
        results.append(
            pa.table([anchor_ids, keys[window_idx], ids, scores], column_names)
        )
    return pa.concat_tables(results)
