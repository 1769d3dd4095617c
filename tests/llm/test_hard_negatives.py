"""Tests for R-tree search and hard negative mining against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_extra_columns
from tests.support import collect_sorted
from wildclime.llm import hard_negatives
from wildclime.llm.hard_negatives import MiningConfig, mine_hard_negatives
from wildclime.llm.rtree import HIGHEST, LOWEST, Points, RTree, TopKSearch, ScoreWindows

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"
SMALL_TREE_CONFIG = MiningConfig(
    tree_components=150, block_components=150, leaf_size=3, fanout=2
)


def clipped_dot_product(left, right):
    return min(max(sum(x * y for x, y in zip(left, right)), LOWEST), HIGHEST)


def brute_force_triples(rows, anchor_stride):
    points, limit = {}, math.nextafter(2.0**63, 0)
    for vec_id, label, vector in rows:
        if (
            None not in (vec_id, label, vector, *(vector or ()))
            and np.isfinite(vector).all()
        ):
            point = label, [
                math.floor(min(max(256 * x, -limit), limit)) for x in vector
            ]
            points[vec_id] = min(points.get(vec_id, point), point)
    triples = []
    for anchor, (label, vector) in points.items():
        if anchor % anchor_stride:
            continue
        scores = {
            i: clipped_dot_product(vector, other) for i, (_, other) in points.items()
        }
        ranked = sorted(points.keys() - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if points[i][0] == label][:5]:
            positive_score = scores[positive]
            candidates = [
                i
                for i in ranked
                if 50 * positive_score <= 100 * scores[i] <= 95 * positive_score
            ]
            for rank, i in enumerate(
                [i for i in candidates if points[i][0] != label][:3], 1
            ):
                triples.append((anchor, positive, rank, i, positive_score, scores[i]))
    return sorted(triples)


def mine_triples(spark, rows, anchor_stride, config=MiningConfig()):
    input_df = add_extra_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "id", "anchor", "tree", "score"
    )
    return collect_sorted(
        mine_hard_negatives(input_df, F.col("vec_id") % anchor_stride == 0, config)
    )


@pytest.mark.parametrize("mining", [MiningConfig(), SMALL_TREE_CONFIG])
def test_ties_duplicates_and_edge_cases_match_brute_force(
    spark, monkeypatch, no_broadcasts, mining
):
    monkeypatch.setattr("wildclime.llm.hard_negatives._ANCHORS_PER_QUEUE", 7)
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.randrange(4),
            [rng.randint(-3, 3) / 7 for _ in range(5)] if n % 3 else [0.2] * 5,
        )
        for n in range(-50, 350)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 5,
        [0.5],
        [0.1] * 7,
        [1e300] * 5,
        [None, 1.0],
    ]
    edge_case_vectors += [
        [non_finite, 1.0] for non_finite in (math.nan, math.inf, -math.inf)
    ]
    rows += [(1000 + 10 * n, 1, vector) for n, vector in enumerate(edge_case_vectors)]
    rows += [
        (None, 1, [1.0]),
        (2000, None, [1.0]),
        (2010, 9, [1.0]),
        rows[0],
        (10, 0, [-1.0]),
    ]
    rows += [
        (2020, 8, [1.0]),
        (2030, 8, [-1.0]),
        (2**63 - 1, 0, [0.2] * 5),
        (-(2**63), 2, [0.3]),
    ]
    expected = brute_force_triples(rows, 10)
    assert len(expected) > 500
    assert mine_triples(spark, rows, 10, mining) == expected


def test_scores_beyond_double_precision_are_exact(spark):
    rng = random.Random(1)
    rows = [(n, n % 3, [rng.uniform(5e5, 2e6) for _ in range(4)]) for n in range(60)]
    expected = brute_force_triples(rows, 10)
    assert any(float(score) != score for *_, score in expected)
    assert mine_triples(spark, rows, 10, SMALL_TREE_CONFIG) == expected


def test_results_from_earlier_trees_prune_later_searches(spark, monkeypatch):
    rng = random.Random(2)
    cores = spark.sparkContext.defaultParallelism
    rows = [
        (n, n % 2, [rng.uniform(-1, 1) for _ in range(8)] if n % 3 else [0.9] * 8)
        for n in range(8 * cores * 40)
    ]
    returned_count = spark.sparkContext.accumulator(0)
    search_tree = hard_negatives._search_tree

    def search_tree_spy(tree, block, dimensions, k, same_label):
        result = search_tree(tree, block, dimensions, k, same_label)
        returned_count.add(len(result) if same_label else 0)
        return result

    monkeypatch.setattr(hard_negatives, "_search_tree", search_tree_spy)
    assert mine_triples(
        spark, rows, 80, MiningConfig(tree_components=40 * 8)
    ) == brute_force_triples(rows, 80)
    unpruned_count = len(rows) // 80 * 8 * cores * 5
    assert 0 < returned_count.value < unpruned_count * (1 / 8 + 2 / cores)


def test_large_magnitude_vectors_get_exact_or_clipped_scores(spark):
    rows = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [1e9, 0.0]),
        (2, 2, [6e8, -1e300]),
        (3, 2, [0.7, 0.0]),
    ]
    rows += [(4, 1, [1e30, 0.0]), (5, 2, [1e14, 0.0])]
    assert mine_triples(spark, rows, 10) == [
        (0, 1, 1, 2, 256**2 * 10**9, 256**2 * 6 * 10**8),
        (0, 4, 1, 5, HIGHEST, 256**2 * 10**14),
    ]


@pytest.mark.parametrize(
    "bits, dtype",
    [(7, np.int8), (15, np.int16), (31, np.int32), (33, np.int64), (63, np.int64)],
)
def test_deserialized_tree_matches_arbitrary_precision_ranking_for_each_dtype(
    bits, dtype
):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(1 - 2**bits, 2**bits, (300, 6)) >> rng.integers(
        0, bits, (300, 1)
    )
    points = Points(np.arange(300), np.arange(300) % 3, vectors.astype(dtype))
    tree = RTree.from_row(pa.table(RTree.pack(points, 8, 4).to_row()), 6)
    windows = ScoreWindows(
        np.arange(40), *(np.full(40, bound) for bound in (LOWEST, HIGHEST, HIGHEST))
    )
    result = TopKSearch(tree, points, windows, 4, same_label=False).results()

    def brute_force_top_k(anchor):
        negative_ids = (i for i in range(300) if (i - anchor) % 3)
        ranked = sorted(
            (-clipped_dot_product(*vectors[[anchor, i]].tolist()), i)
            for i in negative_ids
        )
        return [(anchor, i, -score) for score, i in ranked[:4]]

    assert np.stack(result, 1).tolist() == [
        list(row) for n in range(40) for row in brute_force_top_k(n)
    ]


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0])], [(1, 1, [1.0]), (2, 2, [0.7])]])
def test_input_without_positive_pairs_returns_no_triples(spark, rows):
    assert mine_triples(spark, rows, 10) == []


@pytest.fixture(scope="module")
def tree():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (20_000, 3), np.int32)
    return RTree.pack(
        Points(np.arange(20_000), rng.integers(0, 5, 20_000), vectors), 16, 8
    )


def test_bounding_boxes_are_minimal_and_each_child_has_one_parent(tree):
    for low, high, (height, first, end) in zip(tree.low, tree.high, tree.spans):
        lows, highs = (tree.low, tree.high) if height else (tree.vectors, tree.vectors)
        assert (low == lows[first:end].min(0)).all() and (
            high == highs[first:end].max(0)
        ).all()
    for is_leaf, num_children in ((True, len(tree.ids)), (False, len(tree.spans) - 1)):
        spans = tree.spans[(tree.spans[:, 0] == 0) == is_leaf]
        assert sorted(n for _, first, end in spans for n in range(first, end)) == [
            *range(num_children)
        ]


@pytest.mark.parametrize(
    "low, high, share",
    [(LOWEST, HIGHEST, 0.01), (900_000, 1_000_000, 0.1), (10**7, 10**8, 0)],
)
def test_search_prunes_nodes_outside_window_or_below_kth_score(tree, low, high, share):
    scored_indices = []

    class TopKSearchSpy(TopKSearch):
        def _score(self, first, end, windows):
            scored_indices.extend(range(first, end))
            super()._score(first, end, windows)

    anchor = Points(
        np.array([-1]), np.array([0]), np.array([[700, -500, 300]], np.int32)
    )
    windows = ScoreWindows(*(np.array([value]) for value in (0, low, high, HIGHEST)))
    _, ids, _ = TopKSearchSpy(tree, anchor, windows, 3, same_label=False).results()
    candidates = zip((tree.vectors @ anchor.vectors[0]).tolist(), tree.ids, tree.labels)
    ranked = sorted(
        (-score, i) for score, i, label in candidates if label and low <= score <= high
    )
    assert list(ids) == [i for _, i in ranked[:3]]
    assert len(scored_indices) <= share * len(tree.ids)
