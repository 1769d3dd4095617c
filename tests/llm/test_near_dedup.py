"""Tests for near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm import near_dedup
from wildclime.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    label_near_duplicates,
)
from wildclime.llm.weighted_minhash import consistent_samples


def brute_force_near_dedup(rows, floor=0.5):
    def count_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter(
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        )

    shingles_by_text = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freqs = Counter(
        shingle for counts in shingles_by_text.values() for shingle in counts
    )
    idf = {
        s: 1 - (1 - floor) * math.log(n, len(shingles_by_text) + 1)
        for s, n in doc_freqs.items()
    }
    weights = {
        text: sum(n * idf[s] for s, n in counts.items())
        for text, counts in shingles_by_text.items()
    }
    clusters = {text: {text} for text in shingles_by_text}
    for (left, left_counts), (right, right_counts) in combinations(
        shingles_by_text.items(), 2
    ):
        overlap = sum(
            min(left_counts[s], right_counts[s]) * idf[s]
            for s in left_counts.keys() & right_counts.keys()
        )
        if overlap and overlap >= 0.8 * (weights[left] + weights[right] - overlap):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    def get_cluster_id(text):
        ids = [
            i
            for i, other in rows
            if i is not None and (other or "") in clusters[text or ""]
        ]
        return min(ids, default=None)

    return sort_rows((doc_id, get_cluster_id(text)) for doc_id, text in rows)


def test_edge_cases_and_pairs_near_threshold_match_brute_force(docs):
    rows = EDGE_CASE_ROWS + [
        (7, SHARED_TEXT.upper() + "!"),
        (8, "Two words"),
        (9, "two, words"),
    ]
    for n in range(40):
        text = generate_text(f"pair {n}", 200)
        rows += [(100 + n, text), (200 + n, replace_random_words(text, n, n // 4))]
    rows += [(10, replace_random_words(EDGE_CASE_ROWS[-1][1], 0, 20)), (None, "own")]
    result = label_near_duplicates(
        add_extra_columns(docs(rows), "digest", "node", "class_id")
    )
    expected = brute_force_near_dedup(rows)
    assert collect_sorted(result, "doc_id", "class_id") == expected
    assert (
        (204, 104) in expected
        and (239, 239) in expected
        and (2**63 - 1, 10) in expected
    )
    assert_extra_columns_preserved(result, "digest", "node")


@pytest.mark.parametrize("tile_shingles", [700, 10**9])
def test_finds_pairs_dissimilar_to_pivot_for_any_tile_size(
    docs, no_broadcasts, tile_shingles
):
    """All texts share one LSH bucket, whose pivot is not similar to any of the other pairs."""
    template = "la " * 400
    rows = [(0, template), (1, template + "!")]
    for n in range(1, 30):
        text = template + generate_text(n, 120)
        rows += [(2 * n, f"{text} one"), (2 * n + 1, f"{text} other")]
    config = SimilarityConfig(idf_floor=1, bands=2, rows=1, tile_shingles=tile_shingles)
    result = collect_sorted(
        label_near_duplicates(docs(rows), config), "doc_id", "class_id"
    )
    assert (
        result
        == brute_force_near_dedup(rows, floor=1)
        == [(n, n - n % 2) for n in range(60)]
    )


def test_transitive_chain_and_skewed_group_each_form_one_cluster(docs):
    words = generate_text("chain", 400).split()
    base_text = generate_text("base", 400)
    rows = [(n, " ".join(words[10 * n : 10 * n + 200])) for n in range(20)]
    rows += [(100 + n, replace_random_words(base_text, n, 1)) for n in range(300)]
    result = label_near_duplicates(docs(rows), SimilarityConfig(tile_shingles=20_000))
    assert Counter(collect_sorted(result, "class_id")) == {(0,): 20, (100,): 300}


@pytest.mark.parametrize("bridged", [False, True])
def test_skips_pairwise_comparison_of_large_clusters_below_threshold(
    docs, monkeypatch, bridged
):
    prefix = generate_text("core", 400)
    suffixes = [generate_text(seed, 65) for seed in "ab"]
    rows = [(n, f"{prefix} {suffixes[n % 2]} page{n}") for n in range(1000)]
    rows += [(1000, f"{prefix} {suffixes[0]} {suffixes[1]}")] * bridged
    probe_counts = []
    original_links = near_dedup._links

    def links_spy(members, *args):
        probe_counts.append(members.where("probe").select("node").distinct().count())
        return original_links(members, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    cluster_sizes = Counter(
        collect_sorted(label_near_duplicates(docs(rows)), "class_id")
    )
    assert cluster_sizes == ({(0,): 1001} if bridged else {(0,): 500, (1,): 500})
    assert sum(probe_counts) < 10


def test_keeps_exactly_one_row_per_cluster(docs):
    rows = EDGE_CASE_ROWS + [(None, "own"), (None, "own"), (0, "twice"), (0, "Twice")]
    input_df = add_extra_columns(docs(rows), "_rank")
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    ids = [doc_id for (doc_id,) in collect_sorted(deduped_df, "doc_id")]
    assert ids == [-(2**63), 0, 1, 3, 4, 5, 6, 6, 2**63 - 1, None]
    assert_extra_columns_preserved(deduped_df, "_rank")


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (2, "b")]])
def test_handles_input_without_duplicate_pairs(docs, rows):
    assert collect_sorted(
        label_near_duplicates(docs(rows)), "doc_id", "class_id"
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63 - 1, 600)
    left_weights, right_weights = np.exp(rng.normal(0, spread, (2, len(keys)))).astype(
        np.float32
    )
    order = rng.permutation(len(keys))
    right_samples = consistent_samples(keys[order], right_weights[order], 4000)
    collisions = consistent_samples(keys, left_weights, 4000) == right_samples
    expected = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert collisions.mean() == pytest.approx(expected, abs=0.025)
