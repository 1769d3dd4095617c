"""Test the generic operators against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted, collect_stage_metrics
from wildclime.operators.clustering import k_means
from wildclime.operators.components import connected_components
from wildclime.operators.joins import absent_from
from wildclime.operators.numbering import number_rows, limit_with_ties
from wildclime.operators.set_similarity import candidate_pairs, similar_sets
from wildclime.operators.spelling import nearest_words, word_keys
from wildclime.operators.substrings import (
    GRAM_SIZES,
    find_first_containing,
    search_with_temp_index,
    substring_index,
)
from wildclime.operators.survivors import keep_first, keep_last


def test_deduplication_preserves_null_values_and_null_keys(frame):
    values = [(None, 2, "b"), (None, 1, None), ("k", 3, "c")]
    df = frame("key string, pos int, value string", values)
    assert collect_sorted(keep_first(df, ["key"], ["pos"])) == [
        ("k", 3, "c"),
        (None, 1, None),
    ]
    last_df = keep_last(df, ["key"], ["pos", "value"], seen=F.count("*"))
    assert collect_sorted(last_df) == [("k", 3, "c", 1), (None, 2, "b", 2)]


def test_absent_from_is_null_safe_and_distinguishes_null_from_empty(frame):
    incoming_df = frame(
        "name string, place int", [(None, 1), ("", 1), ("a", 1), ("a", 2)]
    )
    existing_df = frame("name string, place int", [(None, 1), (None, 1), ("a", 2)])
    assert collect_sorted(absent_from(incoming_df, existing_df, ["name", "place"])) == [
        ("", 1),
        ("a", 1),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).select(
        (F.col("id") % 3 == 0).alias("hot"), (-F.col("id")).alias("n")
    )
    numbered = number_rows(df, ["hot", "n"], "number", start=2**40)
    expected = sorted((n % 3 == 0, -n) for n in range(5000))
    assert numbered.count == 5000
    assert len(numbered.rows.inputFiles()) > 1
    assert collect_sorted(numbered.rows) == [
        (2**40 + i, *row) for i, row in enumerate(expected)
    ]


@pytest.mark.parametrize(
    "order, n, counted, expected",
    [
        (["record", "pos"], 3, None, [1, 2, 3]),
        (["record"], 3, None, [1, 2, 3, 4]),
        (["pos"], 2, "pos % 2 = 0", [1, 2, 3, 4]),
        (["pos"], 3, "pos % 2 = 0", [1, 2, 3, 4, 5]),
        (["pos"], 0, None, []),
    ],
)
def test_limit_with_ties_applies_hard_and_soft_caps(frame, order, n, counted, expected):
    df = frame("record int, pos int", [(1, 1), (1, 2), (2, 3), (2, 4), (3, 5)])
    limited_df = limit_with_ties(df, order, n, F.expr(counted) if counted else None)
    assert [pos for (pos,) in collect_sorted(limited_df, "pos")] == expected


@pytest.mark.parametrize("n, expected", [(25_000, 25_002), (50_000, 40_000)])
def test_limit_with_ties_handles_large_limits(spark, n, expected):
    df = spark.range(40_000).selectExpr("id div 3 AS record")
    assert limit_with_ties(df, ["record"], n).count() == expected


def random_text(rng, min_length, max_length):
    return "".join(rng.choices("ab%é𝓠", k=rng.randint(min_length, max_length)))


def test_find_first_containing_matches_full_scan(frame):
    rng = random.Random(1)
    texts = [None, "", *(random_text(rng, 1, 160) for _ in range(40))]
    substrings = [text[rng.randint(0, 9) : rng.randint(10, 160)] for text in texts[1:]]
    needles = {
        *substrings,
        *(sub + "a" for sub in substrings),
        *(text[-100:] for text in texts[1:]),
    }
    needles |= {random_text(rng, 0, 9) for _ in range(300)}
    matching_ids = {
        needle: [
            i for i, text in enumerate(texts) if text is not None and needle in text
        ]
        for needle in needles
    }
    expected = {needle: ids[0] for needle, ids in matching_ids.items() if ids}
    texts = frame("id bigint, text string", enumerate(texts))
    needles = frame("needle string", zip(needles))
    assert (
        dict(find_first_containing(needles, substring_index(texts)).collect())
        == expected
    )
    assert dict(search_with_temp_index(needles, texts).collect()) == expected


def test_substring_index_maps_ngrams_to_distinct_texts(frame):
    index = substring_index(
        frame("id bigint, text string", [(1, "Ill"), (2, "l"), (3, "Ill")])
    )
    grams = [
        ("", 2, 1),
        ("I", 1, 1),
        ("Il", 1, 1),
        ("Ill", 1, 1),
        ("l", 2, 1),
        ("ll", 1, 1),
    ]
    assert collect_sorted(index.grams) == grams
    assert collect_sorted(index.postings.where("id > 1")) == [("", 2), ("l", 2)]


def test_substring_index_size_is_linear_in_text_length(frame):
    texts = [(n, "".join(map(chr, range(0x4E00, 0x4E00 + n)))) for n in (20, 200, 2000)]
    postings_df = substring_index(frame("id bigint, text string", texts)).postings
    for length, count in collect_sorted(postings_df.groupBy("id").count()):
        assert count <= len(GRAM_SIZES) * length


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_substring_search_joins_only_on_rarest_ngram(
    spark, configure, monkeypatch, limit
):
    monkeypatch.setattr("wildclime.operators.substrings._BROADCAST_BYTES", limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = substring_index(
        spark.range(10_000).selectExpr("id", "'Port of Saint ' || id AS text")
    )
    needles_df = spark.range(5_000, 5_100).selectExpr("'ort of Saint ' || id AS needle")
    matches = []
    shuffle_records = collect_stage_metrics(
        spark,
        lambda: matches.extend(
            collect_sorted(find_first_containing(needles_df, index))
        ),
        "shuffleWriteRecords",
    )
    assert matches == [(f"ort of Saint {n}", n) for n in range(5_000, 5_100)]
    assert sum(shuffle_records) < 2 * 10_000


def test_search_without_needles_skips_text_scan(spark, frame):
    unreadable_df = spark.range(3).selectExpr(
        "id", "string(raise_error('was read')) AS text"
    )
    matches_df = search_with_temp_index(
        frame("needle string", [(None,)]), unreadable_df
    )
    assert (
        matches_df.dtypes == [("needle", "string"), ("id", "bigint")]
        and matches_df.collect() == []
    )


def test_index_search_materializes_only_needles(frame, monkeypatch, tmp_path):
    index = substring_index(
        frame("id bigint, text string", [(1, "Port Alba"), (2, "Albany")])
    )
    needles_df = frame("needle string", [("Alba",), ("Alban",), ("Albion",)])
    monkeypatch.setattr("wildclime.scratch._shared_folder", lambda _: str(tmp_path))
    assert collect_sorted(find_first_containing(needles_df, index)) == [
        ("Alba", 1),
        ("Alban", 2),
    ]
    assert len(list(tmp_path.iterdir())) == 1


def test_word_key_count_is_bounded_for_long_words(frame):
    words_df = frame("word string", [("x" * length,) for length in (12, 14, 40, 1000)])
    counts_df = word_keys(words_df).groupBy(F.length("word")).count()
    assert collect_sorted(counts_df) == [(12, 79), (14, 106), (40, 75), (1000, 75)]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev[j] + 1, row[-1] + 1, prev[j - 1] + (source_char != target_char)
                )
            )
    return row[-1]


@pytest.mark.parametrize("bucket_size", [1000, 1])
def test_nearest_words_matches_all_pairs_comparison(frame, bucket_size):
    rng = random.Random(2)
    length_ranges = [(0, 5)] * 25 + [(8, 14)] * 10 + [(38, 43)] * 10 + [(90, 100)] * 3
    same_prefix_words = {"ab" * 19 + random_text(rng, 3, 6) for _ in range(5)}
    entries = sorted(
        {random_text(rng, *bounds) for bounds in length_ranges} | same_prefix_words
    )

    def misspell(word, edits):
        for _ in range(edits):
            pos = rng.choice([0, len(word), rng.randint(0, len(word))])
            word = word[:pos] + random_text(rng, 0, 1) + word[pos + rng.randint(0, 1) :]
        return word

    words = {
        "",
        *(misspell(entry, edits) for entry in entries for edits in (1, 2, 3, 4)),
    }
    nearest = {
        word: min((edit_distance(word, e), e) for e in entries) for word in words
    }
    dictionary_df = frame("entry string, label string", zip(entries, entries))
    matches_df = nearest_words(
        frame("word string", zip(words)), dictionary_df, bucket_size
    )
    assert {row.word: (row.distance, row.label) for row in matches_df.collect()} == {
        word: best for word, best in nearest.items() if best[0] <= 2
    }


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(70)] + [(199, n) for n in range(100, 200)]
    edges += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert collect_sorted(connected_components(frame("a int, b int", edges))) == sorted(
        expected
    )


def test_similar_sets_has_exact_scores_and_high_recall_independent_of_bucket_size(
    frame,
):
    rng = random.Random(4)
    base_sets = [rng.sample(range(1, 400), rng.randint(2, 14)) for _ in range(25)]
    sets = [
        {0, *(e for e in rng.choice(base_sets) if rng.random() < 0.8)}
        for _ in range(200)
    ]
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if 2 * len(set_a & set_b) >= len(set_a | set_b)
    }
    members = [(i, element) for i, elements in enumerate(sets) for element in elements]
    members = frame("set_id int, element int", members * 2)
    actual, *others = (
        collect_sorted(similar_sets(members, 0.5, size)) for size in (4, 1, 10**9)
    )
    assert others == [actual, actual]
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)
    assert set(actual) <= expected
    assert all(pair[-1] < 1 for pair in expected - set(actual))


@pytest.mark.parametrize("bucket_size", [64, 1])
def test_random_sets_from_small_vocabulary_yield_few_candidate_pairs(
    frame, bucket_size
):
    rng = random.Random(5)
    members = [
        (i, element, 20) for i in range(1000) for element in rng.sample(range(200), 20)
    ]
    pairs_df = candidate_pairs(
        frame("set_id int, element int, size int", members), 0.5, bucket_size
    )
    assert pairs_df.count() < 0.001 * (1000 * 999 // 2)


def test_large_group_of_identical_sets_yields_each_pair_once(spark):
    members_df = spark.range(1100).select(
        F.col("id").alias("set_id"), F.lit("only").alias("element")
    )
    pairs_df = similar_sets(members_df, 0.5).where("set_a < set_b")
    counts = pairs_df.agg(F.count("*"), F.count_distinct("set_a", "set_b")).first()
    assert tuple(counts) == (1100 * 1099 // 2,) * 2


@pytest.mark.parametrize(
    "values, clusters",
    [
        ([0.1] * 40 + [1.0, 2.0, 3.0, 4.0, 5.0], 5),
        ([0.1] * 7 + [0.7] * 9 + [3.0], 3),
        ([1.0], 1),
    ],
)
def test_k_means_cluster_count_is_min_of_k_and_distinct_points(frame, values, clusters):
    points = k_means(
        frame("id int, x double", enumerate(values)), ["x"], "id", 5
    ).toPandas()
    centroids = points.groupby("cluster_id").x.mean()
    assert list(centroids.index) == list(range(clusters))
    assert np.allclose(
        points.distance, abs(points.x - centroids[points.cluster_id].values)
    )
