"""Tests for index-based benchmark phrase matching against a brute-force reference."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm.decontamination import build_index, mark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(rows, items, window, slop=0):
    phrases = [
        (item_id, words[start : start + window])
        for item_id, words in ((item_id, split_words(text)) for item_id, text in items)
        for start in range(max(len(words) - window + 1, bool(words)))
    ]
    result = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, phrase in phrases:
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                word_positions = enumerate(phrase, start)
                if all(
                    word in words[max(pos - slop, 0) : pos + slop + 1]
                    for pos, word in word_positions
                ):
                    hit_positions.update(
                        range(start, min(start + len(phrase), len(words)))
                    )
                    matched_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return sort_rows(result)


def test_edge_case_documents_and_items_match_brute_force(docs, frame):
    words = SHARED_TEXT.split()
    rows = EDGE_CASE_ROWS + [(7, " ".join(words[:9])), (8, "-".join(words[3:13]))]
    rows += [(9, "ÉA b"), (10, "éa B")]
    items = [
        (1, SHARED_TEXT),
        (1, SHARED_TEXT),
        (2, None),
        (3, "..."),
        (4, "Éa, B!"),
        (None, "Ünïcode"),
    ]
    items += [(10, " ".join(words[30:]) + " unheard"), (5, "unheard of")]
    result = mark_contamination(
        add_extra_columns(docs(rows), "position", "item_id", "n_hit"),
        frame(BENCHMARK_SCHEMA, items),
    )
    assert collect_sorted(result, *COLUMNS) == brute_force_contamination(
        rows, items, 10
    )
    assert_extra_columns_preserved(result, "position", "item_id")
    assert_no_python_or_cross_join(result)


@pytest.mark.parametrize(
    "slop, settings",
    [(0, {"lists": 1}), (0, {"lists": 9, "broadcast_rows": 0}), (1, {}), (2, {})],
)
def test_common_word_phrases_match_brute_force(
    docs, frame, no_broadcasts, slop, settings
):
    rng = random.Random(slop)
    rows, items = (
        [
            (n, " ".join(rng.choices("abcdefg", k=rng.randint(3, max_words))))
            for n in range(num_rows)
        ]
        for num_rows, max_words in ((60, 80), (8, 9))
    )
    result = mark_contamination(
        docs(rows), frame(BENCHMARK_SCHEMA, items), 4, slop, **settings
    )
    assert collect_sorted(result, *COLUMNS) == brute_force_contamination(
        rows, items, 4, slop
    )


def test_persisted_index_matches_phrases_with_and_without_slop(
    spark, docs, frame, tmp_path
):
    input_df = docs(
        [(1, "So the Owl sleeps by day."), (2, "The owl mostly sleeps by day")]
    )
    build_index(input_df, str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    items = [(7, "the owl sleeps by day")]

    def get_match_starts(slop):
        marked_df = mark_contamination(
            input_df, frame(BENCHMARK_SCHEMA, items), slop=slop, index=index_df
        )
        return collect_sorted(marked_df, "doc_id", "matches.starts")

    assert get_match_starts(0) == [(1, [[1]]), (2, [])]
    assert get_match_starts(1) == [(1, [[1]]), (2, [[0]])]


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark_table(docs, frame, rows, items):
    result = mark_contamination(docs(rows), frame(BENCHMARK_SCHEMA, items))
    assert collect_sorted(result, *COLUMNS) == brute_force_contamination(
        rows, items, 10
    )
