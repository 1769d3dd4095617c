"""Test winnowing fingerprints against a word-by-word rolling-hash reference."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    generate_text,
    add_extra_columns,
)
from tests.support import collect_sorted
from wildclime.llm.winnowing import (
    add_fingerprints,
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
)


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def brute_force_winnowing(text, k, window):
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in re.findall(r"\w+", text.lower())
    ]
    word_hashes += [0] * (k - len(word_hashes))
    rolling_hash, hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[i - k], k) if i >= k else 0)
        )
        hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    hashes = hashes[k - 1 :]
    selected_positions = {
        min(
            range(start, min(start + window, len(hashes))),
            key=lambda i: (hashes[i] >> 31, -i),
        )
        for start in range(max(len(hashes) - window + 1, 1))
    }
    return [(hashes[i], i) for i in sorted(selected_positions)]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (3, 7), (6, 2)])
def test_fingerprints_match_brute_force(docs, k, window):
    texts = [generate_text(n, n) for n in range(1, 40)] + [
        "La " * 30,
        "tic, TAC. " * 20,
        generate_text(0, 3000),
    ]
    for row in add_fingerprints(docs(enumerate(texts)), k, window).collect():
        assert list(map(tuple, row.fingerprint)) == brute_force_winnowing(
            row.text, k, window
        )


def test_ties_select_rightmost_hash(docs):
    result = add_fingerprints(docs([(1, "la " * 7)]), k=2, window=4)
    assert collect_sorted(result, "fingerprint.position") == [([3, 4, 5],)]


def test_shared_twelve_word_passage_guarantees_matching_hash_at_aligned_position(frame):
    rng = random.Random(0)
    offsets = [(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(200)]

    def build_text(passage_seed, prefix_length, side):
        return f"{generate_text(f'{side}{passage_seed}', prefix_length)} {generate_text(passage_seed, 12)} {generate_text(side, 15)}"

    rows = [
        (a - b, build_text(n, a, "a"), build_text(n, b, "b"))
        for n, (a, b) in enumerate(offsets)
    ]
    pairs_df = frame("shift int, one string, other string", rows)
    fingerprints_df = pairs_df.select(
        "shift", fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    for shift, left, right in fingerprints_df.collect():
        assert {(value, position - shift) for value, position in left} & set(
            map(tuple, right)
        )


def test_jaccard_similarity_approximates_text_overlap(frame):
    first, second, third = (generate_text(seed, 2000) for seed in "abc")
    pairs = [
        (first, first.upper().replace(" ", ",\n"), 1),
        (f"{first} {second}", f"{first} {third}", 1 / 3),
        (first, second, 0),
        (None, "", 1),
        ("", first, 0),
        ("?", "!", 0),
    ]
    pairs_df = frame("one string, other string, expected double", pairs)
    similarity = jaccard_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    for expected, actual in pairs_df.select("expected", similarity).collect():
        assert actual == pytest.approx(expected, abs=0.03)


def test_edge_case_fingerprints_cover_full_text_and_depend_only_on_text(docs):
    result = add_fingerprints(add_extra_columns(docs(EDGE_CASE_ROWS), "fingerprint"))
    rows = collect_sorted(result, "text", format_fingerprint(F.col("fingerprint")))
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(dict(rows))
    assert all(bool(fingerprint_str) == bool(text) for text, fingerprint_str in rows)
    longest_text, fingerprint_str = max(rows, key=lambda row: len(row[1]))
    assert int(fingerprint_str.rpartition("@")[2]) >= len(longest_text.split()) - 12
    assert_extra_columns_preserved(result)
    assert_no_python_or_cross_join(result)
    assert add_fingerprints(docs([])).collect() == []
