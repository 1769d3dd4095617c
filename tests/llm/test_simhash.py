"""Test SimHash against a reference, and connected components against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm import simhash
from wildclime.llm.hamming_balls import find_hamming_edges
from wildclime.llm.simhash import add_components, add_simhash
from wildclime.scratch import materialize

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(rows, radius=3):
    """Return each ``(doc_id, fingerprint)`` with its component ID, found by comparing all pairs."""
    components = {bits: {bits} for _, bits in rows}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in components[
            left
        ]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    rows_with_id = [row for row in rows if row[0] is not None]
    return sort_rows(
        (
            doc_id,
            bits,
            min(
                (i for i, other_bits in rows_with_id if other_bits in components[bits]),
                default=None,
            ),
        )
        for doc_id, bits in rows
    )


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_edge_case_rows_and_near_duplicates_match_brute_force(docs):
    original = generate_text("original", 1500)
    rows = EDGE_CASE_ROWS + [
        (n, replace_random_words(original, n, n - 10)) for n in range(10, 30)
    ]
    rows += [
        (30, "Ä b"),
        (31, "ä B"),
        (32, "ä\x0b\x0cb\r"),
        (33, "ä\xa0b"),
        (34, "a\x1cb a a a a"),
    ]
    fingerprints_df = materialize(
        add_simhash(add_extra_columns(docs(rows), "fingerprint", "salt", "root"))
    )
    result = add_components(
        fingerprints_df.withColumn("component_id", F.lit("replaced"))
    )
    expected = brute_force_components(
        [(doc_id, signed(fingerprint(text))) for doc_id, text in rows]
    )
    assert collect_sorted(result, "doc_id", "fingerprint", "component_id") == expected
    assert len({bits for _, bits, component_id in expected if component_id == 10}) > 2
    assert_extra_columns_preserved(result, "salt", "root")


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_fingerprint_is_independent_of_slice_size(monkeypatch, size):
    for text in (
        "",
        " one  Two ",
        "a b c",
        "long" * 9,
        "\n\n".join(generate_text(size, 40).split()),
    ):
        for slice_bytes in (1, 7, 50):
            monkeypatch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
            actual = simhash._compute_fingerprint(text.encode(), size, 42)
            assert int.from_bytes(actual, "little") == fingerprint(text, size)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_fingerprint_chains_connect_only_within_hamming_radius(
    frame, no_broadcasts, radius
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, 7 << 61]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(4):
            fingerprints.append(
                flip_random_bits(
                    rng, fingerprints[-1], rng.choice([1, radius, radius, radius + 1])
                )
            )
    rng.shuffle(fingerprints)
    rows = list(enumerate(map(signed, fingerprints)))
    assert collect_sorted(
        add_components(frame(FINGERPRINTS_SCHEMA, rows), radius)
    ) == brute_force_components(rows, radius)


def test_dense_cluster_edge_count_is_linear_in_cluster_size(frame):
    varying_bits = random.Random(1).sample(range(64), 12)
    fingerprints = [
        sum(1 << bit for i, bit in enumerate(varying_bits) if n >> i & 1)
        for n in range(4096)
    ]
    df = frame(FINGERPRINTS_SCHEMA, enumerate(map(signed, fingerprints)))
    within_radius = np.bitwise_count(np.arange(4096)[:, None] ^ np.arange(4096)) <= 3
    assert (
        find_hamming_edges(df, 3).count()
        <= 56 * len(fingerprints)
        < within_radius.sum() / 4
    )
    assert set(collect_sorted(add_components(df), "component_id")) == {(0,)}


def test_handles_null_fingerprint_and_empty_input_and_rejects_invalid_radius(
    frame, docs
):
    components = add_components(frame(FINGERPRINTS_SCHEMA, [(1, None), (2, 0)]))
    assert collect_sorted(components) == [(1, None, None), (2, 0, 2)]
    assert add_components(add_simhash(docs([]))).collect() == []
    with pytest.raises(ValueError, match="radius"):
        find_hamming_edges(frame(FINGERPRINTS_SCHEMA, []), 7)
