"""Test substring deduplication against a brute-force index of all fixed-length substrings."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    add_extra_columns,
)
from tests.support import sort_rows
from wildclime.llm.arrays import Ragged
from wildclime.llm.prefix_free import PrefixFreeParser, rolling_hashes
from wildclime.llm.substring_dedup import remove_repeated_substrings


def brute_force_substring_dedup(rows, min_bytes):
    def extract_windows(text):
        data = (text or "").encode()
        return data, [data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)]

    first_doc_ids, result = {}, []
    for doc_id, text in sort_rows(rows):
        for window in extract_windows(text)[1]:
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        data, windows = extract_windows(text)
        removed = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed[i : i + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        result.append(
            (doc_id, list(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return sort_rows(result)


def outcome(df):
    rows = df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return sort_rows(
        (doc_id, list(map(tuple, spans)), kept_bytes)
        for doc_id, spans, kept_bytes in rows
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(docs):
    text = generate_text(1, 40).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"<{text[:49]}>"),
        (4, f"<{text[10:60]}>"),
    ]
    rows.append((5, text[60:140]))
    result = outcome(remove_repeated_substrings(docs(rows)))
    assert [spans for _, spans, _ in result] == [[], [], [], [(1, 51)], []]
    assert result[3][2] == b"<>"


def test_edge_case_rows_duplicates_and_periodic_texts_match_brute_force(docs):
    base = generate_text("base", 300)
    rows = EDGE_CASE_ROWS + [
        (100 - n, replace_random_words(base, n, n % 7)) for n in range(30)
    ]
    rows += [
        (200, "a" * 3000),
        (201, "a" * 70 + "b"),
        (202, "ab" * 900),
        (203, "é" + "ba" * 40),
    ]
    rows += [
        (204, "\x00" * 49),
        (205, "\x00" * 60),
        (206, "è" * 30),
        (207, "Ĩ" + "è" * 25),
    ]
    result = remove_repeated_substrings(
        add_extra_columns(docs(rows), "start", "spans", "kept_bytes")
    )
    assert outcome(result) == brute_force_substring_dedup(rows, 50)
    assert_extra_columns_preserved(result, "start", "spans")


@pytest.mark.parametrize("crowd", [1, 12, 10**9])
def test_result_is_independent_of_anchor_skew_threshold(docs, no_broadcasts, crowd):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices("ab\x00", k=rng.randint(0, 120)))) for n in range(80)
    ]
    result = remove_repeated_substrings(
        docs(rows), 9, trigger_bytes=2, modulus=3, crowd=crowd
    )
    assert outcome(result) == brute_force_substring_dedup(rows, 9)


def test_sliced_texts_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr("wildclime.llm.substring_dedup._SLICE_BYTES", 170)
    rows = [
        (n // 2, replace_random_words(generate_text(n % 3, 150), n, n % 7))
        for n in range(20)
    ] + [(99, generate_text(9, 99))]
    assert outcome(
        remove_repeated_substrings(docs(rows))
    ) == brute_force_substring_dedup(rows, 50)


def test_removes_nothing_from_empty_or_duplicate_free_input(docs):
    for rows in ([], [(1, generate_text(1, 30))]):
        assert outcome(
            remove_repeated_substrings(docs(rows))
        ) == brute_force_substring_dedup(rows, 50)


def test_periodic_text_produces_small_dictionary():
    entries, _ = PrefixFreeParser(50, 10, 64).parse(
        Ragged.from_binary(pa.array(["Is on it." * 100_000]))
    )
    assert sum(map(len, set(entries.text.to_binary().to_pylist()))) < 4000


@pytest.mark.parametrize("width", [1, 2, 7, 10, 25])
def test_rolling_hashes_by_doubling_match_sequential_reference(width):
    data = np.frombuffer(generate_text(3, 20).encode(), np.uint8)
    base = int(rolling_hashes(np.zeros(1, np.uint8), 1)[0])
    hash_value = 0
    expected = []
    for i, byte in enumerate(data.tolist()):
        outgoing_term = (int(data[i - width]) + 1) * base**width if i >= width else 0
        hash_value = (hash_value + byte + 1 - outgoing_term) * base % 2**32
        expected.append(hash_value)
    assert rolling_hashes(data, width).tolist() == expected[width - 1 :]


@pytest.mark.parametrize(
    "parser",
    [
        PrefixFreeParser(12, 3, 4),
        PrefixFreeParser(5, 4, 1),
        PrefixFreeParser(20, 2, 1000),
    ],
)
def test_suffix_array_from_prefix_free_parse_matches_naive_sort(parser):
    rng = random.Random(9)
    texts = [
        bytes(rng.choices(b"\x00ab", k=rng.randint(0, 200))) for _ in range(30)
    ] * 2
    entries, phrase_lengths = parser.parse(Ragged.from_binary(pa.array(texts)))
    blocks, _ = parser.blocks(entries.text)
    suffix_array = parser.suffix_array(
        blocks.text, phrase_lengths[blocks.row] - blocks.start
    )

    depth = parser.depth
    expected = sorted(
        text[end - depth : end] for text in texts for end in range(depth, len(text) + 1)
    )
    assert [
        blocks.text.values[i : i + depth].tobytes() for i in suffix_array
    ] == expected
    run_lengths = [len(list(group)) for _, group in groupby(expected)]
    assert np.diff(parser.equal_runs(blocks.text, suffix_array)).tolist() == run_lengths
