"""Tests for sequence packing against a per-piece reference, and for token id round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    place_pieces,
    plan_packing,
)
from wildclime.llm.tokenizer import tokenizer_file

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4")


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        feasible_loads = [load for load in bin_loads if load + length <= capacity]
        if feasible_loads:
            bin_loads[bin_loads.index(max(feasible_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def check_sequence_lengths(placements):
    """Assert that pieces have no gaps or overlaps, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(40))
def test_histogram_plan_matches_per_piece_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 12, 30, 100])
    length_choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 25))]
    lengths = rng.choices(length_choices, k=rng.randint(1, 300))
    placements = [
        (run.first_sequence + sequence, run.offset + slot * run.length, run.length)
        for run in plan_packing(Counter(lengths), capacity)
        for sequence, slot in (divmod(n, run.per_sequence) for n in range(run.count))
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert check_sequence_lengths(placements) == reference_packing(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 4097)}
    runs = plan_packing(histogram, 4096)
    assert sum(run.count for run in runs) == sum(histogram.values())
    assert len(runs) < 10 * 4096


def test_duplicate_rows_and_skewed_lengths_get_unique_placements(frame, no_broadcasts):
    rows = [(n % 700, 0, 7 if n % 3 == 0 else n * n % 50 + 1) for n in range(3000)]
    rows += [(None, None, 7)] * 3
    placed_df = place_pieces(
        add_extra_columns(
            frame(PIECES_SCHEMA, rows), "rank", "salt", "count", "offset"
        ),
        50,
    )
    assert collect_sorted(placed_df, "doc_id", "piece", "length") == sort_rows(rows)
    sequence_lengths = check_sequence_lengths(
        collect_sorted(placed_df, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_packing([length for *_, length in rows], 50)
    assert_extra_columns_preserved(placed_df, "rank", "salt", "count")


def test_token_ids_round_trip_for_edge_case_documents(docs):
    path = tokenizer_file("word_bpe_49k.json")
    capacity = 64
    rows = EDGE_CASE_ROWS + [(7, "a " * 63), (8, "a " * 64)]
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in (
            (i, [*reference_tokenizer.encode(text or "").ids, 1]) for i, text in rows
        )
        for start in range(0, len(ids), capacity)
    ]
    placed_df = place_pieces(
        tokenize_and_split(add_extra_columns(docs(rows), "ids"), path, capacity, 1),
        capacity,
    )
    assert sort_rows(expected) == sort_rows(
        (row.doc_id, row.piece, row.start, unpack_token_ids(row).tolist())
        for row in placed_df.collect()
    )
    assert sort_rows((doc_id, ids) for doc_id, *_, ids in expected) == sort_rows(
        (doc_id, ids.tolist())
        for row in assemble_sequences(placed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(unpack_token_ids(row), row.offsets[1:])
        )
    )


def test_empty_input_returns_no_pieces(docs):
    pieces_df = tokenize_and_split(docs([]), tokenizer_file("word_bpe_49k.json"), 8, 1)
    assert place_pieces(pieces_df, 8).collect() == []


def test_rejects_oversized_and_null_length_pieces(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(frame(PIECES_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 8)]), 8)
