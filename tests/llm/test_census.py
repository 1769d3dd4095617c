"""Tests for corpus-wide hashed feature counts and the underlying array and word-hashing helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wildclime.llm import census
from wildclime.llm.arrays import Ragged, SpanHasher, mix64, iter_chunk_slices
from wildclime.llm.census import find_shared_features
from wildclime.llm.words import WordHasher


def test_sliced_arrow_strings_round_trip():
    texts = pa.array(["skipped", "", "añb", "c"])[1:]
    rows = Ragged.from_binary(texts).take(np.array([2, 0, 1]))
    assert rows.to_binary().to_pylist() == [b"c", b"", "añb".encode()]


def test_chunk_slices_cover_every_text_once():
    texts = pa.array(["a" * size for size in (0, 4, 30, 0, 5, 5, 1)])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 10)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]
    assert not list(iter_chunk_slices(texts[:0]))


def test_span_hash_is_position_independent():
    values = np.frombuffer(b"abcXabcab", np.uint8)
    first_hash, second_hash, prefix_hash = SpanHasher()(
        values, np.array([0, 4, 7]), np.array([3, 7, 9])
    )
    assert first_hash == second_hash != prefix_hash


def test_word_hasher_ignores_case_and_punctuation_and_splits_ideographs():
    word_hashes = WordHasher()(pa.array(["Été—x1, OK", "", "été x1 ok", "a日本b", "…"]))
    assert word_hashes.lengths.tolist() == [3, 0, 3, 4, 0]
    assert word_hashes[0].tolist() == word_hashes[2].tolist()


def test_long_words_split_into_stem_and_suffix():
    word_hashes = WordHasher()(
        pa.array(["walking walk", "walk ing walk"]), stem_chars=4
    )
    assert word_hashes[0].tolist() == word_hashes[1].tolist()


def test_word_hashes_are_independent_of_slice_size(monkeypatch):
    texts = pa.array(["Été—x1, OK\nwalking_far 日本語abc", "", "unbreakable", "a b"])
    unsliced_hashes = WordHasher()(texts, stem_chars=4)
    monkeypatch.setattr("wildclime.llm.words._SLICE_CHARS", 2)
    assert WordHasher()(texts, stem_chars=4).to_lists() == unsliced_hashes.to_lists()


@pytest.mark.parametrize("cells", [2, 1000])
def test_counts_are_exact_when_hot_key_is_split_across_tasks(frame, monkeypatch, cells):
    monkeypatch.setattr(census, "_LOAD_CELLS", cells)

    def create_extractor():
        def extract(texts):
            chars = Ragged.from_binary(texts)
            return Ragged(mix64(chars.values), chars.offsets), chars.values

        return extract

    rows = [(n, "a" * 3 + chr(0x30 + n % 40)) for n in range(60)] + [
        (-1, "~"),
        (-2, ""),
    ]
    result = find_shared_features(
        frame("owner bigint, text string", rows), create_extractor, 100, 20
    )
    char_counts = Counter("".join(text for _, text in rows))
    assert {
        row.owner: sorted(zip(row["values"], row.frequencies))
        for row in result.collect()
    } == {
        owner: sorted(
            (ord(char), char_counts[char]) for char in text if char_counts[char] > 1
        )
        for owner, text in rows[:60]
    }
