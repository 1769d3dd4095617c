"""Tests for phrase counts and collocations against a brute-force reference."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns
from tests.support import collect_sorted
from wildclime.llm import phrase_scans
from wildclime.llm.collocations import mine_collocations, score_phrases
from wildclime.llm.itemset_counting import find_frequent_phrases

TEXTS_SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "lang string, phrase string, words int, count bigint"


def count_all_phrases(rows, max_words=3):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, words[start:end]) for end in ends)
    return counts


def brute_force_collocations(rows, min_count, max_words, top_k):
    counts = count_all_phrases(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= 50 * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        part_counts = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        score = 10**6 * count * count // (part_counts[0] * part_counts[1])
        scored.append((lang, -score, -count, " ".join(words).encode(), part_counts))
    ranks, ranked = Counter(), []
    for lang, score, count, phrase, part_counts in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                *part_counts,
                counts[lang, ()],
                -score,
            )
        )
    return [row for row in ranked if row[1] <= top_k]


def generate_small_vocabulary_corpus(seed, num_documents):
    """Generate small-vocabulary texts where phrases of each length become frequent at varied steps."""
    rng = random.Random(seed)
    vocabulary = [*"aBbéÉｑ𝓠", "x\xa0y", "new york", "one two three four", *"cdefgh"]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\x0b", "\r", " ?! "]
    return [
        (
            rng.choice(["en", "en", "de", None, "und", ""]),
            "".join(
                rng.choice(vocabulary) + rng.choice(separators)
                for _ in range(rng.randint(0, 120))
            ),
        )
        for _ in range(num_documents)
    ]


@pytest.mark.parametrize(
    "shards, cells", [(1, 1 << 16), (4, 1 << 16), (3, 300), (2, 1)]
)
def test_counts_are_exact_regardless_of_shard_count_and_hash_collisions(
    frame, shards, cells
):
    rows = generate_small_vocabulary_corpus(shards, 120)
    result = find_frequent_phrases(
        frame(TEXTS_SCHEMA, rows).coalesce(2), 5, shards=shards, cells=cells
    )
    assert collect_sorted(result, "lang", "phrase", "words", "count") == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_all_phrases(rows).items()
        if count >= 5 or not words
    )


def test_phrase_lengths_are_counted_concurrently_once_subphrases_are_frequent(frame):
    rows = [("en", "a b c. a b c. x y z")] + [("en", "a b c")] * 2 + [("en", "x y z")]
    result = find_frequent_phrases(frame(TEXTS_SCHEMA, rows).coalesce(1), 2, shards=4)
    counters = {row.phrase: (row.opened, row["count"]) for row in result.collect()}
    assert [counters[phrase] for phrase in ("a", "a b", "a b c")] == [
        (0, 4),
        (1, 4),
        (3, 4),
    ]
    assert [counters[phrase] for phrase in ("x", "x y", "x y z")] == [
        (0, 2),
        (4, 2),
        (8, 2),
    ]


@pytest.mark.parametrize("slice_bytes", [1, 10, 100])
def test_each_phrase_is_counted_once_across_slices(monkeypatch, slice_bytes):
    monkeypatch.setattr(phrase_scans, "_SLICE_BYTES", slice_bytes)
    text = " ".join(text for _, text in generate_small_vocabulary_corpus(0, 4))
    input_batch = pa.record_batch(
        {"shard": [0], "lang": ["en"], "text": [text.encode()]}
    )
    broadcast_stub = SimpleNamespace(value=np.zeros(1, np.uint8))
    batches = phrase_scans.scan(
        broadcast_stub, range(1), 3, 1, phrase_scans.split_texts(3, [input_batch])
    )
    counters = phrase_scans.tally(pa.Table.from_batches(batches), 0, 1, 1).to_pydict()
    actual = dict(zip(counters["phrase"], counters["count"]))
    assert actual == {
        " ".join(words): n
        for (_, words), n in count_all_phrases([("en", text)]).items()
    }


@pytest.mark.parametrize("max_words, top", [(3, 2000), (4, 7)])
def test_collocations_match_brute_force_on_edge_cases(
    frame, no_broadcasts, max_words, top
):
    rows = (
        generate_small_vocabulary_corpus(top, 80)
        + [("fr", text) for _, text in EDGE_CASE_ROWS]
        + [("ties", "ｑ a. 𝓠 b")] * 3
    )
    input_df = add_extra_columns(
        frame(TEXTS_SCHEMA, rows).coalesce(2), "phrase", "count", "shard", "doc_id"
    )
    result = mine_collocations(
        input_df, min_count=3, max_words=max_words, top=top, shards=2
    )
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collect_sorted(result) == brute_force_collocations(rows, 3, max_words, top)


def test_scores_are_exact_when_products_exceed_64_bits(frame):
    count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15 - 1
    counts_df = frame(
        COUNTS_SCHEMA,
        [
            ("en", "x y", 2, count),
            ("en", "x", 1, left_count),
            ("en", "y", 1, right_count),
        ],
    )
    scored_df = score_phrases(counts_df.where(F.col("words") == 2), counts_df)
    assert collect_sorted(scored_df) == [
        ("en", "x y", count, left_count, right_count, 999_999)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_phrases(frame, rows):
    assert mine_collocations(frame(TEXTS_SCHEMA, rows)).collect() == []
