"""Test batched byte-pair encoding and token counts against the ``tokenizers`` library."""

import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm.arrays import Ragged
from wildclime.llm.merges import MergeTable
from wildclime.llm.token_counts import count_tokens
from wildclime.llm.tokenizer import BatchTokenizer, tokenizer_file

FRAGMENTS = [
    *(
        "the",
        "The",
        "a",
        "aaaa",
        "s",
        "'s",
        "'ll",
        "'",
        "’",
        "12",
        "½",
        ".",
        "...",
        "_",
        "|",
        "<",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\x00",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        " ",
        "　",
    ),
    *("é", "é", "̸", "İ", "Σ", "ß", "ǅ", "क़", "日本", "하", "🙂", "﻿"),
    *("<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def assert_same_ids(request):
    path = tokenizer_file(request.param)
    tokenizer = BatchTokenizer(path)
    reference = Tokenizer.from_file(path)

    def compare(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
        ]
        assert (
            tokenizer.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
            == expected
        )
        assert tokenizer.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    return compare


def test_token_ids_match_reference_for_mixed_edge_case_fragments(assert_same_ids):
    rng = random.Random(1)
    assert_same_ids(
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(20_000)]
    )


def test_token_ids_match_reference_for_small_batches_of_arbitrary_text(assert_same_ids):
    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text() | st.sampled_from(FRAGMENTS), min_size=1, max_size=3))
    def compare(texts):
        assert_same_ids(texts)

    compare()


def test_token_ids_match_reference_for_all_unicode_planes(assert_same_ids):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 101),
    ]
    assert_same_ids(
        [f"x{chr(code_point)}  {chr(code_point)}" for code_point in code_points]
    )


def test_token_ids_match_reference_for_very_long_pretokens(assert_same_ids):
    letters = "".join(random.Random(2).choices("etaoinsé", k=60_000))
    assert_same_ids([letters, letters[:900], "a" * 5001, " " * 3000 + "x", "=" * 1023])


def test_token_ids_match_reference_for_periodic_runs_in_long_pretokens(assert_same_ids):
    rng = random.Random(3)

    def generate_periodic_run(alphabet):
        pattern = "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 50])))
        return pattern * rng.randint(1, 900 // len(pattern))

    alphabets = ["ab", "etaoinsh", "-=*.", "日本語の", "\n \t"] * 30
    texts = [
        "".join(generate_periodic_run(alphabet) for _ in range(6))
        for alphabet in alphabets
    ]
    assert_same_ids(
        [*texts, " " + "a" * 200_000, "x" + "ha" * 50_000, "b" * 511, "b" * 512]
    )


def test_merges_lowest_ranked_pair_left_to_right_per_sequence():
    table = MergeTable(*np.array([(0, 0, 2), (0, 1, 3), (2, 2, 4)]).T)
    sequences = Ragged.from_lists(pa.array([[0, 0, 0, 0, 0, 1], [0, 1], [1], [0]]))
    assert table.apply(sequences).to_lists().to_pylist() == [[4, 3], [3], [1], [0]]


def test_rejects_tokenizer_config_incompatible_with_chunking(tmp_path):
    config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="pre_tokenizer"):
        BatchTokenizer(tokenizer_file("other.json", str(tmp_path)))


def test_token_counts_match_reference_for_edge_case_rows(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    result = count_tokens(add_extra_columns(docs(EDGE_CASE_ROWS), "n_tokens"), path)
    assert collect_sorted(result, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(result)
    assert count_tokens(docs([]), path).collect() == []


def test_invalid_utf8_counts_as_replacement_character(docs):
    # The text is intentionally invalid UTF-8.
    invalid_df = docs([(1, "")]).withColumn("text", F.lit(b"a\xff").cast("string"))
    result = count_tokens(
        invalid_df.union(docs([(2, "a�")])), tokenizer_file("byte_bpe_50k.json")
    )
    assert len({row.n_tokens for row in result.drop("text").collect()}) == 1
