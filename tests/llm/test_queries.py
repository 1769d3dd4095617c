"""Test the queries on the sample tables against SQL or brute-force references."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_near_dedup, test_packing, test_simhash, test_substring_dedup
from tests.support import to_arrow_table, assert_same_rows, collect_sorted, run_sql
from wildclime.llm import queries, queries_sql
from wildclime.llm.tokenizer import tokenizer_file


def read_column_by_doc_id(data_dir, table, column_name):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_column_by_doc_id(small_dir, "documents", "text")


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "archived_pages",
        "line_dedup",
        "hard_negatives",
        "phrase_collocations",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    columns, expected = run_sql(small_dir, getattr(queries_sql, name.upper()))
    result = getattr(queries, name)(spark, small_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def test_archived_pages_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    # The URLs are synthetic.
    payloads = ["é" * 50, "x" * 99, None, "", "é" * 50, "x" * 99, "é" * 50]
    rows = [
        (9 - n, f"https://pages.invalid/{n}", html) for n, html in enumerate(payloads)
    ]
    pages = to_arrow_table("page_id bigint, url string, html string", rows)
    pq.write_table(pages, tmp_path / "pages.parquet")
    result = queries.archived_pages(spark, str(tmp_path))
    assert_same_rows(result.collect(), run_sql(tmp_path, queries_sql.ARCHIVED_PAGES)[1])
    assert collect_sorted(result.dropna(), "page_id", "refers_to") == [(5, 3), (9, 3)]


def test_substring_dedup_matches_brute_force(spark, small_dir, texts):
    assert collect_sorted(queries.substring_dedup(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in test_substring_dedup.brute_force_substring_dedup(
            texts.items(), 50
        )
        for size in [len(texts[doc_id].encode())]
    ]


def test_near_duplicate_classes_match_brute_force(spark, small_dir, texts):
    expected = test_near_dedup.brute_force_near_dedup(texts.items())
    assert collect_sorted(queries.near_duplicate_classes(spark, small_dir)) == expected


def test_simhash_components_match_brute_force(spark, small_dir, texts):
    fingerprints = [
        (doc_id, test_simhash.fingerprint(text)) for doc_id, text in texts.items()
    ]
    assert collect_sorted(queries.simhash_components(spark, small_dir)) == [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in test_simhash.brute_force_components(
            fingerprints
        )
    ]


def test_token_counts_match_reference_tokenizer(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    assert collect_sorted(queries.token_counts(spark, small_dir)) == sorted(
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    )


def test_sequence_packing_wastes_less_than_two_sequences(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    token_ids = {
        i: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for i, text in texts.items()
    }
    result = queries.sequence_packing(spark, small_dir)
    assert collect_sorted(result, "doc_id", "start", "ids_crc32") == sorted(
        (doc_id, start, zlib.crc32(tokens[start : start + 4096]))
        for doc_id, tokens in token_ids.items()
        for start in range(0, len(tokens), 4096)
    )
    lengths = test_packing.check_sequence_lengths(
        collect_sorted(result, "sequence_id", "offset", "length")
    )
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 2


def test_toxicity_meets_f1_threshold_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_doc_id(medium_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        held_out.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert 2 * true_pos / (2 * true_pos + false_neg + false_pos) >= 0.85


def test_pseudonymization_uses_configured_key_and_preserves_text_without_pii(
    spark, small_dir, texts
):
    default_key_texts = dict(
        collect_sorted(
            queries.pseudonymized_documents(spark, small_dir), "doc_id", "text"
        )
    )
    session = spark.newSession()
    # Dummy key, used only for testing.
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, "made up")
    rows = queries.pseudonymized_documents(session, small_dir).collect()
    assert any(row.n_replaced for row in rows)
    for row in rows:
        versions = {texts[row.doc_id], default_key_texts[row.doc_id], row.text}
        assert len(versions) == (3 if row.n_replaced else 1)
