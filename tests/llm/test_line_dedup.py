"""Tests for line-level deduplication against a brute-force reference."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm.line_dedup import drop_frequent_lines

COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def brute_force_line_dedup(rows, min_documents, min_chars):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, lines in doc_lines:
        for line in lines:
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(result)


def test_normalizes_only_ascii_case_and_whitespace(docs):
    rows = [
        (1, "Menü\nown\n\n MENü\r"),
        (2, "\x0bmenü\t\n"),
        (3, "MENÜ\n\xa0menü\nMENÜ"),
    ]
    assert collect_sorted(drop_frequent_lines(docs(rows), 2), *COLUMNS) == [
        (1, 4, 2, "own\n"),
        (2, 2, 1, ""),
        (3, 3, 0, rows[2][1]),
    ]


@pytest.mark.parametrize("min_documents, min_chars", [(3, 1), (4, 0), (10, 3)])
def test_edge_cases_and_skewed_lines_match_brute_force(
    docs, no_broadcasts, min_documents, min_chars
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"Home\nline {n % 21}\né{n % 2}\n\nhome") for n in range(200)
    ]
    rows.append((7, "home\nx\n" * 20_000))
    input_df = add_extra_columns(docs(rows), "line", "position", "hash", "n_lines")
    result = drop_frequent_lines(input_df, min_documents, min_chars)
    assert collect_sorted(result, *COLUMNS) == brute_force_line_dedup(
        rows, min_documents, min_chars
    )
    assert_extra_columns_preserved(result, "line", "position", "hash")
    assert_no_python_or_cross_join(result)


def test_empty_input_returns_no_rows(docs):
    assert drop_frequent_lines(docs([])).collect() == []
