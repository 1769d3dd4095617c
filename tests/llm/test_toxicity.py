"""Test the toxicity classifier's accuracy on held-out documents.

The insults are made up for these tests.
"""

import random
import re
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    add_extra_columns,
)
from tests.llm.test_kneser_ney import compute_probabilities
from tests.support import collect_sorted
from wildclime.llm.calibration import Calibration
from wildclime.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def document(number):
    """Build a document: 1 in 6 has insults, and 1 in 6 a toxic bigram of words found in all."""
    words = generate_text(number, 60).split()
    rng = random.Random(number)
    if number % 6 == 0:
        injected_terms = ["Snarglish", "snarglot", "wet", "sock"]
    else:
        injected_terms = ["wet sock"] * 2 if number % 6 == 1 else ["sock, wet ka"]
    for term in injected_terms:
        words.insert(rng.randrange(len(words)), term)
    return number, " ".join(words)


def is_toxic(number):
    return int(number % 6 < 2)


@pytest.fixture(scope="module")
def model(frame):
    labels = [(n, is_toxic(n)) for n in range(100, 500)] + [
        (None, 1),
        (1, None),
        (102, 0),
        (2, 0),
    ]
    rows = EDGE_CASE_ROWS + [document(n) for n in range(100, 500)]
    docs_df = add_extra_columns(frame(DOCS_SCHEMA, rows).coalesce(2), "toxic", "cell")
    return fit_toxicity(
        docs_df, add_extra_columns(frame(LABELS_SCHEMA, labels), "text")
    )


def test_classifies_held_out_documents_accurately(docs, model):
    scores = collect_sorted(
        score_toxicity(docs(map(document, range(500, 800))), model), "doc_id", "score"
    )
    assert sum((score >= 0.3) == is_toxic(doc_id) for doc_id, score in scores) >= 297


def test_scores_match_reference_bigram_models(docs, frame):
    rng = random.Random(4)
    words = [*(f"w{n}" for n in range(60)), "Longword"]
    rows = [
        (
            n,
            ", ".join(
                rng.sample(words + ["snarglot", "wet sock"] * 3 * (n % 8 == 0), 25)
            ),
        )
        for n in range(500)
    ]

    def tokenize(text):
        parts = ((word[:5], word[5:]) for word in re.findall(r"\w+", text.lower()))
        return [token for pair in parts for token in pair if token]

    vocab = sorted({token for _, text in rows[:400] for token in tokenize(text)})

    def extract_bigrams(text):
        return list(pairwise([len(vocab), *map(vocab.index, tokenize(text))]))

    bigram_counts = np.zeros((2, len(vocab) + 1, len(vocab) + 1), int)
    for n, text in rows[:400]:
        bigram_counts[int(n % 8 == 0), *zip(*extract_bigrams(text))] += 1
    clean_probs, toxic_probs = compute_probabilities(bigram_counts)
    log_ratios = [
        np.log(toxic_probs / clean_probs)[*zip(*extract_bigrams(text))].mean()
        for _, text in rows[400:]
    ]

    fitted = fit_toxicity(
        docs(rows), frame(LABELS_SCHEMA, [(n, int(n % 8 == 0)) for n in range(400)])
    )
    scores = collect_sorted(score_toxicity(docs(rows[400:]), fitted), "doc_id", "score")
    expected = fitted.calibration(np.array(log_ratios))
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-4)
    assert expected.min() < 0.1 and expected.max() > 0.9


def test_detects_unseen_insult_inflection_at_end_of_text(docs, model):
    text = generate_text("clean", 30)
    scored_df = score_toxicity(
        docs([(1, text), (2, f"{text} SNARGLING snargled")]), model
    )
    (_, clean_score), (_, toxic_score) = collect_sorted(scored_df, "doc_id", "score")
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_scores_depend_only_on_text(docs, model):
    result = score_toxicity(add_extra_columns(docs(EDGE_CASE_ROWS), "score"), model)
    scores = [
        (text or "", score) for text, score in collect_sorted(result, "text", "score")
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == len(dict(scores))
    assert all(0 <= score < 0.3 for _, score in scores)
    assert_extra_columns_preserved(result)
    assert score_toxicity(docs([]), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(5, 1), (6, 1), (99, 0)]])
def test_scores_are_zero_when_a_class_is_missing(docs, frame, labels):
    fitted = fit_toxicity(docs(EDGE_CASE_ROWS), frame(LABELS_SCHEMA, labels))
    assert set(
        collect_sorted(score_toxicity(docs(EDGE_CASE_ROWS), fitted), "score")
    ) == {(0.0,)}


def test_training_on_null_texts_predicts_class_prior(docs, frame):
    docs_df = docs([(n, None) for n in range(20)])
    fitted = fit_toxicity(
        docs_df, frame(LABELS_SCHEMA, [(n, int(n < 2)) for n in range(20)])
    )
    assert score_toxicity(docs_df, fitted).first().score == pytest.approx(0.12)


def test_toxic_near_duplicates_do_not_make_shared_clean_text_toxic(docs, frame):
    clean_text = generate_text("copied", 200)
    duplicates = [
        (1000 + n, f"{replace_random_words(clean_text, n, 1)} snarglot")
        for n in range(40)
    ]
    labels = [(n, is_toxic(n)) for n in range(300)] + [(n, 1) for n, _ in duplicates]
    fitted = fit_toxicity(
        docs([*map(document, range(300)), *duplicates]), frame(LABELS_SCHEMA, labels)
    )
    assert score_toxicity(docs([(1, clean_text)]), fitted).first().score < 0.3


def test_learns_terms_added_by_near_duplicates(docs, frame):
    original = generate_text("copied", 200)
    duplicates = [
        (1000 + n, f"{original} {generate_text(-n, 1)} {'grumblok' * bool(n)}")
        for n in range(40)
    ]
    labels = [(n, is_toxic(n)) for n in range(300)] + [(n, 1) for n, _ in duplicates]
    fitted = fit_toxicity(
        docs([*map(document, range(300)), *duplicates]), frame(LABELS_SCHEMA, labels)
    )
    toxic_df = docs([(1, f"{generate_text('new', 20)} grumblok")])
    assert score_toxicity(toxic_df, fitted).first().score >= 0.3


def test_max_labels_limits_model_size(docs, frame, model):
    docs_df = docs(map(document, range(400)))
    labels_df = frame(LABELS_SCHEMA, [(n, is_toxic(n)) for n in range(400)])
    fitted = fit_toxicity(docs_df, labels_df, max_labels=300, broadcast_rows=0)
    assert fitted.terms.count() < model.terms.count()
    scores = collect_sorted(score_toxicity(docs_df, fitted), "doc_id", "score")
    assert sum((score >= 0.3) == is_toxic(doc_id) for doc_id, score in scores) >= 390


def test_scores_match_with_and_without_broadcast(docs, model, no_broadcasts):
    docs_df = add_extra_columns(
        docs([*EDGE_CASE_ROWS, *map(document, range(500, 520))]), "key", "ratio"
    )
    broadcast_df, joined_df = (
        score_toxicity(docs_df, model, broadcast_rows=n) for n in (10**6, 0)
    )
    expected = collect_sorted(broadcast_df, "doc_id", "text", "score")
    assert collect_sorted(joined_df, "doc_id", "text", "score") == [
        (doc_id, text, pytest.approx(score)) for doc_id, text, score in expected
    ]
    assert_extra_columns_preserved(joined_df, "key", "ratio")
    assert score_toxicity(docs([]), model, broadcast_rows=0).collect() == []


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(1)
    log_ratios = rng.normal(0, 0.1, 50_000)
    labels = rng.random(len(log_ratios)) < Calibration(1.5, -2)(log_ratios)
    assert Calibration.fit(log_ratios, labels) == pytest.approx((1.5, -2), rel=0.05)
