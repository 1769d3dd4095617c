"""Synthetic texts and shared helpers for the corpus operator tests."""

import random
import re

from pyspark.sql import functions as F

from tests.support import plan_of

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "zün", "ob", "ri", "pa", "dek"]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words with tokens that are unique to the seed and position."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), num_replacements):
        words[pos] = f"x{seed}y{pos}"
    return " ".join(words)


SHARED_TEXT = generate_text("shared", 40)
LONG_TEXT = "\n".join(generate_text(line, 100) for line in range(500))

# Nulls, empty and very long texts, duplicate rows, one id with two texts, and min/max bigint ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "?!"),
    (5, SHARED_TEXT),
    (5, SHARED_TEXT),
    (6, f"{generate_text('before', 9)}\n{SHARED_TEXT}"),
    (6, generate_text("other", 30)),
    (None, SHARED_TEXT),
    (None, None),
    (-(2**63), "日本語のテキスト 🙂\x00 Ünïcode"),
    (2**63 - 1, f"{LONG_TEXT}\n{SHARED_TEXT}"),
]


def add_extra_columns(rows, *column_names):
    """Add columns that collide with the operators' internal names or need special handling."""
    column_names = (
        "_value",
        "_match",
        "_doc_id",
        "_KEY",
        "text_key",
        "row",
        "a.b",
        *column_names,
    )
    extra_columns = {name: F.lit(f"extra {name}") for name in column_names}
    return rows.withColumns(
        {**extra_columns, "nothing": F.lit(None).cast("map<string,int>")}
    )


def assert_extra_columns_preserved(df, *column_names):
    for row in df.collect():
        for name in (
            "_value",
            "_match",
            "_doc_id",
            "_KEY",
            "text_key",
            "row",
            "a.b",
            *column_names,
        ):
            assert row[name] == f"extra {name}"
        assert row["nothing"] is None
    assert len(set(df.columns)) == len(df.columns)


def assert_no_python_or_cross_join(df):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(df))
