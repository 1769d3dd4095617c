"""End-to-end pipeline tests on a synthetic corpus covering each stage. The toxic word is made up."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    add_extra_columns,
)
from tests.support import to_arrow_table, sort_rows, collect_sorted
from wildclime.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text("item", 20)
BOILERPLATE_TEXT = generate_text("banner", 100)


def build_test_texts():
    texts = {
        n: generate_text(n, 80) + " snarglot" * 3 * (n < 160) for n in range(100, 300)
    }
    texts |= {n: f"{BOILERPLATE_TEXT}\n{generate_text(n, 80)}" for n in range(300, 310)}
    # These only become a near duplicate (310) and contaminated (311) after boilerplate removal.
    texts[310] = replace_random_words(generate_text(300, 80), 0, 1)
    texts[311] = "\n".join(
        [
            " ".join(BENCHMARK_TEXT.split()[:6]),
            BOILERPLATE_TEXT,
            " ".join(BENCHMARK_TEXT.split()[6:12]),
        ]
    )
    return texts


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(n, t, None, "web", len(t)) for n, t in build_test_texts().items()],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(n, int(n < 160)) for n in range(105, 295)],
        ),
        "benchmark": ("item_id bigint, text string", [(1, BENCHMARK_TEXT)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(to_arrow_table(schema, rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_output_of_previous_stage(frame, data_dir):
    rows = [*build_test_texts().items(), *EDGE_CASE_ROWS]
    colliding_columns = (
        "score",
        "n_dropped",
        "kept_text",
        "class_id",
        "contaminated",
        "matches",
    )
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(i, text, None, None, text and len(text) or None) for i, text in rows],
    )
    docs = input_df = add_extra_columns(docs.coalesce(2), *colliding_columns)

    expected = {"toxicity": [(i, text) for i, text in rows if i not in range(100, 160)]}
    expected["line_dedup"] = [
        (i, t and t.replace(f"{BOILERPLATE_TEXT}\n", ""))
        for i, t in expected["toxicity"]
    ]
    expected["near_dedup"] = {
        (i, t) for i, t in expected["line_dedup"] if i not in (None, 2, 310)
    }
    expected["decontamination"] = [
        (i, text) for i, text in expected["near_dedup"] if i != 311
    ]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted(docs, "doc_id", "text") == sort_rows(expected[name])
        assert docs.where("n_chars <> length(text)").isEmpty()
    assert_extra_columns_preserved(docs, *colliding_columns)
    packed_df = packing_stage(docs.sparkSession, docs, data_dir).where("piece = 0")
    assert collect_sorted(packed_df, "doc_id") == collect_sorted(docs, "doc_id")


def test_full_pipeline_packs_only_clean_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted(packed_df, "doc_id") == [(n,) for n in range(160, 310)]


def test_every_stage_handles_empty_input(spark, frame, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(DOCUMENTS_SCHEMA, []), data_dir).collect() == []
