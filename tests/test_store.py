"""Tests for the store, scratch storage and the load operators built on them."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import collect_sorted
from wildclime import Store
from wildclime.operators.dimensions import (
    encode_ignoring_case,
    extend_dimension,
    seed_dimension,
)
from wildclime.operators.loading import (
    RejectedInputError,
    append_next_batch,
    quarantine,
)
from wildclime.operators.numbering import Numbered, number_rows
from wildclime.schemas import Table
from wildclime.scratch import (
    materialize,
    materialize_with_pruning_filter,
    new_scratch_path,
    scratch_scope,
)
from wildclime.session import defer, in_background

LABELS = Table("labels", id="bigint", label="string")
REJECTS = Table("rejects", id="bigint", reason="string")


def reopen_store(store):
    return Store(store.spark, store.root)


def list_versions(store, table):
    return sorted(path.name for path in Path(store.root, table.name).iterdir())


def test_ensure_creates_typed_table_and_preserves_existing_data(spark, store, frame):
    store.ensure(LABELS)
    assert spark.read.parquet(f"{store.root}/labels/v1").dtypes == list(
        LABELS.types.items()
    )
    store.append(LABELS, frame(LABELS, [(1, "a")]))
    store.ensure(LABELS)
    assert collect_sorted(reopen_store(store).read(LABELS)) == [(1, "a")]


def test_missing_table_or_schema_mismatch_raises(store, frame):
    with pytest.raises(LookupError):
        store.read(LABELS)
    store.ensure(Table("labels", id="bigint", label_key="bigint"))
    with pytest.raises(ValueError, match="label_key"):
        reopen_store(store).append(LABELS, frame(LABELS, [(1, "a")]))


def test_failed_replace_preserves_rows_and_can_be_retried(store, frame):
    store.append(LABELS, frame(LABELS, [(1, "a"), (2, "b")]))
    failing_df = store.read(LABELS).withColumn("label", F.assert_true(F.col("id") < 2))
    with pytest.raises(SparkRuntimeException):
        store.replace(LABELS, failing_df)
    assert collect_sorted(reopen_store(store).read(LABELS)) == [(1, "a"), (2, "b")]
    store.replace(LABELS, store.read(LABELS).withColumn("label", F.upper("label")))
    assert collect_sorted(reopen_store(store).read(LABELS)) == [(1, "A"), (2, "B")]


def test_replace_only_cleans_up_versions_from_current_run(store):
    store.ensure(LABELS)
    reopened_store = reopen_store(store)
    for _ in range(3):
        reopened_store.replace(LABELS, reopened_store.read(LABELS))
    assert list_versions(store, LABELS) == ["v1", "v3", "v4"]


def test_compact_merges_appended_files_and_preserves_rows(store, frame):
    rows = [(1, "a"), (2, None), (3, "c")]
    for row in rows:
        store.append(LABELS, frame(LABELS, [row]))
    store.compact(LABELS)
    assert len(store.read(LABELS).inputFiles()) == 1
    assert collect_sorted(reopen_store(store).read(LABELS)) == rows


def test_compact_splits_highly_compressible_table_across_tasks(spark, store):
    table = Table("numbers", id="bigint").sorted_by("id")
    row_count = 2_100_000
    store.append(
        table, spark.range(row_count, numPartitions=4).selectExpr("id div 1000 AS id")
    )
    for _ in range(2):
        store.compact(table)
        rows_per_file = [
            n
            for _, n in store.read(table).groupBy(F.input_file_name()).count().collect()
        ]
        assert (
            len(rows_per_file) == 2
            and sum(rows_per_file) == row_count
            and max(rows_per_file) < 0.75 * row_count
        )


def test_read_unions_base_and_appended_rows_until_table_is_replaced(
    spark, tmp_path, frame
):
    store = Store(spark, str(tmp_path), {"labels": frame(LABELS, [(1, "a")])})
    store.append(LABELS, frame(LABELS, [(2, "b")]))
    snapshot_df = store.read(LABELS)
    store.append(LABELS, frame(LABELS, [(3, "c")]))
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]
    store.replace(LABELS, store.read(LABELS).where("id <> 1"))
    assert collect_sorted(store.read(LABELS)) == [(2, "b"), (3, "c")]


def test_largest_id_handles_stale_or_corrupt_cache_file(store, frame):
    for row_id in (-3, 2**40):
        store.append(LABELS, frame(LABELS, [(row_id, "a")]))
        assert store.largest_id(LABELS) == store.largest_id(LABELS) == row_id
    Path(store.root, "labels/v1/_LARGEST_ID").write_bytes(b"")
    assert store.largest_id(LABELS) == 2**40


def test_scratch_scope_only_cleans_up_its_own_data(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize(
    "labels", [[], [None], ["it's", None, "é\\", ""], [*map(str, range(500))]]
)
def test_pruning_filter_keeps_source_values_and_excludes_unrelated_value(frame, labels):
    _, pruning_filter = materialize_with_pruning_filter(
        frame(LABELS, enumerate(labels)), "label"
    )
    stored_df = frame(LABELS, enumerate([*labels, "other"]))
    assert collect_sorted(stored_df.where(pruning_filter)) == list(enumerate(labels))


def test_in_background_awaits_deferred_actions_and_propagates_errors(spark):
    completed = []
    with pytest.raises(KeyError), in_background(spark):
        defer(lambda: completed.append(time.sleep(0.2)))
        raise KeyError
    assert completed
    with pytest.raises(ZeroDivisionError), in_background(spark):
        defer(lambda: 1 / 0)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_spark, "rows").startswith(
        "hdfs:///shared/wildclime-rows-"
    )


def test_batches_resume_after_largest_id(spark, store):
    df = spark.range(60).select(F.col("id").alias("pos"), F.lit("same").alias("label"))
    source = number_rows(df, ["pos"], "id")
    results = [
        append_next_batch(reopen_store(store), LABELS, source, 25) for _ in range(4)
    ]
    id_ranges = [(result.first_id, result.last_id) for result in results]
    assert id_ranges == [(1, 25), (26, 50), (51, 60), (None, None)]
    assert str(results[2]) == "labels: read 60 rows, stored 10 with ids 51 to 60"
    assert collect_sorted(store.read(LABELS), "id") == [(n,) for n in range(1, 61)]


def test_backfills_ids_missing_after_partial_commit(store, frame):
    rows = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    store.append(LABELS, frame(LABELS, [rows[0], rows[2]]))
    append_next_batch(store, LABELS, Numbered(frame(LABELS, rows), 1, 4))
    assert collect_sorted(store.read(LABELS)) == rows


def test_quarantine_deduplicates_rejects_and_raises_on_configured_reasons(store, frame):
    validated_df = frame(REJECTS, [(1, None), (2, "odd"), (2, "odd"), (None, "bad")])
    assert collect_sorted(
        quarantine(store, REJECTS, validated_df, fail_on=["worse"])
    ) == [(1,)]
    with pytest.raises(RejectedInputError, match="bad"):
        quarantine(store, REJECTS, validated_df, fail_on=["bad"])
    assert collect_sorted(store.read(REJECTS)) == [(2, "odd"), (None, "bad")]


def test_dimensions_preserve_existing_ids_and_append_in_first_seen_order(store, frame):
    seed_dimension(store, LABELS, ["old"])
    seed_dimension(store, LABELS, ["renamed", "next"])
    df = frame(LABELS, [(9, ""), (5, None), (7, "old"), (8, None), (6, "z")])
    assert [
        extend_dimension(store, LABELS, df, "id").rows_stored for _ in range(2)
    ] == [3, 0]
    assert collect_sorted(store.read(LABELS)) == [
        (0, "old"),
        (1, "next"),
        (2, None),
        (3, "z"),
        (4, ""),
    ]


def test_case_insensitive_encoding_uses_key_of_last_matching_label(frame):
    dimension_df = frame(LABELS, [(0, "Africa"), (1, "africa")])
    df = frame("label string", [("AFRICA",), ("africa ",), (None,)])
    encoded_df = encode_ignoring_case(df, dimension_df, "label", "key")
    assert collect_sorted(encoded_df) == [
        ("AFRICA", 1),
        ("africa ", None),
        (None, None),
    ]
