"""Tests for partition-level merges and bucketed joins of the weather tables."""

import random
import re
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    body,
    get_data_file_sizes,
    sort_rows,
    item,
    march,
    plan_of,
    response,
    collect_sorted,
    collect_stage_metrics,
)
from wildclime import Store, schemas
from wildclime.operators.merging import replace_rows
from wildclime.plans import programs, reports
from wildclime.plans.geography import Geography
from wildclime.plans.species_load import apply_assessments
from wildclime.plans.weather_load import load_weather, merge_revisions
from wildclime.schemas import SPECIES, WEATHER, WEATHER_DETAILS, Table

DATE_KEYED_TABLE = Table("notes", id="bigint", key="date", note="int").sorted_by("key")
STRING_KEYED_TABLE = Table("notes", id="bigint", key="string", note="int").sorted_by(
    "key"
)
KEYS = {
    DATE_KEYED_TABLE: [None, *map(march, range(1, 6))],
    STRING_KEYED_TABLE: [None, "", *"a/=%é"],
}


def generate_rows(spark, table, num_rows, *exprs):
    return (
        spark.range(num_rows, numPartitions=1)
        .selectExpr("id", *exprs)
        .toDF(*table.columns)
    )


def generate_daily_rows(spark, table, num_rows, num_locations=200):
    value_exprs = ["rand(1)", "50", "0"] if table is WEATHER else ["id % 7"]
    date_expr = f"date_sub('2025-03-04', int(id / {num_locations}))"
    return generate_rows(
        spark, table, num_rows, f"id % {num_locations}", date_expr, *value_exprs
    )


@pytest.fixture(scope="module")
def locations(frame):
    return frame(schemas.LOCATIONS, [(1, "k1", "Lima")])


@pytest.fixture(scope="module")
def revision(frame):
    return frame(schemas.FORECAST_RESPONSES, [response(1, "k1", body(item(4, 99.0)))])


def test_single_day_merge_write_size_does_not_scale_with_table_size(
    spark, tmp_path, revision, locations
):
    def measure_merge(num_rows, num_locations):
        store = Store(
            spark, str(tmp_path / f"{num_rows}-{num_locations}"), partition_rows=200
        )
        store.append(
            WEATHER, generate_daily_rows(spark, WEATHER, num_rows, num_locations)
        )
        sizes_before = get_data_file_sizes(store, WEATHER)
        assert (
            merge_revisions(store, revision, locations)
            .partitions[0]
            .startswith("2025-03-04")
        )
        sizes_after = get_data_file_sizes(store, WEATHER)
        assert sizes_before.items() <= sizes_after.items()
        assert store.read(WEATHER).agg(F.count("*"), F.max("temperature")).first() == (
            num_rows,
            99.0,
        )
        return store, sum(sizes_after.values()) - sum(sizes_before.values())

    store, baseline_bytes = measure_merge(10_000, 200)
    assert 0 < measure_merge(100_000, 200)[1] <= 1.05 * baseline_bytes
    assert 0 < measure_merge(100_000, 2000)[1] <= 1.2 * baseline_bytes
    file_sizes = get_data_file_sizes(store)
    assert merge_revisions(store, revision, locations).rows_updated == 0
    assert get_data_file_sizes(store) == file_sizes


def test_single_assessment_merge_io_does_not_scale_with_table_size(
    spark, frame, tmp_path, locations
):
    geography = Geography(frame(schemas.AREA_CITIES, []), locations).prepared()
    listings_df = frame(
        schemas.SPECIES_RECORDS, [(1, "A", "name 7", "Stable", None, "Lima")]
    )

    def measure_io(num_rows):
        store = Store(spark, str(tmp_path / str(num_rows)), partition_rows=5000)
        store.append(
            SPECIES,
            generate_rows(
                spark, SPECIES, num_rows, "'name ' || id", "null", "null", "1"
            ),
        )
        store.partition(SPECIES)
        assert store.largest_id(SPECIES) == num_rows - 1
        sizes_before = get_data_file_sizes(store, SPECIES)
        records_read = collect_stage_metrics(
            spark,
            lambda: apply_assessments(store, listings_df, geography),
            "inputRecords",
        )
        assert collect_sorted(
            store.read(SPECIES).where("population_status = 'Stable'"), "id"
        ) == [(7,)]
        files_written = (
            get_data_file_sizes(store, SPECIES).items() - sizes_before.items()
        )
        return sum(records_read), sum(size for _, size in files_written)

    assert all(
        large < 1.3 * small
        for small, large in zip(measure_io(15_000), measure_io(150_000))
    )


@pytest.mark.parametrize("on_base", [False, True])
@pytest.mark.parametrize(
    "table", [DATE_KEYED_TABLE, STRING_KEYED_TABLE], ids=["by_day", "by_hash"]
)
def test_operation_sequence_matches_in_memory_model(
    spark, frame, tmp_path, table, on_base
):
    rng = random.Random(on_base)
    rows = [(n, rng.choice(KEYS[table]), 0) for n in range(30)]
    base_tables = {table.name: frame(table, rows)} if on_base else {}
    steps = [
        "merge",
        "append",
        "merge",
        "merge",
        "compact",
        "merge",
        "partition",
        "append",
    ]
    for step_number, step in enumerate(
        [*steps, "merge", "compact", "clear", "append"], 1
    ):
        store = Store(
            spark, str(tmp_path), base_tables, partition_rows=3 if on_base else 8
        )
        if not store.exists(table):
            store.append(table, frame(table, rows))
        added_rows = [
            (100 * step_number + n, rng.choice(KEYS[table]), step_number)
            for n in range(2)
        ]
        if step == "append":
            store.append(table, frame(table, added_rows))
            rows += added_rows
        elif step in ("merge", "clear"):
            old_rows = rows if step == "clear" else rng.sample(rows, 2)
            new_rows = (
                []
                if step == "clear"
                else [(*old_rows[0][:2], step_number), *added_rows]
            )
            replace_rows(store, table, frame(table, old_rows), frame(table, new_rows))
            rows = [row for row in rows if row not in old_rows] + new_rows
        else:
            getattr(store, step)(table)
        assert plan_of(store.read(table)).count("Scan parquet") <= 2
        assert collect_sorted(store.read(table)) == sort_rows(rows)
        unused_folders, input_files = (
            set(map(Path, store.unused_folders())),
            store.read(table).inputFiles(),
        )
        active_files = [
            path.as_uri()
            for path in get_data_file_sizes(store)
            if not unused_folders & {*path.parents}
        ]
        assert sorted(map(unquote, active_files)) == sorted(input_files)


def test_merge_failing_mid_write_loses_no_rows_and_can_be_retried(store, frame):
    rows = [(1, march(1), 0), (2, march(2), 0), (3, march(3), 0)]
    store.append(DATE_KEYED_TABLE, frame(DATE_KEYED_TABLE, rows))
    affected_df = frame(DATE_KEYED_TABLE, rows[:2])
    with pytest.raises(SparkRuntimeException):
        failing_expr = F.assert_true(F.col("id") < 2)
        store.revise(
            DATE_KEYED_TABLE,
            affected_df,
            lambda df: df.withColumn("note", failing_expr),
        )
    uncommitted_path = Path(store.root, "notes/v7/key=2025-03-01")
    frame("id bigint, note int", [(9, 9)]).write.parquet(str(uncommitted_path))
    assert collect_sorted(Store(store.spark, store.root).read(DATE_KEYED_TABLE)) == rows
    store.revise(
        DATE_KEYED_TABLE, affected_df, lambda df: df.withColumn("note", F.lit(1))
    )
    assert collect_sorted(store.read(DATE_KEYED_TABLE), "id", "note") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_run_deletes_its_own_versions_only_when_no_partition_is_referenced(
    store, frame
):
    rows = [(n, march(n), 0) for n in (1, 2, 3)]
    store.append(DATE_KEYED_TABLE, frame(DATE_KEYED_TABLE, rows))
    for row in (rows[0], *[rows[1]] * 4):
        store.revise(
            DATE_KEYED_TABLE,
            frame(DATE_KEYED_TABLE, [row]),
            lambda df: df.withColumn("note", df.note + 1),
        )
    assert {path.name for path in Path(store.root, "notes").iterdir()} == {
        "v1",
        "v2",
        "v5",
        "v6",
    }
    assert collect_sorted(store.read(DATE_KEYED_TABLE), "id", "note") == [
        (1, 1),
        (2, 4),
        (3, 0),
    ]


def test_date_partitions_are_pruned_and_only_multi_file_partitions_are_compacted(
    store, frame
):
    store.append(
        DATE_KEYED_TABLE, frame(DATE_KEYED_TABLE, [(n, march(n), 0) for n in (1, 2, 3)])
    )
    store.partition(DATE_KEYED_TABLE)
    unaffected_files = {
        path
        for path in store.read(DATE_KEYED_TABLE).inputFiles()
        if "03-02" not in path
    }
    store.append(DATE_KEYED_TABLE, frame(DATE_KEYED_TABLE, [(4, march(2), 0)]))
    for _ in range(2):
        store.compact(DATE_KEYED_TABLE)
        files = set(store.read(DATE_KEYED_TABLE).inputFiles())
        assert (
            unaffected_files < files
            and len(files) == 3
            and store.layout(DATE_KEYED_TABLE).version == 3
        )
    single_day_df = store.read(DATE_KEYED_TABLE).where(F.col("key") == march(2))
    assert re.search(r"PartitionFilters: \[.*2025-03-02", plan_of(single_day_df))


def test_compaction_splits_partitions_that_have_more_than_doubled(spark, tmp_path):
    store = Store(spark, str(tmp_path), partition_rows=10)
    store.ensure(STRING_KEYED_TABLE)
    store.partition(STRING_KEYED_TABLE)
    for num_rows, expected_partitions in ((20, 1), (20, 4)):
        store.append(
            STRING_KEYED_TABLE,
            generate_rows(spark, STRING_KEYED_TABLE, num_rows, "id", "0"),
        )
        store.compact(STRING_KEYED_TABLE)
        assert len(store.read(STRING_KEYED_TABLE).inputFiles()) == expected_partitions
    assert store.read(STRING_KEYED_TABLE).count() == 40


def test_largest_id_needs_no_scan_after_merge_unless_its_row_is_deleted(spark, store):
    store.append(WEATHER, generate_daily_rows(spark, WEATHER, 20_000))
    assert store.largest_id(WEATHER) == 19_999

    def delete_row(row_id):
        to_delete_df = store.read(WEATHER).where(F.col("weather_id") == row_id)
        replace_rows(store, WEATHER, to_delete_df, WEATHER.empty(spark))

    def read_one_row_and_largest_id():
        assert spark.range(1).count() and store.largest_id(WEATHER) == 19_999

    delete_row(0)
    assert (
        sum(collect_stage_metrics(spark, read_one_row_and_largest_id, "inputRecords"))
        == 1
    )
    delete_row(19_999)
    assert store.largest_id(WEATHER) == 19_998


def test_version_with_empty_commit_marker_is_read_as_unpartitioned(store, frame):
    frame(DATE_KEYED_TABLE, [(1, march(1), 0)]).write.parquet(f"{store.root}/notes/v1")
    Path(store.root, "notes/v1/_COMPLETE").touch()
    assert collect_sorted(store.read(DATE_KEYED_TABLE)) == [(1, march(1), 0)]


def test_bucketed_weather_join_avoids_shuffle_after_loads_and_compacted_merges(
    spark, tmp_path, frame, configure, revision, locations
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed, bucketed = (
        Store(spark, str(tmp_path / name)) for name in ("plain", "it's bucketed")
    )
    new_day_df = frame(
        schemas.FORECAST_RESPONSES, [response(1, "k1", body(item(9, wind=70.0)))]
    )

    def count_date_shuffles(store):
        series_df = reports.daily_series(
            store.read(WEATHER), store.read(WEATHER_DETAILS), locations
        )
        plans = map(plan_of, (programs.stored_location_stats(store), series_df))
        return [
            len(re.findall(r"Exchange hashpartitioning\([^)]*date", plan))
            for plan in plans
        ]

    def assert_same_statistics():
        assert_same_rows(
            *(
                programs.stored_location_stats(s).collect()
                for s in (bucketed, unbucketed)
            )
        )

    for store in (unbucketed, bucketed):
        store.ensure(SPECIES)
        store.ensure(schemas.CLIMATE)
        for table, num_rows in ((WEATHER, 2000), (WEATHER_DETAILS, 3000)):
            store.append(table, generate_daily_rows(spark, table, num_rows))
    programs.bucket_weather(bucketed, 4)
    for store in (unbucketed, bucketed):
        load_weather(Store(spark, store.root), new_day_df, locations)
    assert count_date_shuffles(unbucketed) == [2, 2] and count_date_shuffles(
        bucketed
    ) == [0, 0]
    assert_same_statistics()
    for store in (unbucketed, bucketed):
        merge_revisions(store, revision, locations)
    assert count_date_shuffles(bucketed) == [1, 1]
    assert_same_statistics()
    programs.compact_city_store(bucketed)
    assert (
        count_date_shuffles(bucketed) == [0, 0]
        and len(bucketed.read(WEATHER).inputFiles()) == 4
    )
    assert_same_statistics()
    assert spark.catalog.listTables() == []


def test_join_after_merge_shuffles_only_merged_and_later_days(
    spark, tmp_path, frame, configure, revision, locations
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = Store(spark, str(tmp_path), partition_rows=100)
    for table in (WEATHER, WEATHER_DETAILS):
        store.append(table, generate_daily_rows(spark, table, 20_000))
    programs.bucket_weather(store, 4)
    assert len(merge_revisions(store, revision, locations).partitions) == 1
    store.append(WEATHER, frame(WEATHER, [(-1, 1, march(9), 1.0, 50.0, 0.0)]))
    store.append(WEATHER_DETAILS, frame(WEATHER_DETAILS, [(-1, 1, march(9), 70.0)]))
    to_delete_df = store.read(WEATHER_DETAILS).where(F.col("date") == march(2))
    replace_rows(store, WEATHER_DETAILS, to_delete_df, WEATHER_DETAILS.empty(spark))

    def join_details(weather_df, details_df):
        return weather_df.join(details_df, schemas.DAY_KEY, "left")

    joined_df = store.join_by_day(WEATHER, WEATHER_DETAILS, join_details)
    rows = []
    shuffle_records = collect_stage_metrics(
        spark, lambda: rows.extend(collect_sorted(joined_df)), "shuffleWriteRecords"
    )
    assert sum(shuffle_records) <= 3 * 200 + 2 and len(rows) == 20_001
    assert rows == collect_sorted(
        join_details(store.read(WEATHER), store.read(WEATHER_DETAILS))
    )
