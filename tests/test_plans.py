"""Test the physical plan properties that the jobs rely on to scale."""

import re
import secrets

import pytest
from pyspark.sql import functions as F

from tests.support import (
    body,
    item,
    plan_of,
    response,
    collect_sorted,
    collect_stage_metrics,
)
from wildclime import Store, schemas
from wildclime.operators import joins
from wildclime.operators.joins import absent_from, null_safe_join
from wildclime.operators.loading import Candidates
from wildclime.plans.climate_load import load_climate
from wildclime.plans.geography import Geography
from wildclime.plans.species_load import load_species
from wildclime.plans.weather_load import load_weather
from wildclime.queries import regions, reports, species, weather
from wildclime.scratch import materialize
from wildclime.sources.providers import LogReplayProvider
from wildclime.sources.tables import spread

# Lower the thresholds so that Spark treats the small test data as large and skewed.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure(LARGE_INPUT_CONF)
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("value")
    )
    totals_df = df.groupBy("key").agg(F.sum("value").alias("total")).where("total > 0")
    result_df = null_safe_join(df, totals_df, ["key"], how).groupBy("key").max()
    assert len(result_df.collect()) == 1001
    assert "skew=true" in plan_of(result_df)


def test_small_batch_lookup_uses_broadcast_semi_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    existing_df = materialize(spark.range(100_000))
    batch_df = materialize(spark.range(-2, 2, 1, 1))
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi",
        plan_of(absent_from(batch_df, existing_df, ["id"])),
    )


def test_batch_above_broadcast_threshold_shuffles_only_batch_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    existing_df = materialize(
        spark.range(100_000).selectExpr("id", "nullif(id % 3, 0) AS kind")
    )
    batch_df = spark.range(-200, 100_000, 100).selectExpr(
        "int(id)", "nullif(id % 3, 0) AS kind"
    )
    unmatched_df = absent_from(batch_df, existing_df, ["id", "kind"], at_most=1002)
    assert (
        sum(collect_stage_metrics(spark, unmatched_df.collect, "shuffleWriteRecords"))
        <= 2 * 1002
    )
    assert collect_sorted(unmatched_df, "id") == [(-200,), (-100,)]


@pytest.mark.parametrize("stored_rows", [100_000, 1_000_000])
def test_batch_above_hash_limit_prefilters_table_with_bloom_filter(
    spark, configure, monkeypatch, stored_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "_BROADCAST_HASHES", 1000)
    existing_df = materialize(
        spark.range(stored_rows).selectExpr("id", "nullif(id % 3, 0) AS kind")
    )
    batch_df = spark.range(-20, 100_000, 10, 1).selectExpr(
        "int(id)", "nullif(id % 3, 0) AS kind"
    )
    unmatched_df = absent_from(batch_df, existing_df, ["id", "kind"], at_most=10_002)
    shuffle_records = sum(
        collect_stage_metrics(spark, unmatched_df.collect, "shuffleWriteRecords")
    )
    assert (
        "bit_or" in plan_of(unmatched_df)
        and shuffle_records <= 2.1 * 10_002 + 0.003 * stored_rows
    )
    assert collect_sorted(unmatched_df, "id") == [(-20,), (-10,)]


@pytest.mark.parametrize("new_names, most_read", [(20, 5_000), (1500, 50_000)])
def test_lookup_of_uniformly_distributed_names_skips_most_row_groups(
    spark, tmp_path, new_names, most_read
):
    def make_species(ids_df, name_expr):
        df = ids_df.selectExpr("id", name_expr, "null", "null", "1")
        return schemas.SPECIES.conform(df.toDF(*schemas.SPECIES.columns))

    store = Store(spark, str(tmp_path), group_rows=10_000)
    store.append(
        schemas.SPECIES,
        make_species(spark.range(600_000, numPartitions=2), "md5(string(id))"),
    )
    batch_df = make_species(spark.range(-new_names, 2), "md5(string(id))")
    candidates = Candidates.of(batch_df, batch_df, schemas.SPECIES)
    unmatched_df = candidates.absent_from(
        store, schemas.SPECIES, ["common_name", "location_id"]
    )
    assert (
        sum(collect_stage_metrics(spark, unmatched_df.collect, "inputRecords"))
        < most_read
    )
    assert collect_sorted(unmatched_df, "id") == [(n,) for n in range(-new_names, 0)]


@pytest.fixture(scope="module")
def geography(frame):
    locations_df = frame(
        schemas.LOCATIONS, [(n, f"k{n}", f"City {n}") for n in range(20)]
    )
    cities = [f"City {n}" for n in range(20)]
    areas = [("Global", "scope", cities), ("region 7", "region", cities)]
    return Geography(frame(schemas.AREA_CITIES, areas), locations_df)


@pytest.mark.parametrize("name", ["weather", "species", "climate"])
def test_small_batch_reads_stay_bounded_as_store_grows(
    frame, geography, tmp_path, name
):
    responses_df = frame(
        schemas.FORECAST_RESPONSES, [response(1, "k1", body(item(1), item(9)))]
    )
    listings_df = frame(
        schemas.SPECIES_RECORDS,
        [(n, "", f"name {n}", None, None, "Global") for n in (10, 99, -1)],
    )
    anomalies_df = frame(
        schemas.ANOMALY_RECORDS, [(n, "region 7", str(n), "1") for n in (1900, 2024)]
    )
    table, column_exprs, load = {
        "weather": (
            schemas.WEATHER,
            ["id % 100", "date_sub('2025-03-04', int(id / 100))", "1", "50", "0"],
            lambda store: load_weather(store, responses_df, geography.locations),
        ),
        "species": (
            schemas.SPECIES,
            ["'name ' || (id div 20)", "null", "null", "id % 20"],
            lambda store: load_species(store, listings_df, geography),
        ),
        "climate": (
            schemas.CLIMATE,
            ["'region ' || (id div 200)", "1900 + id div 20 % 10", "1", "id % 20"],
            lambda store: load_climate(store, anomalies_df, geography),
        ),
    }[name]

    def count_rows_read(size):
        store = Store(responses_df.sparkSession, str(tmp_path / str(size)))
        df = store.spark.range(size, numPartitions=1).selectExpr("id", *column_exprs)
        store.append(table, df.toDF(*table.columns))
        assert store.largest_id(table) == size - 1
        return sum(
            collect_stage_metrics(store.spark, lambda: load(store), "inputRecords")
        )

    small_store_reads = count_rows_read(30_000)
    large_store_reads = count_rows_read(300_000)
    assert 0 < small_store_reads < 10_000 and large_store_reads < 10_000


def test_skewed_scope_and_name_are_deduplicated_before_shuffle(
    spark, store, geography, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    column_exprs = [
        "id",
        "''",
        "if(id % 1000 = 0, 'name ' || id, '')",
        "null",
        "null",
        "'Global'",
    ]
    df = spark.range(100_000, numPartitions=4).selectExpr(*column_exprs)
    listings_df = schemas.SPECIES_RECORDS.conform(
        df.toDF(*schemas.SPECIES_RECORDS.columns)
    )
    shuffle_records = collect_stage_metrics(
        spark,
        lambda: load_species(store, listings_df, geography),
        "shuffleWriteRecords",
    )
    assert len(collect_sorted(store.read(schemas.SPECIES))) == 101 * 20
    assert max(shuffle_records) < 10_000


def test_log_replay_does_not_shuffle_unrequested_bodies(spark, frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [response(n, f"k{n}", secrets.token_hex(5000)) for n in range(200)]
    log_df = frame(schemas.FORECAST_RESPONSES, rows)
    requests_df = frame("provider_key string", [("k1",)])
    shuffle_bytes = collect_stage_metrics(
        spark, lambda: LogReplayProvider(log_df, 4, requests_df), "shuffleWriteBytes"
    )
    assert sum(shuffle_bytes) < 5 * 10_000


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in plan_of(spread(spark.range(100, numPartitions=cores)))
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == cores


def test_location_stats_prunes_columns_and_pushes_down_year_filter(spark, small_dir):
    plan = plan_of(reports.location_stats(spark, small_dir))
    assert "GreaterThanOrEqual(year,2020)" in plan
    assert not re.search("humidity|precipitation|population_status|region", plan)


def test_forecast_bodies_are_parsed_in_one_plan_node(spark, small_dir):
    plan_lines = plan_of(weather.forecast_revision_drift(spark, small_dir)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.latest_weather_per_species,
        reports.species_weather_exposure,
        reports.store_integrity_audit,
        reports.weather_coverage_gaps,
        regions.category_counts_export,
        species.resolve_scopes,
        species.suggest_scope_matches,
        weather.read_forecast_cache,
    ],
)
def test_plans_have_no_cartesian_products_or_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(query(spark, small_dir))
    )
