"""Streaming tests covering late data, duplicates and recovery from mid-batch failures."""

import os
import time
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    FailingStore,
    to_arrow_table,
    body,
    item,
    march,
    response,
    collect_sorted,
)
from wildclime import Store, schemas
from wildclime.plans import region_store
from wildclime.plans.geography import Geography
from wildclime.streaming import loads, reports
from wildclime.streaming.batches import read_parquet_stream, with_source_file
from wildclime.streaming.changelog import Changelog


class Inbox:
    """A file stream source where each delivery writes one file, by default one micro-batch."""

    def __init__(self, spark, tmp_path, table, files_per_batch):
        self.table = table
        self.folder = tmp_path / table.name
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), table, files_per_batch
        )

    def deliver(self, *rows):
        file_index = len(os.listdir(self.folder))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(to_arrow_table(self.table, rows), path)
        os.utime(path, (time.time() + file_index,) * 2)
        return path


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda table, files_per_batch=1: Inbox(
        spark, tmp_path, table, files_per_batch
    )


def crash_and_resume(start_query, store, table):
    """Fail the query right after it writes ``table``, then restart it to replay the batch."""
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        start_query(FailingStore(store, table, after_writing=True)).awaitTermination()
    start_query(store).awaitTermination()


def day(weather_id, location_id, day_of_month, temperature):
    return weather_id, location_id, march(day_of_month), temperature, 50.0, 0.0


def test_weather_is_appended_exactly_once_including_late_data(store, frame, inbox):
    responses = inbox(schemas.FORECAST_RESPONSES)
    locations_df = frame(schemas.LOCATIONS, [(1, "k", None)])

    def start_query(target):
        return loads.append_weather(target, responses.stream, locations_df)

    first_response = response(1, "k", body(item(20, 1.0)))
    responses.deliver(first_response)
    start_query(store).awaitTermination()
    late_file = responses.deliver(
        first_response,
        response(2, "k", body(item(20, 2.0), item(1, 3.0), item(2, None))),
    )
    os.utime(late_file, (1_000_000_000, 1_000_000_000))
    crash_and_resume(start_query, store, schemas.WEATHER_DETAILS)
    assert collect_sorted(store.read(schemas.WEATHER)) == [
        day(1, 1, 20, 1.0),
        day(2, 1, 1, 3.0),
    ]
    assert collect_sorted(store.read(schemas.WEATHER_DETAILS), "id") == [(1,), (2,)]
    assert collect_sorted(store.read(loads.ADDED_DAYS), "temperature") == [
        (1.0,),
        (3.0,),
    ]
    assert collect_sorted(store.read(schemas.REJECTED_FORECASTS)) == [
        (2, "k", 3, "bad_temperature")
    ]


def test_late_revision_does_not_overwrite_newer_revision(store, frame, inbox):
    responses = inbox(schemas.FORECAST_RESPONSES)
    locations_df = frame(schemas.LOCATIONS, [(1, "k", None)])
    store.append(
        schemas.WEATHER, frame(schemas.WEATHER, [day(7, 1, 1, 0.0), day(8, 1, 2, 0.0)])
    )
    responses.deliver(response(1, "k", body(item(1, 9.0), item(3, 9.0)), hour=9))
    responses.deliver(response(2, "k", body(item(1, 5.0), item(2, 5.0)), hour=5))
    start_query = partial(
        loads.merge_weather, responses=responses.stream, locations=locations_df
    )
    crash_and_resume(start_query, store, schemas.WEATHER)
    expected = [day(7, 1, 1, 9.0), day(8, 1, 2, 5.0), day(9, 1, 3, 9.0)]
    assert collect_sorted(store.read(schemas.WEATHER)) == expected


def test_species_are_appended_exactly_once(store, frame, inbox):
    listings = inbox(schemas.SPECIES_RECORDS)
    geography = Geography(
        frame(schemas.AREA_CITIES, []), frame(schemas.LOCATIONS, [(1, "k", "Lima")])
    )
    listings.deliver(
        (1, "A", None, None, "first", "Lima"), (2, "B", "Lynx", None, None, "Oslo")
    )
    listings.deliver(
        (3, "C", None, None, "second", "Li"), (4, "D", "Wren", None, None, "ma")
    )
    crash_and_resume(
        lambda target: loads.append_species(target, listings.stream, geography),
        store,
        schemas.SPECIES,
    )
    expected = [(1, None, None, "first", 1), (2, "Wren", None, None, 1)]
    assert collect_sorted(store.read(schemas.SPECIES)) == expected
    assert collect_sorted(store.read(loads.ADDED_SPECIES), "src_pos") == [(1,), (4,)]
    assert collect_sorted(store.read(schemas.REJECTED_LISTINGS), "src_pos") == [(2,)]


@pytest.mark.parametrize("fatal_table", [loads.ADDED_YEARS, schemas.YEARLY_ANOMALIES])
def test_anomalies_are_ingested_exactly_once(store, inbox, fatal_table):
    records = inbox(schemas.ANOMALY_RECORDS)
    records.deliver((9, "AFRICA", "2020", "1"), (8, "africa", "2020", "n/a"))
    records.deliver((1, "arctic", "2020", "1"), (9, "AFRICA", "2020", "1"))
    crash_and_resume(
        lambda target: loads.ingest_anomalies(target, records.stream),
        store,
        fatal_table,
    )
    yearly_df = store.read(schemas.YEARLY_ANOMALIES)
    assert collect_sorted(yearly_df) == [(1, 1, 2020, 1.0), (2, None, 2020, 1.0)]
    facts_df = loads.read_journaled_years(store, store.read(loads.ADDED_YEARS))
    assert collect_sorted(facts_df, "src_pos", "id") == [(1, 2), (9, 1)]
    assert collect_sorted(store.read(schemas.REJECTED_ANOMALIES), "src_pos") == [(8,)]


def scrape(*years):
    return [(position, "globe", str(year), "1") for position, year in enumerate(years)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
@pytest.mark.parametrize(
    "ingest, years",
    [
        (loads.ingest_anomalies, [2023, 2022, 2024, 2023, 2022]),
        (loads.ingest_new_years, [2023, 2022, 2024]),
    ],
)
def test_ingests_new_years_from_later_scrape_and_ignores_duplicate_file(
    store, inbox, ingest, years, files_per_batch
):
    records = inbox(schemas.ANOMALY_RECORDS, files_per_batch)
    for rows in (scrape(2023, 2022), scrape(2023, 2022), scrape(2024, 2023, 2022)):
        records.deliver(*rows)
    ingest(store, records.stream).awaitTermination()
    assert collect_sorted(store.read(schemas.YEARLY_ANOMALIES), "id", "year") == list(
        enumerate(years, 1)
    )


def test_deduplication_within_batch_orders_by_file_then_position(
    store, frame, inbox, tmp_path
):
    listings = inbox(schemas.SPECIES_RECORDS, 2)
    regional_store = Store(store.spark, str(tmp_path / "regions"))
    geography = Geography(
        frame(schemas.AREA_CITIES, []), frame(schemas.LOCATIONS, [(1, "k", "Lima")])
    )
    listings.deliver((1, "A", "Wren", None, "Vulnerable", "Lima"))
    listings.deliver(
        (0, "A", "Wren", None, "Extinct", "Lima"), (1, "B", "Auk", None, None, "Lima")
    )
    loads.append_species(store, listings.stream, geography).awaitTermination()
    loads.ingest_listings(regional_store, listings.stream).awaitTermination()
    actual = collect_sorted(store.read(schemas.SPECIES), "id", "red_list_category")
    assert actual == [(1, "Vulnerable"), (2, None)]
    assert collect_sorted(
        regional_store.read(schemas.SPECIES_FACTS), "id", "red_list_key"
    ) == [(1, 4), (2, 0)]


def test_source_file_columns_are_null_for_non_file_source(spark):
    assert collect_sorted(with_source_file(spark.range(1))) == [(0, None, None)]


def test_batch_load_between_stream_failure_and_restart_loses_no_rows(
    store, frame, inbox
):
    records = inbox(schemas.ANOMALY_RECORDS)
    records.deliver((1, "africa", "2020", "1"))
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        failing_store = FailingStore(store, schemas.YEARLY_ANOMALIES)
        loads.ingest_anomalies(failing_store, records.stream).awaitTermination()
    scraped_df = frame(schemas.ANOMALY_RECORDS, [(1, "europe", "2021", "2")])
    region_store.load_anomaly_records(store, scraped_df)
    loads.ingest_anomalies(store, records.stream).awaitTermination()
    assert collect_sorted(store.read(schemas.YEARLY_ANOMALIES)) == [
        (1, 2, 2021, 2.0),
        (2, 1, 2020, 1.0),
    ]


@pytest.mark.parametrize(
    "fatal_table", [reports.SPECIES_CELLS, reports.CATEGORY_COUNTS]
)
def test_only_newer_listings_update_category_counts(store, inbox, fatal_table):
    listings = inbox(schemas.SPECIES_RECORDS)

    def start_query(target):
        return reports.track_category_counts(target, listings.stream)

    def collect_counts():
        return collect_sorted(store.read(reports.CATEGORY_COUNTS).drop("batch_id"))

    initial_rows = [
        (pos, name, None, None, "Vulnerable", None) for pos, name in enumerate("ABC", 5)
    ]
    listings.deliver(*initial_rows)
    start_query(store).awaitTermination()
    assert collect_counts() == [("globe", "Vulnerable", 3)]
    listings.deliver(
        (1, "A", None, None, "Extinct", None),
        (8, "B", None, None, "Extinct", "Europe"),
        (9, "C", None, None, "Data Deficient", None),
    )
    crash_and_resume(start_query, store, fatal_table)
    assert collect_counts() == [("europe", "Extinct", 1), ("globe", "Vulnerable", 1)]


def test_late_weather_only_replaces_same_date_with_higher_location_id(
    store, frame, inbox
):
    weather = inbox(schemas.WEATHER)
    species_locations = [(1, "Wren", 2), (2, "Wren", 3), (3, "Lark", 1), (4, "Lark", 3)]
    species_df = frame(
        schemas.SPECIES,
        [(i, name, None, None, loc_id) for i, name, loc_id in species_locations],
    )

    def start_query(target):
        return reports.track_latest_weather(target, weather.stream, species_df)

    weather.deliver(day(1, 3, 5, 30.0))
    start_query(store).awaitTermination()
    weather.deliver(day(2, 2, 5, None), day(3, 1, 4, 10.0))
    crash_and_resume(start_query, store, reports.LATEST_WEATHER)
    latest_df = reports.LATEST_WEATHER.current(store)
    expected = [("Lark", 3, 30.0), ("Wren", 2, None)]
    assert (
        collect_sorted(latest_df, "common_name", "location_id", "temperature")
        == expected
    )
    updated_df = store.read(reports.LATEST_WEATHER).where("batch_id = 1")
    assert set(collect_sorted(updated_df, "common_name")) == {("Wren",)}


def test_changelog_compacts_history_and_handles_replayed_batch(store, frame):
    changelog = Changelog("counts", key="string", total="int").sorted_by("key")
    changelog.compact_every = 2
    for batch_id in (0, 1, 2, 2, 3, 4):
        batch_df = frame("key string", zip(["busy"] if batch_id else ["busy", "idle"]))
        total = F.zeroifnull("former.total") + 1
        changelog.record(
            store,
            changelog.with_former(store, batch_df, batch_id).withColumn("total", total),
            batch_id,
        )
    assert collect_sorted(changelog.current(store)) == [("busy", 5), ("idle", 1)]
    assert collect_sorted(store.read(changelog)) == [
        ("busy", 4, 3),
        ("busy", 5, 4),
        ("idle", 1, 0),
    ]


@pytest.mark.parametrize("fatal_table", [reports.DAY_STATES, reports.LOCATION_STATS])
def test_wind_stats_require_matching_weather_row_in_any_arrival_order(
    store, frame, inbox, fatal_table
):
    weather = inbox(schemas.WEATHER)
    details = inbox(schemas.WEATHER_DETAILS)
    species_df = frame(schemas.SPECIES, [(1, "", None, None, 1)])
    climate_df = frame(schemas.CLIMATE, [(1, "globe", 2020, 1.5, 2)])

    def start_query(target):
        streams = weather.stream, details.stream
        return reports.track_location_stats(target, *streams, species_df, climate_df)

    def collect_stats():
        return [
            row[:5] for row in collect_sorted(reports.LOCATION_STATS.current(store))
        ]

    weather.deliver(day(1, 1, 1, 10.0))
    details.deliver(
        (1, 1, march(2), 6.0), (2, 1, march(9), 99.0), (3, 3, march(1), 5.0)
    )
    start_query(store).awaitTermination()
    assert collect_stats() == [(1, 10.0, 1, None, None)]
    weather.deliver(day(2, 1, 2, 20.0), day(3, 2, 1, None))
    details.deliver((4, 1, march(1), 0.0))
    crash_and_resume(start_query, store, fatal_table)
    assert collect_stats() == [(1, 15.0, 1, None, 3.0), (2, None, 0, 1.5, None)]


def test_hourly_usage_deduplicates_responses_and_groups_by_event_time(
    store, inbox, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    responses = inbox(schemas.FORECAST_RESPONSES)

    def start_query(target):
        return reports.track_request_usage(target, responses.stream, allowance=2)

    duplicate = response(1, "a", None, hour=3)
    responses.deliver(duplicate, duplicate, response(2, "a", None, None, hour=23))
    first_query = start_query(store)
    first_query.awaitTermination()
    assert "rocksdb" in str(first_query.lastProgress.stateOperators[0].customMetrics)
    responses.deliver(
        duplicate,
        response(3, "a", None, 503, hour=3),
        response(4, "b", None, 404, hour=3),
    )
    crash_and_resume(start_query, store, reports.HOURLY_USAGE)
    assert collect_sorted(store.read(reports.HOURLY_USAGE).drop("batch_id")) == [
        (datetime(2025, 3, 1, 3), 3, 1, 1, 1, 2, 1),
        (datetime(2025, 3, 1, 23), 1, 0, 0, 1, 1, 0),
    ]
