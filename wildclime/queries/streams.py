"""Streaming jobs, each backfilled from full tables with one stop and restart partway through."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.plans import region_store
from wildclime.plans.geography import Geography
from wildclime.schemas import (
    ANOMALY_RECORDS,
    CLIMATE,
    FILE_LEDGER,
    FORECAST_RESPONSES,
    LANDED_FILES,
    LOCATIONS,
    SPECIES,
    SPECIES_FACTS,
    SPECIES_RECORDS,
    WEATHER,
    WEATHER_DETAILS,
    YEARLY_ANOMALIES,
)
from wildclime.sources.tables import DataFolder
from wildclime.streaming import loads, reports
from wildclime.streaming.backfill import backfill


def stream_ingest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the anomaly records into an empty yearly fact table, and return the table."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    backfill(
        data, [ANOMALY_RECORDS], lambda records: loads.ingest_anomalies(store, records)
    )
    facts = loads.read_journaled_years(store, store.read_or_empty(loads.ADDED_YEARS))
    return facts.select("src_pos", *YEARLY_ANOMALIES.columns[1:])


def stream_new_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream repeated scrapes into a table deduplicated by region and year, and return it."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    backfill(
        data, [ANOMALY_RECORDS], partial(loads.ingest_new_years, store), in_order=True
    )
    return store.read_or_empty(YEARLY_ANOMALIES)


def stream_region_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from snapshots, stream new records into it, and return all facts."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    initial_loads = region_store.build(
        store, data.landed("anomalies"), data.landed("species")
    )
    ingest = partial(loads.follow_region_store, store)
    backfill(data, [ANOMALY_RECORDS, SPECIES_RECORDS], ingest, in_order=True)
    yearly_facts, species_facts = (
        store.read(table).withColumn("streamed", ~load.added(F.col("id")))
        for table, load in zip((YEARLY_ANOMALIES, SPECIES_FACTS), initial_loads)
    )
    return region_store.union_facts(yearly_facts, species_facts, ["streamed"])


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each snapshot and cache file exactly once as it lands, and return the file ledger."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    backfill(data, [LANDED_FILES], partial(loads.ingest_files, store), in_order=True)
    return store.read_or_empty(FILE_LEDGER).drop("digest")


def stream_append_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response log into the weather tables, and return the days added."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER, WEATHER_DETAILS)
    locations = data.read(LOCATIONS)
    append = partial(loads.append_weather, store, locations=locations)
    backfill(data, [FORECAST_RESPONSES], append, in_order=True)
    return store.read_or_empty(loads.ADDED_DAYS)


def stream_revised_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecasts from the response stream and return the weather table."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER)
    locations = data.read(LOCATIONS)
    backfill(
        data,
        [FORECAST_RESPONSES],
        partial(loads.merge_weather, store, locations=locations),
    )
    return store.read(WEATHER).drop("weather_id", "humidity")


def stream_append_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings into the species table, and return the rows added."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    geography = Geography.of(data)
    append = partial(loads.append_species, store, geography=geography)
    backfill(data, [SPECIES_RECORDS], append, in_order=True)
    return store.read_or_empty(loads.ADDED_SPECIES)


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update species counts by region and category, and return the final counts."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    backfill(
        data,
        [SPECIES_RECORDS],
        lambda records: reports.track_category_counts(store, records),
    )
    counts = store.read_or_empty(reports.CATEGORY_COUNTS)
    return counts.where(F.col("species_count") > 0).drop("batch_id")


def stream_latest_species_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest weather for each species, and return the final state."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    species = data.read(SPECIES)
    backfill(
        data,
        [WEATHER],
        lambda weather: reports.track_latest_weather(store, weather, species),
    )
    return reports.LATEST_WEATHER.current(store)


def stream_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update location stats from the weather and details streams, and return the final state."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    species = data.read(SPECIES)
    climate = data.read(CLIMATE)
    backfill(
        data,
        [WEATHER, WEATHER_DETAILS],
        lambda weather, details: reports.track_location_stats(
            store, weather, details, species, climate
        ),
    )
    return reports.LOCATION_STATS.current(store).select(
        "location_id",
        "avg_temp",
        "species_count",
        "recent_temp_anomaly",
        "avg_wind_speed",
    )


def stream_hourly_request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track logged requests against the hourly quota, and return the final state."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    backfill(
        data, [FORECAST_RESPONSES], lambda log: reports.track_request_usage(store, log)
    )
    return store.read_or_empty(reports.HOURLY_USAGE).drop("batch_id")
