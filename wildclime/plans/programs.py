"""End-to-end jobs that orchestrate the loads and reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wildclime.operators.loading import LoadResult
from wildclime.plans import categories, region_store, reports, scraping
from wildclime.plans.climate_load import load_climate
from wildclime.plans.fetching import FetchPolicy, fetch_uncached
from wildclime.plans.forecast_cache import clear_cache
from wildclime.plans.geography import Geography
from wildclime.plans.normalization import (
    CLIMATE_FACT_TABLE,
    SPECIES_FACT_TABLE,
    read_flat_climate,
    read_flat_species,
)
from wildclime.plans.species_load import load_species
from wildclime.plans.weather_load import cached_days, load_days, load_weather
from wildclime.schemas import WEATHER, WEATHER_DETAILS, Table
from wildclime.scratch import materialize
from wildclime.session import run_concurrently
from wildclime.sinks import write_counts_csv, write_parquet
from wildclime.sources.files import read_files
from wildclime.sources.providers import Provider
from wildclime.store import FILE_BYTES, Store


def stored_location_stats(store: Store) -> DataFrame:
    wind = store.join_by_day(WEATHER, WEATHER_DETAILS, reports.details_with_weather)
    species = read_flat_species(store)
    climate = read_flat_climate(store)
    return reports.stats_with_wind(store.read(WEATHER), wind, species, climate)


def collect_weather(
    store: Store,
    locations: DataFrame,
    provider: Provider,
    policy: FetchPolicy = FetchPolicy(),
    *,
    refresh: bool = False,
    cap: int | None = None,
) -> LoadResult:
    """Fetch uncached forecasts and load new days from the cache. ``refresh`` clears it first."""
    if refresh:
        clear_cache(store)
    fetch_uncached(store, locations, provider, policy)
    return load_days(
        store, locations, partial(cached_days, store, days=policy.days), cap
    )


def load_city_store(
    store: Store,
    responses: DataFrame,
    listings: DataFrame,
    anomalies: DataFrame,
    geography: Geography,
    *,
    cap: int | None = None,
    strict: bool = False,
) -> list[LoadResult]:
    """Run the weather, species and climate loads concurrently, as they use separate tables."""
    return run_concurrently(
        store.spark,
        lambda: load_weather(
            store, responses, geography.locations, cap=cap, strict=strict
        ),
        lambda: load_species(store, listings, geography, cap=cap),
        lambda: load_climate(store, anomalies, geography, cap=cap, strict=strict),
    )


def bootstrap(
    store: Store,
    responses: DataFrame,
    listings: DataFrame,
    anomalies: DataFrame,
    geography: Geography,
) -> DataFrame:
    """Create and populate the city store's four tables, then return the location statistics."""
    load_city_store(store, responses, listings, anomalies, geography)
    return stored_location_stats(store)


def rescrape(
    store: Store, anomaly_pages: DataFrame, species_pages: DataFrame, snapshot_dir: str
) -> DataFrame:
    """Scrape the pages, overwrite both snapshots and load them with `region_store.load_by_key`."""
    anomalies, listings = run_concurrently(
        store.spark,
        lambda: scraping.scrape_anomalies(
            store, anomaly_pages, f"{snapshot_dir}/anomalies"
        ),
        lambda: scraping.scrape_species(
            store, species_pages, f"{snapshot_dir}/species"
        ),
    )
    return region_store.load_by_key(store, anomalies, listings)


def _for_each_city_table(store: Store, action: Callable[[Table], None]) -> None:
    """Apply ``action`` concurrently to each existing city table, flat or normalized."""
    tables = (
        WEATHER,
        WEATHER_DETAILS,
        SPECIES_FACT_TABLE.as_stored(store),
        CLIMATE_FACT_TABLE.as_stored(store),
    )
    if tasks := [partial(action, table) for table in tables if store.exists(table)]:
        run_concurrently(store.spark, *tasks)


def compact_city_store(store: Store, file_bytes: int = FILE_BYTES) -> None:
    """Compact small files in the city tables."""
    _for_each_city_table(store, partial(store.compact, file_bytes=file_bytes))


def partition_city_store(store: Store) -> None:
    """Partition the city tables for frequent merges: weather by day, others by name or region."""
    _for_each_city_table(store, store.partition)


def bucket_weather(store: Store, num_buckets: int) -> None:
    """Bucket both weather tables so that frequent reports can join them without a shuffle."""
    tables = WEATHER, WEATHER_DETAILS
    run_concurrently(
        store.spark, *(partial(store.bucket, table, num_buckets) for table in tables)
    )


def publish_counts(store: Store, counts: DataFrame, output_dir: str) -> DataFrame:
    """Write category counts as CSV, then read the CSV back and return its count matrix."""
    write_counts_csv(counts, output_dir)
    return categories.count_matrix(
        store, read_files(store.spark, output_dir), strict=True
    )


def write_reports(
    store: Store, locations: DataFrame, counts: DataFrame, output_dir: str
) -> DataFrame:
    """Write all reports and chart data under ``output_dir``.

    ``counts`` are the species counts by region and category. Returns the location statistics.
    """
    weather = store.read(WEATHER)
    species = read_flat_species(store)

    def write_stats() -> DataFrame:
        stats = materialize(stored_location_stats(store))
        reports.write_location_stats_report(
            stats, f"{output_dir}/location_stats_report"
        )
        return stats

    def write_latest_weather() -> None:
        reports.write_latest_weather_report(
            species, weather, f"{output_dir}/latest_weather_report"
        )

    def write_bar_chart_data() -> None:
        series = reports.chart_series(store, weather, species, locations)
        write_parquet(series, f"{output_dir}/location_chart_series")

    def write_heatmap_data() -> None:
        matrix = publish_counts(store, counts, f"{output_dir}/category_counts")
        write_parquet(matrix, f"{output_dir}/category_matrix")

    stats, *_ = run_concurrently(
        store.spark,
        write_stats,
        write_latest_weather,
        write_bar_chart_data,
        write_heatmap_data,
    )
    return reports.with_city(stats, locations).select(
        "location_id", "city", *stats.columns[1:]
    )


def load_and_report(
    store: Store,
    locations: DataFrame,
    provider: Provider,
    counts: DataFrame,
    output_dir: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run the daily job: `collect_weather`, reusing cached forecasts, then `write_reports`."""
    collect_weather(store, locations, provider, policy)
    return write_reports(store, locations, counts, output_dir)
