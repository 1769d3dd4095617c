"""Pipelines that parse captured web pages into snapshots, load them and build reports."""

from pyspark.sql import DataFrame, SparkSession

from wildclime.plans import categories, normalization, programs, region_store, scraping
from wildclime.plans.climate_load import summarize_load_impact, load_climate
from wildclime.plans.geography import Geography
from wildclime.plans.species_load import load_species
from wildclime.plans.weather_load import load_weather
from wildclime.schemas import ANOMALY_PAGES, CLIMATE, FORECAST_RESPONSES, SPECIES_PAGES
from wildclime.scratch import materialize, new_scratch_path
from wildclime.session import run_concurrently
from wildclime.sources.pages import small_page_batches, parse_species_cards
from wildclime.sources.tables import DataFolder
from wildclime.store import Store


def _anomaly_snapshot(
    data: DataFolder, store: Store, output: str | None = None
) -> DataFrame:
    output_dir = output or new_scratch_path(data.spark, "anomaly-snapshot")
    return scraping.scrape_anomalies(store, data.documents(ANOMALY_PAGES), output_dir)


def _species_snapshot(
    data: DataFolder, store: Store, output: str | None = None
) -> DataFrame:
    output_dir = output or new_scratch_path(data.spark, "species-snapshot")
    return scraping.scrape_species(store, data.documents(SPECIES_PAGES), output_dir)


def extract_species_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all species cards from the captured pages, keeping and flagging incomplete cards."""
    with small_page_batches(spark):
        return materialize(
            parse_species_cards(DataFolder(spark, data_dir).documents(SPECIES_PAGES))
        )


def scrape_anomaly_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the anomaly tables from the captured pages as one ordered snapshot and read it back."""
    data = DataFolder(spark, data_dir)
    return _anomaly_snapshot(data, data.trial_store(), output)


def scrape_species_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of scraped species, deduplicated by scientific name, and read it back."""
    data = DataFolder(spark, data_dir)
    return _species_snapshot(data, data.trial_store(), output)


def pages_to_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape species into the star schema, export counts as CSV and return the heatmap matrix."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.load_listings(store, _species_snapshot(data, store))
    counts = categories.counts_in_store(store)
    return programs.publish_counts(store, counts, new_scratch_path(spark, "counts"))


def pages_to_recent_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scraped anomalies and return each location's pre-load and post-load recent anomaly."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(CLIMATE)
    load_result = load_climate(
        store, _anomaly_snapshot(data, store), Geography.of(data)
    )
    return summarize_load_impact(store.read(CLIMATE), load_result)


def pages_to_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new normalized store and return the latest weather per species.

    The store is loaded from the species pages and the forecast response log.
    """
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    geography = Geography.of(data)

    def build_species() -> None:
        load_species(store, _species_snapshot(data, store), geography)
        normalization.normalize_species(store)

    def build_weather() -> None:
        load_weather(store, data.documents(FORECAST_RESPONSES), geography.locations)

    run_concurrently(spark, build_species, build_weather)
    return normalization.latest_weather(store)
