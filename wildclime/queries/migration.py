"""City store normalization, plus load and report jobs for the normalized tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.operators.dimensions import extend_dimension
from wildclime.plans import climate_load, normalization, species_load
from wildclime.plans.geography import Geography
from wildclime.schemas import (
    ANOMALY_RECORDS,
    CITY_TABLES,
    CLIMATE,
    NORMALIZED_CLIMATE,
    NORMALIZED_SPECIES,
    SPECIES,
    SPECIES_NAMES,
    SPECIES_RECORDS,
    WEATHER,
)
from wildclime.sources.tables import DataFolder


def normalize_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move names, trends and categories to dimensions and return the normalized species table."""
    store = DataFolder(spark, data_dir).trial_store(SPECIES)
    normalization.normalize_species(store)
    return store.read(NORMALIZED_SPECIES)


def normalize_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move regions to a dimension and return the normalized climate table."""
    store = DataFolder(spark, data_dir).trial_store(CLIMATE)
    normalization.normalize_climate(store)
    return store.read(NORMALIZED_CLIMATE)


def verify_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize species and climate and return their columns, row counts and first decoded rows."""
    store = DataFolder(spark, data_dir).trial_store(SPECIES, CLIMATE)
    return normalization.migrate_and_verify(store)


def extend_name_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new names from incoming listings to the name dimension, preserving existing keys."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    existing = extend_dimension(store, SPECIES_NAMES, data.read(SPECIES), "id")
    extend_dimension(store, SPECIES_NAMES, data.read(SPECIES_RECORDS), "src_pos")
    return store.read(SPECIES_NAMES).withColumn(
        "is_new", F.col("id") > (existing.last_id or 0)
    )


def load_species_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the species table, load the listings and return all rows with keys and labels."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    normalization.normalize_species(store)
    load_result = species_load.load_species(
        store, data.read(SPECIES_RECORDS), Geography.of(data)
    )
    label_columns = ("common_name", "population_status", "red_list_category")
    return normalization.read_decoded_species(store, how="left").select(
        *NORMALIZED_SPECIES.columns,
        *label_columns,
        load_result.added(F.col("id")).alias("is_new")
    )


def upsert_assessments_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize species, upsert the latest assessments and return all rows with keys and labels."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    normalization.normalize_species(store)
    merge = species_load.apply_assessments(
        store, data.read(SPECIES_RECORDS), Geography.of(data)
    )
    decoded = normalization.read_decoded_species(
        store, how="left", prepare=merge.with_actions
    )
    return decoded.select(*decoded.drop("action").columns, "action")


def load_climate_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the climate table, load the anomalies and return all rows with their region."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(CLIMATE)
    normalization.normalize_climate(store)
    load_result = climate_load.load_climate(
        store, data.read(ANOMALY_RECORDS), Geography.of(data)
    )
    return normalization.read_decoded_climate(store).select(
        "id",
        "geo_key",
        *CLIMATE.columns[1:],
        load_result.added(F.col("id")).alias("is_new")
    )


def latest_weather_normalized(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the latest weather per species from the normalized tables.

    If ``limit`` is set, include only the first ``limit`` species names.
    """
    store = DataFolder(spark, data_dir).trial_store(SPECIES, WEATHER)
    normalization.normalize_species(store)
    return normalization.latest_weather(store, limit)


def location_stats_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-location statistics from the normalized tables."""
    store = DataFolder(spark, data_dir).trial_store(*CITY_TABLES)
    normalization.normalize(store)
    return normalization.location_stats(store)
