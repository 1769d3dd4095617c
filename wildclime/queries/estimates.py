"""Jobs that compute approximate results using sketches and models."""

from pyspark.sql import DataFrame, SparkSession

from wildclime.plans import habitats, regional_estimates, reports
from wildclime.plans.geography import Geography
from wildclime.plans.location_types import cluster_by_stats
from wildclime.plans.threat_model import score_threat
from wildclime.plans.wind_model import estimate_wind
from wildclime.schemas import (
    CITY_TABLES,
    SPECIES,
    SPECIES_RECORDS,
    WEATHER,
    WEATHER_DETAILS,
)
from wildclime.sources.tables import DataFolder


def approx_species_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-location sketches and use them to estimate distinct species counts per region."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    regional_estimates.store_species_sketches(store, data.read(SPECIES))
    return regional_estimates.species_per_region(
        store, Geography.of(data).members_of("region")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles of daily max temperature per region and month."""
    data = DataFolder(spark, data_dir)
    members = Geography.of(data).members_of("region")
    return regional_estimates.monthly_temperature_quantiles(data.read(WEATHER), members)


def approx_similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location pairs whose species sets have a Jaccard similarity of at least 0.5."""
    return habitats.similar_locations(DataFolder(spark, data_dir).read(SPECIES))


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into five clusters, using their four summary statistics as features."""
    data = DataFolder(spark, data_dir)
    stats = reports.location_stats(*map(data.read, CITY_TABLES))
    return cluster_by_stats(data.trial_store(), stats)


def impute_missing_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily wind speeds that are missing or stored as the placeholder zero."""
    data = DataFolder(spark, data_dir)
    imputed, _ = estimate_wind(data.read(WEATHER), data.read(WEATHER_DETAILS))
    return imputed


def predict_threatened_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on assessed species and predict the probability that each species is threatened."""
    scores, _ = score_threat(DataFolder(spark, data_dir).read(SPECIES_RECORDS))
    return scores
