"""Habitat analysis: weather exposure, threatened species hotspots and location similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.functions.text import is_named
from wildclime.operators.joins import null_safe_join
from wildclime.operators.numbering import number_rows
from wildclime.operators.set_similarity import similar_sets
from wildclime.plans.reports import latest_days, recent_anomalies
from wildclime.vocabulary import THREATENED_CATEGORIES


def _filter_named_species(species: DataFrame) -> DataFrame:
    return species.where(is_named(F.col("common_name")))


def weather_exposure(species: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarize weather across each species' locations, pre-aggregating by location."""
    location_stats = weather.groupBy("location_id").agg(
        F.count("*").alias("days"),
        F.count("temperature").alias("readings"),
        F.sum("temperature").alias("degrees"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count_if(F.col("precipitation") > 0).alias("wet_days"),
        F.max("date").alias("last_date"),
    )
    species_locations = (
        _filter_named_species(species).select("common_name", "location_id").distinct()
    )
    return (
        null_safe_join(species_locations, location_stats, ["location_id"])
        .groupBy("common_name")
        .agg(
            F.count("*").alias("location_count"),
            F.sum("days").alias("location_days"),
            F.try_divide(F.sum("degrees"), F.sum("readings")).alias("avg_temp"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            (F.sum("wet_days") / F.sum("days")).alias("wet_share"),
            F.max("last_date").alias("last_date"),
        )
    )


def threat_hotspots(
    species: DataFrame, climate: DataFrame, weather: DataFrame
) -> DataFrame:
    """Rank locations by threatened species count, with recent anomaly and latest temperature."""
    is_threatened = F.col("red_list_category").isin(*THREATENED_CATEGORIES)
    is_declining = is_threatened & (F.col("population_status") == "Decreasing")
    counts = (
        _filter_named_species(species)
        .groupBy("location_id", "common_name")
        .agg(
            F.bool_or(is_threatened).alias("threatened"),
            F.bool_or(is_declining).alias("declining"),
        )
        .groupBy("location_id")
        .agg(
            F.count("*").alias("named_species"),
            F.count_if("threatened").alias("threatened"),
            F.count_if("declining").alias("declining"),
        )
        .withColumn("descending", -F.col("threatened"))
    )
    numbered = number_rows(counts, ["descending", "location_id"], "place").rows
    ranks = numbered.groupBy("threatened").agg(F.min("place").alias("threat_rank"))
    latest_temps = latest_days(weather).select(
        "location_id", F.col("temperature").alias("latest_temp")
    )
    enriched = (
        numbered.drop("place", "descending")
        .join(recent_anomalies(climate), "location_id", "left")
        .join(latest_temps, "location_id", "left")
    )
    return null_safe_join(enriched, ranks, ["threatened"], "left")


def similar_locations(species: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find location pairs whose species name sets meet the Jaccard similarity ``threshold``."""
    members = (
        _filter_named_species(species)
        .select("location_id", "common_name")
        .toDF("set_id", "element")
    )
    pairs = similar_sets(members, threshold)
    return pairs.toDF("location_a", "location_b", "shared_species", "similarity")
