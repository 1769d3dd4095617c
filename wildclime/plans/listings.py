"""Analyze species listings for category reassessments and ambiguous common names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.functions.labels import encode_label, decode_label
from wildclime.functions.text import has_visible_text
from wildclime.operators.components import connected_components
from wildclime.operators.joins import null_safe_join
from wildclime.operators.survivors import keep_last
from wildclime.vocabulary import CATEGORIES, FIRST_ASSESSED_KEY


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each scientific name, by source position."""
    return keep_last(listings, ["scientific_name"], ["src_pos"])


def count_category_transitions(listings: DataFrame) -> DataFrame:
    """Count species with multiple listings, grouped by their first and last category."""
    category_key = encode_label(F.col("red_list_category"), CATEGORIES)
    histories = listings.groupBy("scientific_name").agg(
        F.min_by(category_key, "src_pos").alias("first"),
        F.max_by(category_key, "src_pos").alias("last"),
        F.count("*").alias("listings"),
    )
    first, last = F.col("first"), F.col("last")
    transitions = histories.where(F.col("listings") > 1).groupBy(first, last).count()
    return transitions.select(
        decode_label(first, CATEGORIES).alias("from_category"),
        decode_label(last, CATEGORIES).alias("to_category"),
        F.when(first == last, "same")
        .when(F.least(first, last) < FIRST_ASSESSED_KEY, "unassessed")
        .when(last > first, "worse")
        .otherwise("better")
        .alias("direction"),
        F.col("count").alias("species_count"),
    )


def shared_common_names(listings: DataFrame) -> DataFrame:
    """Return common names currently shared by multiple species, which the city store conflates."""
    name_stats = (
        latest_listings(listings)
        .where(F.isnotnull("common_name"))
        .groupBy("common_name")
        .agg(
            F.count("*").alias("species_count"),
            F.count_distinct("red_list_category").alias("category_count"),
            F.min("scientific_name").alias("first_species"),
            F.max("scientific_name").alias("last_species"),
        )
    )
    return name_stats.where(F.col("species_count") > 1)


def name_groups(listings: DataFrame) -> DataFrame:
    """Group scientific names into connected components linked by shared common names.

    Species that share a common name each get an edge to the smallest of their scientific names,
    which avoids pairwise edges.
    """
    names = listings.where(F.col("scientific_name") != "").select(
        "scientific_name", "common_name"
    )
    named_species = names.where(has_visible_text(F.col("common_name")))
    shared_names = (
        named_species.groupBy("common_name")
        .agg(
            F.min("scientific_name").alias("lowest"),
            F.max("scientific_name").alias("highest"),
        )
        .where(F.col("lowest") != F.col("highest"))
    )
    edges = null_safe_join(named_species, shared_names, ["common_name"]).select(
        "scientific_name", "lowest"
    )
    components = connected_components(edges).toDF("scientific_name", "group_name")
    group_sizes = components.groupBy("group_name").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups = (
        names.select("scientific_name")
        .distinct()
        .join(components, "scientific_name", "left")
        .withColumn("group_name", F.coalesce("group_name", "scientific_name"))
    )
    return null_safe_join(groups, group_sizes, ["group_name"], "left").fillna(
        1, "group_size"
    )
