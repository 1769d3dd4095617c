"""Map named areas to locations: regions for anomalies and scopes for species listings."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.functions.labels import decode_label, region_key
from wildclime.functions.text import match_key
from wildclime.operators.joins import null_safe_join
from wildclime.operators.loading import append_missing_rows
from wildclime.operators.spelling import nearest_words
from wildclime.operators.substrings import (
    GramIndex,
    find_first_containing,
    search_with_temp_index,
    substring_index,
)
from wildclime.schemas import AREA_CITIES, LOCATIONS, UNMATCHED_CITIES
from wildclime.scratch import materialize
from wildclime.session import run_concurrently
from wildclime.sources.tables import DataFolder
from wildclime.store import Store
from wildclime.vocabulary import REGIONS


class Geography:
    """Lookup from regions and scopes to locations via city lists. Names are matched exactly."""

    def __init__(self, area_cities: DataFrame, locations: DataFrame) -> None:
        self.area_cities = area_cities
        self.locations = locations
        self.named_locations = locations.where(F.col("city").isNotNull())
        self._city_names = self.named_locations.select("location_id", "city").toDF(
            "id", "text"
        )
        self._city_index: GramIndex | None = None

    @classmethod
    def of(cls, data_folder: DataFolder) -> "Geography":
        return cls(data_folder.read(AREA_CITIES), data_folder.read(LOCATIONS))

    def prepared(self) -> "Geography":
        """Return a copy with materialized lookup tables for reuse across multiple loads."""
        copy = Geography(self.area_cities, self.locations)
        copy.members, copy._city_index = run_concurrently(
            self.locations.sparkSession,
            lambda: materialize(self.members),
            lambda: substring_index(self._city_names),
        )
        return copy

    def areas(self, kind: str) -> DataFrame:
        """Return the areas of one kind, in a column named after the kind, with ``has_cities``."""
        return self.area_cities.where(F.col("kind") == kind).select(
            F.col("area").alias(kind), (F.array_size("cities") > 0).alias("has_cities")
        )

    @cached_property
    def _listed_cities(self) -> DataFrame:
        city_entries = F.posexplode("cities").alias("pos", "city")
        exploded = self.area_cities.select("kind", "area", city_entries)
        return exploded.groupBy("kind", "area", "city").agg(
            (F.min("pos") + 1).alias("member_pos")
        )

    @cached_property
    def members(self) -> DataFrame:
        """Distinct locations per area; ``member_pos`` is the city's first position in the list."""
        return null_safe_join(
            self._listed_cities, self.named_locations, ["city"]
        ).select("kind", "area", "location_id", "member_pos", "city", "provider_key")

    def members_of(self, kind: str) -> DataFrame:
        """Return the `members` of one kind, with the area in a column named after the kind."""
        members = self.members.where(F.col("kind") == kind)
        return members.select(F.col("area").alias(kind), "location_id", "member_pos")

    def unmatched_cities(self) -> DataFrame:
        """Return listed cities that match no location and therefore receive no data."""
        cities = self.named_locations.select("city").distinct()
        return null_safe_join(self._listed_cities, cities, ["city"], "left_anti")

    def scope_locations(self, listings: DataFrame) -> DataFrame:
        """Resolve all listed scopes and those in ``listings`` to locations, with the ``rule`` used.

        A scope with a missing or empty city list falls back to the lowest ``location_id`` whose
        city name contains the scope.
        """
        listed = self.members_of("scope").withColumn("rule", F.lit("listed"))
        scopes = listings.select("scope").where(F.col("scope").isNotNull()).distinct()
        unlisted = null_safe_join(
            scopes, self.areas("scope").where("has_cities"), ["scope"], "left_anti"
        )
        substring_matches = self.cities_containing(unlisted)
        return listed.unionByName(
            substring_matches.withColumns(
                {"member_pos": F.lit(1), "rule": F.lit("city_name")}
            )
        )

    def cities_containing(self, scopes: DataFrame) -> DataFrame:
        """Find the lowest ``location_id``, if any, whose city contains each distinct ``scope``."""
        search_terms = scopes.select(F.col("scope").alias("needle"))
        if self._city_index is None:
            matches = search_with_temp_index(search_terms, self._city_names)
        else:
            matches = find_first_containing(search_terms, self._city_index)
        return matches.toDF("scope", "location_id")


def report_unmatched_cities(store: Store, geography: Geography) -> None:
    append_missing_rows(store, UNMATCHED_CITIES, geography.unmatched_cities())


def _scope_counts(listings: DataFrame) -> DataFrame:
    scoped_listings = listings.where(F.col("scope").isNotNull())
    return scoped_listings.groupBy("scope").agg(F.count("*").alias("records"))


def scope_resolutions(listings: DataFrame, geography: Geography) -> DataFrame:
    """Summarize each scope's locations in the city store and its region in the region store."""
    scopes = _scope_counts(listings)
    location_stats = (
        geography.scope_locations(listings)
        .groupBy("scope", "rule")
        .agg(
            F.count("*").alias("locations"),
            F.min("location_id").alias("lowest_location_id"),
        )
    )
    return scopes.join(location_stats, "scope", "left").select(
        "scope",
        "records",
        F.coalesce("rule", F.lit("rejected")).alias("rule"),
        F.coalesce("locations", F.lit(0)).alias("location_count"),
        "lowest_location_id",
        decode_label(region_key(F.col("scope")), REGIONS).alias("region"),
    )


def scope_suggestions(listings: DataFrame, geography: Geography) -> DataFrame:
    """Suggest the closest valid spelling for unlisted scopes that appear in no city name."""
    areas = geography.areas("scope")
    unlisted = null_safe_join(_scope_counts(listings), areas, ["scope"], "left_anti")
    unmapped = null_safe_join(
        unlisted, geography.cities_containing(unlisted), ["scope"], "left_anti"
    )
    unmapped = materialize(unmapped.withColumn("word", match_key(F.col("scope"))))
    valid_labels = (
        areas.where("has_cities")
        .select(F.col("scope").alias("label"))
        .union(geography.named_locations.select("city"))
    )
    dictionary = valid_labels.groupBy(match_key(F.col("label")).alias("entry")).agg(
        F.min("label").alias("label")
    )
    closest_matches = nearest_words(unmapped.select("word").distinct(), dictionary)
    return null_safe_join(unmapped, closest_matches, ["word"], "left").select(
        "scope", "records", F.col("label").alias("suggestion"), "distance"
    )
