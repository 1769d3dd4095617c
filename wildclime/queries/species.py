"""Jobs that map species listings to locations, load them and analyse them."""

from pyspark.sql import DataFrame, SparkSession

from wildclime.operators.loading import run_capped_loads
from wildclime.plans import geography, listings, species_load
from wildclime.plans.geography import Geography
from wildclime.schemas import REJECTED_LISTINGS, SPECIES, SPECIES_RECORDS
from wildclime.sources.tables import DataFolder


def area_city_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of each region and scope in list order, and report unmatched cities."""
    data = DataFolder(spark, data_dir)
    geo = Geography.of(data)
    geography.report_unmatched_cities(data.trial_store(), geo)
    return geo.members


def resolve_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scope to its cities and region to identify rejected or inconsistent mappings."""
    data = DataFolder(spark, data_dir)
    return geography.scope_resolutions(data.read(SPECIES_RECORDS), Geography.of(data))


def suggest_scope_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmapped scope to a known scope or city within edit distance 2, if any."""
    data = DataFolder(spark, data_dir)
    return geography.scope_suggestions(data.read(SPECIES_RECORDS), Geography.of(data))


def load_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand listings to their scopes' cities, then insert and return new name/location pairs."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    records = data.read(SPECIES_RECORDS)
    return SPECIES.conform(
        species_load.load_species(store, records, Geography.of(data)).rows
    )


def load_species_capped(
    spark: SparkSession, data_dir: str, cap: int = 25, runs: int = 3
) -> DataFrame:
    """Load listings in runs of at most ``cap`` new rows, and return the rows inserted per run."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    inputs = data.read(SPECIES_RECORDS), Geography.of(data).prepared()
    inserted = run_capped_loads(
        lambda n: species_load.load_species(store, *inputs, cap=n), [cap] * runs
    )
    return inserted.select(
        "run_no", "src_pos", "location_id", "common_name", "red_list_category"
    )


def species_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a species load with counts of rejected, duplicate, existing and new rows."""
    data = DataFolder(spark, data_dir)
    records = data.read(SPECIES_RECORDS)
    existing = data.read(SPECIES)
    return species_load.preview_load(records, Geography.of(data), existing)


def upsert_species_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest trend and category into the species table, and return the changed rows."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    records = data.read(SPECIES_RECORDS)
    return species_load.merge_assessments(store, records, Geography.of(data))


def replay_quarantined_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings, then reprocess the quarantined ones using their suggested scopes."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(SPECIES)
    geo = Geography.of(data).prepared()
    species_load.load_species(store, data.read(SPECIES_RECORDS), geo)
    suggestions = geography.scope_suggestions(store.read(REJECTED_LISTINGS), geo)
    corrections = suggestions.withColumnRenamed("suggestion", "corrected_scope")
    return species_load.replay_quarantine(store, corrections, geo)


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-to-last category transitions for species listed more than once."""
    return listings.count_category_transitions(
        DataFolder(spark, data_dir).read(SPECIES_RECORDS)
    )


def common_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return common names shared by multiple species, which the city store would merge."""
    return listings.shared_common_names(
        DataFolder(spark, data_dir).read(SPECIES_RECORDS)
    )


def species_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scientific names into connected components linked by shared common names."""
    return listings.name_groups(DataFolder(spark, data_dir).read(SPECIES_RECORDS))
