"""Species counts by region and threat category, in long and pivoted formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.dimensions import decode, build_enum_dimension
from wildclime.operators.loading import quarantine
from wildclime.operators.numbering import number_rows
from wildclime.operators.survivors import keep_last
from wildclime.plans.region_store import with_species_keys
from wildclime.schemas import (
    CATEGORY_LABELS,
    REGION_LABELS,
    REJECTED_COUNTS,
    SPECIES_FACTS,
)
from wildclime.sources.counts import COUNT_HEADINGS, parse_count_rows
from wildclime.store import Store
from wildclime.vocabulary import (
    ASSESSED_CATEGORIES,
    CATEGORIES,
    FIRST_ASSESSED_KEY,
    REGIONS,
)

REGION_CATEGORY_KEY = ["geo_key", "red_list_key"]


def _labelled_counts(
    facts: DataFrame, regions: DataFrame, categories: DataFrame, min_key: int
) -> DataFrame:
    filtered = facts.where(F.col("red_list_key") >= min_key)
    counts = filtered.groupBy(*REGION_CATEGORY_KEY).agg(
        F.count("*").alias("species_count")
    )
    labelled = decode(decode(counts, regions, "geo_key"), categories, "red_list_key")
    return labelled.select(*COUNT_HEADINGS)


def counts_in_store(store: Store, min_key: int = FIRST_ASSESSED_KEY) -> DataFrame:
    """Count the species in a region store whose category key is at least ``min_key``."""
    return _labelled_counts(
        store.read(SPECIES_FACTS),
        store.read(REGION_LABELS),
        store.read(CATEGORY_LABELS),
        min_key,
    )


def latest_region_category_keys(listings: DataFrame) -> DataFrame:
    """Return the position, region key and category key of the last listing per scientific name."""
    keyed = with_species_keys(listings).select(
        "scientific_name", "src_pos", *REGION_CATEGORY_KEY
    )
    return keep_last(keyed, ["scientific_name"], ["src_pos"])


def counts_in_listings(
    listings: DataFrame, min_key: int = FIRST_ASSESSED_KEY
) -> DataFrame:
    """Compute the counts that `counts_in_store` would return after loading these listings."""
    regions = build_enum_dimension(listings.sparkSession, REGION_LABELS, REGIONS)
    categories = build_enum_dimension(
        listings.sparkSession, CATEGORY_LABELS, CATEGORIES
    )
    return _labelled_counts(
        latest_region_category_keys(listings), regions, categories, min_key
    )


def count_matrix(store: Store, files: DataFrame, *, strict: bool = False) -> DataFrame:
    """Pivot species count CSV files to one row per region and one column per assessed category.

    Duplicate cells keep the last value and missing cells default to 0. Unparseable files and rows
    are quarantined; in strict mode, an invalid count fails the job.
    """
    counts = quarantine(
        store, REJECTED_COUNTS, parse_count_rows(files), ["bad_count"] if strict else ()
    )
    matrix = (
        counts.groupBy("region")
        .pivot("red_list_category", list(ASSESSED_CATEGORIES))
        .agg(F.max_by("species_count", F.struct("file_id", "line_no")))
        .fillna(0)
    )
    column_names = (column.lower().replace(" ", "_") for column in matrix.columns)
    return number_rows(matrix.toDF(*column_names), ["region"], "row_no").rows
