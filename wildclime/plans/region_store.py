"""The region store: a star schema with yearly anomaly and species facts and three dimensions.

Two incremental load strategies are supported:

- By position: a fact's id is its position in the source, and a load resumes after the maximum
  stored id. Duplicates are kept, but the source must be append-only; the load fails if it detects
  otherwise. A manifest lets it skip fully processed documents.
- By key: a load inserts the facts whose natural key is not stored yet, regardless of position.
  This suits pages that are re-scraped and list their newest year first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.functions.labels import encode_label, region_key
from wildclime.functions.text import is_named
from wildclime.operators.dimensions import encode_ignoring_case, seed_dimension
from wildclime.operators.joins import absent_from, null_safe_join, stack
from wildclime.operators.loading import (
    Candidates,
    LoadResult,
    append_next_batch,
    append_numbered,
    quarantine,
    with_new_ids,
)
from wildclime.operators.manifest import resume_from_files
from wildclime.operators.numbering import Numbered, number_rows
from wildclime.operators.survivors import keep_first
from wildclime.plans.anomalies import (
    quarantine_invalid_anomalies,
    validate_entries,
    validate_numeric_fields,
    valid_anomalies,
)
from wildclime.schemas import (
    SOURCE_ORDER,
    CATEGORY_LABELS,
    REGION_LABELS,
    REJECTED_ANOMALIES,
    REJECTED_SPECIES_FILES,
    SPECIES_FACTS,
    TREND_LABELS,
    YEARLY_ANOMALIES,
    Table,
)
from wildclime.session import run_concurrently, in_background
from wildclime.sources.documents import Documents, file_digests
from wildclime.sources.snapshots import (
    anomaly_entries,
    deduplicate_listings,
    species_entries,
)
from wildclime.store import Store
from wildclime.vocabulary import (
    CATEGORIES,
    FIRST_ASSESSED_KEY,
    RECENT_YEAR,
    REGIONS,
    THREATENED_CATEGORIES,
    TRENDS,
)

# Natural key columns of each fact table.
IDENTITY = {YEARLY_ANOMALIES: ["region_id", "year"], SPECIES_FACTS: ["species"]}

_IN_FILE_ORDER = ["file_id", "entry_pos"]


def seed_regions(store: Store) -> None:
    seed_dimension(store, REGION_LABELS, REGIONS)


def seed_labels(store: Store) -> None:
    run_concurrently(
        store.spark,
        lambda: seed_dimension(store, CATEGORY_LABELS, CATEGORIES),
        lambda: seed_dimension(store, TREND_LABELS, TRENDS),
    )


def seed_dimensions(store: Store) -> None:
    run_concurrently(
        store.spark, lambda: seed_regions(store), lambda: seed_labels(store)
    )


def with_region_ids(store: Store, anomalies: DataFrame) -> DataFrame:
    """Add ``region_id`` with a case-insensitive dimension lookup. Unknown regions get null."""
    return encode_ignoring_case(
        anomalies, store.read(REGION_LABELS), "region", "region_id"
    )


def with_species_keys(listings: DataFrame) -> DataFrame:
    """Add the region, category and trend keys. Unrecognized values get key 0."""
    return listings.withColumns(
        {
            "geo_key": region_key(F.col("scope")),
            "red_list_key": encode_label(F.col("red_list_category"), CATEGORIES),
            "population_status_key": encode_label(F.col("population_status"), TRENDS),
        }
    )


def yearly_facts(store: Store, anomalies: DataFrame, order: list[str]) -> Numbered:
    """Convert valid anomalies to facts with sequential ids from 1, sorted by ``order``."""
    facts = with_region_ids(store, anomalies).select(
        *order, *YEARLY_ANOMALIES.columns[1:]
    )
    return number_rows(facts, order, "id")


def yearly_facts_from_records(store: Store, records: DataFrame) -> Numbered:
    """Convert all valid records to numbered facts for `append_next_batch` to load in batches."""
    seed_regions(store)
    return yearly_facts(store, valid_anomalies(store, records), ["src_pos"])


def _resume_load(
    store: Store, table: Table, facts: Numbered, batch_size: int | None
) -> LoadResult:
    return append_next_batch(store, table, facts, batch_size, IDENTITY[table])


def _append_anomaly_files(
    store: Store, files: Documents, batch_size: int | None
) -> LoadResult:
    def parse_files(is_pending: Column, after: int) -> Numbered:
        entries = validate_entries(store, anomaly_entries(files.where(is_pending)))
        return yearly_facts(store, entries, _IN_FILE_ORDER).shifted(after)

    table = YEARLY_ANOMALIES
    digests = file_digests(files)
    with in_background(store.spark):
        return resume_from_files(
            store, table, digests, parse_files, batch_size, IDENTITY[table]
        )


def _listings_to_facts(listings: DataFrame) -> DataFrame:
    return with_species_keys(listings).withColumnRenamed("scientific_name", "species")


def species_facts(listings: DataFrame, order: list[str]) -> Numbered:
    """Build one fact per scientific name from its latest listing, numbered by first occurrence."""
    facts = _listings_to_facts(deduplicate_listings(listings, order))
    return number_rows(
        facts.select("place", *SPECIES_FACTS.columns[1:]), ["place"], "id"
    )


def species_facts_after(store: Store, merged: DataFrame, after: int) -> Numbered:
    """Build facts numbered from ``after + 1``, skipping species stored with an id <= ``after``.

    ``merged`` must have one row per scientific name. Ids are assigned in order of its ``place``
    column, the listing's position in the source files.
    """
    facts = _listings_to_facts(merged).select(
        "place", "place.file_id", *SPECIES_FACTS.columns[1:]
    )
    if after:
        candidates = Candidates.by(facts, "species")
        existing = store.read(SPECIES_FACTS).where(
            candidates.span & (F.col("id") <= after)
        )
        facts = absent_from(candidates.rows, existing, ["species"], candidates.count)
    return number_rows(facts, ["place"], "id", start=after + 1)


def _append_species_files(
    store: Store, files: Documents, batch_size: int | None
) -> LoadResult:
    def parse_files(is_pending: Column, after: int) -> Numbered:
        entries = quarantine(
            store, REJECTED_SPECIES_FILES, species_entries(files.where(is_pending))
        )
        merged = deduplicate_listings(entries.drop("text"), _IN_FILE_ORDER)
        return species_facts_after(store, merged, after)

    table = SPECIES_FACTS
    digests = file_digests(files)
    with in_background(store.spark):
        return resume_from_files(
            store,
            table,
            digests,
            parse_files,
            batch_size,
            IDENTITY[table],
            needs_later_files=True,
        )


def load_anomaly_files(
    store: Store, files: Documents, batch_size: int | None = None
) -> LoadResult:
    """Load anomaly documents into the yearly fact table, keeping duplicate years."""
    seed_regions(store)
    return _append_anomaly_files(store, files, batch_size)


def load_species_files(
    store: Store, files: Documents, batch_size: int | None = None
) -> LoadResult:
    """Load species documents into the species fact table."""
    _, load_result = run_concurrently(
        store.spark,
        lambda: seed_dimensions(store),
        lambda: _append_species_files(store, files, batch_size),
    )
    return load_result


def load_anomaly_records(
    store: Store, records: DataFrame, batch_size: int | None = None
) -> LoadResult:
    """Load anomalies that have a ``src_pos`` column, such as a JSON Lines snapshot."""
    facts = yearly_facts_from_records(store, records)
    return _resume_load(store, YEARLY_ANOMALIES, facts, batch_size)


def load_listings(
    store: Store, listings: DataFrame, batch_size: int | None = None
) -> LoadResult:
    """Load listings that have a ``src_pos`` column, such as a JSON Lines snapshot."""
    seed_dimensions(store)
    return _resume_load(
        store, SPECIES_FACTS, species_facts(listings, ["src_pos"]), batch_size
    )


def build(
    store: Store,
    anomaly_files: Documents,
    species_files: Documents,
    batch_size: int | None = None,
) -> list[LoadResult]:
    """Build or resume the store from snapshot documents. Rerunning a completed build is a no-op."""
    seed_dimensions(store)
    return run_concurrently(
        store.spark,
        lambda: _append_anomaly_files(store, anomaly_files, batch_size),
        lambda: _append_species_files(store, species_files, batch_size),
    )


def yearly_fact_candidates(
    store: Store, records: DataFrame, order: Sequence[str] = SOURCE_ORDER
) -> Candidates:
    """Return the first valid record per region and year.

    Invalid records and records with an unknown region are quarantined.
    """
    region_error = F.when(F.isnull("region_id"), "unknown_region")
    validated = with_region_ids(store, validate_numeric_fields(records))
    validated = validated.withColumn("reason", F.coalesce("reason", region_error))
    valid_records = quarantine_invalid_anomalies(store, REJECTED_ANOMALIES, validated)
    return _deduplicate_candidates(YEARLY_ANOMALIES, valid_records, records, order)


def species_fact_candidates(
    listings: DataFrame, order: Sequence[str] = SOURCE_ORDER
) -> Candidates:
    """Return the first listing for each scientific name as a candidate fact."""
    return _deduplicate_candidates(
        SPECIES_FACTS, _listings_to_facts(listings), listings, order
    )


def _deduplicate_candidates(
    table: Table, facts: DataFrame, source: DataFrame, order: Sequence[str]
) -> Candidates:
    deduplicated = keep_first(
        facts.select(*order, *table.columns[1:]), IDENTITY[table], order
    )
    return Candidates.of(deduplicated, source, table)


def append_by_key(
    store: Store,
    table: Table,
    candidates: Candidates,
    order: Sequence[str] = SOURCE_ORDER,
) -> LoadResult:
    """Append the facts whose natural key is not in the table yet, in source order."""
    new_rows = candidates.absent_from(store, table, IDENTITY[table])
    batch = with_new_ids(store, table, new_rows, order)
    return append_numbered(store, table, batch, candidates.rows_read)


def load_by_key(store: Store, anomalies: DataFrame, listings: DataFrame) -> DataFrame:
    """Insert new facts and return all facts (see `union_facts`) with a ``status`` column.

    New facts are 'added'. Existing facts are never updated; they are compared with the input and
    marked 'same', 'differs' or 'unlisted'.
    """

    def load_and_compare(table: Table, candidates: Candidates) -> DataFrame:
        is_added = append_by_key(store, table, candidates).added(F.col("id"))
        values = F.struct(*table.columns[1:])
        incoming = candidates.rows.select(*IDENTITY[table], values.alias("offer"))
        status = (
            F.when(is_added, "added")
            .when(F.isnull("offer"), "unlisted")
            .when(F.col("offer") == values, "same")
            .otherwise("differs")
        )
        joined = null_safe_join(store.read(table), incoming, IDENTITY[table], "left")
        return joined.withColumn("status", status)

    seed_dimensions(store)
    yearly, species = run_concurrently(
        store.spark,
        lambda: load_and_compare(
            YEARLY_ANOMALIES, yearly_fact_candidates(store, anomalies)
        ),
        lambda: load_and_compare(SPECIES_FACTS, species_fact_candidates(listings)),
    )
    return union_facts(yearly, species, ["status"])


def union_facts(
    yearly: DataFrame, species: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union both fact tables, adding ``table_name`` and filling missing columns with null."""
    tables = {"yearly": yearly, "species": species}
    combined = stack(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return combined.select(
        "table_name",
        *YEARLY_ANOMALIES.columns,
        *SPECIES_FACTS.columns[1:],
        *extra_columns,
    )


def reconcile(city_species: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the city and region stores' categories per common name and add a ``verdict``."""
    city = city_species.select(
        "common_name",
        "location_id",
        encode_label(F.col("red_list_category"), CATEGORIES).alias("city"),
    )
    region = facts.select("common_name", F.col("red_list_key").alias("region"))
    key_lists = (
        F.nullif(
            F.array_join(F.sort_array(F.collect_set(side)).cast("array<string>"), ","),
            F.lit(""),
        ).alias(f"{side}_keys")
        for side in ("city", "region")
    )
    match_status = (
        F.when(F.isnull("region_keys"), "city_only")
        .when(F.isnull("city_keys"), "region_only")
        .when(F.col("fact_count") > 1, "ambiguous")
        .when(F.col("city_keys") == F.col("region_keys"), "agree")
        .otherwise("conflict")
    )
    return (
        stack([city, region])
        .where(is_named(F.col("common_name")))
        .groupBy("common_name")
        .agg(
            F.count_distinct("location_id").alias("location_count"),
            F.count("region").alias("fact_count"),
            *key_lists,
        )
        .withColumn("verdict", match_status)
    )


def dimension_usage(store: Store) -> DataFrame:
    """Count the species facts and yearly facts that reference each dimension row."""
    dimensions = {
        "region": (REGION_LABELS, "geo_key"),
        "category": (CATEGORY_LABELS, "red_list_key"),
        "trend": (TREND_LABELS, "population_status_key"),
    }
    labels = stack(
        store.read(table).toDF("id", "label").withColumn("dimension", F.lit(name))
        for name, (table, _) in dimensions.items()
    )
    keys = (F.col(key).alias(name) for name, (_, key) in dimensions.items())
    species = (
        store.read(SPECIES_FACTS).select(*keys).unpivot([], None, "dimension", "id")
    )
    anomalies = store.read(YEARLY_ANOMALIES).select(
        F.lit("region").alias("dimension"), F.col("region_id").alias("id")
    )
    usage = (
        stack([species, anomalies.withColumn("yearly", F.lit(True))])
        .groupBy("dimension", "id")
        .agg(
            F.count_if(F.isnull("yearly")).alias("species_rows"),
            F.count("yearly").alias("anomaly_rows"),
        )
    )
    return labels.join(usage, ["dimension", "id"], "left").fillna(0)


def warming_and_threat(store: Store, start_year: int = RECENT_YEAR) -> DataFrame:
    """Return each region's threatened share of assessed species and its mean recent anomaly."""
    category = F.col("red_list_key")
    threatened_keys = [CATEGORIES.index(label) for label in THREATENED_CATEGORIES]
    threat_counts = (
        store.read(SPECIES_FACTS)
        .groupBy(F.col("geo_key").alias("id"))
        .agg(
            F.count_if(category >= FIRST_ASSESSED_KEY).alias("assessed"),
            F.count_if(category.isin(threatened_keys)).alias("threatened"),
        )
    )
    recent_anomalies = store.read(YEARLY_ANOMALIES).where(F.col("year") >= start_year)
    anomaly_stats = (
        keep_first(recent_anomalies, ["region_id", "year"], ["id"])
        .groupBy("region_id")
        .agg(
            F.count("*").alias("recent_years"), F.avg("anomaly").alias("recent_anomaly")
        )
        .withColumnRenamed("region_id", "id")
    )
    regions = (
        store.read(REGION_LABELS)
        .join(threat_counts, "id", "left")
        .join(anomaly_stats, "id", "left")
    )
    return regions.fillna(0, ["assessed", "threatened", "recent_years"]).select(
        "region",
        "assessed",
        "threatened",
        F.try_divide("threatened", "assessed").alias("threatened_share"),
        "recent_years",
        "recent_anomaly",
    )
