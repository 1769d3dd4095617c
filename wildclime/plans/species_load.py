"""Load listings into ``species``, one row per common name and location."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildclime.functions.text import is_named
from wildclime.operators.capping import scan_until_filled
from wildclime.operators.dimensions import decode
from wildclime.operators.joins import null_safe_join, prefilter_by_keys, stack
from wildclime.operators.loading import (
    Candidates,
    LoadResult,
    id_range_aggregates,
    append_missing_rows,
    with_new_ids,
)
from wildclime.operators.merging import MergeResult, upsert_grouped
from wildclime.operators.numbering import Numbered, limit_with_ties
from wildclime.operators.survivors import keep_first, keep_last
from wildclime.plans.geography import Geography
from wildclime.plans.normalization import SPECIES_FACT_TABLE
from wildclime.schemas import SOURCE_ORDER, CATEGORY_LABELS, REJECTED_LISTINGS, SPECIES
from wildclime.scratch import materialize, materialize_with_metrics
from wildclime.session import run_concurrently
from wildclime.store import Store

SPECIES_KEY = ["common_name", "location_id"]

_ASSESSMENT_COLUMNS = ["population_status", "red_list_category"]
_CITY_ORDER = ["member_pos", "location_id"]
# Broadcast unmatched scopes up to this size to avoid shuffling the listings.
_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def _count_locations_by_scope(scope_locations: DataFrame) -> DataFrame:
    return scope_locations.groupBy("scope").agg(F.count("*").alias("locations"))


def _quarantine_unmatched(
    store: Store,
    listings: DataFrame,
    scope_locations: DataFrame,
    other_reason: Column | None = None,
) -> None:
    scopes = (
        listings.select("scope").distinct().withColumn("unplaced", F.lit("no_location"))
    )
    unmatched_scopes, metrics = materialize_with_metrics(
        null_safe_join(scopes, scope_locations.select("scope"), ["scope"], "left_anti"),
        size=F.sum(
            F.octet_length(F.coalesce("scope", F.lit(""))) + _ROW_OVERHEAD_BYTES
        ),
    )
    if (metrics["size"] or 0) <= _BROADCAST_BYTES:
        unmatched_scopes = F.broadcast(unmatched_scopes)
    reason = (
        F.col("unplaced")
        if other_reason is None
        else F.coalesce(other_reason, "unplaced")
    )
    validated = null_safe_join(listings, unmatched_scopes, ["scope"], "left")
    rejects = validated.withColumn("reason", reason).where(F.isnotnull("reason"))
    append_missing_rows(store, REJECTED_LISTINGS, rejects)


def _collect_locations_by_scope(scope_locations: DataFrame) -> DataFrame:
    """Collect each scope's distinct locations into a ``places`` array."""
    by_location = scope_locations.repartition("scope").groupBy("scope", "location_id")
    deduplicated = by_location.agg(F.min("member_pos").alias("member_pos"))
    location_array = F.sort_array(F.collect_list(F.struct("location_id", "member_pos")))
    return deduplicated.groupBy("scope").agg(location_array.alias("places"))


def _fan_out_to_locations(
    listings: DataFrame,
    scope_locations: DataFrame,
    deduplicate: Callable[..., DataFrame],
    order: Sequence[str],
) -> DataFrame:
    """Expand listings to their locations and ``deduplicate`` them by name and location.

    Duplicates within a scope are removed first. Listings are then partitioned by name before their
    location arrays are exploded. This avoids shuffling the exploded rows, spreads a skewed scope
    across all tasks, and limits further deduplication to names with multiple scopes. Unnamed
    listings can come from any scope, so they are partitioned by location.
    """
    assessments = listings.select("scope", "common_name", *order, *_ASSESSMENT_COLUMNS)
    per_scope = deduplicate(assessments, ["scope", "common_name"], order)
    has_name = is_named(F.col("common_name"))
    singleton_arrays = F.transform("places", lambda x: F.array(x))
    exploded = (
        null_safe_join(
            per_scope, _collect_locations_by_scope(scope_locations), ["scope"]
        )
        .withColumn(
            "places",
            F.explode(F.when(has_name, F.array("places")).otherwise(singleton_arrays)),
        )
        .withColumn("_lane", F.when(~has_name, F.get("places", 0)["location_id"]))
        .withColumn(
            "_scopes", F.count("*").over(Window.partitionBy("common_name", "_lane"))
        )
        .select(
            "common_name",
            "_lane",
            "_scopes",
            *order,
            *_ASSESSMENT_COLUMNS,
            F.inline("places"),
        )
    )
    multi_scope = deduplicate(
        exploded.where("_scopes > 1"), [*SPECIES_KEY, "_lane"], order
    )
    return multi_scope.unionByName(exploded.where("_scopes = 1")).drop(
        "_lane", "_scopes"
    )


def species_candidates(
    store: Store,
    listings: DataFrame,
    geography: Geography,
    order: Sequence[str] = SOURCE_ORDER,
) -> Candidates:
    """Return the first listing per name and location, quarantining those without a location."""
    scope_locations = materialize(geography.scope_locations(listings))
    first_listings = _fan_out_to_locations(listings, scope_locations, keep_first, order)
    candidates, _ = run_concurrently(
        store.spark,
        lambda: Candidates.of(first_listings, listings, SPECIES),
        lambda: _quarantine_unmatched(store, listings, scope_locations),
    )
    return candidates


def new_species(
    store: Store,
    candidates: Candidates,
    cap: int | None = None,
    order: Sequence[str] = SOURCE_ORDER,
) -> Numbered:
    """Return the first ``cap`` candidates not in ``species``, with ids in listing and city order."""
    order = [*order, *_CITY_ORDER]
    missing = SPECIES_FACT_TABLE.absent(store, candidates, SPECIES_KEY)
    # Id assignment reads its input twice, so materialize to avoid recomputing the join.
    # With a cap, limit_with_ties materializes the rows itself.
    to_insert = (
        materialize(missing) if cap is None else limit_with_ties(missing, order, cap)
    )
    return with_new_ids(store, SPECIES_FACT_TABLE.as_stored(store), to_insert, order)


def append_species(
    store: Store, candidates: Candidates, cap: int | None = None
) -> LoadResult:
    """Append new species. ``cap`` is a hard limit, so a run may load only some of a listing's cities."""
    return SPECIES_FACT_TABLE.append(
        store, new_species(store, candidates, cap), candidates.rows_read
    )


def load_species(
    store: Store, listings: DataFrame, geography: Geography, *, cap: int | None = None
) -> LoadResult:
    """Load listings idempotently into a flat or normalized store, never updating existing rows.

    A capped run resolves locations for and validates only the listings needed to reach ``cap``.
    """

    def prepare_batch(batch: DataFrame) -> tuple[tuple[Numbered, int], int]:
        candidates = species_candidates(store, batch, geography)
        inserts = new_species(store, candidates, cap)
        return (inserts, candidates.rows_read), inserts.count

    return SPECIES_FACT_TABLE.append(
        store, *scan_until_filled(listings, "src_pos", cap, prepare_batch)
    )


def replay_quarantine(
    store: Store, corrections: DataFrame, geography: Geography
) -> DataFrame:
    """Load and release quarantined listings whose corrected scope resolves to a location.

    ``corrections`` maps ``scope`` to ``corrected_scope``. If a scope has several corrections, the
    minimum is used; null scopes are never corrected. Returns each listing that had no location,
    with a summary of its inserts and an ``outcome``: 'stored', 'known' or still 'quarantined'.
    Species are written first, so an interrupted run leaves a listing in both tables and the next
    replay reports it as 'known'.
    """
    has_no_location = F.col("reason") == "no_location"
    corrected_scope = F.min("corrected_scope").alias("corrected_scope")
    scope_mapping = (
        corrections.dropna(subset="scope").groupBy("scope").agg(corrected_scope)
    )
    quarantined = null_safe_join(
        store.read_or_empty(REJECTED_LISTINGS).where(has_no_location),
        scope_mapping,
        ["scope"],
        "left",
    )
    # Listings from different scrapes can share a position, so the key includes a content hash.
    listing_key = ["src_pos", "content"]
    quarantined = materialize(
        quarantined.withColumn(
            "content", F.xxhash64(F.to_json(F.struct(*quarantined.columns)))
        )
    )

    listings = quarantined.withColumn("scope", F.col("corrected_scope"))
    scope_locations = materialize(geography.scope_locations(listings))
    candidates = Candidates.of(
        _fan_out_to_locations(listings, scope_locations, keep_first, listing_key),
        listings,
        SPECIES,
    )
    inserts = new_species(store, candidates, order=listing_key)
    SPECIES_FACT_TABLE.append(store, inserts, candidates.rows_read)

    location_counts = _count_locations_by_scope(scope_locations).toDF(
        "corrected_scope", "location_count"
    )
    with_counts = null_safe_join(
        quarantined, location_counts, ["corrected_scope"], "left"
    )
    released, metrics = materialize_with_metrics(
        with_counts.where("location_count > 0").select("scope", "reason").distinct(),
        count=F.count("*"),
    )
    if metrics["count"]:
        store.revise(
            REJECTED_LISTINGS,
            released,
            lambda existing: null_safe_join(
                existing, released, released.columns, "left_anti"
            ),
        )

    insert_stats = inserts.rows.groupBy(*listing_key).agg(*id_range_aggregates())
    outcome = (
        F.when(F.isnull("location_count"), "quarantined")
        .when(F.isnull("rows_stored"), "known")
        .otherwise("stored")
    )
    report_columns = [
        "src_pos",
        "scope",
        *location_counts.columns,
        *insert_stats.columns[2:],
        outcome.alias("outcome"),
    ]
    report = with_counts.join(insert_stats, listing_key, "left").select(*report_columns)
    return report.fillna(0, ["location_count", "rows_stored"])


def preview_load(
    listings: DataFrame, geography: Geography, species: DataFrame
) -> DataFrame:
    """Dry-run a load and return one row of reconciliation counts covering every listing."""
    scope_locations = materialize(geography.scope_locations(listings))
    record_count = F.col("count")
    scopes = null_safe_join(
        listings.groupBy("scope").count(),
        _count_locations_by_scope(scope_locations),
        ["scope"],
        "left",
    )
    input_counts = scopes.select(
        record_count.alias("records_read"),
        F.when(F.isnull("locations"), record_count).alias("records_rejected"),
        (record_count * F.col("locations")).alias("candidate_rows"),
    )
    candidates = null_safe_join(
        listings.select("scope", "common_name").distinct(), scope_locations, ["scope"]
    )
    keys = (
        stack([candidates.select(*SPECIES_KEY), species.select(*SPECIES_KEY, "id")])
        .groupBy(*SPECIES_KEY)
        .agg(F.bool_or(F.isnull("id")).alias("offered"), F.max("id").alias("id"))
    )
    totals = stack([input_counts, keys.select("offered", "id")]).agg(
        *(
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in input_counts.columns
        ),
        F.count_if(F.col("offered") & F.isnotnull("id")).alias("already_stored"),
        F.count_if(F.col("offered") & F.isnull("id")).alias("rows_stored"),
        F.coalesce(F.max("id"), F.lit(0)).alias("largest_id"),
    )
    rows_stored = F.col("rows_stored")
    max_id = F.col("largest_id")
    return totals.select(
        *input_counts.columns,
        (F.col("candidate_rows") - F.col("already_stored") - rows_stored).alias(
            "repeated_rows"
        ),
        "already_stored",
        "rows_stored",
        F.when(rows_stored > 0, max_id + 1).alias("first_id"),
        F.when(rows_stored > 0, max_id + rows_stored).alias("last_id"),
    )


def apply_assessments(
    store: Store, listings: DataFrame, geography: Geography
) -> MergeResult:
    """Upsert the latest listing per name and location into flat or normalized ``species``.

    Only partitions with a changed label are rewritten. In a normalized store, new labels are
    stored first and the listings are then encoded, so fact rows never need decoding.
    """
    has_name = is_named(F.col("common_name"))
    table = SPECIES_FACT_TABLE.as_stored(store)
    scope_locations = materialize(geography.scope_locations(listings))
    latest_listings = _fan_out_to_locations(
        listings.where(has_name), scope_locations, keep_last, SOURCE_ORDER
    )
    candidates, _ = run_concurrently(
        store.spark,
        lambda: Candidates.of(latest_listings, listings, SPECIES),
        lambda: _quarantine_unmatched(
            store, listings, scope_locations, F.when(~has_name, "no_name")
        ),
    )
    _, name_column, *label_columns, location_column = table.columns
    if SPECIES_FACT_TABLE.is_keyed(store):
        candidates = Candidates.by(
            SPECIES_FACT_TABLE.encode(store, candidates.rows, "src_pos"), name_column
        )
    order = [*SOURCE_ORDER, *_CITY_ORDER]
    return upsert_grouped(
        store, table, candidates, [name_column, location_column], label_columns, order
    )


def merge_assessments(
    store: Store, listings: DataFrame, geography: Geography
) -> DataFrame:
    """Run `apply_assessments` and return one row per inserted or updated name and location."""
    result = apply_assessments(store, listings, geography)
    category_column = result.table.columns[-2]
    changed = result.matched.where("changed")
    affected = prefilter_by_keys(
        result.matched, changed, SPECIES_KEY, result.rows_updated
    )
    deduplicated = keep_first(
        affected.repartition("common_name"), SPECIES_KEY, ["id"]
    ).where("changed")
    updated = deduplicated.withColumn("old_category", F.col("old")[category_column])
    if SPECIES_FACT_TABLE.is_keyed(store):
        labels = store.read(CATEGORY_LABELS).toDF("id", "old_category")
        updated = decode(
            deduplicated.withColumn("old", F.col("old")[category_column]),
            labels,
            "old",
            "left",
        )
    rows_by_action = {"updated": updated, "inserted": result.inserted.rows}
    changes = stack(
        rows.withColumn("action", F.lit(action))
        for action, rows in rows_by_action.items()
    )
    return changes.select(*SPECIES_KEY, *_ASSESSMENT_COLUMNS, "old_category", "action")
