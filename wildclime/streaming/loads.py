"""Streaming loads. First-write-wins loads use the target table as their deduplication state."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wildclime.operators.joins import absent_from, null_safe_join
from wildclime.operators.loading import (
    Candidates,
    append_idempotent,
    append_numbered,
    append_missing_rows,
    with_new_ids,
)
from wildclime.operators.numbering import Numbered, number_rows
from wildclime.operators.survivors import keep_first
from wildclime.plans import region_store
from wildclime.plans.anomalies import split_anomalies
from wildclime.plans.geography import Geography
from wildclime.plans.landing import load_landed_files
from wildclime.plans.normalization import SPECIES_FACT_TABLE
from wildclime.plans.species_load import new_species, species_candidates
from wildclime.plans.weather_load import (
    REVISION_ORDER,
    append_details,
    day_candidates_from_log,
    merge_days,
    find_new_days,
    latest_daily_forecasts,
)
from wildclime.schemas import (
    DAY_KEY,
    FILE_PATHS,
    LANDED_FILES,
    REJECTED_ANOMALIES,
    SPECIES_FACTS,
    WEATHER,
    YEARLY_ANOMALIES,
    Table,
)
from wildclime.scratch import materialize_large_rows, materialize_with_pruning_filter
from wildclime.session import run_concurrently
from wildclime.store import Store
from wildclime.streaming.batches import (
    ARRIVAL_ORDER,
    start_foreach_batch,
    read_parquet_stream,
    read_document_stream,
    with_source_file,
)
from wildclime.streaming.changelog import Changelog

# Write-ahead journals of inserted rows, as received. They are written before the target tables,
# so a replayed batch finds its rows either still new or already journaled.
ADDED_DAYS = Table(
    "added_days",
    location_id="bigint",
    date="date",
    temperature="double",
    humidity="double",
    precipitation="double",
    wind_speed="double",
).sorted_by(*WEATHER.sort_key)
ADDED_SPECIES = Table(
    "added_species",
    src_pos="bigint",
    location_id="bigint",
    common_name="string",
    population_status="string",
    red_list_category="string",
).sorted_by("src_pos")
ADDED_YEARS = Table(
    "added_anomalies",
    src_pos="bigint",
    digest="bigint",
    source_file="string",
    **YEARLY_ANOMALIES.types,
).sorted_by("src_pos")

# The forecast revision merged for each day, so that late data cannot overwrite a newer forecast.
MERGED_REVISIONS = Changelog(
    "merged_revisions",
    location_id="bigint",
    date="date",
    fetched_at="timestamp_ntz",
    response_id="bigint",
    item_pos="int",
).sorted_by(*WEATHER.sort_key)

_RECORD_KEY = ["src_pos", "digest"]


def append_weather(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new days to ``weather`` and ``weather_details`` from a forecast response stream."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = day_candidates_from_log(store, batch_df, locations)
        inserts = find_new_days(store, candidates)
        unjournaled_df = replace(candidates, rows=inserts.rows).absent_from(
            store, ADDED_DAYS, DAY_KEY
        )
        store.append(ADDED_DAYS, unjournaled_df)
        append_details(store, inserts)
        append_numbered(store, WEATHER, inserts, candidates.rows_read)

    return start_foreach_batch(
        store, "append_weather", responses, process_batch, interval
    )


def merge_weather(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each day's latest forecast into ``weather``, even if responses arrive out of order."""
    is_newer = F.struct(*REVISION_ORDER) > F.struct(
        *(f"former.{name}" for name in REVISION_ORDER)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = MERGED_REVISIONS.with_former(
            store, latest_daily_forecasts(store, batch_df, locations), batch_id
        )
        upserts = Candidates.by(
            forecasts_df.where(F.isnull("former") | is_newer).drop("former"), "date"
        )
        run_concurrently(
            store.spark,
            lambda: merge_days(store, upserts),
            lambda: MERGED_REVISIONS.record(store, upserts.rows, batch_id),
        )

    return start_foreach_batch(
        store, "merge_weather", responses, upsert_batch, interval
    )


def append_species(
    store: Store, listings: DataFrame, geography: Geography, interval: str | None = None
) -> StreamingQuery:
    """Append new rows to ``species``, flat or normalized, from a stream of listings."""
    geography = geography.prepared()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = species_candidates(store, batch_df, geography, ARRIVAL_ORDER)
        inserts = new_species(store, candidates, order=ARRIVAL_ORDER)
        append_missing_rows(store, ADDED_SPECIES, inserts.rows)
        SPECIES_FACT_TABLE.append(store, inserts, candidates.rows_read)

    return start_foreach_batch(
        store, "append_species", with_source_file(listings), process_batch, interval
    )


def ingest_anomalies(
    store: Store, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each valid anomaly record to the yearly facts exactly once, in file order.

    Records are deduplicated on ``src_pos`` and a content hash, so a redelivered file adds no rows
    and distinct records that share a position are kept. Years are not deduplicated; see
    `ingest_new_years` for full scrapes. The result is independent of batch size.
    """
    region_store.seed_regions(store)
    content_hash = F.xxhash64(F.to_json(F.struct("region", "year", "anomaly")))

    def assign_ids(valid_df: DataFrame) -> Numbered:
        facts_df = region_store.with_region_ids(store, valid_df).drop(
            "region", "reason"
        )
        return with_new_ids(store, YEARLY_ANOMALIES, facts_df, ARRIVAL_ORDER)

    def append_valid_records(valid_df: DataFrame, batch_df: DataFrame) -> None:
        # Duplicates are rare, so assign IDs optimistically while the duplicate checks run.
        inserts, (rows_read, journaled_df), distinct_count = run_concurrently(
            store.spark,
            lambda: assign_ids(valid_df),
            lambda: _build_anomaly_journal_rows(store, batch_df),
            batch_df.select(*_RECORD_KEY).distinct().count,
        )
        if journaled_df is not None or distinct_count < rows_read:
            deduplicated_df = keep_first(valid_df, _RECORD_KEY, ARRIVAL_ORDER)
            if journaled_df is not None:
                deduplicated_df = absent_from(
                    deduplicated_df,
                    read_journaled_years(store, journaled_df),
                    _RECORD_KEY,
                )
            inserts = assign_ids(deduplicated_df)
        store.append(ADDED_YEARS, inserts.rows)
        append_numbered(store, YEARLY_ANOMALIES, inserts, rows_read)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df, invalid_df = split_anomalies(batch_df)
        run_concurrently(
            store.spark,
            lambda: append_valid_records(valid_df, batch_df),
            lambda: append_missing_rows(store, REJECTED_ANOMALIES, invalid_df),
        )

    hashed_df = with_source_file(records).withColumn("digest", content_hash)
    return start_foreach_batch(
        store, "ingest_anomalies", hashed_df, process_batch, interval
    )


def ingest_new_years(
    store: Store, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a yearly fact for each new (region, year) key, keeping the first record received."""
    region_store.seed_regions(store)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = region_store.yearly_fact_candidates(store, batch_df, ARRIVAL_ORDER)
        region_store.append_by_key(store, YEARLY_ANOMALIES, candidates, ARRIVAL_ORDER)

    return start_foreach_batch(
        store, "ingest_new_years", with_source_file(records), process_batch, interval
    )


def _build_anomaly_journal_rows(
    store: Store, batch_df: DataFrame
) -> tuple[int, DataFrame | None]:
    """Return the batch's row count and its matching `ADDED_YEARS` rows (None if none match)."""
    row_count, min_pos, max_pos = batch_df.agg(
        F.count("*"), F.min("src_pos"), F.max("src_pos")
    ).first()
    journal_df = store.read_or_empty(ADDED_YEARS).where(
        F.col("src_pos").between(min_pos, max_pos)
    )
    matched_df = journal_df.join(
        batch_df.select(*_RECORD_KEY), _RECORD_KEY, "left_semi"
    )
    return row_count, None if matched_df.isEmpty() else matched_df


def read_journaled_years(store: Store, journal_df: DataFrame) -> DataFrame:
    """Return the yearly facts matching the given `ADDED_YEARS` rows, each with its ``src_pos``."""
    journal_df, id_filter = materialize_with_pruning_filter(journal_df, "id")
    facts_df = store.read_or_empty(YEARLY_ANOMALIES).where(id_filter)
    return null_safe_join(facts_df, journal_df.distinct(), YEARLY_ANOMALIES.columns)


def ingest_listings(
    store: Store, listings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a species fact for each scientific name not yet in the region store."""
    region_store.seed_labels(store)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = region_store.species_fact_candidates(batch_df, ARRIVAL_ORDER)
        region_store.append_by_key(store, SPECIES_FACTS, candidates, ARRIVAL_ORDER)

    return start_foreach_batch(
        store, "ingest_listings", with_source_file(listings), process_batch, interval
    )


def follow_region_store(
    store: Store,
    records: DataFrame,
    listings: DataFrame,
    interval: str | None = None,
    *,
    by_key: bool = False,
) -> list[StreamingQuery]:
    """Start streaming loads for both fact tables of a new or existing region store."""
    ingest_fn = ingest_new_years if by_key else ingest_anomalies
    return [
        ingest_fn(store, records, interval),
        ingest_listings(store, listings, interval),
    ]


def ingest_files(
    store: Store, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Run `load_landed_files` on a stream of snapshot and cache files, one file per row."""
    region_store.seed_dimensions(store)
    return start_foreach_batch(
        store,
        "ingest_files",
        files,
        lambda batch_df, _: load_landed_files(store, batch_df),
        interval,
    )


def ingest_documents(
    store: Store, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load files as `ingest_files` does, assigning IDs in arrival order; see `FILE_PATHS`."""
    region_store.seed_dimensions(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_large_rows(batch_df)
        order_cols = ["arrived_at", "path"]
        numbered_paths = number_rows(
            batch_df.select(*order_cols), order_cols, "file_id"
        )
        stored_paths = append_idempotent(
            store, FILE_PATHS, batch_id, numbered_paths.shifted
        )
        load_landed_files(
            store, LANDED_FILES.conform(batch_df.join(stored_paths.rows, "path"))
        )

    return start_foreach_batch(
        store, "ingest_documents", files, process_batch, interval
    )


def ingest_landing_folder(
    store: Store,
    landing_dir: str,
    interval: str | None = None,
    *,
    documents: bool = False,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Ingest a landing directory of Parquet (one file per row), or raw files if ``documents``."""
    if documents:
        stream_df = read_document_stream(store.spark, landing_dir, files_per_batch)
        return ingest_documents(store, stream_df, interval)
    stream_df = read_parquet_stream(
        store.spark, landing_dir, LANDED_FILES, files_per_batch
    )
    return ingest_files(store, stream_df, interval)
