"""Forecast cache with one entry per key. Entries are never overwritten and never expire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.loading import Candidates
from wildclime.operators.survivors import keep_first
from wildclime.schemas import FORECAST_CACHE
from wildclime.sources.forecasts import cache_file_entries, cache_key, extract_raw_items
from wildclime.store import Store
from wildclime.vocabulary import FORECAST_DAYS, STATUS_OK


def _first_entry_per_key(
    candidates: DataFrame, position: str, origin: str
) -> DataFrame:
    """Return the first row with non-null items per cache key, conformed to the cache schema."""
    # A null rank skips rows without items. A filter would make Spark parse every body twice.
    rank = F.when(F.col("items").isNotNull(), F.col(position)).alias(position)
    entries = keep_first(
        candidates.select("cache_key", "items", rank), ["cache_key"], [position]
    )
    null_ids = {
        name: F.lit(None) for name in ("file_id", "response_id") if name != position
    }
    return FORECAST_CACHE.conform(
        entries.where(F.col("items").isNotNull()).withColumns(
            {"origin": F.lit(origin), **null_ids}
        )
    )


def entries_from_files(files: DataFrame) -> DataFrame:
    """Build entries from saved cache files, keeping the lowest ``file_id`` per key."""
    return _first_entry_per_key(cache_file_entries(files), "file_id", "file")


def entries_from_log(responses: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Build entries from the earliest successful response logged for each provider key."""
    candidates = responses.select(
        "response_id",
        cache_key(F.col("provider_key"), days).alias("cache_key"),
        F.when(
            F.col("status") == STATUS_OK, extract_raw_items(F.col("body"), days)
        ).alias("items"),
    )
    return _first_entry_per_key(candidates, "response_id", "response")


def entries_from_responses(responses: DataFrame) -> DataFrame:
    """Build entries from newly fetched responses that succeeded.

    ``responses`` must provide ``cache_key`` and ``items`` for each location.
    """
    return _first_entry_per_key(responses, "location_id", "request")


def add_to_cache(store: Store, entries: DataFrame) -> None:
    """Append entries whose keys are not already cached."""
    if store.exists(FORECAST_CACHE):
        candidates = Candidates.by(entries, "cache_key")
        entries = candidates.absent_from(store, FORECAST_CACHE, ["cache_key"])
    store.append(FORECAST_CACHE, entries)


def import_cache_files(store: Store, files: DataFrame) -> None:
    add_to_cache(store, entries_from_files(files))


def clear_cache(store: Store) -> None:
    if store.exists(FORECAST_CACHE):
        store.replace(FORECAST_CACHE, FORECAST_CACHE.empty(store.spark))


def merge_into_cache(
    store: Store, files: DataFrame, responses: DataFrame, *, refresh: bool = False
) -> None:
    """Add entries from saved cache files, then from the response log.

    With ``refresh``, clear the cache and rebuild it from the log only.
    """
    if refresh:
        clear_cache(store)
    else:
        import_cache_files(store, files)
    add_to_cache(store, entries_from_log(responses))


def describe_cache(store: Store) -> DataFrame:
    """Return each entry's origin, item count and unparsed first date."""
    first_item = F.from_json(F.get("items", 0), "Date string")
    return store.read(FORECAST_CACHE).select(
        "cache_key",
        "origin",
        "file_id",
        "response_id",
        F.array_size("items").alias("item_count"),
        first_item["Date"].alias("first_date_text"),
    )
