"""Load forecasts into ``weather`` and ``weather_details``, one row per location and day."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wildclime.operators.capping import scan_until_filled
from wildclime.operators.joins import null_safe_join
from wildclime.operators.loading import (
    Candidates,
    LoadResult,
    append_numbered,
    quarantine,
    with_new_ids,
)
from wildclime.operators.merging import MergeResult, upsert
from wildclime.operators.numbering import Numbered, limit_with_ties
from wildclime.operators.survivors import keep_first, keep_last
from wildclime.plans.responses import (
    ARRIVAL_ORDER,
    FORECAST_KEY,
    map_to_locations,
    extract_valid_forecasts,
)
from wildclime.schemas import (
    DAY_KEY,
    FORECAST_CACHE,
    REJECTED_CACHE_ITEMS,
    WEATHER,
    WEATHER_DETAILS,
)
from wildclime.scratch import materialize_with_pruning_filter
from wildclime.session import in_background
from wildclime.sources.forecasts import (
    ITEM_REJECT_REASONS,
    ForecastDefaults,
    cache_key,
    item_reject_reason,
    parse_item,
    weather_columns,
)
from wildclime.store import Store
from wildclime.vocabulary import FORECAST_DAYS

logger = logging.getLogger(__name__)

DAY_COLUMNS = [*DAY_KEY, "temperature", "humidity", "precipitation", "wind_speed"]
REVISION_ORDER = ["fetched_at", *ARRIVAL_ORDER]


def day_candidates_from_log(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    *,
    strict: bool = False,
    placeholders: ForecastDefaults = ForecastDefaults(),
) -> Candidates:
    """Return the first valid forecast per location and day from a response log."""
    with in_background(store.spark):
        valid_forecasts = extract_valid_forecasts(
            store, responses, locations, strict=strict, placeholders=placeholders
        )
        daily_forecasts = map_to_locations(
            keep_first(valid_forecasts.drop("fetched_at"), FORECAST_KEY, ARRIVAL_ORDER),
            locations,
        )
        return Candidates.of(daily_forecasts.select(*DAY_COLUMNS), responses, WEATHER)


def cached_days(
    store: Store,
    locations: DataFrame,
    *,
    days: int = FORECAST_DAYS,
    strict: bool = False,
    placeholders: ForecastDefaults = ForecastDefaults(),
) -> Candidates:
    """Return the first valid forecast per day from each location's stored cache entry."""
    entries = store.read_or_empty(FORECAST_CACHE)
    key = cache_key(F.col("provider_key"), days)
    location_keys = locations.select("location_id", key.alias("cache_key"))
    items = (
        null_safe_join(
            entries,
            location_keys.select("cache_key").distinct(),
            ["cache_key"],
            "left_semi",
        )
        .select("cache_key", F.posexplode("items").alias("pos", "item"))
        .withColumn("parsed", parse_item(F.col("item")))
    )
    parsed = F.col("parsed")
    value_columns = weather_columns(parsed, placeholders)
    validated = items.withColumns(
        {
            "item_pos": F.col("pos") + 1,
            "reason": item_reject_reason(parsed),
            **value_columns,
        }
    ).withColumn("item", F.when(F.col("reason").isNotNull(), F.col("item")))
    fail_on = ITEM_REJECT_REASONS if strict else ()
    with in_background(store.spark):
        valid_items = quarantine(
            store, REJECTED_CACHE_ITEMS, validated.drop("pos", "parsed"), fail_on
        )
        deduplicated = keep_first(
            valid_items.drop("item"), ["cache_key", "date"], ["item_pos"]
        )
        daily_forecasts = null_safe_join(
            deduplicated, location_keys, ["cache_key"]
        ).select(*DAY_COLUMNS)
        return Candidates.of(daily_forecasts, entries, WEATHER)


def find_new_days(store: Store, days: Candidates, cap: int | None = None) -> Numbered:
    """Return the days missing from ``weather``, with ids assigned in location and date order.

    If a day already exists in ``weather_details``, ``detail_added`` is false and
    ``stored_wind_speed`` holds the existing value. These days do not count toward ``cap``.
    """
    details = days.concerned(store, WEATHER_DETAILS, DAY_KEY)
    existing_details = keep_first(details, DAY_KEY, ["id"]).withColumnRenamed(
        "wind_speed", "stored_wind_speed"
    )
    missing = null_safe_join(
        days.absent_from(store, WEATHER, DAY_KEY), existing_details, DAY_KEY, "left"
    )
    missing = missing.withColumn("detail_added", F.isnull("id")).drop("id")
    to_insert = limit_with_ties(missing, DAY_KEY, cap, counted=F.col("detail_added"))
    return with_new_ids(store, WEATHER, to_insert, DAY_KEY)


def append_details(store: Store, inserts: Numbered) -> None:
    """Append new rows to ``weather_details``, the first of a load's two writes.

    A day counts as loaded once it is in ``weather``. Writing the details first means a load
    interrupted between the two writes can be recovered by rerunning it.
    """
    if not inserts.count:
        store.ensure(WEATHER_DETAILS)
        return
    detail_id = (
        F.col("weather_id") - inserts.start + store.largest_id(WEATHER_DETAILS) + 1
    )
    observation = Observation()
    details = inserts.rows.where("detail_added").withColumn("id", detail_id)
    store.append(
        WEATHER_DETAILS, details.observe(observation, F.count("*").alias("rows"))
    )
    logger.info("%s: stored %d rows", WEATHER_DETAILS.name, observation.get["rows"])


def append_days(store: Store, days: Candidates, cap: int | None = None) -> LoadResult:
    """Append the days missing from ``weather``, up to ``cap`` new weather/details row pairs."""
    inserts = find_new_days(store, days, cap)
    append_details(store, inserts)
    return append_numbered(store, WEATHER, inserts, days.rows_read)


def load_days(
    store: Store,
    locations: DataFrame,
    get_candidates: Callable[[DataFrame], Candidates],
    cap: int | None,
) -> LoadResult:
    """Load days like `append_days`, scanning locations in id order until ``cap`` is reached."""

    def prepare_batch(batch: DataFrame) -> tuple[tuple[Candidates, Numbered], int]:
        days = get_candidates(batch)
        inserts = find_new_days(store, days, cap)
        return (days, inserts), (
            0 if batch is locations else inserts.rows.where("detail_added").count()
        )

    days, inserts = scan_until_filled(locations, "location_id", cap, prepare_batch)
    append_details(store, inserts)
    return append_numbered(store, WEATHER, inserts, days.rows_read)


def load_weather(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    *,
    cap: int | None = None,
    strict: bool = False,
    placeholders: ForecastDefaults = ForecastDefaults(),
) -> LoadResult:
    """Load a response log idempotently, never updating existing rows.

    A capped run parses and validates only the responses for the locations it scans.
    """

    def get_candidates(batch: DataFrame) -> Candidates:
        batch_responses = responses
        if batch is not locations:
            batch, pruning_filter = materialize_with_pruning_filter(
                batch, "provider_key", probe=True
            )
            provider_keys = batch.select("provider_key")
            batch_responses = null_safe_join(
                batch_responses.where(pruning_filter),
                provider_keys,
                provider_keys.columns,
                "left_semi",
            )
        return day_candidates_from_log(
            store, batch_responses, batch, strict=strict, placeholders=placeholders
        )

    return load_days(store, locations, get_candidates, cap)


def latest_daily_forecasts(
    store: Store, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the log's latest valid forecast per location and day, by `REVISION_ORDER`."""
    forecasts = extract_valid_forecasts(store, responses, locations)
    daily_forecasts = map_to_locations(
        keep_last(forecasts, FORECAST_KEY, REVISION_ORDER), locations
    )
    return daily_forecasts.select(*DAY_COLUMNS, *REVISION_ORDER)


def merge_days(store: Store, days: Candidates) -> MergeResult:
    """Upsert days into ``weather``. Inserted days also get a details row, as in a regular load."""
    inserts = find_new_days(store, days)
    append_details(store, inserts)
    return upsert(
        store, WEATHER, days, DAY_KEY, ["temperature", "precipitation"], inserts
    )


def merge_revisions(
    store: Store, responses: DataFrame, locations: DataFrame
) -> MergeResult:
    """Upsert each day's latest forecast into ``weather``, rewriting only the days that change."""
    with in_background(store.spark):
        return merge_days(
            store,
            Candidates.by(latest_daily_forecasts(store, responses, locations), "date"),
        )
