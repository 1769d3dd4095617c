"""Validate the forecast response log and compare forecast revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join, stack
from wildclime.operators.loading import quarantine, append_missing_rows
from wildclime.operators.survivors import keep_first
from wildclime.schemas import REJECTED_FORECASTS, REJECTED_RESPONSES
from wildclime.scratch import materialize
from wildclime.sources.forecasts import (
    ITEM_REJECT_REASONS,
    ForecastDefaults,
    item_reject_reason,
    parse_typed_items,
    weather_columns,
)
from wildclime.store import Store
from wildclime.vocabulary import STATUS_OK

FORECAST_KEY = ["provider_key", "date"]
ARRIVAL_ORDER = ["response_id", "item_pos"]


def explode_response_items(
    responses: DataFrame, placeholders: ForecastDefaults = ForecastDefaults()
) -> DataFrame:
    """Explode responses into one row per forecast item, or a single row if there are no items.

    ``item_pos`` is 1-based. ``failure`` is the response-level reject reason and ``defect`` the
    item-level one. Only rejected rows retain their ``body``; other bodies are parsed map-side and
    never shuffled.
    """
    status, item = F.col("status"), F.col("item")
    parsed = responses.withColumn(
        "items", F.when(status == STATUS_OK, parse_typed_items(F.col("body")))
    )
    items = parsed.select(
        "response_id",
        "provider_key",
        "fetched_at",
        "body",
        F.when(status.isNull(), "no_answer")
        .when(status != STATUS_OK, "http_error")
        .when(F.col("items").isNull(), "bad_body")
        .alias("failure"),
        F.posexplode_outer("items").alias("pos", "item"),
    )
    reject_reason = F.when(F.col("pos").isNotNull(), item_reject_reason(item))
    return (
        items.withColumns({"item_pos": F.col("pos") + 1, "defect": reject_reason})
        .withColumns(weather_columns(item, placeholders))
        .withColumn(
            "body", F.when(F.coalesce("failure", "defect").isNotNull(), F.col("body"))
        )
        .drop("pos", "item")
    )


def _validate_items(
    responses: DataFrame,
    locations: DataFrame,
    placeholders: ForecastDefaults = ForecastDefaults(),
) -> DataFrame:
    """Run `explode_response_items`, reducing a response with an unknown key to one failure row."""
    known_keys = (
        locations.select("provider_key").distinct().withColumn("known", F.lit(True))
    )
    has_failure = F.col("failure").isNotNull()
    return (
        null_safe_join(
            explode_response_items(responses, placeholders),
            known_keys,
            ["provider_key"],
            "left",
        )
        .withColumn(
            "failure", F.coalesce("failure", F.when(F.isnull("known"), "unknown_key"))
        )
        .withColumn("leads", F.coalesce("item_pos", F.lit(1)) == 1)
        .where(~has_failure | F.col("leads"))
        .withColumn("item_pos", F.when(~has_failure, F.col("item_pos")))
        .withColumn("reason", F.coalesce("failure", "defect"))
        .drop("known", "defect")
    )


def map_to_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace ``provider_key`` with ``location_id``, producing one row per matching location."""
    crosswalk = locations.select("provider_key", "location_id")
    return null_safe_join(rows, crosswalk, ["provider_key"]).drop("provider_key")


def extract_valid_forecasts(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    *,
    strict: bool = False,
    placeholders: ForecastDefaults = ForecastDefaults(),
) -> DataFrame:
    """Return the valid forecast items for known provider keys and quarantine the rejects.

    In strict mode an invalid item fails the job; failed requests are expected and never do.
    """
    validated = _validate_items(responses, locations, placeholders).drop(
        "failure", "leads", "body"
    )
    accepted = quarantine(
        store, REJECTED_FORECASTS, validated, ITEM_REJECT_REASONS if strict else ()
    )
    return accepted.where(F.col("item_pos").isNotNull())


def validate_responses(
    store: Store, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each response's outcome and item counts, and quarantine rejects with their body."""
    validated = _validate_items(responses, locations)
    validated = materialize(
        validated.select(*REJECTED_RESPONSES.columns, "failure", "leads")
    )
    reason = F.col("reason")

    # Unknown keys are only detected after the body is dropped, so re-read those few responses.
    unmatched = REJECTED_FORECASTS.conform(
        validated.where(reason == "unknown_key")
    ).distinct()
    unmatched_with_body = null_safe_join(
        responses.select("response_id", "body"), materialize(unmatched), ["response_id"]
    )
    append_missing_rows(
        store,
        REJECTED_RESPONSES,
        stack([validated.where(reason != "unknown_key"), unmatched_with_body]),
    )

    delivery_count = F.count_if("leads")
    conditions = {
        reject_reason: reason == reject_reason for reject_reason in ITEM_REJECT_REASONS
    }
    conditions["usable"] = reason.isNull() & F.col("item_pos").isNotNull()
    counts_per_delivery = (
        (F.count_if(condition) / delivery_count).cast("int").alias(name)
        for name, condition in conditions.items()
    )
    return (
        validated.groupBy(
            "response_id", F.coalesce("failure", F.lit("ok")).alias("outcome")
        )
        .agg(delivery_count.alias("deliveries"), *counts_per_delivery)
        .select("response_id", "deliveries", "outcome", *conditions)
    )


def revision_drift(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize drift per location between each day's first (stored) and latest forecasts."""
    items = (
        explode_response_items(responses)
        .where(F.col("item_pos").isNotNull() & F.col("defect").isNull())
        .withColumn("wet", F.col("precipitation") > 0)
        .select(*FORECAST_KEY, *ARRIVAL_ORDER, "fetched_at", "temperature", "wet")
    )
    recency = F.struct("fetched_at", "response_id", -F.col("item_pos"))
    latest_forecast = F.max_by(F.struct("temperature", "wet"), recency)
    daily_forecasts = keep_first(
        items,
        FORECAST_KEY,
        ARRIVAL_ORDER,
        newest=latest_forecast,
        last_id=F.max("response_id"),
    )
    temp_change = F.col("newest.temperature") - F.col("temperature")
    drift = (
        daily_forecasts.where(F.col("last_id") > F.col("response_id"))
        .groupBy("provider_key")
        .agg(
            F.count("*").alias("days_compared"),
            F.avg(temp_change).alias("mean_change"),
            F.avg(F.abs(temp_change)).alias("mean_abs_change"),
            F.max(F.abs(temp_change)).alias("max_abs_change"),
            F.count_if(F.col("wet") != F.col("newest.wet")).alias("rain_flips"),
        )
    )
    return map_to_locations(drift, locations).select("location_id", *drift.columns[1:])
