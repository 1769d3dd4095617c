"""Report tables updated incrementally from each micro-batch.

Tables with a row per species or location are changelogs; read them with their `current` method.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wildclime.functions.labels import decode_label
from wildclime.operators.joins import stack
from wildclime.plans import reports
from wildclime.plans.categories import latest_region_category_keys
from wildclime.schemas import DAY_KEY, Table
from wildclime.scratch import materialize, materialize_with_pruning_filter
from wildclime.session import run_concurrently
from wildclime.store import Store
from wildclime.streaming.batches import start_foreach_batch, update_running_totals
from wildclime.streaming.changelog import Changelog
from wildclime.vocabulary import (
    CATEGORIES,
    FIRST_ASSESSED_KEY,
    HOURLY_REQUEST_LIMIT,
    STATUS_RATE_LIMITED,
    REGIONS,
    STATUS_OK,
)

LATEST_DAYS = Changelog("latest_days", location_id="bigint", date="date").sorted_by(
    "location_id"
)
LATEST_WEATHER = Changelog(
    "latest_species_weather",
    location_id="bigint",
    date="date",
    temperature="double",
    precipitation="double",
    common_name="string",
    red_list_category="string",
).sorted_by("common_name")
LOCATION_STATS = Changelog(
    "location_stats",
    location_id="bigint",
    avg_temp="double",
    species_count="bigint",
    recent_temp_anomaly="double",
    avg_wind_speed="double",
    temperature_sum="double",
    temperature_count="bigint",
    wind_sum="double",
    wind_count="bigint",
).sorted_by("location_id")
DAY_STATES = Changelog(
    "day_states",
    location_id="bigint",
    date="date",
    has_weather="boolean",
    wind_sum="double",
    wind_count="bigint",
).sorted_by("date", "location_id")
SPECIES_CELLS = Changelog(
    "species_cells",
    scientific_name="string",
    src_pos="bigint",
    geo_key="bigint",
    red_list_key="bigint",
).sorted_by("scientific_name")
CATEGORY_COUNTS = Table(
    "category_counts",
    region="string",
    red_list_category="string",
    species_count="bigint",
    batch_id="bigint",
)
HOURLY_USAGE = Table(
    "hourly_request_usage",
    hour_start="timestamp_ntz",
    requests="bigint",
    served="bigint",
    rate_limited="bigint",
    failed="bigint",
    distinct_keys="bigint",
    over_allowance="bigint",
    batch_id="bigint",
)


def track_latest_weather(
    store: Store, weather: DataFrame, species: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `LATEST_WEATHER`.

    Only species at locations whose latest date has advanced are compared with the stored row for
    their common name, and only rows that supersede it are written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_newer = F.isnull("former") | (F.col("date") > F.col("former.date"))
        latest_days_df = LATEST_DAYS.with_former(
            store, reports.latest_days(batch_df), batch_id
        )
        newer_days_df, location_filter = materialize_with_pruning_filter(
            latest_days_df.where(is_newer).drop("former"), "location_id"
        )
        species_weather_df = reports.species_with_latest_weather(
            species.where(location_filter), newer_days_df
        )
        candidates_df = LATEST_WEATHER.with_former(
            store, reports.latest_per_name(species_weather_df), batch_id
        )
        tie_breaker = F.expr("date = former.date AND location_id < former.location_id")
        run_concurrently(
            store.spark,
            lambda: LATEST_DAYS.record(store, newer_days_df, batch_id),
            lambda: LATEST_WEATHER.record(
                store, candidates_df.where(is_newer | tie_breaker), batch_id
            ),
        )

    return start_foreach_batch(
        store, LATEST_WEATHER.name, weather, process_batch, interval
    )


def track_location_stats(
    store: Store,
    weather: DataFrame,
    details: DataFrame,
    species: DataFrame,
    climate: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `LOCATION_STATS` from the weather and weather details streams.

    `DAY_STATES` buffers wind readings until the matching weather row arrives. A stream-stream join
    could not evict rows once they match, and would keep both streams in state indefinitely.
    """
    counts_df = reports.species_counts(species)
    anomalies_df = reports.recent_anomalies(climate)
    static_stats_df = materialize(
        counts_df.join(anomalies_df, "location_id", "full").orderBy("location_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = _get_matched_readings(store, batch_df, batch_id)
        value_cols = deltas_df.columns[1:]
        sums_df = deltas_df.groupBy("location_id").agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        total_exprs = {
            name: F.zeroifnull(name) + F.zeroifnull(f"former.{name}")
            for name in value_cols
        }
        totals_df, location_filter = materialize_with_pruning_filter(
            LOCATION_STATS.with_former(store, sums_df, batch_id)
            .withColumns(total_exprs)
            .drop("former"),
            "location_id",
        )
        stats_df = totals_df.join(
            static_stats_df.where(location_filter), "location_id", "left"
        ).withColumns(
            {
                "avg_temp": F.try_divide("temperature_sum", "temperature_count"),
                "species_count": F.zeroifnull("species_count"),
                "avg_wind_speed": F.try_divide("wind_sum", "wind_count"),
            }
        )
        LOCATION_STATS.record(store, stats_df, batch_id)

    temperatures_df = weather.select(
        *DAY_KEY, "temperature", F.lit(True).alias("is_weather")
    )
    readings_df = stack([temperatures_df, details.select(*DAY_KEY, "wind_speed")])
    return start_foreach_batch(
        store, LOCATION_STATS.name, readings_df, process_batch, interval
    )


def _get_matched_readings(
    store: Store, readings_df: DataFrame, batch_id: int
) -> DataFrame:
    """Update `DAY_STATES` and return batch totals per day with weather, including buffered wind."""
    temperature_aggs = {
        "temperature_sum": F.sum("temperature"),
        "temperature_count": F.count("temperature"),
    }
    wind_aggs = {"wind_sum": F.sum("wind_speed"), "wind_count": F.count("wind_speed")}
    aggs = {**temperature_aggs, **wind_aggs, "has_weather": F.count("is_weather") > 0}
    daily_totals_df = readings_df.groupBy(*DAY_KEY).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )

    previous_state = F.col("former")
    had_weather = previous_state["has_weather"].eqNullSafe(True)
    buffered_state = F.when(~had_weather, previous_state)
    wind_total_exprs = {
        name: F.zeroifnull(name) + F.zeroifnull(buffered_state[name])
        for name in wind_aggs
    }
    day_states_df = materialize(
        DAY_STATES.with_former(store, daily_totals_df, batch_id)
        .withColumns(
            {**wind_total_exprs, "has_weather": F.col("has_weather") | had_weather}
        )
        .drop("former")
    )
    DAY_STATES.record(store, day_states_df, batch_id)
    return day_states_df.where("has_weather").select(
        "location_id", *temperature_aggs, *wind_aggs
    )


def track_category_counts(
    store: Store,
    listings: DataFrame,
    interval: str | None = None,
    min_category_key: int = FIRST_ASSESSED_KEY,
) -> StreamingQuery:
    """Incrementally update `CATEGORY_COUNTS`, the species count per region and category.

    A newer listing decrements the species' previous group and increments its new one.
    `SPECIES_CELLS` records each change. Groups that become empty are kept with a count of zero.
    """

    def build_count_deltas(species_df: DataFrame, delta: int) -> DataFrame:
        return species_df.where(F.col("red_list_key") >= min_category_key).select(
            decode_label(F.col("geo_key"), REGIONS).alias("region"),
            decode_label(F.col("red_list_key"), CATEGORIES).alias("red_list_category"),
            F.lit(delta).alias("species_count"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = SPECIES_CELLS.with_former(
            store, latest_region_category_keys(batch_df), batch_id
        )
        is_newer = F.isnull("former") | (F.col("src_pos") > F.col("former.src_pos"))
        changes_df = materialize(candidates_df.where(is_newer))
        SPECIES_CELLS.record(store, changes_df, batch_id)

        deltas_df = build_count_deltas(changes_df, 1).union(
            build_count_deltas(changes_df.select("former.*"), -1)
        )
        counts_df = store.read_or_empty(CATEGORY_COUNTS)
        keys = ["region", "red_list_category"]
        store.replace(
            CATEGORY_COUNTS, update_running_totals(counts_df, deltas_df, keys, batch_id)
        )

    return start_foreach_batch(
        store, CATEGORY_COUNTS.name, listings, process_batch, interval
    )


def track_request_usage(
    store: Store,
    responses: DataFrame,
    interval: str | None = None,
    allowance: int = HOURLY_REQUEST_LIMIT,
) -> StreamingQuery:
    """Incrementally update `HOURLY_USAGE`, counting redelivered responses only once.

    Each row is unpivoted into two entries for its hour: one for the response and one for the
    provider key. The state holds each entry's first and last batch time, so an entry is new when
    the two are equal. Unlike ``dropDuplicates``, this aggregation reduces hot keys and duplicates
    before the shuffle.
    """
    null = F.lit(None)
    unpivot_expr = F.stack(
        F.lit(2), "response_id", "status", null, null, null, "provider_key"
    ).alias("response_id", "status", "provider_key")
    day_start = F.col("fetched_at").cast("date").cast("timestamp_ntz")
    hour_start = F.timestamp_add("hour", F.hour("fetched_at"), day_start)
    deduplicated_df = (
        responses.select(hour_start.alias("hour_start"), unpivot_expr)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("hour_start", "response_id", "status", "provider_key")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            batch_df.where("is_new")
            .groupBy("hour_start")
            .agg(
                F.count("response_id").alias("requests"),
                F.count_if(F.col("status") == STATUS_OK).alias("served"),
                F.count_if(F.col("status") == STATUS_RATE_LIMITED).alias(
                    "rate_limited"
                ),
                F.count("provider_key").alias("distinct_keys"),
            )
        )
        hourly_totals_df = update_running_totals(
            store.read_or_empty(HOURLY_USAGE), deltas_df, ["hour_start"], batch_id
        )
        derived_cols = {
            "failed": F.col("requests") - F.col("served") - F.col("rate_limited"),
            "over_allowance": F.greatest(F.col("requests") - allowance, F.lit(0)),
        }
        store.replace(HOURLY_USAGE, hourly_totals_df.withColumns(derived_cols))

    return start_foreach_batch(
        store,
        HOURLY_USAGE.name,
        deduplicated_df,
        process_batch,
        interval,
        output_mode="update",
    )
