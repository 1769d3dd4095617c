"""Jobs that validate, cache, fetch and load forecasts."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.operators.loading import run_capped_loads
from wildclime.plans import audit, forecast_cache, programs, responses, weather_load
from wildclime.plans.fetching import FetchPolicy, fetch_uncached, replay
from wildclime.schemas import FORECAST_RESPONSES, LOCATIONS, WEATHER, WEATHER_DETAILS
from wildclime.sources.forecasts import parse_cached_forecasts, read_cache_files
from wildclime.sources.providers import LogReplayProvider
from wildclime.sources.tables import DataFolder


def read_forecast_cache(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse landed cache files, or those in ``folder``, into one typed row per daily forecast."""
    if folder:
        return parse_cached_forecasts(read_cache_files(spark, folder))
    return parse_cached_forecasts(DataFolder(spark, data_dir).landed("forecast_cache"))


def update_forecast_cache(
    spark: SparkSession, data_dir: str, refresh: bool = False
) -> DataFrame:
    """Merge cache files and successful responses into one cache, and summarize its entries."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    files = data.landed("forecast_cache")
    log = data.documents(FORECAST_RESPONSES)
    forecast_cache.merge_into_cache(store, files, log, refresh=refresh)
    return forecast_cache.describe_cache(store)


def validate_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged response's outcome, valid item count and item rejection reasons."""
    data = DataFolder(spark, data_dir)
    log = data.documents(FORECAST_RESPONSES)
    return responses.validate_responses(data.trial_store(), log, data.read(LOCATIONS))


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each day's first and latest forecast, aggregated by location."""
    data = DataFolder(spark, data_dir)
    return responses.revision_drift(
        data.documents(FORECAST_RESPONSES), data.read(LOCATIONS)
    )


def _fetch_from_log(data: DataFolder, policy: FetchPolicy) -> DataFrame:
    store = data.trial_store()
    locations = data.read(LOCATIONS)
    forecast_cache.import_cache_files(store, data.landed("forecast_cache"))
    provider = replay(data.read(FORECAST_RESPONSES), store, locations, policy)
    return fetch_uncached(store, locations, provider, policy)


def fetch_missing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all uncached locations with retries, replaying the response log as the provider."""
    return _fetch_from_log(DataFolder(spark, data_dir), FetchPolicy())


def fetch_within_budget(
    spark: SparkSession, data_dir: str, budget: int = 5
) -> DataFrame:
    """Fetch uncached locations in order within ``budget`` requests; report which are deferred."""
    outcomes = _fetch_from_log(DataFolder(spark, data_dir), FetchPolicy(budget=budget))
    return outcomes.select("location_id", "outcome", "attempts")


def resume_forecast_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a fetch before it retries, rerun it, and report which run cached each location."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    locations = data.read(LOCATIONS)
    forecast_cache.import_cache_files(store, data.landed("forecast_cache"))
    provider = replay(data.read(FORECAST_RESPONSES), store, locations)

    def fail_on_retry(requests: DataFrame) -> DataFrame:
        if not requests.where("attempt > 1").isEmpty():
            raise ConnectionAbortedError("the provider has gone")
        return provider(requests)

    with suppress(ConnectionAbortedError):
        fetch_uncached(store, locations, fail_on_retry)
    rerun = fetch_uncached(store, locations, provider).drop("item_count")
    is_from_request = F.col("origin") == "request"
    cached_in = F.when(F.col("outcome") == "fetched", 2).otherwise(
        is_from_request.cast("int")
    )
    return null_safe_join(
        rerun, forecast_cache.describe_cache(store), ["cache_key"], "left"
    ).select(
        "location_id",
        cached_in.alias("cached_in"),
        F.col("attempts").alias("rerun_attempts"),
        F.when(is_from_request, F.col("item_count")).alias("item_count"),
    )


def refresh_weather_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalidate the cache, refetch all locations from the log, and insert and return new days."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER, WEATHER_DETAILS)
    locations = data.read(LOCATIONS)
    policy = FetchPolicy()
    provider = LogReplayProvider(
        data.read(FORECAST_RESPONSES), policy.attempts, asked=locations
    )
    result = programs.collect_weather(store, locations, provider, policy, refresh=True)
    return result.rows.select(*weather_load.DAY_COLUMNS)


def load_weather(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load the response log, and return the new days with their stored wind speeds."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER, WEATHER_DETAILS)
    log = data.documents(FORECAST_RESPONSES)
    result = weather_load.load_weather(store, log, data.read(LOCATIONS), strict=strict)
    wind = F.when(F.col("detail_added"), F.col("wind_speed")).otherwise(
        F.col("stored_wind_speed")
    )
    return result.rows.select(
        *WEATHER.columns, wind.alias("wind_speed"), "detail_added"
    )


def load_weather_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed cache files without calling the provider, and return the new days."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER, WEATHER_DETAILS)
    forecast_cache.import_cache_files(store, data.landed("forecast_cache"))
    candidates = weather_load.cached_days(store, data.read(LOCATIONS))
    return weather_load.append_days(store, candidates).rows.select(
        *weather_load.DAY_COLUMNS
    )


def load_weather_capped(
    spark: SparkSession, data_dir: str, cap: int = 25, runs: int = 5
) -> DataFrame:
    """Load at most ``cap`` new weather/detail pairs per run; return the rows inserted per run."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER, WEATHER_DETAILS)
    inputs = data.documents(FORECAST_RESPONSES), data.read(LOCATIONS)
    inserted = run_capped_loads(
        lambda n: weather_load.load_weather(store, *inputs, cap=n), [cap] * runs
    )
    counts_toward_cap = F.col("detail_added").alias("counted")
    return inserted.select(
        "run_no", "location_id", "date", "temperature", counts_toward_cap
    )


def resume_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after its first write, rerun it, and reconcile row counts per location."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER, WEATHER_DETAILS)
    log = data.documents(FORECAST_RESPONSES)
    locations = data.read(LOCATIONS)
    candidates = weather_load.day_candidates_from_log(store, log, locations)
    weather_load.append_details(store, weather_load.find_new_days(store, candidates))
    weather_load.load_weather(store, log, locations)
    return audit.reconcile_weather_by_location(
        store.read(WEATHER), store.read(WEATHER_DETAILS)
    )


def upsert_revised_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's latest forecast revision from the response log into the weather table."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER)
    log = data.documents(FORECAST_RESPONSES)
    result = weather_load.merge_revisions(store, log, data.read(LOCATIONS))
    return result.with_actions(store.read(WEATHER)).drop("humidity")


def revised_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log; return each date's action counts and whether its partition was rewritten."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(WEATHER)
    log = data.documents(FORECAST_RESPONSES)
    result = weather_load.merge_revisions(store, log, data.read(LOCATIONS))
    actions = ("kept", "updated", "inserted")
    return (
        result.with_actions(store.read(WEATHER))
        .groupBy("date")
        .agg(
            *(
                F.count_if(F.col("action") == name).alias(f"rows_{name}")
                for name in actions
            )
        )
        .withColumn("rewritten", F.col("date").cast("string").isin(result.partitions))
    )
