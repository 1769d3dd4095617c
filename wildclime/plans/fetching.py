"""Fetch forecasts for locations that are not in the cache."""

import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.operators.numbering import number_rows, limit_with_ties
from wildclime.plans.forecast_cache import add_to_cache, entries_from_responses
from wildclime.schemas import FORECAST_CACHE, Table
from wildclime.scratch import AppendOnlyScratchTable
from wildclime.session import defer, in_background
from wildclime.sources.forecasts import cache_key, extract_raw_items
from wildclime.sources.providers import LogReplayProvider, Provider
from wildclime.store import Store
from wildclime.vocabulary import FORECAST_DAYS, STATUS_RATE_LIMITED, STATUS_OK

_RESPONSES = Table(
    "answers",
    location_id="bigint",
    provider_key="string",
    attempt="int",
    status="int",
    items="array<string>",
    retried="boolean",
)


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and request budget settings for a fetch run.

    Only rate-limited requests are retried, up to ``retries`` times and ``retry_delay`` seconds
    apart. ``budget`` limits the total number of requests in the run, including retries.
    """

    budget: int | None = None
    retries: int = 3
    retry_delay: float = 0.0
    days: int = FORECAST_DAYS

    @property
    def attempts(self) -> int:
        return self.retries + 1


def _with_cache_state(store: Store, locations: DataFrame, days: int) -> DataFrame:
    """Return each location's ``cache_key`` and ``cached`` flag (true on a hit, null on a miss)."""
    key = cache_key(F.col("provider_key"), days).alias("cache_key")
    cached_keys = store.read_or_empty(FORECAST_CACHE).select(
        "cache_key", F.lit(True).alias("cached")
    )
    location_keys = locations.select("location_id", "provider_key", key)
    return null_safe_join(location_keys, cached_keys, ["cache_key"], "left")


def replay(
    responses: DataFrame,
    store: Store,
    locations: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
) -> LogReplayProvider:
    """Build a log replay provider that loads only the bodies the next `fetch_uncached` may need."""
    uncached = _with_cache_state(store, locations, policy.days).where(
        F.isnull("cached")
    )
    if policy.budget is not None:
        uncached = limit_with_ties(uncached, ["location_id"], policy.budget)
    return LogReplayProvider(responses, policy.attempts, uncached)


def fetch_uncached(
    store: Store,
    locations: DataFrame,
    provider: Provider,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch uncached forecasts, cache successful responses, and return each location's outcome.

    The outcome is 'cached', 'fetched', 'failed', or 'skipped' if the budget was exhausted first.
    Responses are cached as they arrive, so a rerun after an interruption requests only the rest.
    """
    cache_state = _with_cache_state(store, locations, policy.days)
    uncached = cache_state.where(F.isnull("cached")).select(
        "location_id", "provider_key"
    )
    log = _ResponseLog(store, locations, policy.days)
    with in_background(store.spark):
        if policy.budget is None:
            _fetch_with_retries(uncached, provider, log, policy, policy.attempts)
        else:
            _fetch_within_budget(uncached, provider, log, policy)

    final_responses = log.read().where("NOT retried").drop("provider_key")
    return cache_state.join(final_responses, "location_id", "left").select(
        "location_id",
        "cache_key",
        F.when(F.col("cached"), "cached")
        .when(F.isnull("attempt"), "skipped")
        .when(F.isnull("items"), "failed")
        .otherwise("fetched")
        .alias("outcome"),
        F.coalesce("attempt", F.lit(0)).alias("attempts"),
        F.col("status").alias("last_status"),
        F.array_size("items").alias("item_count"),
    )


class _ResponseLog(AppendOnlyScratchTable):
    """Log of a run's responses, persisted before use so recomputation never resends a request.

    Successful responses are cached without blocking requests, and pending writes are batched.
    """

    def __init__(self, store: Store, locations: DataFrame, days: int) -> None:
        super().__init__(store.spark, _RESPONSES)
        self._store = store
        self._locations = locations
        self._days = days
        self._uncached: list[int] = []

    def record(self, responses: DataFrame) -> tuple[int, dict]:
        """Append responses; return the part id and metrics, including ``count`` and ``retries``."""
        part_id, metrics = self.add(
            responses, successes=F.count("items"), retries=F.count_if("retried")
        )
        if metrics["successes"]:
            self._uncached.append(part_id)
            defer(self._cache)
        return part_id, metrics

    @cached_property
    def _keys_are_distinct(self) -> bool:
        return (
            self._locations.groupBy("provider_key").count().where("count > 1").isEmpty()
        )

    def _cache(self) -> None:
        """Flush pending successful responses to the cache.

        Only uncached keys are requested, so existing keys are checked only if locations share one.
        """
        if part_ids := [self._uncached.pop() for _ in range(len(self._uncached))]:
            key = cache_key(F.col("provider_key"), self._days)
            entries = entries_from_responses(
                self.read(part_ids).withColumn("cache_key", key)
            )
            if self._keys_are_distinct:
                self._store.append(FORECAST_CACHE, entries)
            else:
                add_to_cache(self._store, entries)


def _fetch_with_retries(
    pending: DataFrame,
    provider: Provider,
    log: _ResponseLog,
    policy: FetchPolicy,
    max_attempts: int,
) -> int:
    """Request all locations in one batch, retry rate-limited ones, and return the request count."""
    items = F.when(
        F.col("status") == STATUS_OK, extract_raw_items(F.col("body"), policy.days)
    )
    should_retry = F.col("status").eqNullSafe(STATUS_RATE_LIMITED) & (
        F.col("attempt") < max_attempts
    )
    request_count = 0
    for attempt in range(1, max_attempts + 1):
        requests = pending.select(
            "location_id", "provider_key", F.lit(attempt).alias("attempt")
        )
        responses, retry_part_ids = provider(requests), []
        for batch in [responses] if isinstance(responses, DataFrame) else responses:
            part_id, metrics = log.record(
                batch.withColumns({"items": items, "retried": should_retry})
            )
            if metrics["retries"]:
                retry_part_ids.append(part_id)
            request_count += metrics["count"]
        if not retry_part_ids:
            break
        pending = log.read(retry_part_ids).where("retried")
        time.sleep(policy.retry_delay)
    return request_count


def _fetch_within_budget(
    pending: DataFrame, provider: Provider, log: _ResponseLog, policy: FetchPolicy
) -> None:
    """Consume the budget as if locations were fetched and retried sequentially in id order.

    Each batch is sized to fit the remaining budget even if every location uses all its retries,
    so its requests can be sent together. The number of batches is logarithmic in the budget.
    """
    queue = number_rows(pending, ["location_id"], "turn")
    remaining_budget, offset = policy.budget, 0
    while remaining_budget > 0 and offset < queue.count:
        batch_size = max(remaining_budget // policy.attempts, 1)
        batch = queue.rows.where(F.col("turn").between(offset + 1, offset + batch_size))
        remaining_budget -= _fetch_with_retries(
            batch, provider, log, policy, min(policy.attempts, remaining_budget)
        )
        offset += batch_size
