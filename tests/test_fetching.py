"""Tests for fetching and caching forecasts. All providers, URLs and keys are fake."""

import io
import time
from itertools import pairwise
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import body, item, march, plan_of, response, collect_sorted
from wildclime import schemas
from wildclime.plans import forecast_cache, programs
from wildclime.plans.fetching import FetchPolicy, fetch_uncached, replay
from wildclime.sources import paced_http
from wildclime.sources.files import FILES
from wildclime.sources.providers import (
    PROVIDER_RESPONSES,
    LiveProvider,
    LogReplayProvider,
)


class ScriptedProvider:
    """A fake that records requests and returns each key's statuses in order, repeating the last."""

    def __init__(self, frame, **statuses):
        self.frame = frame
        self.statuses = statuses
        self.requests = []
        rows = [(location_id, key, None) for location_id, key in enumerate(statuses, 1)]
        self.locations = frame(schemas.LOCATIONS, rows)

    def __call__(self, requests):
        responses = []
        for location_id, key, attempt in sorted(requests.collect()):
            self.requests.append(key)
            status = self.statuses[key][:attempt][-1]
            responses.append(
                (location_id, key, attempt, status, body(item(len(self.requests))))
            )
        return self.frame(PROVIDER_RESPONSES, responses)


def cached_keys(store):
    return [
        key
        for (key,) in collect_sorted(store.read(schemas.FORECAST_CACHE), "cache_key")
    ]


def test_retries_only_rate_limits_and_caches_only_successes(store, frame):
    provider = ScriptedProvider(
        frame, old=[200], slow=[503, 200], busy=[503], gone=[404, 200]
    )
    forecast_cache.import_cache_files(store, frame(FILES, [(1, '{"old_5": []}')]))
    outcomes_df = fetch_uncached(store, provider.locations, provider)
    assert collect_sorted(outcomes_df) == [
        (1, "old_5", "cached", 0, None, None),
        (2, "slow_5", "fetched", 2, 200, 1),
        (3, "busy_5", "failed", 4, 503, None),
        (4, "gone_5", "failed", 1, 404, None),
    ]
    assert sorted(provider.requests) == ["busy"] * 4 + ["gone"] + ["slow"] * 2
    assert cached_keys(store) == ["old_5", "slow_5"]


def test_shared_key_fetched_on_different_attempts_is_cached_once(store, frame):
    def provider(requests):
        status_expr = "if(location_id = attempt, 200, 503) AS status"
        return requests.selectExpr("*", status_expr).withColumn(
            "body", F.lit(body(item(1)))
        )

    locations_df = frame(schemas.LOCATIONS, [(1, "twin", None), (2, "twin", None)])
    assert collect_sorted(
        fetch_uncached(store, locations_df, provider), "attempts"
    ) == [(1,), (2,)]
    assert cached_keys(store) == ["twin_5"]


@pytest.mark.parametrize(
    "budget, attempts",
    [(0, [0, 0, 0, 0, 0]), (3, [2, 1, 0, 0, 0]), (8, [2, 4, 1, 1, 0])],
)
def test_request_budget_is_used_in_location_order_and_never_exceeded(
    store, frame, budget, attempts
):
    provider = ScriptedProvider(
        frame, a=[503, 200], b=[503], c=[200], d=[503, 200], e=[200]
    )
    outcomes_df = fetch_uncached(
        store, provider.locations, provider, FetchPolicy(budget=budget)
    )
    assert [
        count for _, count in collect_sorted(outcomes_df, "location_id", "attempts")
    ] == attempts
    assert len(provider.requests) == budget


def test_query_plan_does_not_grow_with_batch_count(store, frame):
    def get_fetch_plan(num_batches):
        scripted_provider = ScriptedProvider(
            frame, **{f"{num_batches}/{n}": [503, 200] for n in range(num_batches)}
        )

        def batched_provider(requests):
            assert "Union" not in plan_of(requests)
            responses_df = scripted_provider(requests)
            return (
                responses_df.where(F.col("location_id") == n + 1)
                for n in range(num_batches)
            )

        outcomes_df = fetch_uncached(
            store, scripted_provider.locations, batched_provider
        )
        assert (
            collect_sorted(outcomes_df, "outcome", "attempts")
            == [("fetched", 2)] * num_batches
        )
        return plan_of(outcomes_df)

    store.ensure(schemas.FORECAST_CACHE)
    assert get_fetch_plan(1).count("Scan parquet") == get_fetch_plan(8).count(
        "Scan parquet"
    )


def test_collect_weather_refetches_only_on_refresh(store, frame):
    provider = ScriptedProvider(frame, a=[200])
    stored_counts = [
        programs.collect_weather(
            store, provider.locations, provider, refresh=refresh
        ).rows_stored
        for refresh in (False, False, True)
    ]
    assert stored_counts == [1, 0, 1]
    assert collect_sorted(store.read(schemas.WEATHER), "date") == [
        (march(1),),
        (march(2),),
    ]
    assert cached_keys(store) == ["a_5"]


def test_cache_entries_are_replaced_only_on_refresh(store, frame):
    files_df = frame(FILES, [(1, '{"a_5": [], "b_3": []}')])
    log_df = frame(schemas.FORECAST_RESPONSES, [response(1, "a", body(item(1)))])
    forecast_cache.merge_into_cache(store, files_df, log_df)
    columns = ("cache_key", "origin")
    cache_df = forecast_cache.describe_cache(store)
    assert collect_sorted(cache_df, *columns) == [("a_5", "file"), ("b_3", "file")]
    forecast_cache.merge_into_cache(store, files_df, log_df, refresh=True)
    assert collect_sorted(forecast_cache.describe_cache(store), *columns) == [
        ("a_5", "response")
    ]


def test_log_replay_returns_deduplicated_responses_in_order(frame):
    log_rows = [response(9, "a", "second"), *[response(4, "a", "first", 503)] * 2]
    requests = frame(
        PROVIDER_RESPONSES, [(1, "a", n, None, None) for n in (1, 2, 3)]
    ).drop("status", "body")
    responses_df = LogReplayProvider(
        frame(schemas.FORECAST_RESPONSES, log_rows), depth=4
    )(requests)
    expected = [(1, 503, None), (2, 200, "second"), (3, None, None)]
    assert collect_sorted(responses_df, "attempt", "status", "body") == expected


def test_replay_keeps_bodies_only_for_uncached_locations_within_budget(store, frame):
    log_df = frame(
        schemas.FORECAST_RESPONSES,
        [response(n, key, key) for n, key in enumerate("abcd")],
    )
    locations_df = frame(
        schemas.LOCATIONS, [(n, key, None) for n, key in enumerate("abc")]
    )
    forecast_cache.import_cache_files(store, frame(FILES, [(1, '{"a_5": []}')]))
    provider = replay(log_df, store, locations_df, FetchPolicy(budget=1))
    requests = frame(
        PROVIDER_RESPONSES, [(1, key, 1, None, None) for key in "abcd"]
    ).drop("status", "body")
    assert collect_sorted(provider(requests).dropna(), "body") == [("b",)]


def test_replay_depth_covers_all_policy_retries(store, frame):
    log_rows = [response(n, "a", body(), 503 if n < 5 else 200) for n in range(6)]
    locations_df = frame(schemas.LOCATIONS, [(1, "a", None)])
    policy = FetchPolicy(retries=5)
    provider = replay(
        frame(schemas.FORECAST_RESPONSES, log_rows), store, locations_df, policy
    )
    outcomes_df = fetch_uncached(store, locations_df, provider, policy)
    assert collect_sorted(outcomes_df, "outcome", "attempts") == [("fetched", 6)]


def test_failed_run_keeps_responses_from_earlier_rate_limit_periods(store, frame):
    def fake_get(url):
        if url.endswith("/c"):
            raise MemoryError
        return 200, '{"DailyForecasts": []}'

    healthy_provider = ScriptedProvider(frame, a=[200], b=[200], c=[200], d=[200])
    failing_provider = LiveProvider(
        "https://forecasts.invalid/{provider_key}", 2, 0.01, get=fake_get
    )
    with pytest.raises(PythonException, match="MemoryError"):
        fetch_uncached(store, healthy_provider.locations, failing_provider)
    assert cached_keys(store) == ["a_5", "b_5"]
    fetch_uncached(store, healthy_provider.locations, healthy_provider)
    assert healthy_provider.requests == ["c", "d"]


def test_live_requests_respect_rate_limit_and_retry_delay(store, frame, tmp_path):
    log_path = str(tmp_path / "requests")

    def fake_get(url):
        with open(log_path, "a") as log_file:
            log_file.write(f"{time.time()} {url}\n")
        return (503, None) if url.endswith("%2F0") else (200, '{"DailyForecasts": []}')

    locations_df = frame(schemas.LOCATIONS, [(n, f"key/{n}", None) for n in range(10)])
    provider = LiveProvider(
        "https://forecasts.invalid/{provider_key}", 4, 0.6, lanes=2, get=fake_get
    )
    outcomes_df = fetch_uncached(
        store, locations_df, provider, FetchPolicy(retries=1, retry_delay=1.5)
    )
    assert (
        collect_sorted(outcomes_df, "outcome", "attempts")
        == [("failed", 2)] + [("fetched", 1)] * 9
    )

    with open(log_path) as log_file:
        timestamps = sorted(float(line.split()[0]) for line in log_file)
    assert len(timestamps) == 11
    assert all(fifth - first >= 0.6 for first, fifth in zip(timestamps, timestamps[4:]))
    assert [later - earlier for earlier, later in pairwise(timestamps)][-1] >= 1.5
    assert "invalid" not in repr(provider)


def test_http_get_returns_status_and_body(monkeypatch):
    http_response = addinfourl(io.BytesIO("20 °C".encode()), {}, "", 200)
    monkeypatch.setattr(paced_http, "urlopen", lambda url, timeout: http_response)
    assert paced_http.http_get("https://forecasts.invalid/") == (200, "20 °C")


@pytest.mark.parametrize(
    "failure, answer",
    [
        (HTTPError("", 503, "busy", None, None), (503, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failure_instead_of_raising(monkeypatch, failure, answer):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(paced_http, "urlopen", failing_urlopen)
    assert paced_http.http_get("https://forecasts.invalid/") == answer
