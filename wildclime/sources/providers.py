"""Forecast response providers.

A provider is any callable that takes requests (``location_id``, ``provider_key``, ``attempt``) and
returns the same rows with ``status`` and ``body``. The status is null if no response was received.
A slow provider yields responses in batches, so each can be cached before the next is requested.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.operators.numbering import number_rows
from wildclime.schemas import Table
from wildclime.scratch import materialize, materialize_with_metrics
from wildclime.sources.paced_http import (
    HttpResponse,
    http_get,
    make_rate_limited_fetcher,
)
from wildclime.vocabulary import HOURLY_REQUEST_LIMIT, STATUS_OK

Provider = Callable[[DataFrame], DataFrame | Iterable[DataFrame]]

PROVIDER_RESPONSES = Table(
    "answers",
    location_id="bigint",
    provider_key="string",
    attempt="int",
    status="int",
    body="string",
)

_MAX_BROADCAST_RESPONSES = 4_000_000


class LogReplayProvider:
    """Replays a request log: attempt n gets the key's nth distinct response, up to ``depth``.

    ``depth`` is the number of attempts that the retry policy allows. Only successful responses
    keep their body. If ``asked`` is given, only its provider keys are replayed.
    """

    def __init__(
        self, responses: DataFrame, depth: int, asked: DataFrame | None = None
    ) -> None:
        response_keys = responses.select("provider_key", "response_id")
        if asked is not None:
            response_keys = null_safe_join(
                response_keys,
                asked.select("provider_key"),
                ["provider_key"],
                "left_semi",
            )
        # Responses are ranked without their bodies, and Spark applies the rank limit in every
        # task before the shuffle, so a heavily skewed key costs no more than any other.
        arrival_window = Window.partitionBy("provider_key").orderBy("response_id")
        earliest, metrics = materialize_with_metrics(
            response_keys.distinct()
            .select("response_id", F.row_number().over(arrival_window).alias("attempt"))
            .where(F.col("attempt") <= depth),
            count=F.count("*"),
        )
        if metrics["count"] <= _MAX_BROADCAST_RESPONSES:
            earliest = F.broadcast(earliest)
        masked_responses = responses.withColumn(
            "body", F.when(F.col("status") == STATUS_OK, F.col("body"))
        )
        ranked_responses = masked_responses.join(earliest, "response_id").select(
            *PROVIDER_RESPONSES.columns[1:]
        )
        self._answers = materialize(
            ranked_responses.dropDuplicates(["provider_key", "attempt"])
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        return null_safe_join(
            requests, self._answers, ["provider_key", "attempt"], "left"
        )


@dataclass(frozen=True)
class LiveProvider:
    """Calls the provider over HTTP, limited to ``allowance`` total requests per ``period`` seconds.

    Requests run in ``lanes`` parallel tasks regardless of cluster size, each throttled to its
    share of the rate limit. Responses are yielded in one batch per period, so losing an executor
    repeats at most one task of one batch. Speculative execution would duplicate a task's
    requests and must be disabled.

    ``url_template`` is the request URL with a ``{provider_key}`` placeholder for the location key.
    """

    url_template: str = field(repr=False)
    allowance: int = HOURLY_REQUEST_LIMIT
    period: float = 3600.0
    lanes: int = 1
    get: Callable[[str], HttpResponse] = http_get

    def __post_init__(self) -> None:
        if not 1 <= self.lanes <= self.allowance:
            raise ValueError("lanes must be between 1 and the allowance")

    def __call__(self, requests: DataFrame) -> Iterator[DataFrame]:
        if (
            requests.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        ):
            raise RuntimeError(
                "turn spark.speculation off, or requests exceed the allowance"
            )
        queue = number_rows(requests, ["location_id"], "turn", start=0)
        delay_seconds = self.period / (self.allowance // self.lanes)
        fetcher = make_rate_limited_fetcher(self.url_template, delay_seconds, self.get)
        for offset in range(0, queue.count, self.allowance):
            batch = queue.rows.where(
                F.col("turn").between(offset, offset + self.allowance - 1)
            )
            yield batch.drop("turn").repartition(self.lanes).mapInPandas(
                fetcher, PROVIDER_RESPONSES.ddl
            )
