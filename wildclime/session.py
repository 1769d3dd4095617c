"""SparkSession setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # 1 MB of shuffled keys is on the order of 100k rows, too many to coalesce while cores sit idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    # A single load overflows the default codegen cache, and streaming jobs run it repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Base broadcast decisions on the estimated uncompressed file size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # HTML pages are large, and a Python worker holds a whole Arrow batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.ui.enabled": "false",
}

Action = Callable[[], Any]

_queue: ContextVar[Callable[[Action], None] | None] = ContextVar(
    "background", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("wildclime").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[None]:
    """Run actions passed to `defer` within the block sequentially on a background thread.

    Exiting waits for all queued actions, even if the block raises. An exception from an action is
    re-raised by the next `defer` call, or otherwise on exit.
    """
    futures = []

    def enqueue(action: Action) -> None:
        while futures and futures[0].done():
            futures.pop(0).result()
        futures.append(_submit(pool, spark, action))

    token = _queue.set(enqueue)
    try:
        with ThreadPoolExecutor(1) as pool:
            yield
    finally:
        _queue.reset(token)
    for future in futures:
        future.result()


def defer(action: Action) -> None:
    """Queue ``action`` if inside an `in_background` block, otherwise run it immediately.

    Subsequent steps must not depend on the action having completed.
    """
    if enqueue := _queue.get():
        enqueue(action)
    else:
        action()


def _submit(pool: ThreadPoolExecutor, spark: SparkSession, action: Action) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no writes are left in flight.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
