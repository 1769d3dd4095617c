"""Incremental loading into a store: id assignment, resumable loads, quarantine and load results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wildclime.operators.joins import absent_from, prefilter_by_keys, stack
from wildclime.operators.numbering import Numbered, number_rows
from wildclime.schemas import Table
from wildclime.scratch import materialize_with_metrics, materialize_with_pruning_filter
from wildclime.session import run_concurrently, defer
from wildclime.store import Store

logger = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise only be quarantined."""


class SourceChangedError(ValueError):
    """Raised when resuming by offset if the already loaded part of the source has changed."""


@dataclass(frozen=True)
class Candidates:
    """``count`` materialized rows to load, one per key, derived from ``rows_read`` input rows."""

    rows: DataFrame
    count: int
    rows_read: int
    span: Column

    @classmethod
    def of(cls, rows: DataFrame, source: DataFrame, table: Table) -> "Candidates":
        """Build candidates with a pruning filter on the table's leading sort column."""
        candidates, rows_read = run_concurrently(
            rows.sparkSession, lambda: cls.by(rows, table.sort_key[0]), source.count
        )
        return replace(candidates, rows_read=rows_read)

    @classmethod
    def by(cls, rows: DataFrame, column: str, *, probe: bool = True) -> "Candidates":
        """Build candidates with a pruning filter on ``column``. ``rows_read`` equals ``count``."""
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("count"))
        rows, pruning_filter = materialize_with_pruning_filter(
            rows, column, probe=probe
        )
        return cls(
            rows, observation.get["count"], observation.get["count"], pruning_filter
        )

    def absent_from(self, store: Store, table: Table, keys: Sequence[str]) -> DataFrame:
        """Return the candidates whose key is not in the table yet (first write wins)."""
        return absent_from(self.rows, self._nearby(store, table), keys, self.count)

    def concerned(self, store: Store, table: Table, keys: Sequence[str]) -> DataFrame:
        """Prefilter the table by the candidates' keys. May include non-matching rows."""
        return prefilter_by_keys(
            self._nearby(store, table), self.rows, keys, self.count
        )

    def _nearby(self, store: Store, table: Table) -> DataFrame:
        return store.read_around(table, self.rows).where(self.span)


@dataclass(frozen=True)
class LoadResult:
    """The result of one load into a table. The ids are None if no rows were added."""

    table: str
    rows_read: int
    rows_stored: int
    first_id: int | None
    last_id: int | None
    rows: DataFrame

    def added(self, row_id: Column) -> Column:
        """Return a predicate that is true for the ids stored by this run."""
        return (
            row_id.between(self.first_id, self.last_id)
            if self.rows_stored
            else F.lit(False)
        )

    def __str__(self) -> str:
        id_range = (
            f" with ids {self.first_id} to {self.last_id}" if self.rows_stored else ""
        )
        return f"{self.table}: read {self.rows_read} rows, stored {self.rows_stored}{id_range}"


def id_range_aggregates() -> list[Column]:
    """Return aggregates for each group's row count and id range, named as in `LoadResult`."""
    id_range = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    return [F.count("*").alias("rows_stored"), *id_range]


def with_new_ids(
    store: Store, table: Table, rows: DataFrame, order: Sequence[str]
) -> Numbered:
    """Assign consecutive ids in ``order``, starting after the table's maximum id."""
    numbered, max_id = run_concurrently(
        store.spark,
        lambda: number_rows(rows, order, table.id_column),
        lambda: store.largest_id(table),
    )
    return numbered.shifted(max_id)


def append_numbered(
    store: Store, table: Table, numbered: Numbered, rows_read: int
) -> LoadResult:
    """Append rows that already have ids, creating the table if needed, and return the result."""
    if numbered.count:
        store.append(table, numbered.rows)
        id_range = (numbered.start, numbered.start + numbered.count - 1)
    else:
        store.ensure(table)
        id_range = (None, None)
    result = LoadResult(table.name, rows_read, numbered.count, *id_range, numbered.rows)
    logger.info("%s", result)
    return result


def append_next_batch(
    store: Store,
    table: Table,
    source: Numbered,
    batch_size: int | None = None,
    identity_cols: Sequence[str] | None = None,
) -> LoadResult:
    """Append the next ``batch_size`` source rows after the maximum stored id, or all if None.

    The stored id is an offset into the source, so the source must be append-only. Raises
    `SourceChangedError` and loads nothing unless every stored row from the source's first id onward
    matches the source on ``identity_cols`` (all columns by default). Each run saves a digest of
    those rows, so the next run rereads them only if the source differs. Ids left missing by a run
    that failed while Spark was committing its files are backfilled.
    """
    if batch_size is not None and batch_size < 0:
        raise ValueError("batch_size must not be negative")
    row_id = F.col(table.id_column)
    compare_cols = [table.id_column, *(identity_cols or table.columns[1:])]
    digest = F.zeroifnull(F.bit_xor(F.xxhash64(*compare_cols))).alias("digest")
    start, loaded_digest = source.start, 0
    if store.exists(table):
        progress = read_progress(store, table, "batches")
        if progress and (progress["first"], progress["columns"]) == (
            source.start,
            compare_cols,
        ):
            start = progress["last"] + 1
            loaded_digest = progress["digest"]
        untracked = store.read(table).where(row_id >= start)
        untracked_digest, max_id = untracked.agg(digest, F.max(row_id)).first()
        start = start if max_id is None else max_id + 1
        stored_digest = loaded_digest ^ untracked_digest
        skipped = table.conform(source.rows.where(row_id < start))
        loaded_digest = skipped.agg(digest).first()[0]
        if stored_digest != loaded_digest:
            existing = store.read(table).where(row_id >= source.start)
            _check_source_unchanged(existing, skipped, compare_cols)
            store.append(table, absent_from(skipped, existing, [table.id_column]))
    remaining = max(source.start + source.count - start, 0)
    count = remaining if batch_size is None else min(batch_size, remaining)
    batch = source.rows.where(row_id.between(start, start + count - 1))
    observation = Observation()
    observed = Numbered(table.conform(batch).observe(observation, digest), start, count)
    result = append_numbered(store, table, observed, source.count)
    loaded_digest ^= observation.get["digest"] if count else 0
    id_range = {"first": source.start, "last": start + count - 1}
    write_progress(
        store, table, "batches", columns=compare_cols, digest=loaded_digest, **id_range
    )
    return replace(result, rows=batch)


def read_progress(store: Store, table: Table, job: str) -> dict | None:
    """Return the state saved by `write_progress`, unless the table has been rewritten since."""
    progress = store.read_note(table, job) if store.exists(table) else None
    return (
        progress
        if progress and progress["version"] == store.layout(table).version
        else None
    )


def write_progress(store: Store, table: Table, job: str, **facts: object) -> None:
    store.write_note(table, job, {"version": store.layout(table).version, **facts})


def append_idempotent(
    store: Store,
    table: Table,
    idempotency_key: int,
    assign_ids_after: Callable[[int], Numbered],
) -> Numbered:
    """Append ``assign_ids_after(max_id)`` once across consecutive attempts with the same key.

    The table's maximum id is saved before the write. A retry numbers its rows from that id and
    appends only the missing ones, unless another load has used the ids in the meantime.
    """
    last_attempt = store.read_note(table, "claim")
    if (
        last_attempt
        and last_attempt["claim"] == idempotency_key
        and store.exists(table)
    ):
        batch = assign_ids_after(last_attempt["after"])
        in_id_range = F.col(table.id_column).between(
            batch.start, batch.start + batch.count - 1
        )
        existing = store.read(table).where(in_id_range)
        if absent_from(existing, table.conform(batch.rows), table.columns).isEmpty():
            store.append(table, absent_from(batch.rows, existing, [table.id_column]))
            return batch
    max_id = store.largest_id(table)
    store.write_note(table, "claim", {"claim": idempotency_key, "after": max_id})
    batch = assign_ids_after(max_id)
    append_numbered(store, table, batch, batch.count)
    return batch


def _check_source_unchanged(
    existing: DataFrame, source: DataFrame, columns: Sequence[str]
) -> None:
    if mismatch := absent_from(existing, source, columns).select(*columns).first():
        raise SourceChangedError(
            f"the source no longer has {mismatch.asDict()} at that position, so resuming after the "
            "stored rows would lose some; load it by key instead"
        )


def append_in_batches(
    store: Store, table: Table, source: Numbered, batch_sizes: Sequence[int | None]
) -> DataFrame:
    """Run `append_next_batch` once per size; return the stored table with each row's ``run_no``."""
    run_no = F.lit(None).cast("int")
    for batch_no, batch_size in enumerate(batch_sizes, 1):
        result = append_next_batch(store, table, source, batch_size)
        if result.rows_stored:
            run_no = F.when(
                F.col(table.id_column) >= result.first_id, batch_no
            ).otherwise(run_no)
    return store.read(table).withColumn("run_no", run_no)


def run_capped_loads(
    run_load: Callable[[int | None], LoadResult], caps: Sequence[int | None]
) -> DataFrame:
    """Run a load once per cap and return the stored rows with their 1-based ``run_no``."""
    return stack(
        run_load(cap).rows.withColumn("run_no", F.lit(run_no))
        for run_no, cap in enumerate(caps, 1)
    )


def append_missing_keys(
    store: Store, table: Table, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Append the rows whose key is not in the table yet. ``rows`` must be unique on ``keys``."""
    if store.exists(table):
        rows = absent_from(rows, store.read(table), keys)
    store.append(table, rows)


def append_missing_rows(store: Store, table: Table, rows: DataFrame) -> None:
    """Append the rows that are not in the table yet, so that reruns do not create duplicates.

    Rows are matched on their first column (their position in the input) and a content digest.
    Only stored rows at those positions are read, and their long text columns are never shuffled.
    """
    digest = F.xxhash64(F.to_json(F.struct(*table.columns)))
    keys = [table.id_column, "_content"]
    rows = table.conform(rows).withColumn("_content", digest).dropDuplicates(keys)
    if store.exists(table):
        candidates = Candidates.by(rows, table.id_column, probe=False)
        rows = candidates.rows
        existing = store.read(table).where(candidates.span)
        if not existing.isEmpty():
            rows = absent_from(
                rows, existing.withColumn("_content", digest), keys, candidates.count
            )
    store.append(table, rows)


def quarantine(
    store: Store, table: Table, rows: DataFrame, fail_on: Sequence[str] = ()
) -> DataFrame:
    """Write rows with a non-null ``reason`` to a quarantine table and return the valid rows.

    The input is materialized so that validation runs only once. Raises `RejectedInputError`,
    after recording the rejected rows, if any reason is in ``fail_on``.
    """
    reason = F.col("reason")
    rows, metrics = materialize_with_metrics(
        rows, checked=F.count("*"), rejected=F.count(reason)
    )
    if metrics["rejected"]:
        logger.info(
            "%s: %d of %d rows set aside",
            table.name,
            metrics["rejected"],
            metrics["checked"],
        )
        defer(lambda: append_missing_rows(store, table, rows.where(reason.isNotNull())))
        if fail_on and (
            example := table.conform(rows.where(reason.isin(*fail_on))).first()
        ):
            raise RejectedInputError(
                f"{example.asDict()}; see the table {table.name} in {store.root}"
            )
    return rows.where(reason.isNull()).drop("reason")
