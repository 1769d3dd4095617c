"""Resume a load by offset without reparsing fully loaded files.

The fact table has a companion manifest with each source file's digest and fact count. A file's ids
start after the cumulative count of all preceding files, so a run can start at any file. The saved
progress records the last id up to which the table is known to match the manifest.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.loading import (
    LoadResult,
    append_next_batch,
    append_numbered,
    write_progress,
    read_progress,
)
from wildclime.operators.numbering import Numbered, running_total
from wildclime.schemas import Table
from wildclime.scratch import materialize
from wildclime.session import run_concurrently
from wildclime.store import Store

logger = logging.getLogger(__name__)

# Takes a ``file_id`` filter and the id preceding those files; returns their facts with ``file_id``.
Parser = Callable[[Column, int], Numbered]

_FIRST_FILE, _LAST_FILE = -(2**63), 2**63 - 1


class _PendingFiles(NamedTuple):
    """The file range to parse, the fact id preceding it, and the first outdated manifest entry."""

    first_file: int
    last_file: int
    after: int
    outdated_from: int | None


_ALL_FILES = _PendingFiles(_FIRST_FILE, _LAST_FILE, 0, _FIRST_FILE)


def manifest_table(table: Table) -> Table:
    return Table(
        f"{table.name}_manifest", file_id="bigint", digest="bigint", facts="bigint"
    )


def resume_from_files(
    store: Store,
    table: Table,
    digests: DataFrame,
    parse: Parser,
    batch_size: int | None = None,
    identity_cols: Sequence[str] | None = None,
    *,
    needs_later_files: bool = False,
) -> LoadResult:
    """Run `append_next_batch` from the first file that is new, changed or not fully loaded.

    ``digests`` has one row per ``file_id``. Earlier files and their facts are not read. If a file
    has changed, the stored facts from that file onward are compared with the source, and
    `SourceChangedError` is raised if any has moved. A capped run also skips the manifest's files
    after its batch, unless ``needs_later_files`` is set.
    """
    progress = read_progress(store, table, "files")
    pending = _ALL_FILES
    if progress and store.exists(manifest_table(table)):
        digests = materialize(digests)
        parse_limit = None if needs_later_files else batch_size
        pending = _find_pending_files(
            store, table, digests, progress["last"], parse_limit
        )
        if pending is None:
            return append_numbered(
                store, table, Numbered(table.empty(store.spark), 0, 0), 0
            )
        write_progress(store, table, "files", last=pending.after)
    logger.info("%s: parsing the files after fact %d", table.name, pending.after)
    facts = parse(
        F.col("file_id").between(pending.first_file, pending.last_file), pending.after
    )
    result, _ = run_concurrently(
        store.spark,
        lambda: append_next_batch(store, table, facts, batch_size, identity_cols),
        lambda: _update_manifest(
            store, manifest_table(table), digests, facts.rows, pending.outdated_from
        ),
    )
    write_progress(
        store, table, "files", last=read_progress(store, table, "batches")["last"]
    )
    return result


def _find_pending_files(
    store: Store,
    table: Table,
    digests: DataFrame,
    last_verified_id: int,
    batch_size: int | None,
) -> _PendingFiles | None:
    manifest = manifest_table(table)
    file_id = F.col("file_id")
    batch_end_id = (
        _LAST_FILE if batch_size is None else store.largest_id(table) + batch_size
    )
    entries = with_id_ranges(store.read(manifest))
    first_outdated, first_incomplete, first_after_batch = (
        entries.join(digests.withColumnRenamed("digest", "found"), "file_id", "full")
        .agg(
            F.min(F.when(~F.col("found").eqNullSafe(F.col("digest")), file_id)),
            F.min(F.when(F.col("last_id") > last_verified_id, file_id)),
            F.min(F.when(F.col("first_id") > batch_end_id, file_id)),
        )
        .first()
    )
    first_file = min({first_outdated, first_incomplete} - {None}, default=None)
    if first_file is None:
        # Any stored facts beyond the last file are orphaned: their source no longer exists.
        is_complete = (
            store.read(table).where(F.col(table.id_column) > last_verified_id).isEmpty()
        )
        return None if is_complete else _ALL_FILES
    id_offset = entries.where(file_id < first_file).agg(F.sum("facts")).first()[0] or 0
    last_file = (
        first_after_batch - 1
        if first_outdated is None and first_after_batch is not None
        else _LAST_FILE
    )
    return _PendingFiles(first_file, last_file, id_offset, first_outdated)


def with_id_ranges(manifest: DataFrame) -> DataFrame:
    """Add the ``first_id`` and ``last_id`` of each file's facts, or nulls if it has no facts."""
    totals = running_total(manifest, ["file_id"], "facts", "total")
    has_facts = F.col("facts") > 0
    return totals.select(
        *manifest.columns,
        F.when(has_facts, F.col("total") - F.col("facts") + 1).alias("first_id"),
        F.when(has_facts, F.col("total")).alias("last_id"),
    )


def _update_manifest(
    store: Store,
    manifest: Table,
    digests: DataFrame,
    facts: DataFrame,
    first_file: int | None,
) -> None:
    if first_file is None:
        return
    is_outdated = F.col("file_id") >= first_file
    existing = store.read_or_empty(manifest)
    counts = facts.groupBy("file_id").agg(F.count("*").alias("facts"))
    new_entries = (
        digests.where(is_outdated).join(counts, "file_id", "left").fillna(0, "facts")
    )
    if not store.exists(manifest) or existing.where(is_outdated).isEmpty():
        store.append(manifest, new_entries)
    else:
        store.replace(manifest, existing.where(~is_outdated).unionByName(new_entries))
