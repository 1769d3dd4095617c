"""Ingest landed snapshot and cache files exactly once, even if they are redelivered.

A ledger records every processed file by its id and a digest of its kind and content. Files in the
ledger and duplicates of loaded files are not parsed. The ledger is written last, so an interrupted
load is recovered by replaying the same files, as a restarted stream does.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join, stack
from wildclime.operators.loading import (
    Candidates,
    append_idempotent,
    id_range_aggregates,
    append_missing_rows,
)
from wildclime.operators.survivors import keep_first
from wildclime.plans import region_store
from wildclime.plans.anomalies import validate_entries
from wildclime.schemas import (
    FILE_LEDGER,
    FORECAST_CACHE,
    REJECTED_FILES,
    SPECIES_FACTS,
    YEARLY_ANOMALIES,
    Table,
)
from wildclime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_pruning_filter,
)
from wildclime.session import run_concurrently, in_background
from wildclime.sources.documents import RANGE_BYTES, split_documents
from wildclime.sources.forecasts import cache_file_members, deduplicate_cache_members
from wildclime.sources.snapshots import (
    anomaly_entries,
    deduplicate_listings,
    species_entries,
)
from wildclime.store import Store

_FILE_ORDER = ["file_id", "entry_pos"]
_OUTCOMES = Table(
    "outcomes",
    file_id="bigint",
    corrupt="boolean",
    rows_stored="bigint",
    first_id="bigint",
    last_id="bigint",
    newest_year="int",
)


class DuplicateFileIdError(ValueError):
    """Two different files share a ``file_id``, so the ledger cannot distinguish them."""


def load_landed_files(store: Store, files: DataFrame) -> None:
    """Load files (``file_id``, ``kind``, ``content``) in id order and record them in the ledger.

    A file's ``status`` is the first that applies: 'ignored' (kind is not anomalies, species or
    forecast_cache), 'corrupt' (also quarantined), 'repeat' (duplicate content) or 'loaded'.
    All valid anomalies become facts. Each species or cache key is inserted from the first file
    that contains it. The store's dimension tables must exist. If different files share an id,
    raises `DuplicateFileIdError` before loading anything.
    """
    files, new_files, metrics = _find_unprocessed_files(store, files)
    if metrics["reused"] is not None:
        raise DuplicateFileIdError(f"different files have the id {metrics['reused']}")
    if metrics["claim"] is None:
        return

    def load_originals(kind: str) -> DataFrame:
        files_to_load = new_files.where((F.col("kind") == kind) & _is_original())
        originals = files.join(files_to_load, "file_id", "left_semi").select(
            "file_id", "content"
        )
        if metrics["doubled"]:
            originals = originals.dropDuplicates(["file_id"])
        if metrics["longest"] > RANGE_BYTES:
            originals = split_documents(originals)
        return _load_kind(store, originals, kind, metrics["claim"])

    load_tasks = (partial(load_originals, kind) for kind in metrics["kinds"])
    outcomes = run_concurrently(
        store.spark, partial(_OUTCOMES.empty, store.spark), *load_tasks
    )
    status = (
        F.when(F.isnull("original_id"), "ignored")
        .when(F.col("corrupt"), "corrupt")
        .when(F.col("file_id") != F.col("original_id"), "repeat")
        .otherwise("loaded")
    )
    load_stats = {
        name: F.when(status == "loaded", F.col(name)) for name in _OUTCOMES.columns[2:]
    }
    outcomes = stack(outcomes).withColumnRenamed("file_id", "original_id")
    ledger_entries, metrics = materialize_with_metrics(
        null_safe_join(new_files, outcomes, ["original_id"], "left")
        .withColumns({"status": status, **load_stats})
        .fillna(0, "rows_stored"),
        corrupt=F.count("corrupt"),
    )
    if metrics["corrupt"]:
        corrupt_files = files.join(
            ledger_entries.where("corrupt"), "file_id", "left_semi"
        )
        append_missing_rows(
            store,
            REJECTED_FILES,
            corrupt_files.withColumn("reason", F.lit("corrupt_file")),
        )
    store.append(FILE_LEDGER, ledger_entries)


def _is_original() -> Column:
    return F.col("file_id") == F.col("original_id")


def _find_unprocessed_files(
    store: Store, files: DataFrame
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the materialized input, plus metadata and metrics for files not yet in the ledger.

    ``original_id`` identifies the first file with the same content, and is null for ignored kinds.
    """
    digest = F.sha2(F.concat_ws(":", F.hex("kind"), "content"), 256)
    id_range = Observation()
    files = files.observe(
        id_range, F.min("file_id").alias("low"), F.max("file_id").alias("high")
    )
    files = files.withColumns({"digest": digest, "length": F.octet_length("content")})
    files, digest_filter = materialize_with_pruning_filter(files, "digest", probe=True)
    ledger = store.read_or_empty(FILE_LEDGER)
    ledger_in_range = ledger.where(
        F.col("file_id").between(id_range.get["low"], id_range.get["high"])
    )
    file_metadata = (
        stack([files.drop("content"), ledger_in_range])
        .groupBy("file_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("kind", "digest", "length", "status")
            ),
            (F.min("digest") != F.max("digest")).alias("reused"),
            (F.count("*") > 1).alias("doubled"),
        )
        .where(F.isnull("status") | F.col("reused"))
    )
    loaded_files = ledger.where(digest_filter & (F.col("status") == "loaded"))
    original_id = F.min(F.struct(F.isnull("status"), "file_id"))["file_id"].alias(
        "original_id"
    )
    files_by_digest = stack(
        [loaded_files, file_metadata.where(F.col("kind").isin(*_HANDLERS_BY_KIND))]
    ).groupBy("digest")
    new_files, metrics = materialize_with_metrics(
        null_safe_join(
            file_metadata, files_by_digest.agg(original_id), ["digest"], "left"
        ),
        claim=F.min("file_id"),
        reused=F.min(F.when(F.col("reused"), F.col("file_id"))),
        doubled=F.bool_or("doubled"),
        longest=F.zeroifnull(F.max("length")),
        kinds=F.collect_set(F.when(_is_original(), F.col("kind"))),
    )
    return files, new_files, metrics


def _load_kind(store: Store, files: DataFrame, kind: str, claim: int) -> DataFrame:
    """Load files of one kind and return load statistics or a ``corrupt`` flag per ``file_id``."""
    parse, load = _HANDLERS_BY_KIND[kind]
    entries = materialize(parse(files))
    is_corrupt = F.col("reason").eqNullSafe("corrupt_file")
    corrupt_files = entries.where(is_corrupt).select(
        "file_id", is_corrupt.alias("corrupt")
    )
    with in_background(store.spark):
        return stack([corrupt_files, load(store, entries.where(~is_corrupt), claim)])


def _load_anomalies(store: Store, entries: DataFrame, claim: int) -> DataFrame:
    facts = region_store.yearly_facts(
        store, validate_entries(store, entries), _FILE_ORDER
    )
    inserted = append_idempotent(store, YEARLY_ANOMALIES, claim, facts.shifted)
    return inserted.rows.groupBy("file_id").agg(
        *id_range_aggregates(), F.max("year").alias("newest_year")
    )


def _load_species(store: Store, entries: DataFrame, claim: int) -> DataFrame:
    file_listings = deduplicate_listings(
        entries.drop("text", "reason"), ["entry_pos"], within=["file_id"]
    )
    first_listings = keep_first(file_listings, ["scientific_name"], ["file_id"])
    with_sort_key = first_listings.withColumn(
        "place", F.struct("file_id", "place.entry_pos")
    )
    build_facts = partial(region_store.species_facts_after, store, with_sort_key)
    inserted = append_idempotent(store, SPECIES_FACTS, claim, build_facts)
    return inserted.rows.groupBy("file_id").agg(*id_range_aggregates())


def _load_cache(store: Store, members: DataFrame, _: int) -> DataFrame:
    """Append new cache entries and return the number stored per file.

    The cache records each entry's source file, so counts stay correct after an interrupted load.
    """
    first_entries = keep_first(
        deduplicate_cache_members(members), ["cache_key"], ["file_id"]
    )
    entries = first_entries.withColumns(
        {"origin": F.lit("file"), "response_id": F.lit(None)}
    )
    candidates = Candidates.by(FORECAST_CACHE.conform(entries), "cache_key")
    store.append(
        FORECAST_CACHE, candidates.absent_from(store, FORECAST_CACHE, ["cache_key"])
    )
    join_keys = ["cache_key", "file_id"]
    stored = candidates.concerned(store, FORECAST_CACHE, join_keys)
    inserted = candidates.rows.join(stored, join_keys, "left_semi")
    return inserted.groupBy("file_id").agg(F.count("*").alias("rows_stored"))


# Maps each file kind to its (parser, loader) pair.
_HANDLERS_BY_KIND: dict[str, tuple[Callable, Callable]] = {
    "anomalies": (anomaly_entries, _load_anomalies),
    "species": (species_entries, _load_species),
    "forecast_cache": (cache_file_members, _load_cache),
}
