"""Upsert and delete stored rows, rewriting only the affected partitions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildclime.operators.joins import join_ids, null_safe_join, stack
from wildclime.operators.loading import Candidates, with_new_ids
from wildclime.operators.numbering import Numbered
from wildclime.schemas import Table
from wildclime.scratch import materialize_with_metrics
from wildclime.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The result of one `upsert`, including the names of the rewritten ``partitions``.

    ``matched`` holds the target rows that matched a source row, with their new values and any
    extra source columns. ``old`` holds each row's previous values and ``changed`` flags updates.
    """

    table: Table
    matched: DataFrame
    rows_updated: int
    inserted: Numbered
    partitions: list[str]

    def with_actions(self, rows: DataFrame) -> DataFrame:
        """Add ``action`` to rows of the merged table: 'inserted', 'updated' or 'kept'."""
        id_column = self.table.id_column
        inserts = self.inserted
        action = (
            F.when(
                F.col(id_column).between(
                    inserts.start, inserts.start + inserts.count - 1
                ),
                "inserted",
            )
            .when(F.col("changed"), "updated")
            .otherwise("kept")
        )
        updated = self.matched.where("changed").select(id_column, "changed")
        flagged = join_ids(rows, updated, id_column, "left", self.rows_updated)
        return flagged.select(*rows.columns, action.alias("action"))

    def __str__(self) -> str:
        counts = f"updated {self.rows_updated} rows, inserted {self.inserted.count}"
        return f"{self.table.name}: {counts}, rewrote {len(self.partitions)} partitions"


def replace_rows(
    store: Store,
    table: Table,
    old_rows: DataFrame,
    new_rows: DataFrame,
    max_rows: int | None = None,
) -> list[str]:
    """Delete the stored rows with the ids in ``old_rows`` and insert ``new_rows`` in one operation.

    ``max_rows`` is an upper bound on the number of old rows, passed to `join_ids`.
    """
    id_column = table.id_column

    def apply_changes(target: DataFrame) -> DataFrame:
        unchanged = join_ids(
            target, old_rows.select(id_column), id_column, "left_anti", max_rows
        )
        return unchanged.unionByName(table.conform(new_rows))

    return store.revise(table, old_rows, apply_changes)


def upsert(
    store: Store,
    table: Table,
    candidates: Candidates,
    keys: Sequence[str],
    value_cols: Sequence[str],
    inserts: Numbered,
) -> MergeResult:
    """Update ``value_cols`` in the stored rows that match a candidate's key, and add ``inserts``.

    Only partitions with changed values are rewritten, so a rerun writes nothing.
    """
    target, source = _prepare_merge_inputs(store, table, candidates, keys, value_cols)
    return _apply_merge(
        store,
        table,
        *_detect_changes(null_safe_join(target, source, keys), value_cols),
        inserts,
    )


def upsert_grouped(
    store: Store,
    table: Table,
    candidates: Candidates,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str],
) -> MergeResult:
    """Upsert rows whose first key forms many small groups, assigning new ids in ``order``.

    A single shuffle finds both matched and unmatched keys. It colocates each group, so values
    repeated within a group compress well in the shuffle and in all later steps.
    """
    target, source = _prepare_merge_inputs(store, table, candidates, keys, value_cols)
    source_values = F.struct(*source.drop(*keys).columns).alias("_offer")
    key_window = Window.partitionBy(*keys)
    in_target = F.isnotnull("old")
    joined = (
        stack([target, source.select(*keys, source_values)])
        .repartition(keys[0])
        .select(
            *target.columns,
            F.first("_offer", ignorenulls=True).over(key_window).alias("_offer"),
            F.count("old").over(key_window).alias("_held"),
        )
        .where(F.isnotnull("_offer") & (in_target | (F.col("_held") == 0)))
    )
    flagged, rows_updated = _detect_changes(
        joined.select(*target.columns, "_offer.*"), value_cols
    )
    inserts = with_new_ids(
        store, table, flagged.where(~in_target).select(source.columns), order
    )
    return _apply_merge(store, table, flagged.where(in_target), rows_updated, inserts)


def _prepare_merge_inputs(
    store: Store,
    table: Table,
    candidates: Candidates,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the prefiltered target rows, with their values in ``old``, and the source rows."""
    target = candidates.concerned(store, table, keys)
    target = target.withColumn("old", F.struct(*value_cols)).drop(*value_cols)
    return target, candidates.rows.drop(
        *(column for column in target.columns if column not in keys)
    )


def _detect_changes(
    joined: DataFrame, value_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    is_changed = F.isnotnull("old") & ~F.struct(*value_cols).eqNullSafe(F.col("old"))
    rows, metrics = materialize_with_metrics(
        joined.withColumn("changed", is_changed), updated=F.count_if("changed")
    )
    return rows, metrics["updated"]


def _apply_merge(
    store: Store, table: Table, matched: DataFrame, rows_updated: int, inserts: Numbered
) -> MergeResult:
    updated, partitions = matched.where("changed"), []
    if rows_updated:
        new_rows = stack([updated, inserts.rows])
        partitions = replace_rows(store, table, updated, new_rows, rows_updated)
    elif inserts.count or not store.exists(table):
        store.append(table, inserts.rows)
    result = MergeResult(table, matched, rows_updated, inserts, partitions)
    logger.info("%s", result)
    return result
