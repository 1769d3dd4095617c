"""Load ``(id, label)`` dimension tables and map between labels and surrogate keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.operators.loading import (
    Candidates,
    LoadResult,
    append_missing_keys,
    append_numbered,
    with_new_ids,
)
from wildclime.schemas import Table
from wildclime.scratch import materialize
from wildclime.session import run_concurrently
from wildclime.store import Store


def build_enum_dimension(
    spark: SparkSession, dimension: Table, labels: Sequence[str], start: int = 0
) -> DataFrame:
    """Build a dimension from ``labels``, assigning sequential ids from ``start``."""
    exploded = spark.range(1, numPartitions=1).select(F.posexplode(F.lit(list(labels))))
    return dimension.conform(
        exploded.select(F.col("pos") + start, "col").toDF(*dimension.columns)
    )


def seed_dimension(
    store: Store, dimension: Table, labels: Sequence[str], start: int = 0
) -> None:
    """Seed a dimension with enumerated labels. Existing ids keep their current labels."""
    ids = range(start, start + len(labels))
    if store.exists(dimension):
        existing_ids = store.read(dimension).where(F.col("id").isin(*ids)).select("id")
        if len(set(existing_ids.collect())) == len(ids):
            return
    append_missing_keys(
        store,
        dimension,
        build_enum_dimension(store.spark, dimension, labels, start),
        ["id"],
    )


def extend_dimension(
    store: Store, dimension: Table, rows: DataFrame, position: str
) -> LoadResult:
    """Append new labels from ``rows`` to the dimension, in order of first occurrence.

    Null is treated as a regular label and gets at most one row.
    """
    label_col = dimension.columns[1]
    labels = rows.groupBy(label_col).agg(F.min(position).alias("first_seen"))
    if store.exists(dimension):
        labels = Candidates.by(labels, label_col).absent_from(
            store, dimension, [label_col]
        )
    new_rows, rows_read = run_concurrently(
        store.spark,
        lambda: with_new_ids(store, dimension, labels, ["first_seen"]),
        rows.count,
    )
    return append_numbered(store, dimension, new_rows, rows_read)


def labels_for(
    store: Store, dimension: Table, rows: DataFrame, position: str
) -> DataFrame:
    """Run `extend_dimension` and return at least the dimension rows needed to `encode` ``rows``.

    Large dimensions (those with a sort key) are prefiltered so a batch does not shuffle them whole.
    """
    label_col = dimension.columns[1]
    extend = partial(extend_dimension, store, dimension, rows, position)
    if not (dimension.sort_key and store.exists(dimension)):
        extend()
        return store.read(dimension)
    _, batch_labels = run_concurrently(
        store.spark,
        extend,
        lambda: Candidates.by(rows.select(label_col).distinct(), label_col),
    )
    return materialize(batch_labels.concerned(store, dimension, [label_col]))


def encode(
    rows: DataFrame, dimension: DataFrame, label_col: str, key_col: str
) -> DataFrame:
    """Add the surrogate key for ``label_col`` as ``key_col``; null for null or unknown labels."""
    lookup = dimension.where(F.col(label_col).isNotNull()).select(
        label_col, F.col("id").alias(key_col)
    )
    return null_safe_join(rows, lookup, [label_col], "left")


def encode_ignoring_case(
    rows: DataFrame, dimension: DataFrame, label_col: str, key_col: str
) -> DataFrame:
    """Apply `encode` case-insensitively. Labels differing only in case map to their highest id."""
    lowercase_label = F.lower(label_col).alias("_folded")
    lookup = dimension.groupBy(lowercase_label).agg(F.max("id").alias("id"))
    return encode(rows.select("*", lowercase_label), lookup, "_folded", key_col).drop(
        "_folded"
    )


def decode(
    rows: DataFrame, dimension: DataFrame, key_col: str, how: str = "inner"
) -> DataFrame:
    """Add the label for each row's ``key_col``. An inner join drops null or unknown keys."""
    return null_safe_join(
        rows, dimension.withColumnRenamed("id", key_col), [key_col], how
    )
