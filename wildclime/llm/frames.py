"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.scratch import materialize, new_scratch_path, scratch_scope
from wildclime.session import configured

Outputs = Callable[[Column], Mapping[str, Column]]

_WORKSPACE_SETTINGS = {
    # Every step is materialized, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for corpus-sized intermediate tables and delete them on exit.

    Yields a function that materializes a single result, which remains available after exit.
    """
    result_path = new_scratch_path(spark, "result")
    with scratch_scope(spark), configured(spark, _WORKSPACE_SETTINGS):
        yield lambda rows: materialize(rows, result_path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster `lower` for pure ASCII text."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def row_identity() -> dict[str, Column]:
    """Return keys for joining results back to source rows, even if different texts share an id."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_key": F.xxhash64(text_or_empty()),
    }


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at each reference in a lambda, per array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def derive_columns(rows: DataFrame, value: Column, outputs: Outputs) -> DataFrame:
    """Add the columns ``outputs(value)``, computing ``value`` once per row."""
    temp_col = unique_column_name(rows, "value")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(dict(outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def add_lookup_columns(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, Column], outputs: Outputs
) -> DataFrame:
    """Left-join ``lookup`` and add ``outputs(match)``, where ``match`` is the matched row or null.

    ``keys`` maps the lookup table's unique key columns to expressions over ``rows``. The join is
    null-safe. Lookup columns are left out of the result, so their names cannot collide. The lookup
    table is never broadcast: it grows with the corpus, and is about twenty times larger in memory
    than Spark's estimate from its file size.
    """
    match = unique_column_name(rows, "match")
    key_cols = {key: unique_column_name(rows, key) for key in keys}
    keyed = rows.withColumns({key_cols[key]: value for key, value in keys.items()})
    condition = [
        F.col(name).eqNullSafe(F.col(match)[key]) for key, name in key_cols.items()
    ]
    joined = keyed.join(
        lookup.select(F.struct("*").alias(match)).hint("merge"), condition, "left"
    )
    return joined.withColumns(dict(outputs(F.col(match)))).drop(
        match, *key_cols.values()
    )


def group_count(spark: SparkSession, num_items: int, group_size: int) -> int:
    """Return the number of groups needed for each to fit in a task and leave no task idle."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * num_partitions, -(-num_items // group_size))
