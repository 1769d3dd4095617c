"""Skew-tolerant joins that never broadcast a DataFrame without a size check."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators import bloom

# Safety factor for size estimates: keys replicated across many locations compress far better
# than typical data.
_MARGIN = 4
# The hashes of this many keys take about 100 MB in a join, regardless of key length.
_BROADCAST_HASHES = 2_000_000


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows`` using null-safe equality on ``keys``.

    Spark broadcasts the table if it is small enough. Otherwise, adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle. A table
    aggregated by the join keys would normally skip its shuffle, which prevents the split.
    Null-safe keys are hashed differently, which forces a separate shuffle on each side.
    For the same reason, materialize the result before another lookup on the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _cast_key_to_stored_types(stored: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(
        *(F.col(name).cast(stored.schema[name].dataType).alias(name) for name in keys)
    )


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose keys occur in ``batch``.

    Filtering during the scan avoids shuffling a large table for each batch. ``at_most`` bounds the
    batch's row count: up to two million rows, its key hashes are broadcast, and up to 270 million,
    a Bloom filter is used. Otherwise, a semi join on the keys is used if they are well within
    Spark's broadcast threshold. For a larger batch that would only add a shuffle, so ``stored`` is
    returned unfiltered.
    """
    if at_most is not None and at_most <= bloom.MAX_KEYS:
        key_hash = F.xxhash64(_cast_key_to_stored_types(stored, keys))
        if at_most > _BROADCAST_HASHES:
            return bloom.apply_bloom_filter(stored, batch, key_hash, at_most)
        batch_hashes = F.broadcast(batch.select(key_hash.alias("_wanted")))
        return stored.join(batch_hashes, key_hash == F.col("_wanted"), "left_semi")
    batch_keys = batch.select(*keys)
    size_bytes = int(
        batch_keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    threshold = batch.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        null_safe_join(stored, batch_keys, keys, "left_semi")
        if size_bytes * _MARGIN <= threshold
        else stored
    )


def absent_from(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Anti-join ``rows`` against ``stored`` on ``keys``, which must be unique in ``rows``.

    Keys are compared as a single struct, so nulls compare equal and the join reuses the shuffle
    that deduplicates the stored keys. A hash is the leading join key because structs sort slowly.
    ``at_most`` is an upper bound on the number of rows, passed to `prefilter_by_keys`.
    """
    key = _cast_key_to_stored_types(stored, keys)
    candidates = prefilter_by_keys(stored, rows, keys, at_most)
    key_hash = F.xxhash64(key)
    stored_keys = candidates.select(key_hash.alias("_digest"), key.alias("_key"))
    condition = (key_hash == F.col("_digest")) & (key == F.col("_key"))
    return rows.join(stored_keys.distinct(), condition, "left_anti")


def join_ids(
    rows: DataFrame, ids: DataFrame, id_col: str, how: str, at_most: int | None = None
) -> DataFrame:
    """Join ``rows`` to up to ``at_most`` numeric ids using a "left" or "left_anti" join.

    ``ids`` may carry at most one extra flag column. To avoid shuffling unmatched rows, up to two
    million ids are broadcast; beyond that, only rows that pass a Bloom filter of the ids are
    shuffled. Falls back to a regular join if ``at_most`` is unknown or too large for the filter.
    """
    if at_most is None or at_most > bloom.MAX_KEYS:
        return rows.join(ids, id_col, how)
    if at_most <= _BROADCAST_HASHES:
        return rows.join(F.broadcast(ids), id_col, how)
    candidates, unmatched = bloom.split(
        rows, ids, F.xxhash64(_cast_key_to_stored_types(rows, [id_col])), at_most
    )
    return stack([candidates.join(ids, id_col, how), unmatched])


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
