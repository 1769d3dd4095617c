"""Find the hashed features of each text that recur in the corpus, with their frequencies.

A corpus has about as many features as words, and most occur once. Features are therefore shuffled
as packed arrays, one per batch and key range, instead of as individual rows. The first pass counts
them, pre-aggregating each batch. The second pass looks up the counts. By then the ranges containing
hot keys are known, so each is salted across as many tasks as its load requires.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.llm.arrays import Batches, Ragged, mix64, iter_chunk_slices, run_offsets
from wildclime.llm.frames import group_count
from wildclime.scratch import materialize

# Maps each text to its uniformly distributed uint64 keys and one integer value per key.
Extractor = Callable[[pa.Array], tuple[Ragged, np.ndarray]]

# Maximum size of the salt count table. Shards share entries, so it is bounded for any corpus size.
_LOAD_CELLS = 1 << 20


def find_shared_features(
    texts: DataFrame,
    extractor_factory: Callable[[], Extractor],
    expected_features: int,
    shard_size: int = 750_000,
) -> DataFrame:
    """Find features whose key occurs more than once, given ``owner`` and ``text`` columns.

    Returns one row per ``owner`` with such features, as parallel arrays ``keys``, ``values`` and
    ``frequencies``. ``expected_features`` and ``shard_size`` only affect task size.
    """
    spark = texts.sparkSession
    shards = group_count(spark, expected_features, shard_size)
    duplicates = materialize(
        texts.mapInArrow(
            partial(_count_batches, extractor_factory, shards),
            "shard long, keys binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(_find_duplicate_keys, "shard long, key long, frequency long")
    )
    cell = (F.col("shard") % _LOAD_CELLS).alias("cell")
    loads = duplicates.groupBy("shard").agg(
        F.ceil(F.sum("frequency") / shard_size).alias("parts")
    )
    skewed = (
        loads.where("parts > 1")
        .groupBy(cell)
        .agg(F.max("parts").alias("parts"))
        .toArrow()
    )
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    salted_counts = (
        duplicates.select("*", cell)
        .join(F.broadcast(spark.createDataFrame(skewed)), "cell", "left")
        .withColumn("part", salt)
        .select(
            (F.col("shard") + shards * F.col("part")).alias("shard"), "key", "frequency"
        )
    )
    salt_counts = np.ones(min(shards, _LOAD_CELLS), np.uint32)
    salt_counts[skewed["cell"].to_numpy()] = skewed["parts"].to_numpy()
    schema = "shard long, owners binary, keys binary, values binary"
    matched_postings = materialize(
        texts.mapInArrow(
            partial(_emit_postings, extractor_factory, shards, salt_counts), schema
        )
        .groupBy("shard")
        .cogroup(salted_counts.groupBy("shard"))
        .applyInArrow(
            lambda postings, counts: _lookup_frequencies(postings, counts, shards),
            f"{schema}, frequencies binary",
        )
    )
    return matched_postings.groupBy("shard").applyInArrow(
        _group_by_owner,
        "owner long, keys array<long>, values array<int>, frequencies array<long>",
    )


def _extract_features(
    extractor: Extractor, texts: pa.Array
) -> tuple[Ragged, np.ndarray]:
    keys, values = zip(*(extractor(texts[chunk]) for chunk in iter_chunk_slices(texts)))
    return Ragged.stack(keys), np.concatenate(values, dtype=np.int32)


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * shards >> 32).view(np.int64)


def _pack(shard: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with the shard's values for each column packed as raw bytes."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    runs = run_offsets(shard[order])
    packed = {
        name: Ragged(column[order], runs).to_binary()
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard[order[runs[:-1]]], **packed})


def _unpack(table: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [
        Ragged.from_binary(table[name], dtype).values for name, dtype in dtypes.items()
    ]


def _count_batches(
    extractor_factory: Callable[[], Extractor], shards: int, batches: Batches
) -> Batches:
    extractor = extractor_factory()
    for batch in batches:
        keys, counts = np.unique(
            _extract_features(extractor, batch["text"])[0].values, return_counts=True
        )
        yield _pack(
            _assign_shards(keys, shards), keys=keys, counts=counts.astype(np.int32)
        )


def _find_duplicate_keys(counted: pa.Table) -> pa.Table:
    keys, counts = _unpack(counted, keys=np.int64, counts=np.int32)
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    duplicate_keys = keys[order[starts[totals > 1]]]
    shard = pa.repeat(counted["shard"][0], len(duplicate_keys))
    return pa.table(
        {"shard": shard, "key": duplicate_keys, "frequency": totals[totals > 1]}
    )


def _emit_postings(
    extractor_factory: Callable[[], Extractor],
    shards: int,
    parts: np.ndarray,
    batches: Batches,
) -> Batches:
    extractor = extractor_factory()
    for batch in batches:
        keys, values = _extract_features(extractor, batch["text"])
        owners = batch["owner"].to_numpy()
        shard = _assign_shards(keys.values, shards)
        salt = np.repeat(mix64(owners).astype(np.uint32), keys.lengths)
        shard += np.int64(shards) * (salt % parts[shard % len(parts)])
        yield _pack(
            shard,
            owners=np.repeat(owners, keys.lengths),
            keys=keys.values,
            values=values,
        )


def _lookup_frequencies(postings: pa.Table, counts: pa.Table, shards: int) -> pa.Table:
    owners, keys, values = _unpack(
        postings, owners=np.int64, keys=np.int64, values=np.int32
    )
    count_indices = pc.index_in(keys, counts["key"].combine_chunks())
    matched_indices = pc.indices_nonzero(count_indices.is_valid()).to_numpy()
    packed = _pack(
        _assign_shards(mix64(owners[matched_indices]), shards),
        owners=owners[matched_indices],
        keys=keys[matched_indices],
        values=values[matched_indices],
        frequencies=counts["frequency"].take(count_indices.drop_null()).to_numpy(),
    )
    return pa.table(packed)


def _group_by_owner(found: pa.Table) -> pa.Table:
    dtypes = {"keys": np.int64, "values": np.int32, "frequencies": np.int64}
    owners, *columns = _unpack(found, owners=np.int64, **dtypes)
    order = np.argsort(owners)
    runs = run_offsets(owners[order])
    lists = {
        name: Ragged(column[order], runs).to_lists()
        for name, column in zip(dtypes, columns)
    }
    return pa.table({"owner": owners[order[runs[:-1]]], **lists})
