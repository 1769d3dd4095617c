"""Compute exact counts of all frequent phrases using dynamic itemset counting.

The method is from Brin et al., "Dynamic Itemset Counting and Implication Rules for Market Basket
Data" (1997). The corpus is split into shards, which are scanned cyclically, one per step. Words are
counted from the first step. A longer phrase becomes a candidate one step after both its subphrases
(without its first word and without its last) reach the threshold. Each scan therefore counts
phrases of all lengths together, and a counter closes once it has covered every shard.

Counters are hash-partitioned into buckets of bounded size, then aggregated by exact phrase. Scans
look up frequent phrases in a fixed-size hash table, where each cell stores the first step at which
it was known to contain a frequent phrase. Cells are write-once, so a hash collision can only open
a counter early, and that counter still runs for exactly one cycle.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wildclime.llm.frames import valid_utf8_text, workspace
from wildclime.llm.phrase_scans import (
    NEVER,
    PACKS,
    SLICES,
    TALLIES,
    scan,
    split_texts,
    tally,
)
from wildclime.operators.joins import stack
from wildclime.scratch import materialize, new_scratch_path
from wildclime.session import configured

UNKNOWN_LANGUAGE = "und"

_BUCKET_TEXT_BYTES = 6 << 20
# A row of slices or counters can be megabytes in size, so Parquet must not buffer hundreds of them.
_LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.page.size.row.check.min": "2",
    "parquet.page.size.row.check.max": "16",
}


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    *,
    shards: int = 3,
    cells: int = 1 << 24,
) -> DataFrame:
    """Find each ``phrase`` of up to ``max_words`` words with ``count >= min_count``, per ``lang``.

    ``words`` is the phrase length and ``opened`` is the step at which its counting began. The empty
    phrase holds the language's total word count, regardless of the threshold. Words are split on
    spaces and tabs, with A-Z lowercased. Phrases never span a line break or any of ``.,;:!?``.

    Null text is treated as empty and a null language as 'und'. Duplicate rows and overlapping
    occurrences are all counted. Texts of any length are processed in slices, and no other columns
    are read. ``shards`` and ``cells`` (the broadcast size in bytes) affect performance but not the
    counts.
    """
    if min(min_count, max_words, shards, cells) < 1 or max_words * shards >= NEVER:
        raise ValueError(
            f"all sizes must be positive, and max_words * shards below {NEVER}"
        )
    spark = docs.sparkSession
    frequent_since = np.full(cells, NEVER, np.uint8)
    with workspace(spark) as save_result, configured(spark, _LARGE_ROW_CONF):
        slices, total_bytes = _shard_texts(docs, shards, max_words)
        num_buckets = max(
            spark.sparkContext.defaultParallelism, total_bytes // _BUCKET_TEXT_BYTES
        )
        open_counters, closed_counters, step, last_open_step = [], [], 0, 0
        while step < last_open_step + shards:
            cycle_start, frequent_bc = step + 1 - shards, spark.sparkContext.broadcast(
                frequent_since
            )
            scan_shard = partial(
                scan,
                frequent_bc,
                range(max(cycle_start, 0), step + 1),
                max_words,
                num_buckets,
            )
            shard_counts = slices.where(F.col("shard") == step % shards).mapInArrow(
                scan_shard, PACKS
            )
            counters = _aggregate_counts(
                stack([shard_counts, *open_counters]), cycle_start, min_count, cells
            )
            frequent_bc.destroy()
            open_counters = [
                counters.where(F.isnull("phrase")).select(*shard_counts.columns)
            ]
            closed_counters.append(counters.where(F.col("opened") == cycle_start))
            step += 1
            frequent_cells = _get_subphrase_cells(counters, max_words)
            if len(
                new_cells := frequent_cells[frequent_since[frequent_cells] == NEVER]
            ):
                frequent_since[new_cells] = last_open_step = step
        return save_result(
            stack(closed_counters).select("lang", "phrase", "words", "count", "opened")
        )


def _shard_texts(docs: DataFrame, shards: int, max_words: int) -> tuple[DataFrame, int]:
    """Write round-robin shards for partition pruning; return the slices and total text bytes."""
    path = new_scratch_path(docs.sparkSession, "shards")
    observation = Observation()
    sharded = docs.select(
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        valid_utf8_text().cast("binary").alias("text"),
    ).observe(observation, F.sum(F.length("text")).alias("size"))
    slices = sharded.mapInArrow(partial(split_texts, max_words), SLICES)
    slices.write.partitionBy("shard").parquet(path)
    return (
        docs.sparkSession.read.schema(SLICES).parquet(path),
        observation.get["size"] or 0,
    )


def _aggregate_counts(
    packed_counts: DataFrame, cycle_start: int, min_count: int, cells: int
) -> DataFrame:
    buckets = packed_counts.groupBy("lang", "bucket")
    return materialize(
        buckets.applyInArrow(
            lambda bucket: tally(bucket, cycle_start, min_count, cells), TALLIES
        )
    )


def _get_subphrase_cells(counters: DataFrame, max_words: int) -> np.ndarray:
    """Collect the hash cells of extendable frequent phrases, bounded by the hash table's size."""
    cells = (
        counters.where(F.col("words").between(1, max_words - 1))
        .select("cell")
        .distinct()
    )
    return cells.toArrow()["cell"].to_numpy()
