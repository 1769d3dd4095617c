"""Pack documents into training sequences with little padding and no unnecessary splits.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which
has at most ``capacity`` rows regardless of corpus size. This produces a single global best-fit
packing instead of one per partition. Each piece is then joined to the plan on its length and its
rank among pieces of that length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildclime.llm.arrays import (
    Batches,
    Ragged,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from wildclime.llm.frames import unique_column_name, valid_utf8_text
from wildclime.llm.tokenizer import CHUNK_BYTES, BatchTokenizer
from wildclime.scratch import materialize

# Salt buckets per length when ranking. Full-length pieces are very common and would cause skew.
_NUM_SALTS = 1024


class PlacementRun(NamedTuple):
    """Placement of ``count`` equal-length pieces in consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers); other columns are dropped. A null or empty
    text yields one piece containing ``end_id``. Rows are processed independently, regardless of id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = BatchTokenizer(tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                token_ids = tokenizer.encode(batch["text"][chunk_slice])
                yield _build_piece_batch(
                    batch["doc_id"][chunk_slice], token_ids, capacity, end_id
                )

    return docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    ).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    terminated_ids = np.insert(
        token_ids.values.astype("<u4"), token_ids.offsets[1:], end_id
    )
    piece_counts = token_ids.lengths // capacity + 1
    row_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        token_ids.lengths[row_idx] + 1 - piece_idx * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": Ragged(terminated_ids, lengths_to_offsets(lengths)).to_binary(),
        }
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    The pieces in a sequence are contiguous and total at most ``capacity`` tokens. Duplicate rows
    and rows with a null id each get their own position; among pieces of equal length, placement
    depends only on ``doc_id`` and ``piece``. Other columns pass through. Raises `ValueError` if a
    length is null or outside the range 1 to ``capacity``.
    """
    pieces = materialize(pieces)
    length = F.col("length").cast("long")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    runs = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, runs.T)))
    )

    ranked = _rank_by_length(pieces)
    rank_in_run = F.col("rank") - F.col("first_rank")
    join_condition = (ranked["length"] == plan["length"]) & rank_in_run.between(
        0, F.col("count") - 1
    )
    placement_col = unique_column_name(pieces, "place")
    output_columns = {
        "sequence_id": F.col("first_sequence")
        + F.expr("(rank - first_rank) div per_sequence"),
        "offset": F.col("offset")
        + rank_in_run % F.col("per_sequence") * plan["length"],
    }
    return (
        ranked.join(F.broadcast(plan), join_condition)
        .select("row.*", F.array(*output_columns.values()).alias(placement_col))
        .withColumns(
            {name: F.col(placement_col)[i] for i, name in enumerate(output_columns)}
        )
        .drop(placement_col)
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one row per ``sequence_id``, with ``ids`` and ``doc_ids``.

    ``offsets`` holds the start of each piece, for building attention masks. Null and duplicate
    document ids are preserved. An empty document appears as its end token, and a long one as the
    pieces it was split into. Other columns are dropped, and empty input produces no sequences.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``length`` and zero-based ``rank`` among rows of that length."""
    salted = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_NUM_SALTS)).alias("salt"),
    )
    offset_window = Window.partitionBy("length").orderBy("salt")
    salt_counts = salted.groupBy("length", "salt").count()
    salt_offsets = salt_counts.withColumn(
        "before", F.sum("count").over(offset_window) - F.col("count")
    )
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    return salted.join(salt_offsets, ["length", "salt"]).select(
        "row",
        "length",
        (F.col("before") + F.row_number().over(rank_window) - 1).alias("rank"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Build a bin-packing plan from a histogram of piece lengths.

    Pieces longer than a third of the capacity fit at most two per sequence, so the longest
    remaining one is paired with the longest that still fits. The rest are placed by best-fit
    decreasing. Equivalent sequences are handled as one group and each length adds only a few
    groups, so the plan size is bounded by the capacity, not by the number of pieces.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.fit(length)
    return plan.runs


class _SequenceGroup(NamedTuple):
    """``count`` consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.runs: list[PlacementRun] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._sequences = 0
        self._by_gap: list[_SequenceGroup] = []

    def match_large(self, lengths: list[int]) -> None:
        while lengths:
            longest = lengths[-1]
            search_end = len(lengths) - (self._left[longest] == 1)
            idx = bisect_right(lengths, self._capacity - longest, hi=search_end)
            piece_lengths = [longest, lengths[idx - 1]] if idx else [longest]
            group = self._open(
                min(
                    self._left[size] // piece_lengths.count(size)
                    for size in piece_lengths
                )
            )
            for length in piece_lengths:
                group = self._put(group, length, 1)
            insort(self._by_gap, group)
            for length in set(piece_lengths):
                if not self._left[length]:
                    lengths.remove(length)

    def fit(self, length: int) -> None:
        """Place all pieces of ``length`` by best fit.

        Adding a piece only makes a gap a tighter fit, so each gap is filled before the next.
        """
        while remaining := self._left[length]:
            idx = bisect_left(self._by_gap, (length,))
            if idx < len(self._by_gap):
                gap, first_sequence, count = self._by_gap.pop(idx)
            else:
                gap, first_sequence, count = self._open(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            num_used = min(count, remaining // per_sequence)
            insort(
                self._by_gap,
                self._put(
                    _SequenceGroup(gap, first_sequence, num_used), length, per_sequence
                ),
            )
            if num_used < count:
                insort(
                    self._by_gap,
                    _SequenceGroup(gap, first_sequence + num_used, count - num_used),
                )

    def _open(self, count: int) -> _SequenceGroup:
        self._sequences += count
        return _SequenceGroup(self._capacity, self._sequences - count, count)

    def _put(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        first_rank = self._histogram[length] - self._left[length]
        count = group.count * per_sequence
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                count,
                per_sequence,
                group.first,
                self._capacity - group.gap,
            )
        )
        self._left[length] -= count
        return group._replace(gap=group.gap - per_sequence * length)
