"""Deduplicate exact substrings across documents using prefix-free parsing and suffix arrays.

1. Find candidate passages from anchors shared between documents. This has no false negatives, and
   the candidates are highly repetitive, which prefix-free parsing relies on.
2. Parse the candidates and deduplicate the entries into a dictionary, so all copies of a passage
   are processed as a single set of entries.
3. Partition the dictionary's suffixes into buckets that co-locate equal suffixes, and sort each
   bucket in one task. Adjacent suffixes identify the first document that contains each substring.
4. Map the duplicate spans back to the documents through the parse.

Hashes are used only for candidate selection and partitioning. Every removal is verified by a byte
comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.arrays import Batches, Ragged, SpanHasher, iter_chunk_slices
from wildclime.llm.census import Extractor, find_shared_features
from wildclime.llm.frames import (
    add_lookup_columns,
    bind,
    group_count,
    row_identity,
    text_or_empty,
    workspace,
)
from wildclime.llm.prefix_free import Cuts, PrefixFreeParser
from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize, materialize_with_metrics

_SUFFIXES_PER_BUCKET = 200_000
_SLICE_BYTES = 1 << 20
_BLOCK_SCHEMA = (
    "entry long, first_doc long, start int, anchor long, phrase_length int, text binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    trigger_bytes: int = 10,
    modulus: int = 64,
    crowd: int = 1000,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, and matching uses the original input, before any removal. Adds
    ``removed_spans``, the maximal removed ranges as ``start`` and exclusive ``end``, and
    ``kept_bytes``, which is binary because a span boundary can split a multi-byte character.

    Nothing is removed from null, empty or short texts. Rows that share an id, identical or not, are
    not deduplicated against each other. Rows with a null id are excluded from matching.

    The other parameters affect performance only: ``trigger_bytes`` and ``modulus`` control phrase
    boundaries, and an anchor with more than ``crowd`` blocks is salted across tasks.
    """
    if min_bytes < 2 or trigger_bytes < 1 or modulus < 1:
        raise ValueError(
            "min_bytes must be at least 2, trigger_bytes and modulus at least 1"
        )
    parser = PrefixFreeParser(min_bytes, min(trigger_bytes, min_bytes - 1), modulus)
    with workspace(docs.sparkSession) as persist_result:
        parsed = materialize(_parse_passages(docs, parser))
        dictionary, metrics = materialize_with_metrics(
            parsed.groupBy("text", "phrase_length")
            .agg(F.min("doc_id").alias("first_doc"))
            .withColumn("entry", F.monotonically_increasing_id()),
            suffixes=F.sum(F.length("text") - min_bytes + 1),
        )
        num_buckets = group_count(
            docs.sparkSession, metrics["suffixes"] or 0, _SUFFIXES_PER_BUCKET
        )
        duplicate_spans = materialize(
            _find_dictionary_repeats(dictionary, parser, num_buckets, crowd)
        )
        removed_spans = persist_result(
            _spans_per_document(
                parsed, dictionary.join(duplicate_spans, "entry", "left")
            )
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match["spans"], F.array())
        return {"removed_spans": spans, "kept_bytes": bind(spans, _remove_spans)}

    return add_lookup_columns(docs, removed_spans, row_identity(), build_output_columns)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _parse_passages(docs: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    texts = (
        docs.select("doc_id", "text")
        .where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= parser.depth))
        .withColumns(row_identity())
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with workspace(docs.sparkSession) as persist_result:
        shared_features = find_shared_features(
            texts.select(F.col("doc_id").alias("owner"), "text"),
            partial(_anchor_extractor, parser),
            expected_features=2 * total_bytes // parser.anchor_choices,
        )
        anchors = persist_result(
            shared_features.selectExpr("owner AS doc_id", "values AS anchors")
        )
    return texts.join(anchors, "doc_id").mapInArrow(
        partial(_parse_batches, parser),
        "doc_id long, text_key long, start int, phrase_length int, text binary",
    )


def _iter_overlapping_slices(texts: Ragged, depth: int) -> Iterator[tuple[int, Ragged]]:
    """Yield the start offset and per-row contents of each slice of the byte buffer.

    Slices overlap so that every substring of ``depth`` bytes is fully contained in one slice.
    """
    for start in range(0, max(len(texts.values), 1), _SLICE_BYTES):
        values = texts.values[start : start + _SLICE_BYTES + depth - 1]
        yield start, Ragged(values, np.clip(texts.offsets - start, 0, len(values)))


def _anchor_extractor(parser: PrefixFreeParser) -> Extractor:
    hash_spans = SpanHasher()

    def find_anchors(start: int, text_slice: Ragged) -> tuple[np.ndarray, np.ndarray]:
        positions = parser.anchors(text_slice)
        return start + positions, hash_spans(
            text_slice.values, positions, positions + parser.anchor_bytes
        )

    def extract(array: pa.Array) -> tuple[Ragged, np.ndarray]:
        texts = Ragged.from_binary(array)
        slice_positions, hashes = zip(
            *(
                find_anchors(*item)
                for item in _iter_overlapping_slices(texts, parser.depth)
            )
        )
        positions, unique_idx = np.unique(
            np.concatenate(slice_positions), return_index=True
        )
        keys = Ragged(
            np.concatenate(hashes)[unique_idx],
            np.searchsorted(positions, texts.offsets),
        )
        return keys, positions - texts.offsets[keys.rows]

    return extract


def _parse_batches(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        texts = Ragged.from_binary(rows["text"])
        anchors = Ragged.from_lists(rows["anchors"])
        # Rows with the same id share anchors, so an anchor offset may be out of bounds for a text.
        in_bounds = anchors.values < texts.lengths[anchors.rows]
        positions = np.sort((texts.offsets[anchors.rows] + anchors.values)[in_bounds])
        for start, text_slice in _iter_overlapping_slices(texts, parser.depth):
            lo, hi = np.searchsorted(positions, [start, start + len(text_slice.values)])
            passages = parser.passages(text_slice, positions[lo:hi] - start)
            entries, phrase_lengths = parser.parse(passages.text)
            row_idx = passages.row[entries.row]
            passage_offsets = (
                np.maximum(start - texts.offsets[row_idx], 0)
                + passages.start[entries.row]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "text_key": rows["text_key"].take(row_idx),
                    "start": (passage_offsets + entries.start).astype(np.int32),
                    "phrase_length": phrase_lengths.astype(np.int32),
                    "text": entries.text.to_binary(),
                }
            )


def _find_dictionary_repeats(
    dictionary: DataFrame, parser: PrefixFreeParser, num_buckets: int, crowd: int
) -> DataFrame:
    """Return the ``spans`` of each ``entry`` that occur in a document before its ``first_doc``.

    Documents diverge at the boundaries of a very common passage, which gives one anchor too many
    blocks for a single task. These skewed anchors are salted across several buckets. The first
    occurrences in each bucket are then repartitioned by their full substring and sorted again.
    """

    def bucket_and_sort(blocks: DataFrame, key: Column) -> DataFrame:
        return (
            blocks.withColumn("bucket", F.pmod(key, F.lit(num_buckets)))
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _sort_bucket(parser, bucket), f"{_BLOCK_SCHEMA}, end int"
            )
        )

    anchors = dictionary.select("text").mapInArrow(
        partial(_anchor_batches, parser), "anchor long"
    )
    salt_counts = anchors.groupBy("anchor").agg(
        F.ceil(F.count("*") / crowd).alias("parts")
    )
    blocks = dictionary.mapInArrow(partial(_block_batches, parser), _BLOCK_SCHEMA)
    blocks = null_safe_join(
        blocks, materialize(salt_counts.where("parts > 1")), ["anchor"], "left"
    )
    salted_key = F.xxhash64("anchor", F.pmod(F.xxhash64("entry"), "parts"))
    first_pass = materialize(
        bucket_and_sort(blocks.withColumn("crowded", F.isnotnull("parts")), salted_key)
    )
    unresolved = first_pass.where(F.isnull("end")).withColumn("crowded", F.lit(False))
    return (
        first_pass.where(F.isnotnull("end"))
        .union(bucket_and_sort(unresolved, F.xxhash64("text")))
        .groupBy("entry")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _anchor_batches(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        _, anchors = parser.blocks(Ragged.from_binary(rows["text"]))
        yield pa.record_batch({"anchor": anchors.view(np.int64)})


def _block_batches(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        blocks, anchors = parser.blocks(Ragged.from_binary(rows["text"]))
        yield pa.record_batch(
            _block_columns(rows, blocks, blocks.start, anchors.view(np.int64))
        )


def _block_columns(
    rows: pa.RecordBatch | pa.Table,
    blocks: Cuts,
    offsets_in_entry: np.ndarray,
    anchors: np.ndarray,
) -> dict:
    phrase_lengths = rows["phrase_length"].to_numpy()[blocks.row] - blocks.start
    return {
        "entry": rows["entry"].take(blocks.row),
        "first_doc": rows["first_doc"].take(blocks.row),
        "start": offsets_in_entry.astype(np.int32),
        "anchor": anchors,
        "phrase_length": phrase_lengths.astype(np.int32),
        "text": blocks.text.to_binary(),
    }


def _sort_bucket(parser: PrefixFreeParser, bucket: pa.Table) -> pa.Table:
    """Return each block's span (``start``, ``end``) of suffixes that occur in an earlier document.

    The remaining suffixes of skewed anchors are returned as separate blocks with a null ``end``.
    """
    _, anchor_idx, anchor_counts = np.unique(
        bucket["anchor"], return_inverse=True, return_counts=True
    )
    bucket = bucket.filter(
        (anchor_counts[anchor_idx] > 1) | bucket["crowded"].to_numpy()
    )
    blocks = Ragged.from_binary(bucket["text"])
    starts = bucket["start"].to_numpy()
    suffixes = parser.suffix_array(blocks, bucket["phrase_length"].to_numpy())
    run_offsets = parser.equal_runs(blocks, suffixes)
    row_idx = blocks.rows[suffixes]
    first_doc = bucket["first_doc"].to_numpy()[row_idx]
    is_duplicate = (
        np.repeat(
            np.minimum.reduceat(first_doc, run_offsets[:-1]), np.diff(run_offsets)
        )
        < first_doc
    )

    duplicates = np.sort(suffixes[is_duplicate])
    block_bounds = np.searchsorted(duplicates, blocks.offsets)
    matched_idx = np.flatnonzero(np.diff(block_bounds))
    shift = starts[matched_idx] - blocks.offsets[matched_idx]
    spans = {
        "entry": bucket["entry"].take(matched_idx),
        "start": (shift + duplicates[block_bounds[matched_idx]]).astype(np.int32),
        "end": (
            shift + duplicates[block_bounds[matched_idx + 1] - 1] + parser.depth
        ).astype(np.int32),
    }
    unresolved = suffixes[~is_duplicate & bucket["crowded"].to_numpy()[row_idx]]
    suffix_blocks = Cuts.of(blocks, unresolved, unresolved + parser.depth)
    anchors = bucket["anchor"].to_numpy()[suffix_blocks.row]
    unresolved_columns = _block_columns(
        bucket, suffix_blocks, starts[suffix_blocks.row] + suffix_blocks.start, anchors
    )
    return pa.concat_tables(
        map(pa.table, (unresolved_columns, spans)), promote_options="default"
    )


def _spans_per_document(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    full_entry_span = F.array(_span(F.lit(0), F.length("text")))
    spans = F.when(F.col("first_doc") < F.col("doc_id"), full_entry_span).otherwise(
        F.col("spans")
    )
    # Sorting starts and ends independently and zipping them preserves the set of covered bytes.
    starts, ends = (
        F.sort_array(F.collect_list(F.col("start") + F.col("span")[field]))
        for field in ("start", "end")
    )
    return (
        null_safe_join(
            parsed, dictionary.select("text", "first_doc", "spans"), ["text"]
        )
        .select("doc_id", "text_key", "start", F.explode(spans).alias("span"))
        .groupBy("doc_id", "text_key")
        .agg(bind(F.zip_with(starts, ends, _span), _merged).alias("spans"))
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be sorted."""

    def has_gap_before(idx: Column) -> Column:
        return F.coalesce(
            F.get(spans, idx - 1)["end"] < F.get(spans, idx)["start"], F.lit(True)
        )

    first_spans = F.filter(spans, lambda _, idx: has_gap_before(idx))
    last_spans = F.filter(spans, lambda _, idx: has_gap_before(idx + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: _span(first["start"], last["end"])
    )


def _remove_spans(spans: Column) -> Column:
    def concat_remaining_bytes(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        segments = F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        # array_join only accepts strings; the casts preserve the underlying bytes.
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    return bind(text_or_empty().cast("binary"), concat_remaining_bytes)
