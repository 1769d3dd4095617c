"""Executor-side functions for `itemset_counting`: tokenize, count n-grams and aggregate counts.

A corpus has nearly as many distinct phrases as words, so counters are packed for the shuffle: each
row holds newline-terminated phrases for one language and bucket, with parallel arrays of their
counts and start steps.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from wildclime.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    Ragged,
    mix64,
    lengths_to_offsets,
    run_offsets,
)

NEVER = 255
SLICES = (
    "shard int, lang string, vocabulary binary, hashes binary, tokens binary, own int"
)
PACKS = "lang string, bucket long, phrases binary, counts binary, openings binary"
TALLIES = f"{PACKS}, phrase string, words int, opened int, count long, cell long"

# Segment delimiters: a phrase never spans one of these characters.
_BREAKS = ".,;:!?\n\x0b\x0c\r"
_NORMAL_FORM = bytes.maketrans(
    f"{ascii_uppercase}\t{_BREAKS}".encode(),
    f"{ascii_lowercase} {'\n' * len(_BREAKS)}".encode(),
)
_GAP = re.compile(rb"[ \n]")
_SLICE_BYTES, _BUFFER_BYTES = 4 << 20, 32 << 20
_PACK_PHRASES = 1 << 15


def split_texts(max_words: int, batches: Batches) -> Batches:
    """Tokenize ``(shard, lang, text)`` rows into `SLICES` rows that every scan can reuse."""
    for table in _coalesce_batches(batches):
        texts = defaultdict(list)
        for shard, lang, text in zip(*table.to_pydict().values()):
            texts[shard, lang].append(text)
        for (shard, lang), parts in texts.items():
            for text, owned_bytes in _iter_overlapping_slices(
                b"\n".join(parts).translate(_NORMAL_FORM), max_words
            ):
                if row := _tokenize_slice(text, owned_bytes):
                    columns = {
                        name: [value] for name, value in {"lang": lang, **row}.items()
                    }
                    yield pa.record_batch({"shard": np.int32([shard]), **columns})


def scan(
    known: Broadcast, openings: range, max_words: int, buckets: int, batches: Batches
) -> Batches:
    """Count phrases whose counters started at a step in ``openings``, yielding `PACKS` rows."""
    for packed in _coalesce_batches(
        _count_phrases(known.value, openings, max_words, buckets, batches)
    ):
        packed = packed.sort_by([("lang", "ascending"), ("bucket", "ascending")])
        lang_ids = packed["lang"].combine_chunks().dictionary_encode().indices
        group_offsets = run_offsets(lang_ids.to_numpy(), packed["bucket"].to_numpy())
        merged = packed.select(["lang", "bucket"]).take(group_offsets[:-1])
        for name in packed.column_names[2:]:
            concatenated = Ragged.from_binary(packed[name]).joined(group_offsets)
            merged = merged.append_column(name, concatenated.to_binary())
        yield from merged.to_batches()


def _count_phrases(
    cell_steps: np.ndarray,
    openings: range,
    max_words: int,
    buckets: int,
    batches: Batches,
) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        tokens = np.frombuffer(row["tokens"], np.int32)
        n_owned = row["own"]
        words = tokens >> 1
        ends_segment = tokens & 1 == 1
        vocabulary = _split_keep_delimiter(row["vocabulary"], " ")
        hashes = word_hashes = mix64(np.frombuffer(row["hashes"], np.uint32))[words]
        opened = np.zeros(len(words), np.uint8)
        if 0 in openings:
            empty_phrase = Ragged.from_binary(pa.array(["\n"]))
            yield _pack_counts(
                row["lang"],
                np.int64([0]),
                empty_phrase,
                np.int64([n_owned]),
                opened[:1],
            )
        for length in range(1, max_words + 1):
            starts = np.flatnonzero(
                (opened[:n_owned] >= openings.start)
                & (opened[:n_owned] < openings.stop)
            )
            if len(starts):
                starts, counts = _count_distinct_phrases(starts, hashes, words, length)
                phrases = _decode_phrases(
                    vocabulary, words[starts[:, None] + np.arange(length)]
                )
                bucket_ids = _scale_hashes(hashes[starts], buckets)
                yield _pack_counts(
                    row["lang"], bucket_ids, phrases, counts, opened[starts]
                )
            if length < max_words:
                # A cell set by a hash collision applies only once this phrase's counter starts.
                frequent_since = np.maximum(
                    cell_steps[_scale_hashes(hashes, len(cell_steps))], opened
                )
                opened = np.maximum(frequent_since[:-1], frequent_since[1:])
                opened[ends_segment[: len(opened)]] = NEVER
                hashes = _extend_hashes(hashes[:-1], word_hashes[length:])


def tally(packed: pa.Table, closing_step: int, min_count: int, cells: int) -> pa.Table:
    """Aggregate the partial counts for one language and bucket into `TALLIES` rows.

    Counters that started after ``closing_step`` are repacked. Each phrase that has reached
    ``min_count`` is also emitted as a separate row, as is the empty phrase.
    """
    lang = packed["lang"][0].as_py()
    bucket = packed["bucket"][0].as_py()
    encoded = _split_keep_delimiter(
        Ragged.from_binary(packed["phrases"]).values, "\n"
    ).dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    phrases = encoded.dictionary
    counts = np.zeros(len(phrases), np.int64)
    opened = np.zeros(len(phrases), np.uint8)
    np.add.at(counts, phrase_ids, Ragged.from_binary(packed["counts"], np.int64).values)
    opened[phrase_ids] = Ragged.from_binary(packed["openings"]).values

    active = np.flatnonzero(opened > closing_step)
    active_counters = (
        Ragged.from_binary(phrases.take(active)),
        counts[active],
        opened[active],
    )
    frequent_ids = np.flatnonzero(
        (counts >= min_count) | (pc.binary_length(phrases).to_numpy() == 1)
    )
    texts = pc.binary_slice(phrases.take(frequent_ids), 0, -1)
    words = [text.split() for text in texts.to_pylist()]
    frequent = {
        "lang": pa.repeat(lang, len(frequent_ids)),
        "phrase": texts.cast(pa.string()),
        "words": np.int32(list(map(len, words))),
        "opened": opened[frequent_ids].astype(np.int32),
        "count": counts[frequent_ids],
        "cell": _scale_hashes(_phrase_hashes(words), cells),
    }
    parts = _pack_counts(lang, np.full(len(active), bucket), *active_counters), frequent
    return pa.concat_tables(map(pa.table, parts), promote_options="default")


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_overlapping_slices(
    text: bytes, max_words: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each slice, extended to complete its last phrases, and its length without overlap."""
    overlap = re.compile(rb"(?:[ \n]++[^ \n]++){0,%d}" % (max_words - 1))
    start = 0
    while start < len(text):
        separator = _GAP.search(text, start + _SLICE_BYTES)
        end = separator.start() if separator else len(text)
        yield np.frombuffer(text, np.uint8)[
            start : overlap.match(text, end).end()
        ], end - start
        start = end


def _tokenize_slice(text: np.ndarray, owned_bytes: int) -> dict | None:
    """Dictionary-encode a slice, or return None if no word starts before the overlap.

    Each token is ``2 * word_id``, with the low bit set before a segment delimiter. Only the first
    ``own`` tokens, which precede the overlap, can start a phrase.
    """
    is_delimiter = text == ord("\n")
    in_word = ~is_delimiter & (text != ord(" "))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    if not (n_owned := np.searchsorted(starts, owned_bytes)):
        return None
    words = (
        Ragged(text[in_word], lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    vocabulary = words.dictionary.to_pylist()
    tokens = 2 * words.indices.to_numpy()
    segment_ends = np.searchsorted(starts, np.flatnonzero(is_delimiter)) - 1
    tokens[segment_ends[segment_ends >= 0]] |= 1
    return {
        "vocabulary": b" ".join(vocabulary) + b" ",
        "hashes": _checksums(vocabulary).tobytes(),
        "tokens": tokens.tobytes(),
        "own": np.int32(n_owned),
    }


def _count_distinct_phrases(
    starts: np.ndarray, hashes: np.ndarray, words: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the count for each distinct phrase, in hash order.

    Phrases are compared by word id, so a hash collision at worst splits a count across entries.
    """
    bits = len(words).bit_length()
    starts = (
        np.sort(hashes[starts] >> bits << bits | starts.view(np.uint64))
        & (1 << bits) - 1
    ).view(np.int64)
    group_offsets = run_offsets(*(words[starts + offset] for offset in range(length)))
    return starts[group_offsets[:-1]], np.diff(group_offsets)


def _decode_phrases(vocabulary: pa.Array, words: np.ndarray) -> Ragged:
    decoded_words = Ragged.from_binary(vocabulary.take(words.ravel()))
    phrases = Ragged(
        decoded_words.values.copy(), decoded_words.offsets[:: words.shape[1]]
    )
    phrases.values[phrases.offsets[1:] - 1] = ord("\n")
    return phrases


def _pack_counts(
    lang: str,
    buckets: np.ndarray,
    phrases: Ragged,
    counts: np.ndarray,
    opened: np.ndarray,
) -> pa.RecordBatch:
    offsets = np.union1d(
        run_offsets(buckets), np.arange(0, len(buckets), _PACK_PHRASES)
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(offsets) - 1),
            "bucket": buckets[offsets[:-1]],
            "phrases": phrases.joined(offsets).to_binary(),
            "counts": Ragged(counts, offsets).to_binary(),
            "openings": Ragged(opened, offsets).to_binary(),
        }
    )


def _split_keep_delimiter(data: bytes | np.ndarray, delimiter: str) -> pa.Array:
    """Split a buffer on ``delimiter``, keeping the delimiter at the end of each item."""
    values = np.frombuffer(data, np.uint8)
    return Ragged(
        values, np.append(0, np.flatnonzero(values == ord(delimiter)) + 1)
    ).to_binary()


def _checksums(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32)


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return hashes * GOLDEN_RATIO_64 + word_hashes


def _phrase_hashes(phrases: list[list[bytes]]) -> np.ndarray:
    word_hashes = Ragged(
        mix64(_checksums(word for phrase in phrases for word in phrase)),
        lengths_to_offsets(np.int64(list(map(len, phrases)))),
    )
    hashes = np.zeros(len(phrases), np.uint64)
    for length in set(word_hashes.lengths) - {0}:
        rows = np.flatnonzero(word_hashes.lengths == length)
        hashes[rows] = reduce(
            _extend_hashes, word_hashes.take(rows).values.reshape(-1, length).T
        )
    return hashes


def _scale_hashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map hashes to the range ``[0, count)``, preserving their sort order."""
    return ((hashes >> 32) * count >> 32).view(np.int64)
