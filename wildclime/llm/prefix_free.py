"""Prefix-free parsing and suffix array construction over batches of bytes.

The parse follows Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A trigger
is a window whose rolling hash is divisible by a modulus, and a phrase runs from one trigger
through the next. No phrase suffix longer than a trigger can be a proper prefix of another. Text
suffixes can therefore be sorted by the remainder of their phrase, with ties broken by the
following suffix of the parse.

Finding repeats of ``depth`` bytes only requires sorting by the first ``depth`` bytes, so parse
suffixes are truncated at that depth and shorter text suffixes are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wildclime.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)


class Cuts(NamedTuple):
    """Slices of a `Ragged`, each with its source ``row``, ``start`` within that row, and bytes."""

    row: np.ndarray
    start: np.ndarray
    text: Ragged

    @classmethod
    def of(cls, texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> "Cuts":
        """Build slices from start and end offsets into ``texts.values``."""
        row = texts.row_at(starts)
        text = Ragged.cut(texts.values, starts, ends - starts)
        return cls(row, starts - texts.offsets[row], text)


def rolling_hashes(data: np.ndarray, width: int, dtype: type = np.uint32) -> np.ndarray:
    """Compute the Karp-Rabin hash of every sliding window in ``O(log(width))`` passes."""

    def power(exponent: int) -> np.integer:
        return dtype(pow(GOLDEN_RATIO_64, exponent, np.iinfo(dtype).max + 1))

    byte_hashes = (data + dtype(1)) * power(1)
    hashes, current_width = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-current_width] * power(current_width) + hashes[current_width:]
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * power(1) + byte_hashes[current_width:]
            current_width += 1
    return hashes


def _sliding_extreme(reducer: Callable, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def _split_long_intervals(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split intervals longer than ``max_length`` and return all resulting starts and ends."""
    counts = -(-(ends - starts) // max_length)
    starts = np.repeat(starts, counts) + concat_ranges(0, counts) * max_length
    return starts, np.minimum(starts + max_length, np.repeat(ends, counts))


def _ranks(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the dense rank of each zero-padded slice. ``data`` must cover the padded length."""
    width = lengths.max(initial=1)
    padded = sliding_window_view(data, width)[starts]
    padded *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return np.unique(padded.view(f"S{width}").ravel(), return_inverse=True)[1]


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser whose phrases are ``modulus`` bytes long on average."""

    depth: int
    trigger_bytes: int
    modulus: int

    @property
    def anchor_bytes(self) -> int:
        return self.depth // 2

    @property
    def anchor_choices(self) -> int:
        """Number of possible anchor positions in a window of ``depth`` bytes."""
        return self.depth - self.anchor_bytes + 1

    def anchors(self, texts: Ragged) -> np.ndarray:
        """Return the offsets of the anchors (minimizers) in ``texts.values``.

        An anchor is a substring with the minimum hash in some window of ``depth`` bytes. Equal
        windows have equal anchors regardless of their position.
        """
        if len(texts.values) < self.depth:
            return np.empty(0, np.int64)
        hashes, min_hashes = self._lowest_hashes(texts, np.uint32)
        padded = np.pad(min_hashes, self.anchor_choices - 1)
        return np.flatnonzero(
            hashes == _sliding_extreme(np.maximum, padded, self.anchor_choices)
        )

    def passages(self, texts: Ragged, anchor_offsets: np.ndarray) -> Cuts:
        """Merge the ``depth``-byte windows containing the given anchors. Offsets must be sorted."""
        row = texts.row_at(anchor_offsets)
        starts = np.maximum(
            anchor_offsets - self.anchor_choices + 1, texts.offsets[row]
        )
        ends = np.minimum(anchor_offsets + self.depth, texts.offsets[row + 1])
        is_boundary = np.ones(len(anchor_offsets) + 1, bool)
        is_boundary[1:-1] = starts[1:] >= ends[:-1]
        return Cuts.of(texts, starts[is_boundary[:-1]], ends[is_boundary[1:]])

    def parse(self, texts: Ragged) -> tuple[Cuts, np.ndarray]:
        """Return each phrase with the trailing context its suffixes need, and the phrase lengths.

        Every window of ``depth`` bytes falls in exactly one entry. Unusually long phrases are split
        into several entries, so periodic text, which has no triggers, produces duplicate entries.
        """
        hashes = rolling_hashes(texts.values, self.trigger_bytes)
        triggers = np.flatnonzero((hashes >> 16) % self.modulus == 0)
        within_row = (
            triggers + self.trigger_bytes <= texts.offsets[texts.row_at(triggers) + 1]
        )
        boundaries = np.union1d(triggers[within_row], texts.offsets)
        starts, next_starts = _split_long_intervals(
            boundaries[:-1], boundaries[1:], 4 * self.modulus
        )
        ends = np.minimum(
            next_starts + self.depth - 1, texts.offsets[texts.row_at(starts) + 1]
        )
        phrase_ends = (
            boundaries[np.searchsorted(boundaries, starts, "right")]
            + self.trigger_bytes
        )
        valid = ends - starts >= self.depth
        entries = Cuts.of(texts, starts[valid], ends[valid])
        return entries, (np.minimum(phrase_ends, ends) - starts)[valid]

    def blocks(self, entries: Ragged) -> tuple[Cuts, np.ndarray]:
        """Return blocks of consecutive suffixes that share an anchor hash, and each block's hash.

        Suffixes with different anchor hashes cannot be equal, so blocks can be partitioned by hash
        and sorted independently. A 64-bit hash keeps collisions rare even with a trillion blocks.
        All suffixes in a block overlap or are adjacent.
        """
        min_hashes = self._lowest_hashes(entries, np.uint64)[1]
        runs = run_offsets(min_hashes)
        valid = min_hashes[runs[:-1]] > 0
        starts, ends = _split_long_intervals(
            runs[:-1][valid], runs[1:][valid], self.anchor_choices
        )
        return Cuts.of(entries, starts, ends + self.depth - 1), min_hashes[starts]

    def suffix_array(self, blocks: Ragged, phrase_lengths: np.ndarray) -> np.ndarray:
        """Return suffix offsets into ``blocks.values``, sorted by the first ``depth`` bytes.

        A block is the remainder of a phrase followed by a suffix of the parse. The suffixes of each
        distinct phrase are ranked once, as are those of the parse. The two ranks form a composite
        sort key.
        """
        data = np.pad(blocks.values, (0, 2 * self.depth))
        starts = blocks.offsets[:-1]
        counts = blocks.lengths - self.depth + 1
        lengths = np.minimum(phrase_lengths, blocks.lengths)

        phrase_keys = _ranks(data, starts, lengths) * 2 * self.depth + lengths
        _, first_idx, phrase_ids = np.unique(
            phrase_keys, return_index=True, return_inverse=True
        )
        max_counts = np.zeros(len(first_idx), np.int64)
        np.maximum.at(max_counts, phrase_ids, counts)
        suffix_lengths = np.minimum(
            np.repeat(lengths[first_idx], max_counts) - concat_ranges(0, max_counts),
            self.depth,
        )
        dictionary_rank = _ranks(
            data, concat_ranges(starts[first_idx], max_counts), suffix_lengths
        )
        parse_rank = _ranks(data, starts + lengths, blocks.lengths - lengths)

        suffix_rank = dictionary_rank[
            concat_ranges(lengths_to_offsets(max_counts)[phrase_ids], counts)
        ]
        order = np.argsort(suffix_rank * len(blocks) + np.repeat(parse_rank, counts))
        return concat_ranges(starts, counts)[order]

    def equal_runs(self, blocks: Ragged, suffix_array: np.ndarray) -> np.ndarray:
        """Return the offsets of suffix array intervals that share a ``depth``-byte prefix."""
        data = np.pad(blocks.values, (0, self.depth))
        prefixes = sliding_window_view(data, self.depth)[suffix_array]
        return run_offsets(prefixes.view(f"S{self.depth}").ravel())

    def _lowest_hashes(
        self, texts: Ragged, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all candidate anchor hashes and each window's minimum (0 for short suffixes)."""
        hashes = rolling_hashes(texts.values, self.anchor_bytes, dtype) | 1
        min_hashes = _sliding_extreme(np.minimum, hashes, self.anchor_choices)
        counts = np.minimum(texts.lengths, self.depth - 1)
        short_suffixes = concat_ranges(texts.offsets[1:] - counts, counts)
        min_hashes[short_suffixes[short_suffixes < len(min_hashes)]] = 0
        return hashes, min_hashes
