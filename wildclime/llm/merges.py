"""Vectorized byte-pair encoding (BPE) merges over batches of short sequences."""

import numpy as np

from wildclime.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
)

_NO_MERGE = np.iinfo(np.int32).max
# Each distinct merge takes one pass, so long sequences are split into chunks of about this size.
_CHUNK_SIZE = 256
# Number of symbols trial-merged on each side of a split point to align it with a token boundary.
_CHUNK_MARGIN = 32


class MergeTable:
    """Ranked BPE rules: rule ``n`` merges token ids ``left[n]`` and ``right[n]`` to ``merged[n]``.

    A merge must rank after the merges that produce its inputs, as it does in a trained vocabulary.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        ranks = np.arange(len(merged), dtype=np.int32)
        token_ranks = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(token_ranks, merged, ranks)
        if np.any(np.maximum(token_ranks[left], token_ranks[right]) >= ranks):
            raise ValueError("a merge ranks before one that makes its parts")
        widths = [1] * len(token_ranks)
        for left_id, right_id, merged_id in zip(
            left.tolist(), right.tolist(), merged.tolist()
        ):
            widths[merged_id] = widths[left_id] + widths[right_id]
        self._merged = merged
        self._widths = np.array(widths, np.int32)
        self._slot_bits = len(merged).bit_length() + 2
        self._pairs = np.full(1 << self._slot_bits, -1)
        self._ranks = np.full(1 << self._slot_bits, _NO_MERGE, np.int32)
        pairs, slots = self._hashed(left, right)
        while len(pairs):
            is_free = self._pairs[slots] < 0
            self._pairs[slots[is_free]] = pairs[is_free]
            inserted = self._pairs[slots] == pairs
            self._ranks[slots[inserted]] = ranks[inserted]
            pairs = pairs[~inserted]
            slots = slots[~inserted] - 1
            ranks = ranks[~inserted]

    def apply(self, sequences: Ragged) -> Ragged:
        """Apply merges until no mergeable pair remains. Every sequence must be non-empty."""
        is_long = sequences.lengths >= 2 * _CHUNK_SIZE
        if not is_long.any():
            return self._together(sequences)
        short_idx = np.flatnonzero(~is_long)
        long_idx = np.flatnonzero(is_long)
        merged = [
            self._together(sequences.take(short_idx)),
            self._in_pieces(sequences.take(long_idx)),
        ]
        return Ragged.stack(merged).take(np.argsort(np.append(short_idx, long_idx)))

    def _in_pieces(self, sequences: Ragged) -> Ragged:
        """Merge long sequences in chunks, giving the same result as merging them whole.

        A chunk boundary is valid if re-merging the symbols of its two adjacent tokens in isolation
        reproduces those tokens. An invalid boundary is dropped along with a growing number of the
        following ones on each retry, since periodic text propagates the mismatch.
        """
        boundaries = self._likely_seams(sequences)
        drop_span = 1
        while True:
            chunk_offsets = np.union1d(sequences.offsets, boundaries)
            chunks = self._together(Ragged(sequences.values, chunk_offsets))
            right_idx = chunks.offsets[np.searchsorted(chunk_offsets, boundaries)]
            left_len, right_len = (
                self._widths[chunks.values[idx]] for idx in (right_idx - 1, right_idx)
            )
            remerged = self._together(
                Ragged.cut(
                    sequences.values, boundaries - left_len, left_len + right_len
                )
            )
            is_invalid = (
                remerged.values[remerged.offsets[:-1]] != chunks.values[right_idx - 1]
            )
            if not is_invalid.any():
                return chunks.joined(np.searchsorted(chunk_offsets, sequences.offsets))
            indices = np.arange(len(boundaries))
            last_invalid = np.maximum.accumulate(
                np.where(is_invalid, indices, -drop_span)
            )
            boundaries = boundaries[indices - last_invalid >= drop_span]
            drop_span = 2 * drop_span

    def _likely_seams(self, sequences: Ragged) -> np.ndarray:
        counts = sequences.lengths // _CHUNK_SIZE - 1
        splits = (
            np.repeat(sequences.offsets[:-1], counts)
            + concat_ranges(1, counts) * _CHUNK_SIZE
        )
        windows = Ragged.cut(
            sequences.values,
            splits - _CHUNK_MARGIN,
            np.full(len(splits), 2 * _CHUNK_MARGIN),
        )
        token_ends = np.cumsum(self._widths[self._together(windows).values])
        midpoints = windows.offsets[:-1] + _CHUNK_MARGIN
        return splits + token_ends[np.searchsorted(token_ends, midpoints)] - midpoints

    def _together(self, sequences: Ragged) -> Ragged:
        """Repeatedly merge all occurrences of each sequence's lowest-ranked pair.

        Finished sequences are removed from the working arrays, and only pairs adjacent to a merge
        are looked up again.
        """
        symbols = sequences.values.astype(np.int32)
        lengths = sequences.lengths
        active_ids = np.arange(len(sequences))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        finished = [Ragged(symbols[:0], lengths_to_offsets([]))]
        finished_ids = [active_ids[:0]]
        while len(active_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            finished.append(
                Ragged(symbols[~keep_mask], lengths_to_offsets(lengths[done]))
            )
            finished_ids.append(active_ids[done])

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = symbols[merge_idx + 1] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = self._rank(
                symbols[merge_idx], symbols.take(merge_idx + 2, mode="wrap")
            )
            ranks[merge_idx - 1] = self._rank(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)[~done]
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            active_ids = active_ids[~done]
        return Ragged.stack(finished).take(
            np.argsort(np.concatenate(finished_ids), kind="stable")
        )

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.int64) << 32 | right
        return pairs, (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._slot_bits)
        ).view(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up pair ranks by linear probing downwards until a slot matches or is empty."""
        pairs, slots = self._hashed(left, right)
        stored_pairs = self._pairs[slots]
        pending = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(pending):
            slots[pending] -= 1
            stored_pairs = self._pairs[slots[pending]]
            pending = pending[(stored_pairs != pairs[pending]) & (stored_pairs >= 0)]
        return self._ranks[slots]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting on the left."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    if not is_consecutive.any():
        return positions
    run_start = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_start) % 2 == 0]
