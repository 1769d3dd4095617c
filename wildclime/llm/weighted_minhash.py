"""Weighted MinHash signatures and exact weighted Jaccard similarity for word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wildclime.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    SpanHasher,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from wildclime.llm.words import WordHasher

# Weights are stored in single precision, so threshold comparisons allow for this rounding error.
TOLERANCE = 1e-6
_SAMPLING_BLOCK = 256


class Shingler:
    """Hashes texts into shingles of ``words`` consecutive words.

    A shorter text produces a single shingle, provided it has at least one word.
    """

    def __init__(self, words: int) -> None:
        self._words = words
        self._hash_words = WordHasher()
        self._hash_spans = SpanHasher()

    def __call__(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the distinct shingles of each text and their frequencies within that text."""
        words = self._hash_words(texts)
        counts = np.maximum(words.lengths - self._words + 1, words.lengths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = starts + np.repeat(np.minimum(words.lengths, self._words), counts)
        shingles = Ragged(
            self._hash_spans(words.values, starts, ends), lengths_to_offsets(counts)
        )

        dedup_keys = shingles.values + shingles.rows.view(np.uint64)
        order = np.argsort(dedup_keys)
        runs = run_offsets(dedup_keys[order])
        freqs = np.zeros(len(order), np.int64)
        freqs[order[runs[:-1]]] = np.diff(runs)
        unique_idx = np.flatnonzero(freqs)
        return (
            Ragged(
                shingles.values[unique_idx],
                np.searchsorted(unique_idx, shingles.offsets),
            ),
            freqs[unique_idx],
        )


def consistent_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return the hashes of ``num_samples`` consistent samples from a non-empty weighted set.

    Two sets produce the same sample with probability equal to their weighted Jaccard similarity.
    The algorithm and notation follow Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
    Sketching" (2010). Random draws are derived from each key's hash, so no shared table is needed.
    """
    sample_idx = np.arange(num_samples)
    seeds = mix64(sample_idx + 1)[:, None]
    min_log_a = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(keys), _SAMPLING_BLOCK):
        block = slice(start, start + _SAMPLING_BLOCK)
        bits = mix64(seeds ^ keys[block].view(np.uint64))
        uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
        r = -np.log(uniform[:, 0::4] * uniform[:, 1::4])
        c = -np.log(uniform[:, 2::4] * uniform[:, 3::4])
        beta = (bits * GOLDEN_RATIO_64 >> 48).astype(np.uint16) * np.float32(2**-16)
        t = np.floor(np.log(weights[block]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = sample_idx, log_a.argmin(axis=1)
        is_lower = log_a[min_idx] < min_log_a
        min_log_a[is_lower] = log_a[min_idx][is_lower]
        samples[is_lower] = (
            bits[min_idx] + t[min_idx].astype(np.int64).view(np.uint64)
        )[is_lower]
    return mix64(samples)


def find_spanning_edges(
    keys: Ragged,
    weights: np.ndarray,
    total_weights: np.ndarray,
    labels: np.ndarray,
    probes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Compare the sets at ``probes`` with all others and yield pairs of component labels to merge.

    ``total_weights`` may include the weights of keys that occur in no other set. Sets already in
    the same component are not compared, so there are fewer edges than sets.
    """
    unique_keys, columns = np.unique(keys.values, return_inverse=True)
    max_overlap = Ragged(weights, keys.offsets).sums()
    labels, is_pending = labels.copy(), np.ones(len(keys), bool)
    for probe in probes:
        is_pending[probe] = False
        required_overlap = (
            (total_weights + total_weights[probe])
            * (threshold - TOLERANCE)
            / (1 + threshold - TOLERANCE)
        )
        can_match = np.minimum(max_overlap, max_overlap[probe]) >= required_overlap
        candidates = np.flatnonzero(is_pending & can_match & (labels != labels[probe]))
        if not len(candidates):
            continue
        probe_slice = slice(*keys.offsets[probe : probe + 2])
        probe_vector = np.zeros(len(unique_keys), weights.dtype)
        probe_vector[columns[probe_slice]] = weights[probe_slice]
        lengths = keys.lengths[candidates]
        key_idx = concat_ranges(keys.offsets[candidates], lengths)
        min_weights = np.minimum(probe_vector[columns[key_idx]], weights[key_idx])
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(lengths)[:-1], dtype=np.float64
        )
        matched_labels = np.unique(
            labels[candidates[overlap >= required_overlap[candidates]]]
        )
        yield from ((labels[probe], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[probe]
