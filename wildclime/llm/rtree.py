"""An R-tree over integer vectors for top-k inner product search within score windows.

Trees are bulk-loaded with Sort-Tile-Recursive, from Leutenegger et al., "STR: A Simple and
Efficient Algorithm for R-Tree Packing" (1997). Each tree indexes one task's partition of the
vectors and is serialized as a single row.
"""

import heapq
import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
TREE_COLUMNS = (
    "ids binary, labels binary, vectors binary, low binary, high binary, spans binary"
)

_UNFILLED_SCORE = LOWEST - 1
_COORDINATES = ("vectors", "low", "high")


@dataclass(frozen=True)
class Points:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class ScoreWindows:
    """Inclusive score ranges, each for the anchor at index ``anchor``.

    Points that score exactly ``low`` are included only if their id is at most ``last_id``.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    last_id: np.ndarray


@dataclass(frozen=True)
class RTree(Points):
    """Points in leaf order, with a bounding box from ``low`` to ``high`` for each node.

    Each row of ``spans`` holds a node's height and the index range of its children, or of its
    points for a leaf (height 0). The root is the last node.
    """

    low: np.ndarray
    high: np.ndarray
    spans: np.ndarray

    @classmethod
    def pack(cls, points: Points, leaf_size: int, fanout: int) -> "RTree":
        order = tile_order(points.vectors, leaf_size)
        low = high = vectors = points.vectors[order]
        levels = []
        first_child = 0
        n_nodes = 0
        capacity = leaf_size
        while not levels or len(low) > 1:
            starts = np.arange(0, len(low), capacity)
            children = first_child + np.stack(
                [starts, np.minimum(starts + capacity, len(low))], 1
            )
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            node_order = tile_order(low / 2 + high / 2, fanout)
            low, high = low[node_order], high[node_order]
            levels.append(
                (low, high, np.insert(children[node_order], 0, len(levels), axis=1))
            )
            first_child = n_nodes
            n_nodes = n_nodes + len(low)
            capacity = fanout
        nodes = map(np.concatenate, zip(*levels))
        return cls(points.ids[order], points.labels[order], vectors, *nodes)

    def to_row(self) -> dict[str, list[bytes]]:
        return {
            field.name: [getattr(self, field.name).tobytes()] for field in fields(self)
        }

    @classmethod
    def from_row(cls, row: pa.Table, dimensions: int) -> "RTree":
        raw = {field.name: row[field.name][0].as_buffer() for field in fields(cls)}
        coordinate_bytes = len(raw["vectors"]) // (len(raw["ids"]) // 8 * dimensions)

        def decode_field(name: str) -> np.ndarray:
            if name in _COORDINATES:
                return np.frombuffer(raw[name], f"i{coordinate_bytes}").reshape(
                    -1, dimensions
                )
            return np.frombuffer(raw[name], np.int64).reshape(
                (-1, 3) if name == "spans" else -1
            )

        return cls(*map(decode_field, raw))


def tile_order(points: np.ndarray, tile_size: int) -> np.ndarray:
    """Return the STR order: sort on one axis, split into slabs of whole tiles, recurse on the next.

    Only a few axes are used for high-dimensional data, so axes are ordered by descending variance.
    """

    def sort_rows(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
        n_tiles = math.ceil(len(rows) / tile_size)
        if n_tiles <= 1 or not len(axes):
            return rows
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        slab_size = tile_size * math.ceil(
            n_tiles / math.ceil(n_tiles ** (1 / len(axes)))
        )
        slabs = (
            rows[start : start + slab_size] for start in range(0, len(rows), slab_size)
        )
        return np.concatenate([sort_rows(slab, axes[1:]) for slab in slabs])

    return sort_rows(
        np.arange(len(points)), np.argsort(-points.var(axis=0), kind="stable")
    )


class TopKSearch:
    """Find the top ``k`` points per window, ordered by descending score and then ascending id.

    Points must match the anchor's label if ``same_label`` is set and differ from it otherwise; the
    anchor's own id is excluded. All windows share one best-first priority queue. Each entry pairs a
    node with the windows it may still have results for, so a node is expanded once, with one matrix
    product for all of those windows.
    """

    def __init__(
        self,
        tree: RTree,
        anchors: Points,
        windows: ScoreWindows,
        k: int,
        same_label: bool,
    ) -> None:
        self._tree = tree
        self._anchors = anchors
        self._windows = windows
        self._same_label = same_label
        score_bound = (
            np.abs(anchors.vectors).sum(1, np.float64).max()
            * np.abs(tree.vectors).max()
        )
        # float64 multiplication is much faster, and exact as long as all sums fit in 53 bits.
        self._vectors = anchors.vectors.astype(
            np.float64 if score_bound < 2**53 else np.int64
        )
        self._scores = np.full((len(windows.anchor), k), _UNFILLED_SCORE)
        self._ids = np.full_like(self._scores, HIGHEST)
        self._queue: list[tuple[int, int, np.ndarray, np.ndarray]] = []

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the window index, point id and score of each result."""
        root = len(self._tree.spans) - 1
        self._offer(root, root + 1, np.arange(len(self._scores)))
        while self._queue:
            _, node, windows, upper_bounds = heapq.heappop(self._queue)
            if len(windows := windows[upper_bounds >= self._floor(windows)]):
                height, start, end = self._tree.spans[node]
                (self._offer if height else self._score)(start, end, windows)
        filled = self._scores != _UNFILLED_SCORE
        return np.nonzero(filled)[0], self._ids[filled], self._scores[filled]

    def _floor(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's minimum qualifying score. Ties with the kth are broken by id."""
        return np.maximum(self._windows.low[windows], self._scores[windows, -1])

    def _offer(self, start: int, end: int, windows: np.ndarray) -> None:
        """Enqueue the nodes whose score bounds can still yield a result.

        Each coordinate's minimum and maximum contributions lie on opposite bounding box faces.
        """
        anchors, inverse = np.unique(self._windows.anchor[windows], return_inverse=True)
        by_sign = np.hstack(
            [clip(self._vectors[anchors], 0) for clip in (np.maximum, np.minimum)]
        )
        low = self._tree.low[start:end]
        high = self._tree.high[start:end]
        min_scores = _clipped_inner_products(by_sign, np.hstack([low, high]))[inverse]
        max_scores = _clipped_inner_products(by_sign, np.hstack([high, low]))[inverse]
        upper_bounds = np.minimum(max_scores, self._windows.high[windows, None])
        viable = upper_bounds >= np.maximum(min_scores, self._floor(windows)[:, None])
        for child in np.flatnonzero(viable.any(axis=0)):
            mask = viable[:, child]
            bounds = upper_bounds[mask, child]
            heapq.heappush(
                self._queue, (-int(bounds.max()), start + child, windows[mask], bounds)
            )

    def _score(self, start: int, end: int, windows: np.ndarray) -> None:
        anchors, inverse = np.unique(self._windows.anchor[windows], return_inverse=True)
        scores = _clipped_inner_products(
            self._vectors[anchors], self._tree.vectors[start:end]
        )[inverse]
        in_range = (scores >= self._floor(windows)[:, None]) & (
            scores <= self._windows.high[windows, None]
        )
        rows, points = np.divmod(np.flatnonzero(in_range), end - start)
        scores = scores[rows, points]
        anchors = anchors[inverse[rows]]
        windows = windows[rows]
        ids = self._tree.ids[start + points]
        labels = self._tree.labels[start + points]
        eligible = (labels == self._anchors.labels[anchors]) == self._same_label
        beats_kth = (scores > self._scores[windows, -1]) | (
            ids < self._ids[windows, -1]
        )
        in_window = (scores > self._windows.low[windows]) | (
            ids <= self._windows.last_id[windows]
        )
        mask = eligible & beats_kth & in_window & (ids != self._anchors.ids[anchors])
        self._admit(windows[mask], scores[mask], ids[mask])

    def _admit(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        affected = np.unique(windows)
        k = self._scores.shape[1]
        windows = np.append(windows, np.repeat(affected, k))
        scores = np.append(scores, self._scores[affected])
        ids = np.append(ids, self._ids[affected])
        order = np.lexsort((ids, ~scores, windows))
        top_k = order[np.searchsorted(windows[order], affected)[:, None] + np.arange(k)]
        self._scores[affected], self._ids[affected] = scores[top_k], ids[top_k]


def _clipped_inner_products(anchors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clipped to the range `LOWEST` to `HIGHEST`.

    Clipping is monotonic, so a node's score bounds still hold for its points. Only vectors whose
    sums could overflow are recomputed with Python's arbitrary-precision integers.
    """
    products = (anchors @ points.T.astype(anchors.dtype)).astype(np.int64)
    if anchors.dtype == np.int64:
        may_overflow = (
            np.abs(anchors, dtype=np.float64) @ np.abs(points.T, dtype=np.float64)
            >= 2.0**62
        )
        rows = may_overflow.any(axis=1)
        columns = may_overflow.any(axis=0)
        exact = anchors[rows].astype(object) @ points[columns].T.astype(object)
        products[np.ix_(rows, columns)] = np.clip(exact, LOWEST, HIGHEST)
    return products
