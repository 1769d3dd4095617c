"""Reach a row cap by processing growing prefixes of a source instead of the full dataset."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Initial prefix size, as a multiple of the cap.
_HEAD_START = 8
# limit() collects its rows in one task, so larger prefixes use an approximate cutoff.
_LARGEST_LIMIT = 100_000
_ACCURACY = 100_000


def scan_until_filled[T](
    source: DataFrame,
    position: str,
    cap: int | None,
    attempt: Callable[[DataFrame], tuple[T, int]],
) -> T:
    """Return the result of the first ``attempt`` to find ``cap`` rows, falling back to a full scan.

    Each attempt receives a longer prefix of ``source`` by ``position`` and returns its result and
    the number of rows found. With first-write-wins semantics, later rows cannot change a prefix's
    output, so the result matches a full scan. The prefix at least doubles each time, so the total
    cost is at most twice that of the last attempt. It grows faster when fewer rows are found.
    """
    if cap is not None:
        prefix_size = _HEAD_START * max(cap, 1)
        total = source.count()
        while 2 * prefix_size <= total:
            cutoff = _approx_position_at_row(
                source.select(position), prefix_size, total
            )
            result, rows_found = attempt(source.where(F.col(position) <= cutoff))
            if rows_found >= cap:
                return result
            prefix_size *= max(2, math.ceil(cap / max(rows_found, 1)))
    return attempt(source)[0]


def _approx_position_at_row(positions: DataFrame, row_number: int, total: int) -> int:
    (position,) = positions.columns
    if row_number <= _LARGEST_LIMIT:
        return (
            positions.orderBy(position)
            .limit(row_number)
            .agg(F.max(position))
            .first()[0]
        )
    return positions.agg(
        F.percentile_approx(position, row_number / total, _ACCURACY)
    ).first()[0]
