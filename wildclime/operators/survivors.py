"""Deduplicate rows by key, keeping the first or last in input order.

These functions use aggregations, so hot keys are reduced map-side before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[str | Column]


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_func: Callable[..., Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in keys]
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = rows.groupBy(*keys)
    if len(order) == 1:
        # Avoiding structs allows hash instead of sort aggregation for numeric and date columns.
        return groups.agg(
            *(agg_func(column, order[0]).alias(column) for column in value_cols),
            *extra_aggs
        )
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_survivor")
    return groups.agg(selected_row, *extra_aggs).select(
        *keys, "_survivor.*", *aggregates
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return the first row per key in ``order``, with ``aggregates`` over all the key's rows."""
    return _deduplicate(rows, keys, order, F.min_by, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return the last row per key in ``order``, with ``aggregates`` over all the key's rows."""
    return _deduplicate(rows, keys, order, F.max_by, aggregates)
