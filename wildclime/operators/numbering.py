"""Scalable row numbering, running totals and ordered limits."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildclime.scratch import materialize, materialize_with_metrics

# With up to this many partitions, row counts are observed during the write, which saves a job.
_WATCHED_PARTITIONS = 16
# limit() moves all its rows into a single task, so larger limits use row numbering instead.
_LARGEST_LIMIT = 10_000


@dataclass(frozen=True)
class Numbered:
    """``count`` materialized rows, numbered consecutively from ``start``."""

    rows: DataFrame
    start: int
    count: int

    def shifted(self, offset: int) -> "Numbered":
        number_col = self.rows.columns[0]
        rows = self.rows.withColumn(number_col, F.col(number_col) + offset)
        return Numbered(rows, self.start + offset, self.count)


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> Numbered:
    """Prepend a column of consecutive row numbers in ``order``, which must have no ties.

    An unpartitioned window would send every row through a single task. Instead, rows are
    range-partitioned and numbered within each partition. Only the partition sizes are collected,
    to offset each partition's numbers by the row count of the preceding partitions.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observed_parts = range(
        num_partitions if num_partitions <= _WATCHED_PARTITIONS else 0
    )
    partitioned, metrics = materialize_with_metrics(
        rows.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_at": local_index}
        ),
        count=F.count("*"),
        last_part=F.max("_part"),
        **{
            f"part_{part}": F.count_if(F.col("_part") == part)
            for part in observed_parts
        },
    )
    sizes, preceding_parts = {
        part: metrics[f"part_{part}"] for part in observed_parts
    }, range(metrics["last_part"] or 0)
    if len(preceding_parts) > len(sizes):
        sizes = dict(partitioned.groupBy("_part").count().collect())
    offsets = list(
        accumulate((sizes.get(part, 0) for part in preceding_parts), initial=start)
    )
    row_number = _partition_offset(offsets) + F.col("_at")
    return Numbered(
        partitioned.select(row_number.alias(output_col), *rows.columns),
        start,
        metrics["count"],
    )


def running_total(
    rows: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_col`` in ``order``, which must have no ties."""
    partitioned = materialize(
        rows.orderBy(*order).withColumn("_part", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_part").sum(value_col).collect())
    preceding_parts = range(max(totals, default=0))
    offsets = list(
        accumulate((totals.get(part, 0) for part in preceding_parts), initial=0)
    )
    local_sum = F.sum(value_col).over(Window.partitionBy("_part").orderBy(*order))
    return partitioned.withColumn(
        output_col, _partition_offset(offsets) + local_sum
    ).drop("_part")


def _partition_offset(offsets: list[int]) -> Column:
    return F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_part")


def limit_with_ties(
    rows: DataFrame, order: Sequence[str], n: int | None, counted: Column | None = None
) -> DataFrame:
    """Return the first ``n`` rows in ``order`` plus ties, or all if ``n`` is None or too large.

    If the order has no ties, this is a hard limit. Otherwise it is a soft limit that never splits
    a group. Rows for which ``counted`` is false are included without counting toward the limit.
    """
    if n is None:
        return rows
    if n <= 0:
        return rows.limit(0)
    rows, sort_key = materialize(rows), F.struct(*order)
    keys = (rows if counted is None else rows.where(counted)).select(*order)
    if n <= _LARGEST_LIMIT:
        top_keys = keys.orderBy(*order).limit(n)
    else:
        top_keys = number_rows(keys, order, "_turn").rows.where(F.col("_turn") <= n)
    count, last_key = top_keys.agg(F.count("*"), F.max(sort_key)).first()
    if count < n:
        return rows
    cutoff = F.struct(
        *(F.lit(last_key[c]).cast(rows.schema[c].dataType).alias(c) for c in order)
    )
    # The leading-column predicate is redundant, but unlike the struct one it can be pushed down.
    return rows.where((F.col(order[0]) <= F.lit(last_key[0])) & (sort_key <= cutoff))
