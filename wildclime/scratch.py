"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wildclime.filesystem import FileSystem
from wildclime.schemas import Table

# Size limits for pruning filters: OR predicates skip pages, larger IN lists skip row groups.
_MAX_FILTER_VALUES = 100
_LISTED_VALUES, _LISTED_BYTES = 5000, 4 << 20
# Row group size is measured on disk, so it only bounds read memory when compression is disabled.
_SMALL_ROW_GROUPS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wildclime-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    return f"{_scope.get() or _shared_folder(spark)}/wildclime-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a new directory and delete it on exit.

    DataFrames built inside the block may depend on that data, so they must not be used afterwards.
    """
    folder = new_scratch_path(spark, "scope")
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.remove(folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in scratch space by default, and read it back.

    Besides truncating the lineage, this gives downstream plans column pruning and accurate size
    statistics, which Spark uses to decide whether to broadcast.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows in small row groups to bound reader and writer memory."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**_SMALL_ROW_GROUPS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed during the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


class AppendOnlyScratchTable:
    """A scratch table that is appended to in parts and read back in a single scan."""

    def __init__(self, spark: SparkSession, table: Table) -> None:
        self._spark, self._table = spark, table
        self._folder = new_scratch_path(spark, table.name)
        self.parts = 0

    def add(self, rows: DataFrame, /, **metrics: Column) -> tuple[int, dict]:
        """Append ``rows`` as a new part and return its index and metrics, including ``count``."""
        observation, metrics = Observation(), {"count": F.count("*"), **metrics}
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        observed = self._table.conform(rows).observe(observation, *metric_exprs)
        observed.write.parquet(f"{self._folder}/{self.parts}")
        self.parts += 1
        return self.parts - 1, observation.get

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        folders = [
            f"{self._folder}/{n}"
            for n in (range(self.parts) if parts is None else parts)
        ]
        if not folders:
            return self._table.empty(self._spark)
        return self._spark.read.schema(self._table.ddl).parquet(*folders)


def materialize_with_pruning_filter(
    rows: DataFrame, column: str, *, probe: bool = False
) -> tuple[DataFrame, Column]:
    """Like `materialize`, but also return a filter that matches every value in ``column``.

    Applied to a stored table sorted by that column, the filter enables data skipping. It uses
    equality predicates when there are few distinct values, and a min/max range otherwise. With
    ``probe``, up to a few thousand values go into an IN list instead of a range, so the scan can
    use row group Bloom filters and dictionaries.
    """
    value = F.col(column)
    rows, stats = materialize_with_metrics(
        rows,
        low=F.min(value).cast("string"),
        high=F.max(value).cast("string"),
        nulls=F.bool_or(value.isNull()),
        distinct=F.approx_count_distinct(value, 0.2),
        longest=(
            F.zeroifnull(F.max(F.octet_length(value.cast("string"))))
            if probe
            else F.lit(0)
        ),
    )
    name = f"`{column}`"
    sql_type = rows.schema[column].dataType.simpleString()

    def to_literal(text: str | None) -> str:
        return (
            "NULL"
            if text is None
            else f"CAST(STRING(X'{text.encode().hex()}') AS {sql_type})"
        )

    def collect_literals() -> list[str]:
        distinct_rows = rows.select(value.cast("string")).dropna().distinct().collect()
        return [to_literal(text) for (text,) in distinct_rows]

    num_distinct = stats["distinct"] if stats["low"] != stats["high"] else 0
    if 0 < num_distinct <= _MAX_FILTER_VALUES:
        # Parquet page skipping evaluates each OR term, but only the min and max of an IN list.
        predicates = [f"{name} = {literal}" for literal in collect_literals()]
    elif probe and 0 < num_distinct <= min(
        _LISTED_VALUES, _LISTED_BYTES // (stats["longest"] + 1)
    ):
        predicates = [f"{name} IN ({', '.join(collect_literals())})"]
    else:
        predicates = [
            f"{name} >= {to_literal(stats['low'])} AND {name} <= {to_literal(stats['high'])}"
        ]
    if stats["nulls"]:
        predicates.append(f"{name} IS NULL")
    return rows, F.expr(" OR ".join(predicates))
