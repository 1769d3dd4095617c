"""Physical layout of stored tables: sort order and optional partitioning or bucketing."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.schemas import Table

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet can skip individual pages of a sorted column, so small pages reduce lookup I/O.
_PAGE_ROWS = 2000
# A lookup probes a row group with thousands of keys, and a single false positive forces a read.
_BLOOM_FILTER_FPP = 1e-6


@dataclass(frozen=True)
class Layout:
    """Layout metadata for a table version, stored in the version's marker file.

    ``whole`` is the version that holds the unpartitioned files, if any, optionally split into
    ``buckets``. When it differs from ``version``, this version holds partition directories,
    includes the ``inherited`` directories of earlier versions, and excludes unpartitioned rows
    that belong to the ``hidden`` partitions.
    """

    version: int
    whole: int | None
    columns: list[str]
    buckets: int | None = None
    partition_columns: list[str] = field(default_factory=list)
    hash_partitions: int = 1
    hidden: list[str] = field(default_factory=list)
    inherited: list[str] = field(default_factory=list)

    @property
    def is_partitioned(self) -> bool:
        return self.whole != self.version

    @property
    def has_buckets(self) -> bool:
        return bool(self.buckets) and self.whole is not None

    @property
    def needed_versions(self) -> set[int]:
        inherited_versions = (
            int(path[1:].partition("/")[0]) for path in self.inherited
        )
        return {self.version, self.whole, *inherited_versions} - {None}

    def to_json(self) -> str:
        return json.dumps(asdict(self))


@dataclass(frozen=True)
class Partitioning:
    """Partitioning scheme that hashes a table's partition key into ``count`` partitions.

    A date key instead gives one partition per day, or ``count`` per day, hashed on the remaining
    key columns.
    """

    table: Table
    count: int

    @property
    def values(self) -> dict[str, str]:
        """The SQL expression for each partition column."""
        table, key = self.table, self.table.partition_key
        if not table.has_daily_partitions:
            return {"part": self._dealt_by([key])}
        hash_cols = [name for name in table.sort_key if name != key] or [
            table.id_column
        ]
        return {key: f"`{key}`"} | (
            {"part": self._dealt_by(hash_cols)} if self.count > 1 else {}
        )

    @property
    def name(self) -> Column:
        """Each row's partition name, in the format returned by `partition_name`."""
        return F.expr(self._name_sql)

    def among(self, names: Sequence[str]) -> Column:
        """Build a predicate matching the given partitions. The date filter is pushed down."""
        top_expr = next(iter(self.values.values()))
        values = {name.split("/")[0] for name in names}
        sql_type = "date" if self.table.has_daily_partitions else "int"
        in_list = ", ".join(
            f"CAST('{v}' AS {sql_type})" for v in sorted(values - {_NULL_PARTITION})
        )
        predicate = f"{top_expr} IN ({in_list})" if in_list else "false"
        if _NULL_PARTITION in values:
            predicate = f"({predicate} OR {top_expr} IS NULL)"
        if len(self.values) > 1 and names:
            predicate += f" AND {self._name_sql} IN ({', '.join(map(repr, names))})"
        return F.expr(predicate)

    def outside(self, names: Sequence[str]) -> Column:
        return ~self.among(names).eqNullSafe(True)

    def gathered(
        self, rows: DataFrame, file_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Add the partition columns, then repartition and sort the rows for writing.

        ``file_counts`` sets the number of files per partition. If omitted, rebalance by size.
        """
        rows = rows.withColumns(
            {name: F.expr(sql) for name, sql in self.values.items()}
        )
        if file_counts is None:
            rows = rows.hint("rebalance", *self.values)
        else:
            n_files = F.from_json(F.lit(json.dumps(file_counts)), "map<string,int>")[
                self.name
            ]
            rows = rows.repartition(
                *self.values, F.pmod(F.xxhash64(self.table.id_column), n_files)
            )
        sort_cols = (name for name in self.table.sort_key if name not in self.values)
        return rows.sortWithinPartitions(*self.values, *sort_cols)

    @property
    def _name_sql(self) -> str:
        exprs = (
            f"coalesce(string({sql}), '{_NULL_PARTITION}')"
            for sql in self.values.values()
        )
        return f"concat_ws('/', {', '.join(exprs)})"

    def _dealt_by(self, columns: Sequence[str]) -> str:
        cast_exprs = ", ".join(
            f"CAST(`{name}` AS {self.table.types[name]})" for name in columns
        )
        return f"pmod(hash({cast_exprs}), {self.count})"


def partition_name(path: str) -> str:
    """Extract the partition name, e.g. ``2025-03-01/7`` from ``v3/date=2025-03-01/part=7``."""
    return "/".join(segment.partition("=")[2] for segment in path.split("/")[1:])


def parquet_options(table: Table, rows_per_group: int) -> dict[str, str]:
    """Build options for small pages and row groups, with Bloom filters on the first sort column.

    Parquet omits a row group's Bloom filter when the column is fully dictionary-encoded, which is
    always the case for dates and years.
    """
    if not table.sort_key:
        return {}
    sort_col = table.sort_key[0]
    options = {
        "page.row.count.limit": _PAGE_ROWS,
        "block.row.count.limit": rows_per_group,
    }
    if table.types[sort_col] in ("string", "bigint"):
        options |= {
            f"bloom.filter.enabled#{sort_col}": "true",
            f"bloom.filter.fpp#{sort_col}": _BLOOM_FILTER_FPP,
            f"bloom.filter.candidates.number#{sort_col}": 12,
            "bloom.filter.adaptive.enabled": "true",
            "bloom.filter.max.bytes": 8 << rows_per_group.bit_length(),
        }
    return {f"parquet.{name}": str(value) for name, value in options.items()}


def read_partitions(
    spark: SparkSession, table: Table, root: str, paths: list[str]
) -> DataFrame:
    """Read partition directories across versions in one scan that supports partition pruning."""
    reader = spark.read.schema(table.ddl).options(
        basePath=root, ignoreInvalidPartitionPaths=True
    )
    return reader.parquet(*(f"{root}/{path}" for path in paths)).select(*table.columns)


def read_buckets(
    spark: SparkSession, table: Table, path: str, n_buckets: int
) -> DataFrame:
    with _temporary_bucketed_table(spark, table, path, n_buckets, {}) as name:
        return spark.table(name).select(*table.columns)


def append_buckets(
    table: Table, rows: DataFrame, path: str, n_buckets: int, options: dict[str, str]
) -> None:
    """Append rows bucketed by the sort key, writing at most one file per bucket."""
    key = table.sort_key
    with _temporary_bucketed_table(
        rows.sparkSession, table, path, n_buckets, options
    ) as name:
        writer = (
            rows.repartition(n_buckets, *key)
            .write.bucketBy(n_buckets, *key)
            .sortBy(*key)
        )
        writer.saveAsTable(name, "parquet", "append")


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession,
    table: Table,
    path: str,
    n_buckets: int,
    options: dict[str, str],
) -> Iterator[str]:
    """Temporarily register a bucketed table and yield its name.

    Spark only supports bucketing through its catalog. The table is external, so dropping it
    preserves the data files.
    """
    name = f"wildclime_{uuid.uuid4().hex}"
    key = ", ".join(table.sort_key)
    options_sql = ", ".join(
        f"'{option}' '{value.replace('\\', '\\\\').replace("'", "\\'")}'"
        for option, value in {**options, "path": path}.items()
    )
    spark.sql(
        f"CREATE TABLE {name} ({table.ddl}) USING parquet OPTIONS ({options_sql}) "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
