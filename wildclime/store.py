"""Versioned Parquet tables that loads append to, merges update and migrations overwrite."""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.filesystem import FileSystem
from wildclime.layout import (
    Layout,
    Partitioning,
    append_buckets,
    parquet_options,
    partition_name,
    read_buckets,
    read_partitions,
)
from wildclime.schemas import Table

FILE_BYTES = 256 << 20
# A single task sorts each file, and rows take about 20 times more space in memory than on disk.
FILE_ROWS = 2_000_000
PARTITION_ROWS = 2_000_000

# Every read lists the partitions, so past this limit they grow in size rather than in number.
_MAX_PARTITIONS = 1 << 16
_COMPLETE = "_COMPLETE"
_LARGEST_ID = "_LARGEST_ID"


class Store:
    """Versioned Parquet tables at ``<root>/<table>/v<n>``, with one writer per table at a time.

    The current version of a table is the highest one with a commit marker. Overwriting a table,
    or some of its partitions, writes a new version alongside it, so the change is atomic: a job
    that fails at any point leaves either all the old rows or all the new ones.

    ``base`` maps table names to their initial data, which is never copied or modified. Appends
    go to version 0 under ``root`` and are unioned with the base data on read. This lets a job
    run against read-only tables of any size.

    ``partition_rows`` is the initial number of rows per partition. ``group_rows`` is the number
    of rows per Parquet row group, the unit that a multi-key lookup reads or skips.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
        *,
        partition_rows: int = PARTITION_ROWS,
        group_rows: int = 250_000,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._base = dict(base or {})
        self._partition_rows = partition_rows
        self._group_rows = group_rows
        self._files = FileSystem(spark, self.root)
        self._layouts: dict[str, Layout] = {}
        self._own_versions: dict[str, list[int]] = defaultdict(list)

    def table_names(self) -> list[str]:
        names = {*self._base, *self._files.names_in(self.root)}
        return sorted(name for name in names if self._current(name))

    def exists(self, table: Table) -> bool:
        return self._current(table.name) is not None

    def layout(self, table: Table) -> Layout:
        """Return the current layout stored under the table's name, without checking its columns."""
        if layout := self._current(table.name):
            return layout
        raise LookupError(f"there is no table {table.name} in {self.root}")

    def columns(self, table: Table) -> list[str]:
        """Return the table's stored columns, which a migration may have changed."""
        return self.layout(table).columns

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the returned DataFrame."""
        return self._read(table, self._matching(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.exists(table) else table.empty(self.spark)

    def read_around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Like `read_or_empty`, but prune the hash partitions that none of ``rows`` map to."""
        if not self.exists(table):
            return table.empty(self.spark)
        layout = self._matching(table)
        can_prune = layout.hash_partitions > 1
        return self._read(
            table,
            layout,
            _collect_partition_names(table, layout, rows) if can_prune else None,
        )

    def join_by_day(
        self,
        left: Table,
        right: Table,
        join: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Join two daily tables using ``join``, which must only match rows from the same day.

        Merges move days out of a table's buckets into partitions, and later loads append to
        partitions too. Those days are joined separately, so all other days still use a bucketed
        join with no shuffle.
        """
        layouts = [(table, self._matching(table)) for table in (left, right)]
        unbucketed_days = []
        if all(
            table.has_daily_partitions and layout.has_buckets
            for table, layout in layouts
        ):
            unbucketed_days = sorted(
                {day for pair in layouts for day in self._days_apart(*pair)}
            )
        if not unbucketed_days:
            return join(self.read(left), self.read(right))
        bucketed, unbucketed = [], []
        for table, layout in layouts:
            daily_partitioning = Partitioning(table, 1)
            bucketed.append(
                self._unpartitioned(table, layout).where(
                    daily_partitioning.outside(unbucketed_days)
                )
            )
            unbucketed.append(
                self._read(table, layout).where(
                    daily_partitioning.among(unbucketed_days)
                )
            )
        return join(*bucketed).unionByName(join(*unbucketed))

    def ensure(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table):
            self.replace(table, table.empty(self.spark))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows using the table's partitioning or bucketing, creating the table if needed."""
        if self.exists(table):
            self._write(table, self._matching(table), rows)
        else:
            self.replace(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        previous = self._current(table.name)
        same_columns = previous is not None and set(previous.columns) == set(
            table.columns
        )
        self._replace(table, rows, previous.buckets if same_columns else None)

    def revise(
        self,
        table: Table,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Atomically rewrite only the partitions of ``affected_rows`` and return their names.

        ``transform`` takes the rows stored in those partitions and returns their replacements.
        Any rows it returns for other partitions are appended there. No other rows are copied,
        even if the table was unpartitioned: its files are kept, and the rewritten partitions are
        filtered out of them on read.
        """
        previous = self._matching(table)
        if not previous.partition_columns:
            previous = self._with_partitioning(table, previous)
        partition_names = _collect_partition_names(table, previous, affected_rows)
        rows = transform(self._read(table, previous, partition_names))
        cached_max_id = self._files.read_json(self._id_note(table))
        self._commit(table, self._without(table, previous, partition_names), rows)
        if (
            cached_max_id is not None
            and self.read(table).where(F.col(table.id_column) == cached_max_id).first()
        ):
            self._files.write_json(self._id_note(table), cached_max_id)
        return partition_names

    def partition(self, table: Table) -> None:
        """Rewrite the whole table into partitions, so merges read only the ones they affect."""
        layout = Layout(self._next_version(table), None, table.columns)
        self._commit(table, self._with_partitioning(table, layout), self.read(table))

    def bucket(self, table: Table, buckets: int) -> None:
        """Rewrite the table bucketed by its sort key, so joins on that key avoid a shuffle.

        Appends preserve the bucketing. Days rewritten by a merge stay unbucketed until the table
        is compacted; `join_by_day` shuffles only those days.
        """
        self._replace(table, self.read(table), buckets)

    def compact(
        self, table: Table, file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS
    ) -> None:
        """Compact the small files left by appends into files of about ``file_bytes``.

        Each new file holds one bucket or one range of the sort key, so a lookup opens only one
        file. Ranges are capped at about ``file_rows`` regardless of compression, unless that
        would increase the file count. In a fully partitioned table, only partitions with too many
        files are rewritten, unless the table now needs more than twice as many partitions.
        """
        layout = self._matching(table)
        rows = self.read(table)
        if layout.buckets:
            self.replace(table, rows)
        elif layout.whole is None:
            if (
                self._with_partitioning(table, layout).hash_partitions
                > 2 * layout.hash_partitions
            ):
                self.partition(table)
            else:
                self._compact_partitions(table, layout, file_bytes)
        else:
            folders = [f"v{layout.whole}", *self._partition_folders(table, layout)]
            total_bytes = sum(self._size(table, folder) for folder in folders)
            target_files = math.ceil(
                max(total_bytes / file_bytes, rows.count() / file_rows)
            )
            num_files = max(1, min(target_files, len(rows.inputFiles())))
            self.replace(
                table,
                rows.repartitionByRange(num_files, *table.sort_key, table.id_column),
            )

    def largest_id(self, table: Table) -> int:
        """Return the maximum id, which loads continue from, or 0 for an empty or missing table.

        The result is cached as a high-water mark, so the next scan can skip files with no larger
        id. `revise` preserves the cached value as long as the row with that id still exists.
        """
        if not self.exists(table):
            return 0
        cache_path = self._id_note(table)
        cached_max_id = self._files.read_json(cache_path)
        ids = self.read(table).select(F.col(table.id_column).alias("id"))
        new_ids = (
            ids if cached_max_id is None else ids.where(F.col("id") > cached_max_id)
        )
        max_id = new_ids.agg(F.max("id")).first()[0]
        if max_id is None:
            return cached_max_id or 0
        self._files.write_json(cache_path, max_id)
        return max_id

    def unused_folders(self) -> list[str]:
        """List old version and partition folders that are unreferenced and can be cleaned up."""
        unused = []
        for name in self.table_names():
            layout = self._current(name)
            needed_versions, inherited = layout.needed_versions, set(layout.inherited)
            for version in set(self._versions(name)) - {layout.whole}:
                folder = self._folder(name, version)
                if version < layout.version and version not in needed_versions:
                    unused.append(folder)
                elif version < layout.version:
                    partitions = set(
                        self._partitions_in(name, replace(layout, version=version))
                    )
                    unused += [
                        f"{self.root}/{name}/{part}" for part in partitions - inherited
                    ]
        return sorted(unused)

    def read_note(self, table: Table, name: str) -> Any:
        """Read a table metadata value, or None if it is missing or its write was interrupted."""
        return self._files.read_json(f"{self.root}/_notes/{table.name}.{name}")

    def write_note(self, table: Table, name: str, value: Any) -> None:
        self._files.write_json(f"{self.root}/_notes/{table.name}.{name}", value)

    def _read(
        self, table: Table, layout: Layout, partition_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read in at most two scans (partitioned and unpartitioned), regardless of merge count."""
        scans = []
        if layout.whole is not None:
            rows = self._unpartitioned(table, layout)
            partitioning = Partitioning(table, layout.hash_partitions)
            scans.append(
                rows
                if partition_names is None
                else rows.where(partitioning.among(partition_names))
            )
        folders = self._partition_folders(table, layout)
        if partition_names is not None:
            selected = set(partition_names)
            folders = [
                folder for folder in folders if partition_name(folder) in selected
            ]
        if folders:
            scans.append(
                read_partitions(self.spark, table, f"{self.root}/{table.name}", folders)
            )
        return (
            reduce(DataFrame.unionByName, scans) if scans else table.empty(self.spark)
        )

    def _unpartitioned(self, table: Table, layout: Layout) -> DataFrame:
        folder = self._folder(table.name, layout.whole)
        if layout.buckets:
            rows = read_buckets(
                self.spark, table, self._files.absolute(folder), layout.buckets
            )
        elif layout.whole == 0 and self._files.names_in(folder) in ([], [_LARGEST_ID]):
            rows = self._base[table.name]
        else:
            rows = self.spark.read.schema(table.ddl).parquet(folder)
            rows = rows if layout.whole else self._base[table.name].unionByName(rows)
        if not layout.hidden:
            return rows
        return rows.where(
            Partitioning(table, layout.hash_partitions).outside(layout.hidden)
        )

    def _partition_folders(self, table: Table, layout: Layout) -> list[str]:
        if not layout.is_partitioned:
            return []
        return [*layout.inherited, *self._partitions_in(table.name, layout)]

    def _days_apart(self, table: Table, layout: Layout) -> set[str]:
        """Return the days that have partitioned rows or are hidden in the unpartitioned files."""
        names = [
            *layout.hidden,
            *map(partition_name, self._partition_folders(table, layout)),
        ]
        return {name.partition("/")[0] for name in names}

    def _partitions_in(self, name: str, layout: Layout) -> list[str]:
        folders = [f"v{layout.version}"]
        for column in layout.partition_columns:
            folders = [
                f"{folder}/{entry}"
                for folder in folders
                for entry in self._files.names_in(f"{self.root}/{name}/{folder}")
                if entry.startswith(f"{column}=")
            ]
        return folders

    def _with_partitioning(self, table: Table, layout: Layout) -> Layout:
        """Choose the hash partition count from the current row count, or its daily average."""
        rows, num_days = self.read(table), 1
        row_count = rows.count()
        if table.has_daily_partitions and row_count > self._partition_rows:
            num_days = rows.select(table.partition_key).distinct().count()
        target_partitions = math.ceil(row_count / num_days / self._partition_rows)
        num_partitions = max(min(target_partitions, _MAX_PARTITIONS // num_days), 1)
        columns = list(Partitioning(table, num_partitions).values)
        return replace(
            layout, partition_columns=columns, hash_partitions=num_partitions
        )

    def _without(
        self, table: Table, previous: Layout, partition_names: Sequence[str]
    ) -> Layout:
        """Build the next version's layout from ``previous``, excluding the given partitions."""
        folders = self._partition_folders(table, previous)
        excluded = set(partition_names)
        layout = replace(
            previous,
            version=self._next_version(table),
            hidden=sorted(excluded.union(previous.hidden)),
            inherited=[
                folder for folder in folders if partition_name(folder) not in excluded
            ],
        )
        if layout.whole is None or self._unpartitioned(table, layout).isEmpty():
            return replace(layout, whole=None, hidden=[])
        return layout

    def _compact_partitions(
        self, table: Table, layout: Layout, file_bytes: int
    ) -> None:
        file_counts = Counter()
        sizes = Counter()
        depth = len(layout.partition_columns) + 1
        for path in self._read(table, layout).inputFiles():
            file_counts[partition_name("/".join(path.split("/")[-depth - 1 : -1]))] += 1
        for folder in self._partition_folders(table, layout):
            sizes[partition_name(folder)] += self._size(table, folder)
        target_counts = {
            name: math.ceil(size / file_bytes) for name, size in sizes.items()
        }
        if to_compact := {
            name: count
            for name, count in target_counts.items()
            if count < file_counts[name]
        }:
            partition_names = list(to_compact)
            rows = self._read(table, layout, partition_names)
            self._commit(
                table, self._without(table, layout, partition_names), rows, to_compact
            )

    def _replace(self, table: Table, rows: DataFrame, buckets: int | None) -> None:
        version = self._next_version(table)
        self._commit(table, Layout(version, version, table.columns, buckets), rows)

    def _commit(
        self,
        table: Table,
        layout: Layout,
        rows: DataFrame,
        file_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Write a version and commit it by renaming its marker file into place.

        Versions written by this instance are deleted once neither the new nor the previous version
        references them, so they do not accumulate in a streaming job. Versions from other runs are
        never deleted.
        """
        previous = self._current(table.name)
        folder = self._folder(table.name, layout.version)
        self._write(table, layout, rows, file_counts)
        self._files.write_text(f"{folder}/{_COMPLETE}.new", layout.to_json())
        self._files.move(f"{folder}/{_COMPLETE}.new", f"{folder}/{_COMPLETE}")
        own_versions = self._own_versions[table.name]
        own_versions.append(layout.version)
        for version in (
            set(own_versions)
            - layout.needed_versions
            - (previous or layout).needed_versions
        ):
            self._files.remove(self._folder(table.name, version))
            own_versions.remove(version)

    def _write(
        self,
        table: Table,
        layout: Layout,
        rows: DataFrame,
        file_counts: Mapping[str, int] | None = None,
    ) -> None:
        rows = table.conform(rows)
        folder = self._folder(table.name, layout.version)
        options = parquet_options(table, self._group_rows)
        if layout.is_partitioned:
            partitioning = Partitioning(table, layout.hash_partitions)
            writer = partitioning.gathered(rows, file_counts).write.partitionBy(
                layout.partition_columns
            )
            writer.options(**options).parquet(folder, "append")
        elif layout.buckets:
            append_buckets(
                table, rows, self._files.absolute(folder), layout.buckets, options
            )
        else:
            rows = (
                rows.sortWithinPartitions(*table.sort_key) if table.sort_key else rows
            )
            rows.write.options(**options).parquet(folder, "append")

    def _id_note(self, table: Table) -> str:
        return (
            f"{self._folder(table.name, self._matching(table).version)}/{_LARGEST_ID}"
        )

    def _size(self, table: Table, folder: str) -> int:
        path = f"{self.root}/{table.name}/{folder}"
        return self._files.size(path) if self._files.exists(path) else 0

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version}"

    def _versions(self, name: str) -> list[int]:
        entries = self._files.names_in(f"{self.root}/{name}")
        return [int(entry[1:]) for entry in entries if re.fullmatch(r"v[0-9]+", entry)]

    def _next_version(self, table: Table) -> int:
        return max(self._versions(table.name), default=0) + 1

    def _current(self, name: str) -> Layout | None:
        for version in sorted(self._versions(name), reverse=True):
            folder = self._folder(name, version)
            if folder not in self._layouts and self._files.exists(
                f"{folder}/{_COMPLETE}"
            ):
                self._layouts[folder] = self._marked(folder, version)
            if folder in self._layouts:
                return self._layouts[folder]
        return Layout(0, 0, self._base[name].columns) if name in self._base else None

    def _marked(self, folder: str, version: int) -> Layout:
        """Load the layout from a commit marker. An empty marker means a plain Parquet folder."""
        if text := self._files.read_text(f"{folder}/{_COMPLETE}"):
            return Layout(**json.loads(text))
        return Layout(version, version, self.spark.read.parquet(folder).columns)

    def _matching(self, table: Table) -> Layout:
        layout = self.layout(table)
        if set(layout.columns) != set(table.columns):
            raise ValueError(
                f"{table.name} has the columns {layout.columns}, not {table.columns}"
            )
        return layout


def _collect_partition_names(
    table: Table, layout: Layout, rows: DataFrame
) -> list[str]:
    names = rows.select(Partitioning(table, layout.hash_partitions).name).distinct()
    return sorted(name for (name,) in names.collect())
