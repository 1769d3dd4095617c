"""Backfill streaming jobs from existing tables."""

import math
import re
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wildclime.filesystem import FileSystem
from wildclime.schemas import Table
from wildclime.scratch import new_scratch_path
from wildclime.session import run_concurrently
from wildclime.sources.tables import DataFolder
from wildclime.streaming.batches import await_all, read_parquet_stream

_MIN_BATCHES = 3
_ROWS_PER_FILE = 1_000_000


class _FileFeed:
    """Replay a table unchanged by moving staged Parquet files into a stream's input directory."""

    def __init__(self, data: DataFolder, table: Table, in_order: bool) -> None:
        spark = data.spark
        scratch_dir = new_scratch_path(spark, "feed")
        self._staged = f"{scratch_dir}/staged"
        self._inbox = f"{scratch_dir}/inbox"
        self._files = FileSystem(spark, scratch_dir)
        files_per_batch = spark.sparkContext.defaultParallelism
        df = data.read(table)
        num_partitions = files_per_batch * _MIN_BATCHES
        partitioned_df = (
            _range_partition(df, table.id_column, num_partitions)
            if in_order
            else df.repartition(num_partitions)
        )
        partitioned_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            self._staged
        )

        part_files = (
            name
            for name in self._files.names_in(self._staged)
            if name.startswith("part-")
        )
        self._names = sorted(part_files, key=_part_file_sort_key)
        self._delivered = 0
        self._started = time.time_ns() // 1_000_000
        self._files.make_folder(self._inbox)
        self.stream = read_parquet_stream(spark, self._inbox, table, files_per_batch)

    def deliver(self, fraction: float) -> None:
        """Deliver files up to this cumulative fraction, with increasing modification times."""
        while self._delivered < math.ceil(fraction * len(self._names)):
            target_path = f"{self._inbox}/{self._delivered:012}.parquet"
            self._files.move(
                f"{self._staged}/{self._names[self._delivered]}", target_path
            )
            self._files.set_modified(
                target_path, self._started + 1000 * self._delivered
            )
            self._delivered += 1


def _range_partition(rows: DataFrame, column: str, num_partitions: int) -> DataFrame:
    # Salt the range key so that duplicate rows can be spread across several files.
    salted_df = rows.withColumn("_copy", F.monotonically_increasing_id())
    partitioned_df = salted_df.repartitionByRange(num_partitions, column, "_copy").drop(
        "_copy"
    )
    return partitioned_df.sortWithinPartitions(column)


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Parse the partition index and file counter from a name like part-00002-<job>-c001."""
    return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()))


def backfill(
    data: DataFolder,
    tables: Sequence[Table],
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    restart_fractions: Sequence[float] = (2 / 3,),
    *,
    in_order: bool = False,
) -> None:
    """Replay whole tables through a streaming job in bounded micro-batches.

    ``start_job`` receives one stream per table. The job stops after each fraction of the input in
    ``restart_fractions`` and resumes from its checkpoint, as it does between scheduled runs. Rows
    arrive shuffled, or sorted by their first column if ``in_order`` is set.
    """
    feeds = run_concurrently(
        data.spark, *(partial(_FileFeed, data, table, in_order) for table in tables)
    )
    for fraction in (*restart_fractions, 1):
        for feed in feeds:
            feed.deliver(fraction)
        await_all(start_job(*(feed.stream for feed in feeds)))
