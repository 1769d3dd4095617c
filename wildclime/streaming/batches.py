"""Read file streams in bounded micro-batches and apply each batch to a store."""

import threading
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wildclime.operators.joins import stack
from wildclime.schemas import Table
from wildclime.scratch import scratch_scope
from wildclime.session import configured
from wildclime.store import Store

# src_pos restarts at 0 in every scrape, so a total ordering needs the file metadata too.
ARRIVAL_ORDER = ("arrived_at", "source_file", "src_pos")

# Spark would otherwise skip files that are a week older than the newest one.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(input_dir)


def read_document_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream files at ``<input_dir>/<kind>/<name>``, oldest first, with one row per file."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return reader.load(input_dir, recursiveFileLookup=True, **options).select(
        "path",
        F.col("modificationTime").alias("arrived_at"),
        F.element_at(F.split("path", "/"), -2).alias("kind"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def with_source_file(stream_df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``arrived_at`` from file metadata, or nulls for non-file sources."""
    try:
        metadata = stream_df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = F.lit(None).cast(
            "struct<file_name: string, file_modification_time: timestamp>"
        )
    return stream_df.withColumns(
        {
            "source_file": metadata["file_name"],
            "arrived_at": metadata["file_modification_time"],
        }
    )


def start_foreach_batch(
    store: Store,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that resumes from the job's checkpoint in this store.

    With a trigger ``interval`` such as "5 minutes", the query runs indefinitely. Without one, it
    processes all available files and terminates.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_with_cleanup).outputMode(
        output_mode
    )
    checkpoint_path = f"{store.root}/_checkpoints/{job_name}"
    with _query_start_lock, configured(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = [queries] if isinstance(queries, StreamingQuery) else queries
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for settings that the session leaves unset.

    Apply them at query start, when Spark copies the session config. State is kept in RocksDB
    because it would outgrow the heap. Adaptive query execution cannot coalesce state partitions,
    so local mode uses one partition per core.
    """
    settings = dict(_ROCKSDB_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def update_running_totals(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Add the non-key columns of ``deltas_df`` to the running totals for each key.

    Totals record the last ``batch_id`` applied, so replaying a batch is idempotent.
    """
    value_cols = [column for column in deltas_df.columns if column not in keys]
    already_applied = F.max("batch_id") >= batch_id
    agg_exprs = (
        F.when(already_applied, F.max_by(column, "batch_id"))
        .otherwise(F.sum(column))
        .alias(column)
        for column in value_cols
    )
    combined_df = stack([totals_df.select(*keys, *value_cols, "batch_id"), deltas_df])
    return (
        combined_df.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("batch_id", F.lit(batch_id))
    )
