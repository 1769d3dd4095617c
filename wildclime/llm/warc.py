"""Read and write web archives that deduplicate payloads using WARC revisit records.

A capture has ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``. Captures come from
pages or from existing archives, so writing the `read_captures` output of several crawls to one
folder deduplicates across those crawls. Executors access the files through PyArrow file systems.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wildclime.filesystem import FileSystem
from wildclime.llm.arrays import Batches, iter_chunk_slices
from wildclime.llm.frames import add_lookup_columns, text_or_empty
from wildclime.llm.warc_files import RECORDS, read_file, write_files
from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a capture.

    ``captured_at`` defaults to the current time. The payload is the UTF-8 encoded HTML, or empty
    if the HTML is null. A null URL becomes ``about:blank``. Other columns are dropped.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = text_or_empty("html")
    return pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.lit(date).alias("date"),
        F.format_string(_HTTP_HEAD, F.octet_length(html))
        .cast("binary")
        .alias("http_head"),
        html.cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame, folder: str, min_bytes: int = 100, file_bytes: int = 1 << 30
) -> int:
    """Write one record per capture to a new ``folder`` and return the number of files written.

    Identical payloads of at least ``min_bytes`` are deduplicated: the first capture is written as
    a response and the rest as revisits of it. Captures are ordered by ``page_id`` (nulls last),
    date and URL; only one of a set of duplicate rows counts as first. Smaller payloads are always
    written as responses. Every record gets a new id and a SHA-256 digest of its full payload.
    Empty input produces no archive files. A ``_SUCCESS`` marker is written on completion.
    """
    fs = FileSystem(captures.sparkSession, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    uri = fs.uri(folder)

    def write_partition(batches: Batches) -> Batches:
        records = (
            record
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["payload"])
            for record in batch[chunk_slice].to_pylist()
        )
        prefix_uri = f"{uri}/part-{TaskContext.get().partitionId():05d}"
        yield pa.record_batch({"files": [write_files(records, prefix_uri, file_bytes)]})

    file_counts = _build_records(captures, min_bytes, uri).mapInArrow(
        write_partition, "files long"
    )
    total_files = file_counts.agg(F.sum("files")).first()[0] or 0
    fs.touch(f"{folder}/_SUCCESS")
    return total_files


def _capture_sort_key() -> Column:
    return F.struct(
        F.col("page_id").isNull().alias("unnumbered"), "page_id", "date", "url"
    )


def _build_records(captures: DataFrame, min_bytes: int, archive_uri: str) -> DataFrame:
    """Build a response or revisit record for each capture.

    Only headers are shuffled by digest. Payloads are shuffled once, on a key that is not skewed.
    """
    digest = F.col("payload_digest")
    captures = (
        captures.select("page_id", "url", "date", "http_head", "payload")
        .withColumns(
            {name: F.coalesce(name, F.lit(b"")) for name in ("http_head", "payload")}
        )
        .withColumn(
            "payload_digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
        )
        .withColumns(
            {
                "own": _capture_sort_key(),
                "key": F.concat_ws(" ", "page_id", "url", digest),
            }
        )
    )
    large_captures = captures.where(F.length("payload") >= min_bytes)
    headers = materialize(large_captures.select("payload_digest", "own", "key"))
    originals = (
        headers.groupBy(digest)
        .agg(F.min("own").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    duplicates = (
        null_safe_join(headers, originals, ["payload_digest"])
        .select("key", "original")
        .distinct()
    )

    def build_record_id(capture_col: str, copy_number: Column) -> Column:
        name = F.concat_ws(
            " ", F.lit(archive_uri), F.to_json(capture_col), digest, copy_number
        )
        uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
        return F.regexp_replace(
            F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
        )

    is_first = (F.col("own") == F.col("original")) & (F.col("copy") == 1)
    is_revisit = F.col("original").isNotNull() & ~is_first
    return (
        captures.join(materialize(duplicates), "key", "left")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("own"))
        )
        .withColumns(
            {
                "record_type": F.when(is_revisit, "revisit").otherwise("response"),
                "record_id": build_record_id("own", F.col("copy")),
                "refers_to": F.when(is_revisit, build_record_id("original", F.lit(1))),
                "refers_to_url": F.when(is_revisit, F.col("original.url")),
                "refers_to_date": F.when(is_revisit, F.col("original.date")),
                "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            }
        )
        .select(*RECORDS.names)
    )


def read_records(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the raw response and revisit records from all ``.warc`` and ``.warc.gz`` files.

    Other record types are skipped. A corrupt file fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from read_file(uri)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    uris = reader.load(list(folders)).select("_metadata.file_path")
    records = uris.mapInArrow(read_partition, from_arrow_schema(RECORDS))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from the first response with the same payload digest.

    Adds ``original_page_id``, which is null for responses. If a revisit has no matching response
    in ``records``, both ``original_page_id`` and the inherited columns are null.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisit_digests = records.where(is_revisit).select("payload_digest").distinct()
    originals = (
        records.where(~is_revisit)
        .groupBy("payload_digest")
        .agg(
            F.min_by(F.struct("page_id", *inherited_cols), _capture_sort_key()).alias(
                "first"
            )
        )
        .join(revisit_digests, "payload_digest")
    )

    def build_output_columns(original: Column) -> dict[str, Column]:
        values = {name: original["first"][name] for name in inherited_cols}
        return {**values, "original_page_id": original["first"]["page_id"]}

    join_keys = {"payload_digest": F.col("payload_digest")}
    revisits = add_lookup_columns(
        records.where(is_revisit), originals, join_keys, build_output_columns
    )
    responses = records.where(~is_revisit).withColumn(
        "original_page_id", F.lit(None).cast("long")
    )
    return responses.unionByName(revisits)


def read_captures(spark: SparkSession, *folders: str) -> DataFrame:
    """Read all captures with their full payloads. An unresolved revisit fails the job."""
    resolved = resolve_revisits(materialize(read_records(spark, *folders)))
    missing_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response has the payload of"), "record_id")
    )
    payload = F.coalesce("payload", missing_error).alias("payload")
    return resolved.select("page_id", "url", "date", "http_head", payload)
