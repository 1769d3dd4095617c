"""Read snapshots of scraped anomalies and species listings.

Two layouts are supported. ``lines``, which this library writes, is a folder of splittable
JSON Lines files where each record includes its ``src_pos``. In ``document``, each file is a
single JSON value and records are ordered by their position in the file.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.functions.json_text import array_elements, object_members
from wildclime.operators.joins import null_safe_join
from wildclime.operators.numbering import number_rows
from wildclime.operators.survivors import keep_last
from wildclime.schemas import ANOMALY_FILE_LINES, SPECIES_FILE_LINES, Table
from wildclime.sources.documents import explode_document_entries, read_documents

Layout = Literal["lines", "document"]

# Maps each listing column to its JSON field in a species document.
LISTING_FIELDS = {
    "common_name": "Common Name",
    "population_status": "Population Status",
    "red_list_category": "Red List Category",
    "scope": "Location",
}


def read_json_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a JSON Lines snapshot written by a job, failing on any malformed line."""
    return spark.read.json(folder, schema=table.ddl, mode="FAILFAST")


def anomaly_entries(files: DataFrame) -> DataFrame:
    """Explode anomaly documents into ``[region, year, anomaly]`` strings with an ``entry_pos``.

    ``reason`` flags malformed entries, as well as the single row emitted for a file that is not
    a valid JSON array. ``text`` holds the entry's values or the invalid file's content.
    """
    region, year, anomaly = (F.get("entry", i) for i in range(3))
    is_malformed = ~F.array_size("entry").eqNullSafe(3) | region.isNull()
    return explode_document_entries(
        files, array_elements(F.col("content"), "array<string>")
    ).select(
        "file_id",
        "entry_pos",
        region.alias("region"),
        year.alias("year"),
        anomaly.alias("anomaly"),
        F.coalesce("text", F.to_json("entry")).alias("text"),
        F.coalesce("reason", F.when(is_malformed, "bad_entry")).alias("reason"),
    )


def species_entries(files: DataFrame) -> DataFrame:
    """Explode species documents into listings with an ``entry_pos``, keeping duplicate names.

    A file that is not a valid JSON object produces a single row with a ``reason`` and its ``text``.
    """
    fields = ", ".join(f"`{field}`: string" for field in LISTING_FIELDS.values())
    return explode_document_entries(
        files, object_members(F.col("content"), f"struct<{fields}>")
    ).select(
        "file_id",
        "entry_pos",
        F.col("entry.key").alias("scientific_name"),
        *(
            F.col("entry.value")[field].alias(column)
            for column, field in LISTING_FIELDS.items()
        ),
        "text",
        "reason",
    )


def deduplicate_listings(
    listings: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Keep the last listing per scientific name, with the first one's position in ``place``."""
    return keep_last(
        listings,
        [*within, "scientific_name"],
        order_by,
        place=F.min(F.struct(*order_by)),
    )


def _add_src_pos_per_file(rows: DataFrame, order_by: str) -> DataFrame:
    """Add a 0-based ``src_pos`` per file without shuffling a whole file into a single task."""
    numbered = number_rows(rows, ["file_id", order_by], "overall").rows
    file_offsets = numbered.groupBy("file_id").agg(F.min("overall").alias("start"))
    return null_safe_join(numbered, file_offsets, ["file_id"]).withColumn(
        "src_pos", F.col("overall") - F.col("start")
    )


def anomaly_lines(entries: DataFrame) -> DataFrame:
    """Convert valid `anomaly_entries` rows to records in the ``lines`` layout."""
    records = entries.select("file_id", "entry_pos", "region", "year", "anomaly")
    return ANOMALY_FILE_LINES.conform(_add_src_pos_per_file(records, "entry_pos"))


def species_lines(entries: DataFrame) -> DataFrame:
    """Convert valid `species_entries` rows to the ``lines`` layout, deduplicating per file."""
    listings = deduplicate_listings(
        entries.drop("text"), ["entry_pos"], within=["file_id"]
    )
    return SPECIES_FILE_LINES.conform(_add_src_pos_per_file(listings, "place"))


def _filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("reason").isNull()).drop("reason")


def read_anomaly_snapshots(
    spark: SparkSession, folder: str, layout: Layout
) -> DataFrame:
    """Read a folder of anomaly snapshots. Both layouts produce the same rows."""
    if layout == "lines":
        return read_json_lines(spark, folder, ANOMALY_FILE_LINES)
    return anomaly_lines(
        _filter_valid_entries(anomaly_entries(read_documents(spark, folder)))
    )


def read_species_snapshots(
    spark: SparkSession, folder: str, layout: Layout
) -> DataFrame:
    """Read a folder of species snapshots. Both layouts produce the same rows."""
    if layout == "lines":
        return read_json_lines(spark, folder, SPECIES_FILE_LINES)
    return species_lines(
        _filter_valid_entries(species_entries(read_documents(spark, folder)))
    )


def snapshots_to_records(snapshots: DataFrame) -> DataFrame:
    """Convert any number of snapshots to input records for a load, with a global ``src_pos``."""
    rows = snapshots.withColumnRenamed("src_pos", "pos_in_file")
    order_by = ["file_id", "pos_in_file"]
    return number_rows(rows, order_by, "src_pos", start=0).rows.drop(*order_by)
