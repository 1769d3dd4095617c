"""Read whole files as rows, for formats with one document per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.operators.numbering import number_rows
from wildclime.schemas import Table

FILES = Table("files", file_id="bigint", content="string")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``file_id`` (1-based, path order) and ``content`` (null if invalid UTF-8)."""
    return with_contents(list_files(spark, path), path, F.lit(True))


def file_path() -> Column:
    """Return each row's source file path, in a form that is consistent across file formats."""
    return F.col("_metadata.file_path").alias("path")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_id``, ``path``, ``length`` and ``modified`` without opening it."""
    files = spark.read.format("binaryFile").load(path)
    modified = F.col("modificationTime").alias("modified")
    listing = files.select(F.col("path").alias("name"), file_path(), "length", modified)
    return number_rows(listing, ["name"], "file_id").rows.drop("name")


def with_contents(listing: DataFrame, path: str, file_filter: Column) -> DataFrame:
    """Read ``file_id`` and ``content`` for listed files matching a filter on ``_metadata``."""
    files = listing.sparkSession.read.format("binaryFile").load(path).where(file_filter)
    content = F.try_validate_utf8(F.col("content").cast("string")).alias("content")
    return (
        files.select(file_path(), content).join(listing, "path").select(*FILES.columns)
    )
