"""Parse species count CSV files, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files and binds their columns by position, so files
with differing column orders are parsed here with string functions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.functions.parsing import parse_integer
from wildclime.vocabulary import ASSESSED_CATEGORIES

# Maps each column name to its CSV header.
COUNT_HEADINGS = {
    "region": "Region",
    "red_list_category": "Red List Name",
    "species_count": "Species Count",
}

# A field may start with a quoted section, which can contain commas, newlines and doubled quotes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def parse_count_rows(
    files: DataFrame, categories: Sequence[str] = ASSESSED_CATEGORIES
) -> DataFrame:
    """Parse species counts for the given categories, keyed by ``file_id`` and ``line_no``.

    Line numbers exclude blank lines, and ``text`` holds the raw line. ``reason`` flags rows with a
    missing field or an invalid count. A file whose header lacks a required column yields only
    the flagged header row.
    """
    records = F.regexp_extract_all("content", F.lit(_RECORD), 0)
    header = F.transform(_fields(F.coalesce(F.get("records", 0), F.lit(""))), _unquote)
    positions = F.array(
        *(F.array_position("header", name) for name in COUNT_HEADINGS.values())
    )
    lines = (
        files.select("file_id", records.alias("records"))
        .withColumn("header", header)
        .withColumn(
            "places", F.when(F.array_min(positions) > 0, positions.cast("array<int>"))
        )
        .select("file_id", "places", F.posexplode_outer("records").alias("pos", "text"))
    )
    is_header = F.coalesce("pos", F.lit(0)) == 0
    has_missing_column = F.col("places").isNull()
    region, category, count = (
        _unquote(F.get("fields", F.col("places")[i] - 1))
        for i in range(len(COUNT_HEADINGS))
    )
    parsed = (
        lines.where(is_header == has_missing_column)
        .withColumn("fields", _fields(F.col("text")))
        .withColumns(
            {"region": region, "red_list_category": category, "count_text": count}
        )
    )
    matches_category = F.col("red_list_category").isin(*categories)
    has_missing_field = F.expr(
        "region IS NULL OR red_list_category IS NULL OR count_text IS NULL"
    )
    species_count = parse_integer(F.col("count_text"))
    return parsed.where(F.coalesce(matches_category, F.lit(True))).select(
        "file_id",
        (F.col("pos") + 1).alias("line_no"),
        "region",
        "red_list_category",
        species_count.alias("species_count"),
        "text",
        F.when(has_missing_column, "missing_column")
        .when(has_missing_field, "missing_field")
        .when(species_count.isNull(), "bad_count")
        .alias("reason"),
    )


def read_exported_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a counts export by column name. All of its part files share the same header."""
    rows = spark.read.csv(folder, header=True, escape='"', mode="FAILFAST")
    renamed = rows.select(
        *(F.col(header).alias(name) for name, header in COUNT_HEADINGS.items())
    )
    return renamed.withColumn("species_count", F.col("species_count").cast("bigint"))
