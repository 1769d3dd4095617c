"""Outputs for people and other programs. Each is a folder of part files, written anew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from wildclime.filesystem import FileSystem
from wildclime.operators.numbering import number_rows
from wildclime.schemas import Table
from wildclime.sources.counts import COUNT_HEADINGS


def _overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """A writer that replaces earlier output, and refuses a folder that holds anything else."""
    names = FileSystem(rows.sparkSession, folder).names_in(folder)
    foreign = [
        name for name in names if not name.lstrip(".").startswith(("part-", "_"))
    ]
    if foreign:
        raise FileExistsError(
            f"{folder} is not an output folder: it holds {foreign[0]}"
        )
    return rows.write.mode("overwrite")


def write_parquet(rows: DataFrame, folder: str) -> None:
    _overwrite_writer(rows, folder).parquet(folder)


def write_json_lines(rows: DataFrame, folder: str, table: Table) -> None:
    _overwrite_writer(table.conform(rows), folder).json(folder)


def write_counts_csv(counts: DataFrame, folder: str) -> None:
    """Write species counts with a header in every file, CRLF line ends and untrimmed values."""
    headed = counts.select(*COUNT_HEADINGS).withColumnsRenamed(COUNT_HEADINGS)
    _overwrite_writer(headed, folder).csv(
        folder,
        header=True,
        lineSep="\r\n",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_text_report(
    rows: DataFrame, folder: str, heading: Sequence[str], line: Column, order: str
) -> DataFrame:
    """Write the heading, then one ``line`` per row in ``order``; return ``line_no`` and ``line``.

    The UTF-8 part files, joined in the order of their names, are the report.
    """
    top = rows.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(heading)))
    )
    body = number_rows(
        rows.select(order, line.alias("line")), [order], "line_no", len(heading) + 1
    )
    lines = body.rows.drop(order).union(top.select(F.col("pos") + 1, "col"))
    _overwrite_writer(lines.orderBy("line_no").select("line"), folder).text(folder)
    return lines
