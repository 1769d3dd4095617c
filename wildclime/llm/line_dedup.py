"""Remove boilerplate lines that are repeated across many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.frames import (
    add_lookup_columns,
    bind,
    lower_ascii,
    row_identity,
    text_or_empty,
    workspace,
)
from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop lines whose normalized form appears in at least ``min_documents`` documents.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    A-Z; those shorter than ``min_chars`` code points after trimming are never dropped. Adds
    ``n_lines``, ``n_dropped`` and ``kept_text`` (the remaining lines in their original order).

    Null or empty text counts as one empty line. Rows that share an id count as one document and
    rows with a null id are not counted, but frequent lines are removed from every row.
    """
    with workspace(docs.sparkSession) as save_result:
        lines = materialize(_hash_lines(docs, min_chars))
        frequent_lines = (
            lines.groupBy("hash")
            .agg(F.count_distinct("doc_id").alias("documents"))
            .where(F.col("documents") >= min_documents)
        )
        dropped_positions = save_result(
            null_safe_join(
                lines, materialize(frequent_lines.select("hash")), ["hash"], "left_semi"
            )
            .groupBy(*row_identity())
            .agg(F.collect_set("position").alias("positions"))
        )

    def build_outputs(match: Column) -> dict[str, Column]:
        positions = match["positions"]
        cleaned_text = bind(
            _split_lines(), lambda lines: _join_remaining_lines(lines, positions)
        )
        return {
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
            "kept_text": F.when(positions.isNull(), text_or_empty()).otherwise(
                cleaned_text
            ),
        }

    return add_lookup_columns(docs, dropped_positions, row_identity(), build_outputs)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Replace each normalized line with a 128-bit hash to avoid shuffling text when counting."""
    row_keys = row_identity()
    return (
        docs.select("doc_id", "text")
        .withColumns(row_keys)
        .select(*row_keys, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .where(F.length(F.substring("line", 1, min_chars)) >= min_chars)
        .withColumn(
            "hash", F.substring(F.unhex(F.sha2(lower_ascii(F.col("line")), 256)), 1, 16)
        )
        .drop("line")
    )


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(F.sort_array(kept_positions), lambda pos: lines[pos]), "\n"
    )
