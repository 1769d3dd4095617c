"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Null or empty texts and null or duplicate ids are handled as
documented by each operator. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.llm import queries
from wildclime.llm.decontamination import mark_contamination
from wildclime.llm.frames import workspace
from wildclime.llm.line_dedup import drop_frequent_lines
from wildclime.llm.near_dedup import drop_near_duplicates
from wildclime.llm.toxicity import score_toxicity
from wildclime.scratch import materialize


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unwrap_row(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Nothing is dropped unless both classes have labels."""
    scored_df = score_toxicity(
        _wrap_row(docs), queries.train_toxicity_model(docs, sf_dir)
    )
    return _unwrap_row(scored_df.where(F.col("score") < queries.TOXIC_FROM))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``.

    Documents are kept even if left empty. Texts with no removed lines, nulls included, are unchanged.
    """
    cleaned_text = F.when(F.col("n_dropped") > 0, F.col("kept_text"))
    deduped_df = drop_frequent_lines(_wrap_row(docs)).withColumn(
        "shortened", cleaned_text
    )
    if "n_chars" in docs.columns:
        cleaned_length = F.length("shortened").cast(docs.schema["n_chars"].dataType)
        updated_row = F.col("row").withField(
            "n_chars", F.coalesce(cleaned_length, "row.n_chars")
        )
        deduped_df = deduped_df.withColumn("row", updated_row)
    return _unwrap_row(deduped_df.withColumn("text", F.coalesce("shortened", "text")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    marked_df = mark_contamination(
        _wrap_row(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_row(marked_df.where(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a position in a training sequence."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_documents(spark, sf_dir)
    with workspace(spark) as persist_result:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
