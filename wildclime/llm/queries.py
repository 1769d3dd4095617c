"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. Large output values are reported as digests.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.filesystem import FileSystem
from wildclime.llm.collocations import mine_collocations
from wildclime.llm.decontamination import mark_contamination
from wildclime.llm.frames import text_or_empty
from wildclime.llm.hard_negatives import mine_hard_negatives
from wildclime.llm.line_dedup import drop_frequent_lines
from wildclime.llm.near_dedup import label_near_duplicates
from wildclime.llm.packing import tokenize_and_split, place_pieces
from wildclime.llm.pseudonyms import pseudonymize
from wildclime.llm.simhash import add_components, add_simhash
from wildclime.llm.substring_dedup import remove_repeated_substrings
from wildclime.llm.token_counts import count_tokens
from wildclime.llm.tokenizer import tokenizer_file
from wildclime.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wildclime.llm.warc import (
    pages_to_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from wildclime.scratch import materialize, new_scratch_path

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
TOXIC_FROM = 0.3
ANCHOR_EVERY = 50
PSEUDONYM_KEY_SETTING = "spark.wildclime.pseudonym.secret"
# Fallback for trial runs with no key configured. Anyone can reverse pseudonyms made with it.
TRIAL_KEY = "trial"

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a document table, repartitioning across all cores if it is a single small file."""
    df = read_table(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    if (
        len(df.inputFiles()) == 1
        and FileSystem(spark, path).size(path) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel | None:
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~held_out())
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    chunks = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with three negatives each for vectors whose id is divisible by 50."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_EVERY == 0)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    return packing_layout(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed 512 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json")
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the items matched, per document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return mark_contamination(
        read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and list the records written."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        pages_to_captures(read_documents(spark, data_dir, "pages")),
        archive_dir,
        min_bytes=100,
    )
    records = read_records(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload")
    )
    headers = materialize(records.drop("payload", "http_head"))
    return resolve_revisits(headers, ["payload_bytes"]).select(
        "page_id",
        F.col("payload_bytes").cast("long"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the replacements made."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return pseudonymize(read_documents(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        "replacements",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id among its exact and near duplicates."""
    return label_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and return per-document statistics."""
    return drop_frequent_lines(
        read_documents(spark, data_dir), min_documents=10
    ).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triples of an anchor, a same-label positive and a hard negative with another label."""
    return training_triples(read_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return mine_collocations(read_documents(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    fingerprints = add_simhash(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )
    return add_components(materialize(fingerprints), radius=3).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
