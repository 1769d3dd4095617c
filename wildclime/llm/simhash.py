"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.llm.frames import add_lookup_columns, text_or_empty, workspace
from wildclime.llm.hamming_balls import BITS, find_hamming_edges
from wildclime.operators.components import connected_components
from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize

_SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"\s")


def add_simhash(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the text.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    words (or all words of a shorter text) is joined with spaces and hashed with XXH64. A fingerprint
    bit is set when it is set in more than half of the shingle hashes, counting duplicates.

    Null, empty and whitespace-only texts get a fingerprint of zero. Only the text column is read,
    in slices, so ids may be null or duplicated and text length is unlimited. No shuffle is needed.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py(), shingle_words, seed) for text in texts
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return docs.withColumn("fingerprint", simhash_udf(text_or_empty().cast("binary")))


def add_components(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints are connected when their Hamming distance is at most ``radius``. The input is read
    twice, so materialize the output of `add_simhash` first. Membership depends only on
    ``fingerprint``, so duplicate rows share a component. ``component_id`` is null when the
    fingerprint is null or all ids in the component are null.
    """
    spark = docs.sparkSession
    # Salt the join key to spread skewed fingerprints across all tasks of the final join.
    num_salts = F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    join_keys = {
        "fingerprint": F.col("fingerprint"),
        "salt": F.pmod(F.xxhash64("doc_id"), num_salts),
    }
    with workspace(spark) as persist_result:
        salted_fingerprints = materialize(
            docs.where(F.isnotnull("fingerprint"))
            .groupBy(*(expr.alias(name) for name, expr in join_keys.items()))
            .agg(F.min("doc_id").alias("doc_id"))
        )
        roots = connected_components(
            find_hamming_edges(salted_fingerprints, radius)
        ).toDF("fingerprint", "root")
        with_roots = materialize(
            null_safe_join(
                salted_fingerprints, roots, ["fingerprint"], "left"
            ).withColumn("root", F.coalesce("root", "fingerprint"))
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        components = persist_result(
            null_safe_join(with_roots, component_ids, ["root"]).select(
                *join_keys, "component_id"
            )
        )
    return add_lookup_columns(
        docs,
        components,
        join_keys,
        lambda match: {"component_id": match["component_id"]},
    )


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    from xxhash import xxh64_intdigest

    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each slice of the text. Slices end on word boundaries."""
    words, start, too_short = [], 0, True
    while start < len(text):
        space_match = _SPACE.search(text, start + _SLICE_BYTES)
        end = space_match.start() if space_match else len(text)
        words += text[start:end].lower().split()
        start = end
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, too_short = words[len(words) - shingle_words + 1 :], False
    if words and too_short:
        yield iter([b" ".join(words)])
