"""Score documents by the log-likelihood ratio of toxic and non-toxic bigram language models.

The models predict subword units: a word's prefix, followed by the remainder for longer words. This
generalizes to variants of an insult that are absent from the training data. Each unit is identified
by a hash, and each bigram by a ``key`` with the context in the high bits and the unit in the low bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.arrays import Batches, Ragged, mix64, iter_chunk_slices
from wildclime.llm.calibration import Calibration
from wildclime.llm.frames import (
    add_lookup_columns,
    row_identity,
    valid_utf8_text,
    text_or_empty,
    workspace,
)
from wildclime.llm.kneser_ney import ANY, CLASSES, by_class, fit_log_ratio_terms
from wildclime.llm.weighted_minhash import Shingler
from wildclime.llm.words import WordHasher
from wildclime.operators.joins import null_safe_join, stack
from wildclime.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_ROWS = 3_000_000

_STEM_CHARS = 5
_CHUNK_BYTES = 3 << 20
_UNIT_BITS = 31
_UNIT_MASK = (1 << _UNIT_BITS) - 1
# Context for the first unit of a text. All unit ids are greater than this value.
_START_TOKEN = ANY + 1
# Masks that derive the four term keys from a bigram key. This relies on `ANY` being zero.
_TERM_MASKS = (0, _UNIT_MASK, ~_UNIT_MASK, ~0)
# Training examples are counted in two folds so that each can be scored by the other's model.
_FOLDS = (0, 1)
_COUNT_COLUMNS = [f"{name}_{fold}" for fold in _FOLDS for name in CLASSES]
# Number of LSH bands (two MinHash values each) and the near-duplicate threshold. An example is a
# near-duplicate if the earliest example sharing a band contains at least this fraction of its bigrams.
_COPY_BANDS, _COPIED_SHARE = 4, 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. The ``terms`` table (``key``, ``term``) grows with the training vocabulary."""

    terms: DataFrame
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 1_000_000,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> ToxicityModel | None:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labels`` ids are sampled by hash, and all of their units and bigrams are included
    in the models. Model tables are broadcast up to ``broadcast_rows`` rows and shuffle-joined above
    that, with identical results.

    Label rows containing a null are ignored, and ids with conflicting labels are treated as toxic.
    Every row with a labelled id is a training example. A verified near-duplicate of an earlier
    example in the same class contributes only its new units. Returns None unless both classes have
    examples.
    """
    with workspace(docs.sparkSession) as persist_result:
        examples, metrics = materialize_with_metrics(
            _sample_training_examples(docs, labels, max_labels),
            classes=F.collect_set(F.col("cell") % 2),
        )
        if len(metrics["classes"]) < 2:
            return None
        samples = [*map(_sum_fold_counts, _FOLDS), _sum_fold_counts(*_FOLDS)]
        examples = _with_originals(examples)
        terms = fit_log_ratio_terms(
            materialize(_document_frequencies(examples)), samples, broadcast_rows
        )
        key = F.shiftleft(F.col("context").cast("long"), _UNIT_BITS) + F.col("unit")
        terms = persist_result(
            terms.select("sample", key.alias("key"), F.col("term").cast("float"))
        )
        *fold_terms, full_terms = (
            terms.where(F.col("sample") == sample_idx).drop("sample")
            for sample_idx in range(len(samples))
        )
        return ToxicityModel(
            full_terms, _calibrate(examples, fold_terms, broadcast_rows)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | None,
    *,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic.

    Models with up to ``broadcast_rows`` terms are broadcast to avoid a shuffle. Larger models are
    joined to the document bigrams, with identical results.

    The score depends only on the text, so ids may be null or duplicated. Null and empty texts are
    scored with a log-likelihood ratio of zero. If ``model`` is None, every score is 0.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    ratios = with_log_ratio(docs, model.terms, "score", broadcast_rows)
    return ratios.withColumn("score", model.calibration.probability(F.col("score")))


def with_log_ratio(
    docs: DataFrame,
    terms: DataFrame,
    output_col: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add each text's mean toxic vs. non-toxic log-likelihood ratio per unit, or 0 if it has none."""
    if terms.count() > broadcast_rows:
        return add_lookup_columns(
            docs,
            _log_ratios_via_join(docs, terms),
            row_identity(),
            lambda match: {output_col: F.coalesce(match["ratio"], F.lit(0.0))},
        )
    table = terms.select("key", "term").toArrow().sort_by("key")
    # Append a maximum sentinel key so that searchsorted always returns a valid index.
    keys = np.append(table["key"].to_numpy(), np.iinfo(np.int64).max)
    values = np.pad(table["term"].to_numpy(), (0, 1))

    def lookup_terms(query_keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(keys, query_keys)
        return np.where(keys[positions] == query_keys, values[positions], 0).astype(
            np.float64
        )

    @F.arrow_udf("double")
    def log_ratio_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hash_words = WordHasher()
        for texts in batches:
            ratios = np.empty(len(texts))
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                bigrams = bigram_keys(hash_words, texts[chunk])
                unique_keys, key_idx = np.unique(bigrams.values, return_inverse=True)
                bigram_ratios = sum(
                    lookup_terms(unique_keys & mask) for mask in _TERM_MASKS
                )[key_idx]
                totals = Ragged(bigram_ratios, bigrams.offsets).sums()
                ratios[chunk] = totals / np.maximum(bigrams.lengths, 1)
            yield pa.array(ratios)

    return docs.withColumn(output_col, log_ratio_udf(valid_utf8_text()))


def bigram_keys(hash_words: WordHasher, texts: pa.Array) -> Ragged:
    """Return the key of the bigram ending at each unit of each text."""
    hashes = Ragged.stack(
        [hash_words(texts[chunk], _STEM_CHARS) for chunk in iter_chunk_slices(texts)]
    )
    units = np.maximum((hashes.values & _UNIT_MASK).view(np.int64), _START_TOKEN + 1)
    contexts = np.roll(units, 1)
    contexts[hashes.offsets[:-1][hashes.lengths > 0]] = _START_TOKEN
    return Ragged(contexts << _UNIT_BITS | units, hashes.offsets)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labelled texts and add ``cell`` (2 * fold + label). Identical texts share a fold."""
    valid_labels, metrics = materialize_with_metrics(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic")),
        count=F.count("*"),
    )
    if metrics["count"] > max_labels:
        valid_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_labels
        )
    cell = 2 * F.pmod(F.hash("text"), F.lit(2)) + F.col("toxic")
    texts = docs.select("doc_id", "text").join(F.broadcast(valid_labels), "doc_id")
    return texts.withColumn("text", valid_utf8_text()).select(
        "doc_id", "text", cell.alias("cell")
    )


def _with_originals(examples: DataFrame) -> DataFrame:
    """Add the text (``original``) and id (``first``) of each near-duplicate's original.

    Other examples get an empty ``original`` and their own id as ``first``.

    Many duplicates of one toxic document would bias the model against its harmless phrases. Only
    the duplicate candidates are shuffled, with a salted join key because most may share one
    original. The number of candidate ids is bounded by ``max_labels``.
    """
    num_salts = F.lit(
        int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bands = materialize(
        examples.mapInArrow(
            _lsh_band_batches, "doc_id long, cell int, bands array<long>"
        ).select(
            "doc_id",
            F.explode("bands").alias("band"),
            (F.col("cell") % 2).alias("toxic"),
        )
    )
    id_range_aggs = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    band_id_ranges = bands.groupBy("band", "toxic").agg(*id_range_aggs)
    candidates = materialize(
        null_safe_join(bands, band_id_ranges.where("first < last"), ["band", "toxic"])
        .where("first < doc_id")
        .groupBy("doc_id")
        .agg(F.min("first").alias("first"))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), num_salts))
    )
    original_keys = F.broadcast(candidates.select("first", "salt").distinct())
    originals = (
        examples.join(original_keys, F.col("doc_id") == F.col("first"))
        .groupBy("first", "salt")
        .agg(F.min("text").alias("original"))
    )
    pairs = examples.join(F.broadcast(candidates), "doc_id")
    pairs = pairs.join(originals.hint("merge"), original_keys.columns)
    is_duplicate = (
        F.arrow_udf(_bigram_containment, "double")("text", "original") >= _COPIED_SHARE
    )
    verified_columns = {
        name: F.when(F.col("is_copy"), F.col(name)) for name in ("first", "original")
    }
    pairs = materialize(
        pairs.withColumn("is_copy", is_duplicate).withColumns(verified_columns)
    )
    non_candidates = examples.join(F.broadcast(candidates), "doc_id", "left_anti")
    first_id = F.coalesce("first", "doc_id")
    original_text = text_or_empty("original")
    return stack([pairs, non_candidates]).select(
        "doc_id",
        "cell",
        "text",
        first_id.alias("first"),
        original_text.alias("original"),
    )


def _bigram_containment(
    pairs: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield the fraction of each text's distinct bigrams that also occur in its original."""
    hash_words = WordHasher()
    for texts, originals in pairs:
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            bigrams = bigram_keys(hash_words, texts[chunk])
            unique_keys, key_idx, row_idx, _ = _count_occurrences(bigrams, ~0)
            is_shared = _is_in_original(
                unique_keys[key_idx],
                row_idx,
                bigram_keys(hash_words, originals[chunk]),
                ~0,
            )
            distinct_counts = np.bincount(row_idx, minlength=len(bigrams))
            yield pa.array(
                np.bincount(row_idx, is_shared, len(bigrams))
                / np.maximum(distinct_counts, 1)
            )


def _lsh_band_batches(batches: Batches) -> Batches:
    shingler = Shingler(5)
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        keys, _ = shingler(rows["text"])
        doc_ids = rows["doc_id"].cast(pa.int64())
        has_words = keys.lengths > 0
        bands = np.zeros((len(rows), _COPY_BANDS), np.uint64)
        for hash_idx, seed in enumerate(mix64(np.arange(2 * _COPY_BANDS))):
            min_hashes = mix64(mix64(doc_ids.to_numpy()) + seed)
            hashes = mix64(keys.values + seed)
            min_hashes[has_words] = np.minimum.reduceat(
                hashes, keys.offsets[:-1][has_words]
            )
            bands[:, hash_idx // 2] += min_hashes
        band_lists = Ragged(
            bands.ravel().view(np.int64), np.arange(len(rows) + 1) * _COPY_BANDS
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "cell": rows["cell"], "bands": band_lists.to_lists()}
        )


def _sum_fold_counts(*folds: int) -> Column:
    return by_class(lambda name: F.expr(" + ".join(f"{name}_{fold}" for fold in folds)))


def _iter_bigram_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    hash_words = WordHasher()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            yield batch[chunk], bigram_keys(hash_words, batch["text"][chunk])


def _count_occurrences(bigrams: Ragged, mask: int) -> tuple[np.ndarray, ...]:
    """Return the unique masked keys, and the key index, row index and count per (key, row) pair."""
    unique_keys, key_idx = np.unique(bigrams.values & mask, return_inverse=True)
    pairs, counts = np.unique(key_idx * len(bigrams) + bigrams.rows, return_counts=True)
    return unique_keys, *np.divmod(pairs, len(bigrams)), counts


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each bigram by fold and class.

    For near-duplicates, bigrams whose unit also occurs in the original are skipped: every edit
    gives the following unit a new context, which is not new evidence about that unit.
    """

    def count_bigrams(batches: Batches) -> Batches:
        hash_words = WordHasher()
        for rows, bigrams in _iter_bigram_chunks(batches):
            unique_keys, key_idx, row_idx, _ = _count_occurrences(bigrams, ~0)
            original_bigrams = bigram_keys(hash_words, rows["original"])
            is_new = ~_is_in_original(
                unique_keys[key_idx], row_idx, original_bigrams, _UNIT_MASK
            )
            cells = rows["cell"].to_numpy()[row_idx]
            counts = {
                name: np.bincount(
                    key_idx[is_new & (cells == cell)], minlength=len(unique_keys)
                )
                for cell, name in enumerate(_COUNT_COLUMNS)
            }
            yield pa.record_batch({"key": unique_keys, **counts})

    context = F.shiftright("key", _UNIT_BITS)
    unit = F.col("key").bitwiseAND(_UNIT_MASK)
    return (
        examples.mapInArrow(
            count_bigrams,
            ", ".join(f"{name} long" for name in ("key", *_COUNT_COLUMNS)),
        )
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .select(
            context.cast("int").alias("context"),
            unit.cast("int").alias("unit"),
            *_COUNT_COLUMNS,
        )
    )


def _is_in_original(
    keys: np.ndarray, row_idx: np.ndarray, originals: Ragged, mask: int
) -> np.ndarray:
    """Return whether each key occurs in its row's original, after applying ``mask`` to both."""
    candidate_idx = np.flatnonzero(originals.lengths[row_idx])
    is_shared = np.zeros(len(keys), bool)
    original_hashes = pa.array(
        mix64(originals.values & mask) + originals.rows.view(np.uint64)
    )
    is_shared[candidate_idx] = pc.is_in(
        mix64(keys[candidate_idx] & mask) + row_idx[candidate_idx].view(np.uint64),
        original_hashes,
    )
    return is_shared


def _log_ratios_via_join(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute ``ratio`` for each row with at least one unit, using a sort-merge join.

    Duplicate rows scale the numerator and denominator equally, so they do not affect the result.
    """
    id_columns = list(row_identity())

    def emit_postings(batches: Batches) -> Batches:
        for rows, bigrams in _iter_bigram_chunks(batches):
            for mask in _TERM_MASKS:
                unique_keys, key_idx, row_idx, counts = _count_occurrences(
                    bigrams, mask
                )
                id_arrays = {name: rows[name].take(row_idx) for name in id_columns}
                yield pa.record_batch(
                    {**id_arrays, "key": unique_keys[key_idx], "uses": counts}
                )

    texts = docs.select("doc_id", "text").withColumns(
        {**row_identity(), "text": valid_utf8_text()}
    )
    postings = texts.mapInArrow(
        emit_postings, "doc_id long, text_key long, key long, uses long"
    )
    num_units = F.sum("uses") / len(_TERM_MASKS)
    with workspace(docs.sparkSession) as persist_result:
        return persist_result(
            null_safe_join(postings, terms.hint("merge"), ["key"], "left")
            .groupBy(*id_columns)
            .agg(
                (F.sum(F.col("uses") * F.col("term").cast("double")) / num_units).alias(
                    "ratio"
                )
            )
        )


def _calibrate(
    examples: DataFrame, fold_terms: list[DataFrame], broadcast_rows: int
) -> Calibration:
    """Fit the calibration curve on the mean out-of-fold log ratio of each near-duplicate group."""
    out_of_fold = stack(
        with_log_ratio(
            examples.where(f"cell div 2 != {fold}"), terms, "ratio", broadcast_rows
        )
        for fold, terms in zip(_FOLDS, fold_terms)
    )
    grouped = out_of_fold.groupBy("first", F.expr("cell % 2 = 1").alias("toxic"))
    group_scores = grouped.agg(F.avg("ratio").alias("ratio")).toArrow().sort_by("first")
    return Calibration.fit(
        group_scores["ratio"].to_numpy(), group_scores["toxic"].to_numpy()
    )
