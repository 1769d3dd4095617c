"""Detect benchmark text in training documents using a positional inverted index.

The index is built once and can be reused across benchmarks. A search reads the posting lists of
only the rarest words in each phrase, shifts them by the words' offsets in the phrase and intersects
them. The few remaining candidate positions are then verified against the document text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.frames import (
    add_lookup_columns,
    bind,
    lower_ascii,
    unique_column_name,
    text_or_empty,
    workspace,
)
from wildclime.scratch import materialize, materialize_with_metrics

# Matches runs of ASCII letters, digits and any non-ASCII characters.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a ``(term, doc_id, position)`` posting per word, to a new directory ``path`` if given.

    A term is a word's hash. Each task writes its own segment sorted by term, which avoids a
    shuffle and spreads the posting lists of frequent words across all segments.

    Null text, empty text and empty input produce no postings, and long text is never truncated.
    Null and duplicate IDs are indexed as is. No other columns are read.
    """
    postings = docs.select("doc_id", F.posexplode(_words()).alias("position", "word"))
    postings = postings.select(
        _hash_term(F.col("word")).alias("term"), "doc_id", "position"
    )
    return materialize(postings.sortWithinPartitions("term"), path)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    *,
    index: DataFrame | None = None,
    lists: int = 2,
    broadcast_rows: int = 5_000_000,
) -> DataFrame:
    """Find all ``window``-word n-grams of ``benchmark`` (``item_id``, ``text``) in the documents.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A non-empty item shorter than ``window`` is a single phrase. Each word after a phrase's first
    may be up to ``slop`` positions away from its expected position. Adds these columns:

    - ``matches``: each matched ``phrase`` with its ``item_ids`` and ``starts`` (0-based, in words);
    - ``n_words``, and ``n_hit``, the number of words within a phrase's length of a match start;
    - ``item_ids``, the sorted distinct IDs of all matches, and the ``contaminated`` flag.

    Null and empty text has no words in either input. Each row is verified against its own text,
    even if its ID is null or duplicated. Duplicate items count once. Items with a null ID still
    match but are omitted from ``item_ids``.

    ``index`` is the `build_index` output for the same documents. If omitted, a temporary index is
    built. ``lists`` is the number of posting lists intersected per phrase. ``broadcast_rows`` is
    the broadcast threshold for phrase terms and candidate document IDs. Neither affects the result.
    """
    if window < 1 or slop < 0 or not 1 <= lists <= 30:
        raise ValueError(
            "window must be at least 1, slop at least 0 and lists from 1 to 30"
        )
    with workspace(docs.sparkSession) as persist_result:
        postings = build_index(docs) if index is None else index
        candidates = persist_result(
            _find_candidates(
                postings,
                _extract_benchmark_phrases(benchmark, window),
                slop,
                lists,
                broadcast_rows,
            )
        )
    marked = _with_matches(docs, candidates, slop, broadcast_rows)
    marked = marked.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    )
    return marked.withColumns(
        {
            "n_hit": _count_matched_words(F.col("matches"), F.col("n_words")).cast(
                "long"
            ),
            "item_ids": F.sort_array(
                F.array_distinct(F.flatten(F.col("matches.item_ids")))
            ),
            "contaminated": F.size("matches") > 0,
        }
    )


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD), 0)


def _hash_term(word: Column) -> Column:
    return F.hash(word).bitwiseAND(0x7FFFFFFF)


def _extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(words, start, window))

    return (
        benchmark.select(
            "item_id", F.explode(bind(_words(), build_ngrams)).alias("phrase")
        )
        .where(F.size("phrase") > 0)
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _find_candidates(
    postings: DataFrame, phrases: DataFrame, slop: int, lists: int, broadcast_rows: int
) -> DataFrame:
    """Return candidate phrases per ``doc_id``, with the starts where their rarest terms align."""
    phrases, metrics = materialize_with_metrics(phrases, words=F.sum(F.size("phrase")))
    can_broadcast = (metrics["words"] or 0) <= broadcast_rows

    def lookup_postings(terms: DataFrame) -> DataFrame:
        return postings.join(
            F.broadcast(terms) if can_broadcast else materialize(terms), "term"
        )

    terms = phrases.select(
        "phrase_id",
        F.posexplode(F.transform("phrase", _hash_term)).alias("offset", "term"),
    )
    frequencies = (
        lookup_postings(terms.select("term").distinct()).groupBy("term").count()
    )
    probes = materialize(
        _select_probe_terms(terms.join(materialize(frequencies), "term", "left"), lists)
    )

    # Adjacent phrases usually have the same rarest terms, so deduplicate to intersect only once.
    probe_terms = (
        probes.select("probe_id", "probe")
        .distinct()
        .select(
            "probe_id",
            F.size("probe").alias("lists"),
            F.posexplode("probe").alias("n", "of"),
        )
        .select("probe_id", "lists", F.expr("shiftleft(1, n)").alias("list"), "of.*")
    )
    intersections = (
        lookup_postings(probe_terms)
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .groupBy("doc_id", "probe_id", F.expr("position - gap + shift").alias("at"))
        .agg((F.bit_count(F.bit_or("list")) >= F.min("lists")).alias("in_all"))
        .where("in_all")
    )
    return (
        intersections.join(probes, "probe_id")
        .where("at >= offset")
        .groupBy("doc_id", "phrase_id")
        .agg(
            F.sort_array(F.collect_list(F.col("at") - F.col("offset"))).alias("starts")
        )
        .join(phrases, "phrase_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("starts", "phrase", "item_ids")).alias("candidates")
        )
    )


def _select_probe_terms(terms: DataFrame, lists: int) -> DataFrame:
    """Select each phrase's rarest terms, with their positions relative to the rarest one.

    ``offset`` is the rarest term's position in the phrase. Phrases with a term missing from the
    index are dropped.
    """
    terms_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "offset", "term"))
    )
    rarest = F.col("terms")[0]
    probe = F.transform(
        F.slice("terms", 1, lists),
        lambda term: F.struct(
            term["term"].alias("term"), (term["offset"] - rarest["offset"]).alias("gap")
        ),
    )
    return (
        terms.groupBy("phrase_id")
        .agg(terms_by_frequency.alias("terms"))
        .where(rarest["count"].isNotNull())
        .select("phrase_id", rarest["offset"].alias("offset"), probe.alias("probe"))
        .withColumn("probe_id", F.xxhash64("probe"))
    )


def _with_matches(
    docs: DataFrame, candidates: DataFrame, slop: int, broadcast_rows: int
) -> DataFrame:
    """Add the ``matches`` column. Most documents have no candidates and can skip the shuffle."""

    def add_verified_matches(df: DataFrame) -> DataFrame:
        return add_lookup_columns(
            df,
            candidates,
            {"doc_id": F.col("doc_id")},
            lambda lookup: {"matches": _verify_candidates(lookup["candidates"], slop)},
        )

    if candidates.count() > broadcast_rows:
        return add_verified_matches(docs)
    join_key = unique_column_name(docs, "suspect")
    candidate_ids = F.broadcast(candidates.select(F.col("doc_id").alias(join_key)))
    join_cond = F.col("doc_id").eqNullSafe(F.col(join_key))
    clean_docs = docs.join(candidate_ids, join_cond, "left_anti").withColumn(
        "matches", F.array()
    )
    return add_verified_matches(docs.join(candidate_ids, join_cond, "left_semi")).union(
        clean_docs
    )


def _verify_candidates(candidates: Column, slop: int) -> Column:
    """Filter candidates to the start positions where the full phrase matches the row's text."""

    def matches_at(words: Column, phrase: Column, start: Column) -> Column:
        if not slop:
            return F.slice(words, start + 1, F.size(phrase)) == phrase
        shifts = F.sequence(F.lit(-slop), F.lit(slop))
        within_slop = F.transform(
            phrase,
            lambda word, offset: F.exists(
                shifts,
                lambda shift: F.get(words, start + offset + shift).eqNullSafe(word),
            ),
        )
        return F.get(words, start).eqNullSafe(phrase[0]) & F.array_min(within_slop)

    def find_matches(words: Column) -> Column:
        def filter_starts(match: Column) -> Column:
            starts = F.filter(
                match["starts"], lambda pos: matches_at(words, match["phrase"], pos)
            )
            return match.withField("starts", starts)

        matches = F.transform(candidates, filter_starts)
        return F.sort_array(
            F.filter(matches, lambda match: F.size(match["starts"]) > 0)
        )

    return F.when(candidates.isNull(), F.array()).otherwise(
        bind(_words(), find_matches)
    )


def _count_matched_words(matches: Column, n_words: Column) -> Column:
    def get_matched_positions(match: Column) -> Column:
        def expand_span(start: Column) -> Column:
            return F.sequence(
                start, F.least(start + F.size(match["phrase"]), n_words) - 1
            )

        return F.flatten(F.transform(match["starts"], expand_span))

    return F.size(
        F.array_distinct(F.flatten(F.transform(matches, get_matched_positions)))
    )
