"""Document fingerprinting by winnowing, implemented as column expressions.

The algorithm follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Every k-gram of words is hashed, and the minimum of every ``window``
consecutive hashes is selected, taking the rightmost on ties. Two texts that share
``k + window - 1`` consecutive words are guaranteed to share a selected hash, and its positions
locate the match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.frames import bind, text_or_empty

# Chinese and Japanese are written without spaces, so each character is treated as a word.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGE}]]+|[{_CJK_RANGE}]"
_POSITION_MASK = (1 << 31) - 1


def add_fingerprints(docs: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Add each text's `fingerprint` as a column. Requires neither a shuffle nor document ids."""
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), k, window))


def fingerprint(text: Column, k: int = 5, window: int = 8) -> Column:
    """Fingerprint a text as ordered entries of a 64-bit ``hash`` and a 0-based word ``position``.

    Case, punctuation and whitespace are ignored. A text with fewer than ``k`` words produces one
    entry covering all of them, and a text with no words produces one from its raw characters.
    Null or empty text produces an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")

    def hash_words(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        pad_value = F.when(F.size(words) == 0, F.xxhash64(text)).otherwise(0)
        padded = F.concat(hashes, F.array_repeat(pad_value, k - F.size(words)))
        return F.when(F.size(words) >= k, hashes).otherwise(padded)

    hashes = bind(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), hash_words
    )
    entries = bind(
        rolling_hashes(hashes, k), lambda kgram_hashes: winnow(kgram_hashes, window)
    )
    return F.when(text != "", entries).otherwise(F.array())


def rolling_hashes(hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of every ``k`` consecutive 64-bit values."""

    def combine_hashes(left: Column, right: Column, right_width: int) -> Column:
        bits = right_width % 64
        rotated = F.shiftleft(left, bits).bitwiseOR(
            F.shiftrightunsigned(left, 64 - bits)
        )
        return rotated.bitwiseXOR(right)

    return bind(
        hashes, lambda values: _reduce_sliding_windows(values, k, combine_hashes)
    )


def winnow(hashes: Column, window: int) -> Column:
    """Select the minimum hash in each sliding window by its high bits, the rightmost on ties.

    The low bits of each hash are replaced with the complement of its position, so a plain minimum
    both selects the hash and encodes its position.
    """

    def find_window_minima(keys: Column) -> Column:
        minima = _reduce_sliding_windows(
            keys, window, lambda left, right, _: F.least(left, right)
        )
        return F.when(F.size(keys) >= window, minima).otherwise(
            F.array(F.array_min(keys))
        )

    def build_entry(key: Column) -> Column:
        position = F.bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(hashes[position].alias("hash"), position.alias("position"))

    keys = F.transform(
        hashes, lambda value, idx: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(idx)
    )
    return F.transform(F.array_distinct(bind(keys, find_window_minima)), build_entry)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Serialize a fingerprint as ``HASH@position`` items for formats that do not support arrays."""
    items = F.transform(
        entries, lambda entry: F.concat_ws("@", F.hex(entry["hash"]), entry["position"])
    )
    return F.array_join(items, " ")


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``values``. The array must hold at least one full window.

    SQL cannot carry a rolling value along an array without copying the array at each step. Each
    window is therefore built by combining two smaller ones, which takes O(log ``width``) passes.
    """
    if width == 1:
        return values
    right_width = 1 if width % 2 else width // 2
    num_windows = F.size(values) - width + 1

    def merge_windows(lefts: Column) -> Column:
        rights = F.slice(
            values if width % 2 else lefts, width - right_width + 1, num_windows
        )
        return F.zip_with(
            F.slice(lefts, 1, num_windows),
            rights,
            lambda left, right: combine(left, right, right_width),
        )

    return bind(
        _reduce_sliding_windows(values, width - right_width, combine), merge_windows
    )
