"""A DataFrame-backed Bloom filter, built with one aggregation and probed with one broadcast join.

This is the split block Bloom filter used by Parquet: each key maps to one block (here, a row) and
sets one bit in each of the block's words.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
# 16 bits per key gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Caps the filter at about 200 MB in a join, regardless of key size.
_MAX_BLOCKS = 1 << 21
# Additional keys saturate the blocks. At this limit the false positive rate is about one third.
MAX_KEYS = 4 * _KEYS_PER_BLOCK * _MAX_BLOCKS


def apply_bloom_filter(
    rows: DataFrame, build_rows: DataFrame, key_hash: Column, max_build_rows: int
) -> DataFrame:
    """Return the ``rows`` whose 64-bit ``key_hash`` occurs in ``build_rows``, plus false positives.

    ``max_build_rows`` is an upper bound on the number of build rows, used to size the filter.
    """
    return split(rows, build_rows, key_hash, max_build_rows)[0]


def split(
    rows: DataFrame, build_rows: DataFrame, key_hash: Column, max_build_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see `apply_bloom_filter`) and definite non-matches."""
    num_blocks = min(max(math.ceil(max_build_rows / _KEYS_PER_BLOCK), 1), _MAX_BLOCKS)
    block_id = F.pmod(key_hash, F.lit(num_blocks))
    bit_hash = F.xxhash64(key_hash)
    bit_by_word = {
        f"_word_{n}": F.shiftrightunsigned(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_WORDS_PER_BLOCK)
    }
    one = F.lit(1).cast("long")
    bloom_filter = build_rows.groupBy(block_id.alias("_block")).agg(
        *(
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(w)
            for w, bit in bit_by_word.items()
        )
    )
    all_bits_set = reduce(
        and_, (F.getbit(word, bit) == 1 for word, bit in bit_by_word.items())
    )
    bloom_filter = F.broadcast(bloom_filter)
    might_contain = (block_id == F.col("_block")) & all_bits_set
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
