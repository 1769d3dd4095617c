"""Count tokens per document using vectorized BPE merges over batches of pre-tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.llm.arrays import iter_chunk_slices
from wildclime.llm.frames import valid_utf8_text, text_or_empty
from wildclime.llm.tokenizer import CHUNK_BYTES, BatchTokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, without a shuffle.

    Counts match the ``tokenizers`` library for the file at ``tokenizer_path``, with no added special
    tokens, truncation or padding. Executors do not need access to the file. Null and empty texts
    have zero tokens. Only the text column is read, so ids may be null or duplicated.
    """
    tokenizer = BatchTokenizer(tokenizer_path)

    @F.arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        counts = [
            tokenizer.count(texts[chunk])
            for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": token_count_udf(valid_utf8_text()),
        }
    )
