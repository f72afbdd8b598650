"""Exact per-document token counts, for sizing a corpus and finding documents that exceed a context window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length

from courselens.llm.bpe import Encoder, Vocabulary
from courselens.llm.corpus import default_tokenizer_path, text_or_empty


def token_count(text: Column, tokenizer_path: str | None = None) -> Column:
    """Return the number of byte-level BPE tokens in a text, without adding BOS or EOS tokens.

    Null and empty texts have zero tokens. A special token's string counts as one token, and invalid UTF-8 bytes count
    as replacement characters. The tokenizer file is read only on the driver. An unbroken run of letters is counted
    exactly at any length, but needs one full pass for each distinct merge in it.
    """
    vocabulary = Vocabulary.load(tokenizer_path or default_tokenizer_path())

    @arrow_udf("long")
    def count_bpe_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pa.array(
                np.concatenate([chunk.counts() for chunk in encoder.encode(texts)])
            )

    return count_bpe_tokens(make_valid_utf8(text))


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns, replacing any existing columns with those names.

    Rows are counted independently, regardless of id or length, so duplicate rows are kept and there is no shuffle.
    """
    size_columns = {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "n_tokens": token_count(col("text"), tokenizer_path),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )
