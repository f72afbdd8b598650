"""Corpus table schemas, and helpers for identifying documents and passing their columns through operators.

A document is a row with an integer ``doc_id`` and a ``text``. Ids should be unique, but this is not required:
operators identify a document by both its id and its text, and sort null ids last.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from courselens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_NULL_ID_RANK = 2**63 - 1


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, including any columns not listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def id_rank() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))


def wrap_rows(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unwrap_rows(wrapped_df: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows`, plus ``added_columns``, which replace any of the same name."""
    row = col("row")
    for name in added_columns:
        row = row.withField(name, col(name))
    return wrapped_df.select(row.alias("row")).select("row.*")
