"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema, including
extra columns, process texts of any length without truncation, and return an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from courselens.llm.corpus import read_corpus
from courselens.llm.mixing import mix_sources
from courselens.llm.packing import pack_documents
from courselens.llm.queries import toxicity_model
from courselens.llm.simhash import drop_near_duplicates
from courselens.llm.suffix_dedup import remove_duplicate_spans
from courselens.llm.toxicity import drop_toxic
from courselens.session import create_cluster_session
from courselens.sources import storage
from courselens.sources.scratch import (
    freeing_shuffles,
    new_scratch_path,
    temporary_scratch,
)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null text is treated as empty. A long document is dropped if any passage is toxic, never for its length alone.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the earliest document in each group.

    Repeated rows count as duplicates, as do all null and blank texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and drop documents left empty.

    Null and empty texts pass through unchanged. Rows with the same id are not deduplicated against each other.
    """
    return remove_duplicate_spans(docs, min_bytes=50)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per repetition with the original id.

    A null source is treated as a separate source. Sources with no words are excluded.
    """
    return mix_sources(docs, annotate=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments packed into 1,024-token sequences.

    Null or empty text yields only the end token. Repeated rows are packed separately and identified by ``copy``.
    """
    return pack_documents(docs, sequence_length=1024)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_dir = None
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage_dir = storage.create_owned_folder(spark, new_scratch_path(spark, name))
        with temporary_scratch(spark), freeing_shuffles(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{stage_dir}/documents")
        if previous_dir:
            storage.delete_if_owned(spark, previous_dir)
        docs = spark.read.schema(stage_df.schema).parquet(f"{stage_dir}/documents")
        previous_dir = stage_dir
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_cluster_session(), arguments.data).write.parquet(arguments.output)
