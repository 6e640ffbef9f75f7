"""Prepares the documents table for language-model training, stage by stage.

Toxic documents are dropped, then exact and near copies, domains are mixed to
target weights, and what is left is encoded to token ids. Every stage takes the
documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_bpe import encode_documents
from touchline.llm.common import read_documents, small_batches, stored
from touchline.llm.exact_dedup import drop_duplicates
from touchline.llm.mixing import language_labels, mixed
from touchline.llm.near_dedup import drop_near_duplicates
from touchline.llm.toxicity import fit_toxicity, toxicity
from touchline.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.filter(toxicity(model, F.col("text")) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def with_mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of small languages repeated until languages have their target shares of tokens."""
    return mixed(docs, language_labels(docs))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", with_mixed_languages),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder)
    with small_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name)
    return docs
