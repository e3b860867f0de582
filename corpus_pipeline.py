"""Prepare a document corpus for training: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept.  ``run`` writes every stage's result as Parquet below the
shared checkpoint folder and reads it again, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm import bpe, mixing, near_duplicates, secret_scan, toxicity
from cadence.session import scratch_path
from cadence.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.keep_clean(docs, toxicity.corpus_model(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four in five of its five-word n-grams."""
    return near_duplicates.keep_first(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a placeholder for every secret."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each training document, with its ``position`` in training."""
    return bpe.encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents``.

    Rows come in any order; ``position`` is the training order.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
