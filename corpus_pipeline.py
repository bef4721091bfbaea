"""From raw documents to packed training sequences, one written table per stage.

Every stage reads what the one before kept. All but the last return the columns
of ``documents``. A stage that fails can be run again from the table before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import corpus, exact_dedup, minhash_dedup, packing, quality, toxicity
from ledgerflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the judged ones, lets pass."""
    return toxicity.clean_documents(docs, corpus.labels(spark, folder))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the judged ones, finds good enough."""
    return quality.good_documents(docs, corpus.labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.unique_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash_dedup.distinct_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two length, with their ids."""
    return packing.pack(docs, corpus.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_tokens),
]
# Columns by which a stage's table is split into folders: a batch takes sequences of one length.
BUCKETS = {"packing": ["length"]}


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences, stored in a folder for each length."""
    docs = corpus.documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name, *BUCKETS.get(name, []))
    return docs
