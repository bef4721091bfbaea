"""The tables of a text corpus and the folder with tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars: one row per document."""
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, quality, toxic: judged documents."""
    return read_table(spark, folder, "labels")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, html: fetched web pages."""
    return read_table(spark, folder, "pages")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id, embedding, label: vectors with the class they belong to."""
    return read_table(spark, folder, "embeddings")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
