"""Toxic text, learnt from confirmed toxic documents and unlabelled ones.

A text is the set of its words and stems, hashed. Those that toxic documents hold no more
often than others are left out, so long clean texts don't gather noise.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus, pu_learning
from ledgerflow.llm.words import hashed

SIZE = 1 << 16
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def word_columns(text: str | None) -> np.ndarray:
    """Distinct hashed words of a text and their beginnings, without ASCII punctuation and case.

    Beginnings of 4, 6 and 8 bytes stand for the stem that inflected forms share.
    """
    words = set((text or "").encode().lower().translate(_PUNCTUATION).split())
    stems = {w[:size] for size in (4, 6, 8) for w in words if len(w) > size}
    return np.unique(hashed([*words, *stems]) % np.uint64(SIZE)).astype(np.int64)


def telling_columns(encoded: DataFrame, texts: np.ndarray, least: float = 4.0, times: int = 4) -> list[int]:
    """Columns in ``times`` positives or more that they hold more often than unlabelled texts, by ``least`` standard errors.

    ``texts`` counts the unlabelled texts with each column and, last, all of them.
    """
    positive = encoded.where("label = 1")
    n_positive = positive.count()
    held = positive.select(F.explode("columns").alias("column")).groupBy("column").count().where(F.col("count") >= times)
    columns, counts = np.array(held.collect(), np.int64).reshape(-1, 2).T
    p, q = (counts + 0.5) / (n_positive + 1), (texts[columns] + 0.5) / (texts[-1] + 1)
    error = np.sqrt(q * (1 - q) / max(n_positive, 1))
    return sorted(columns[p - q >= least * error].tolist())


def train(docs: DataFrame, labels: DataFrame, most: int = pu_learning.SAMPLE) -> Callable[[Column], Column]:
    """Fit on up to ``most`` judged rows and all unlabelled ones; returns text -> probability.

    Without judged toxic documents every text scores 0.5 or the judged share.
    """
    encoded = pu_learning.encode_unlabelled(docs, word_columns, "toxic")
    chosen = pu_learning.gather(encoded, labels, "toxic", most)
    telling = telling_columns(chosen, pu_learning.texts_by_column(encoded, SIZE))
    few = F.array_intersect("columns", F.lit(telling)) if telling else F.array().cast("array<int>")
    sample = pu_learning.collect(chosen.withColumn("columns", few))
    weights, bias = pu_learning.calibrate(sample, *pu_learning.fit(sample, encoded.withColumn("columns", few), SIZE))
    return pu_learning.scorer(word_columns, weights, bias)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) for every document; null texts count as empty."""
    docs = corpus.documents(spark, folder).select("doc_id", "text")
    score = train(docs, corpus.labels(spark, folder))
    scored = docs.select("doc_id", pu_learning.held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def clean_documents(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``most``, with all their columns."""
    return docs.where(train(docs, labels)(F.col("text")) < most)
