"""Text quality, learnt from trusted good documents and unlabelled web text.

A text is described by shares of letters, capitals, digits and marks, by how
often words repeat and by its lengths. Each figure falls into one of several
ranges, and every range has a weight of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus, pu_learning
from ledgerflow.llm.words import hashed

KEEP = 0.3  # Lowest probability of good quality that a corpus keeps.

_BYTES = np.arange(256)
_KINDS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),  # capitals
        (_BYTES >= 48) & (_BYTES <= 57),  # digits
        np.isin(_BYTES, list(b".,")),  # plain punctuation
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{|}~[]")),  # marks that prose hardly has
        _BYTES == 10,  # line ends
    ],
    1,
).astype(float)
# Ranges of a share double in width from 1/1024 on; ranges of a length double from 1 on.
_SHARES = 2.0 ** np.arange(-10, 0.25, 0.5)
_LENGTHS = 2.0 ** np.arange(0, 20)
_RANGES = [_SHARES] * (_KINDS.shape[1] + 3) + [_LENGTHS] * 2
_OFFSETS = np.cumsum([0, *(len(r) + 1 for r in _RANGES)])
SIZE = int(_OFFSETS[-1])


def text_columns(text: str | None) -> np.ndarray:
    """One column for each figure of a text: the range that the figure falls into."""
    raw = (text or "").encode()
    words = hashed(raw.lower().split())
    n, chars = max(len(words), 1), max(len(raw), 1)
    shares = (np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS) / chars
    _, times = np.unique(words, return_counts=True)
    again = (words[1:] == words[:-1]).sum() / n
    figures = [*shares, len(times) / n, times.max(initial=0) / n, again, chars / n, n]
    return np.array([o + np.searchsorted(r, x, "right") for o, r, x in zip(_OFFSETS, _RANGES, figures)], np.int64)


def train(docs: DataFrame, labels: DataFrame, most: int = pu_learning.SAMPLE) -> Callable[[Column], Column]:
    """Fit on up to ``most`` judged rows and all unlabelled ones; returns text -> probability of good quality."""
    encoded = pu_learning.encode_unlabelled(docs, text_columns, "quality")
    sample = pu_learning.collect(pu_learning.gather(encoded, labels, "quality", most))
    weights, bias = pu_learning.calibrate(sample, *pu_learning.fit(sample, encoded, SIZE))
    return pu_learning.scorer(text_columns, weights, bias)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) for every document; null texts count as empty."""
    docs = corpus.documents(spark, folder).select("doc_id", "text")
    score = train(docs, corpus.labels(spark, folder))
    scored = docs.select("doc_id", pu_learning.held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP) -> DataFrame:
    """The rows of ``docs`` whose quality is ``least`` or more, with all their columns."""
    return docs.where(train(docs, labels)(F.col("text")) >= least)
