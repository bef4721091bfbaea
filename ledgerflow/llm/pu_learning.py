"""Non-negative positive-unlabelled learning of linear text classifiers.

The trainer sees texts confirmed to have a property and unlabelled texts, which
hold some of both kinds. With the share of the property in the corpus (the class
prior) the risk on the missing negatives is the unlabelled risk less the prior
times the positives' risk of being called negative. That difference can't be
below zero; where a batch drives it there, the step is taken the other way, which
stops the classifier from memorising the positives.

Features are sets of active columns, so a document costs what it holds. The trainer
works on a bounded sample. The unlabelled risk is that of all documents nevertheless:
after each fit its value and slope are summed over all of them where they lie, and the
next fit corrects the sample's risk by the difference. Scoring runs over whole texts as a
column function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

#: Judged documents that a fit reads at most, and as many unlabelled ones to work out its steps on.
SAMPLE = 20_000
ROUNDS = 2  # Fits corrected by the risk on all unlabelled documents.

Encoder = Callable[[str | None], np.ndarray]


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels no fit reads."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class Sample:
    """Texts to fit on: ``columns[starts[i]:starts[i + 1]]`` are active in text i."""

    starts: np.ndarray
    columns: np.ndarray
    label: np.ndarray  # 1, 0, or -1 where there is none
    unlabelled: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.label)), np.diff(self.starts))


def encode_unlabelled(docs: DataFrame, encode: Encoder, purpose: str) -> DataFrame:
    """doc_id and active columns of all documents outside the held-out fifth, written once."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [encode(t).astype(np.int32) for t in batch.pop("text")]
            yield batch.assign(columns=found)

    plain = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return materialize(plain.mapInPandas(encoded, "doc_id long, columns array<int>"), f"{purpose}-columns")


def gather(encoded: DataFrame, labels: DataFrame, target: str, most: int = SAMPLE) -> DataFrame:
    """Up to ``most`` judged and ``most`` unlabelled documents of ``encode_unlabelled``.

    Both are the rows of lowest hashed id, so the choice doesn't depend on the
    order of rows. A document judged twice counts as positive if one says so.
    Returns doc_id, label (-1 where there is none), plain (1: unlabelled text) and
    the active columns, written once.
    """
    chosen = lambda ids: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    judged = labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    judged = chosen(judged.groupBy("doc_id").agg(F.max(F.col(target).cast("int")).alias("label")))
    plain = chosen(encoded.select("doc_id").distinct())
    wanted = judged.join(plain.withColumn("plain", F.lit(1)), "doc_id", "full").select(
        "doc_id", F.coalesce("label", F.lit(-1)).alias("label"), F.coalesce("plain", F.lit(0)).alias("plain")
    )
    # At most 2 * most small rows, so a broadcast keeps the documents where they are.
    return materialize(encoded.join(F.broadcast(wanted), "doc_id").select("doc_id", "label", "plain", "columns"), f"{target}-sample")


def summed(encoded: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up ``sums(starts, columns)``, ``size`` numbers for some of the documents, over all of them."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            lists = batch["columns"]
            total += sums(np.cumsum([0, *lists.value_lengths().to_numpy()]), lists.flatten().to_numpy())
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": held, "value": total[held]})

    found = np.zeros(size)
    for place, value in encoded.select("columns").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        found[place] = value
    return found


def texts_by_column(encoded: DataFrame, size: int) -> np.ndarray:
    """How many of all unlabelled texts hold each column; last, how many texts there are."""
    return summed(encoded, lambda starts, columns: np.append(np.bincount(columns, minlength=size), len(starts) - 1), size + 1)


def collect(encoded: DataFrame) -> Sample:
    """Bring an encoded sample with few columns per text to the trainer."""
    rows = sorted(encoded.select("doc_id", "label", "plain", "columns").collect())
    return Sample(
        np.cumsum([0, *(len(r["columns"]) for r in rows)]),
        np.array([c for r in rows for c in r["columns"]], np.int32),
        np.array([r["label"] for r in rows], np.int64),
        np.array([r["plain"] for r in rows], bool),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _risk(rows: np.ndarray, columns: np.ndarray, n: int, w: np.ndarray) -> np.ndarray:
    """The risk of ``n`` texts as negatives by weights and threshold ``w``: its slope, its value and n, summed."""
    p = _sigmoid(np.bincount(rows, w[columns], n) + w[-1])
    slope = np.append(np.bincount(columns, p[rows], len(w) - 1), p.sum())
    return np.concatenate([slope, [-np.log1p(-np.minimum(p, 1 - 1e-12)).sum(), n]])


@dataclass
class Correction:
    """How the mean risk of all unlabelled texts differs from the sample's, near some weights."""

    near: np.ndarray
    slope: np.ndarray
    value: float

    def at(self, w: np.ndarray) -> float:
        return self.value + self.slope @ (w - self.near)


def compare(sample: Sample, encoded: DataFrame, w: np.ndarray) -> Correction:
    """Measure the unlabelled risk at ``w`` over all documents."""
    rows_of = lambda starts: np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    every = summed(encoded, lambda starts, columns: _risk(rows_of(starts), columns, len(starts) - 1, w), len(w) + 2)
    plain = sample.unlabelled[sample.rows]
    texts = np.cumsum(sample.unlabelled) - 1
    own = _risk(texts[sample.rows[plain]], sample.columns[plain], int(sample.unlabelled.sum()), w)
    difference = every[:-1] / every[-1] - own[:-1] / own[-1]
    return Correction(w, difference[:-1], float(difference[-1]))


def fit(sample: Sample, encoded: DataFrame, size: int, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Weights per column and the threshold term that minimise the non-negative risk.

    ``encoded`` holds the columns of all unlabelled texts. The class prior is the share
    of positives among judged texts. Without any positive or any unlabelled text the
    weights are zero.
    """
    if not (sample.label == 1).any() or not sample.unlabelled.any():
        return np.zeros(size), 0.0
    w = _fitted(sample, Correction(np.zeros(size + 1), np.zeros(size + 1), 0.0))
    for _ in range(rounds):
        w = _fitted(sample, compare(sample, encoded, w))
    return w[:-1], float(w[-1])


def _fitted(sample: Sample, others: Correction, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, and last the threshold term, fitted in full steps from ``others.near`` on."""
    positive, plain = sample.label == 1, sample.unlabelled
    prior = positive.sum() / (sample.label >= 0).sum()
    rows, columns = sample.rows, sample.columns
    w, m, v = others.near.copy(), np.zeros(len(others.near)), np.zeros(len(others.near))
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(rows, w[columns], len(plain)) + w[-1])
        # Logistic risk: -log p as a positive, -log(1 - p) as a negative.
        as_negative = -np.log1p(-np.minimum(p, 1 - 1e-12))
        missing = as_negative[plain].mean() + others.at(w) - prior * as_negative[positive].mean()
        of_missing = np.where(plain, p / plain.sum(), 0) - np.where(positive, prior * p / positive.sum(), 0)
        turn = -1 if missing < 0 else 1
        slope = turn * of_missing + (turn > 0) * np.where(positive, prior * (p - 1) / positive.sum(), 0)
        g = np.append(np.bincount(columns, slope[rows], len(w) - 1), slope.sum()) + turn * others.slope + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def calibrate(sample: Sample, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Scale the weights so that the score is the share of positives among judged texts like it."""
    judged = sample.label >= 0
    margin = (np.bincount(sample.rows, weights[sample.columns], len(judged)) + bias)[judged]
    truth = sample.label[judged]
    if len(set(truth.tolist())) < 2:
        return weights, bias
    x, line = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (p - truth) + 1e-3 * line)
    return weights * line[0], float(bias * line[0] + line[1])


def scorer(encode: Encoder, weights: np.ndarray, bias: float) -> Callable[[Column], Column]:
    """A column function from text to the probability of the property."""
    weights = weights.astype(np.float32)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_sigmoid(np.array([weights[encode(t)].sum() + bias for t in texts], float)))

    return score
