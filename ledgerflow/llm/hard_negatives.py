"""Hard negatives for contrastive training by a secondary sort of pair scores.

A hard negative is a row of another label that an anchor finds almost as similar
as one of its positives. Pair scores are dealt by anchor and sorted by anchor,
falling score and id, so a single pass over the sorted rows meets every positive
before its negatives: a positive opens a window of scores, and the rows that
follow fall into the open windows until these are full. No anchor's rows are ever
held together.

Scores are computed in tiles of anchors and rows. A tile passes on only what could
be among the first positives or the first rows of a window, so what is sorted
doesn't grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

ANCHORS, ROWS = 4096, 8192  # Vectors of either kind in a tile at most, nearly.
SCALE = 256  # Components become whole numbers of this fraction, so that scores are exact.
BOUND = 1 << 62  # Scores beyond it count as it.
FOUND = "anchor_id long, score long, negative boolean, other_id long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.floor(np.stack(column.to_numpy()))


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    whole = lambda x: np.vectorize(int, otypes=[object])(np.clip(x, -BOUND, BOUND))
    return np.clip(whole(anchors) @ whole(rows).T, -BOUND, BOUND).astype(np.int64)


def window(positive: int, low: int, high: int) -> tuple[int, int]:
    """Lowest and highest score of a negative that lies between two percentages of a positive's score."""
    return -(-low * positive // 100), high * positive // 100


def _tile(anchors: pa.Table, rows: pa.Table, pick) -> pa.Table:
    """Score a tile's pairs, each anchor's in falling order, and keep what ``pick`` chooses of them."""
    rows = rows.sort_by("vec_id")  # Equal scores keep the order of ids.
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"])
    found = []
    for start in range(0, len(anchors) if len(rows) else 0, 256):
        part = anchors.slice(start, 256)
        own, same = part["vec_id"].to_numpy(), part["label"].to_numpy()[:, None] == labels
        table = scores(_matrix(part["v"]), vectors)
        order = np.argsort(-table, axis=1, kind="stable")
        for i, anchor in enumerate(part.select([c for c in part.column_names if c != "v"]).to_pylist()):
            ranked = order[i]
            for k in pick(anchor, table[i, ranked], same[i, ranked], ids[ranked] == own[i]):
                found.append((own[i], table[i, ranked[k]], not same[i, ranked[k]], ids[ranked[k]]))
    columns = list(zip(*found)) or [()] * 4
    types = {"anchor_id": pa.int64(), "score": pa.int64(), "negative": pa.bool_(), "other_id": pa.int64()}
    return pa.table({name: pa.array(np.array(values), kind) for (name, kind), values in zip(types.items(), columns)})


def _opened(positives: int, negatives: int, low: int, high: int):
    """The pass over sorted pair scores: yields every positive's first negatives."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for anchor_id, score, negative, other in zip(*(batch[c].tolist() for c in ("anchor_id", "score", "negative", "other_id"))):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    if len(windows) < positives:
                        windows.append([*window(score, low, high), 0, other, score])
                    continue
                for opened in windows:
                    if opened[0] <= score <= opened[1] and opened[2] < negatives:
                        opened[2] += 1
                        found.append((anchor_id, opened[3], opened[2], other, opened[4], score))
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return stream


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Find the hardest negatives of every anchor and positive.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on ``vec_id`` and ``label``. Every component x counts as
    floor(256 * x), and a score is an inner product of these whole numbers. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores; each gets the first ``negatives`` rows of other labels whose
    scores lie between ``low`` and ``high`` percent of its own. Equal scores are
    ordered by id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. A positive without such rows, or with a score below zero, has none.
    Rows without id or label, and vectors that are null, empty or hold a null or a
    non-finite number, take no part. Vectors of different length don't meet. Of
    rows that share a vec_id the one of smallest label and vector counts.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * SCALE)
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("v") > 0)
    known = vectors.select("vec_id", F.col("label").cast("long").alias("label"), scaled.alias("v")).where(usable)
    known = known.where("vec_id IS NOT NULL AND label IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("f"))
    known = known.select("vec_id", "f.label", "f.v")
    known = materialize(known.withColumn("anchor", F.coalesce(anchors, F.lit(False))), "scaled-vectors")
    total = known.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    parts = {name: -(-total[name] // most) or 1 for name, most in (("rows", ROWS), ("anchors", ANCHORS))}

    def tiled(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every part of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1)))
        return df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(parts[own])).cast("int"), other: every, "size": F.size("v")})

    def searched(asking: DataFrame, pick) -> DataFrame:
        keys = ["rows", "anchors", "size"]
        left = tiled(asking.select([F.col(c).alias(c) for c in asking.columns]), "anchors", "rows").groupBy(keys)
        right = tiled(known.drop("anchor"), "rows", "anchors").groupBy(keys)
        return left.cogroup(right).applyInArrow(lambda a, r: _tile(a, r, pick), FOUND)

    def most_alike(anchor, ranked, same, self):
        return np.flatnonzero(same & ~self)[:positives]

    def in_windows(anchor, ranked, same, self):
        others = np.flatnonzero(~same)
        falling, chosen = -ranked[others], set()
        for score in anchor["opens"]:
            lowest, highest = window(score, low, high)
            start = np.searchsorted(falling, -highest)
            chosen.update(others[start : min(start + negatives, np.searchsorted(falling, -lowest, "right"))].tolist())
        return sorted(chosen)

    asking = known.where("anchor").drop("anchor")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id"))
    alike = materialize(searched(asking, most_alike).withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    opens = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("opens"))
    pairs = alike.unionByName(searched(asking.join(opens, "vec_id"), in_windows))
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "other_id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return ordered.mapInPandas(_opened(positives, negatives, low, high), schema)
