"""Mined negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, every, positives=5, negatives=10):
    rows = sorted(rows)
    whole = [[int(np.floor(256 * float(np.float32(x)))) for x in v] for _, v, _ in rows]
    found = set()
    for i, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        score = [sum(a * b for a, b in zip(whole[i], w)) for w in whole]
        order = sorted(range(len(rows)), key=lambda k: (-score[k], rows[k][0]))
        for p in [k for k in order if k != i and rows[k][2] == label][:positives]:
            fits = [k for k in order if rows[k][2] != label and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            found |= {(anchor, rows[p][0], r + 1, rows[k][0], score[p], score[k]) for r, k in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("tile", [10_000, 37])
def test_equal_to_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ROWS", tile)
    monkeypatch.setattr(hard_negatives, "ANCHORS", max(tile // 4, 1))
    rng = np.random.default_rng(4)
    # Few distinct values, so that many scores are tied.
    rows = [(i, (rng.integers(-2, 4, 6) / 8).tolist(), int(rng.integers(3))) for i in range(300)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 6, 1), (903, [float("nan")] * 6, 1), (904, [float("inf")] * 6, 1), (910, rows[0][1], None), (None, rows[0][1], 1)]
    given = spark.createDataFrame([(*r, "x") for r in rows + rows[:20] + odd], SCHEMA)
    found = hard_negatives.mine(given, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows, 10) and len(found) == len(expected(rows, 10)) > 500


def test_no_rows_and_no_anchors(spark):
    given = spark.createDataFrame([(1, [1.0], 0, "x"), (2, [1.0], 0, "x"), (3, [0.5], 1, "x")], SCHEMA)
    assert hard_negatives.mine(given.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(given, F.lit(False)).count() == 0
    assert [tuple(r) for r in hard_negatives.mine(given, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 65536, 32768)]


def test_huge_components_stay_exact_or_reach_the_bound():
    a, b = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 3.0], [2.0**40, 0.0], [-(2.0**900), 0.0]])
    assert hard_negatives.scores(a, b).tolist() == [[2**60 + 3, hard_negatives.BOUND, -hard_negatives.BOUND]]
