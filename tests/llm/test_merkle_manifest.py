"""Manifests against trees built one node at a time."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerflow.llm import merkle_manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = (row[0], row[2], row[3], row[4], row[1])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, at):
    for level in levels[:-1]:
        start = at // 3 * 3
        yield "".join(level[start:at]), "".join(level[at + 1 : start + 3])
        at //= 3


def made_up():
    rng = random.Random(2)
    sizes = {None: 4, "": 1, "a": 900, "é": 2, "z": 243, "Z": 244}
    rows = [(source, f"line {rng.random()}\nline" if k % 5 else None) for source, n in sizes.items() for k in range(n)]
    rng.shuffle(rows)
    return [(i, text, source, "en" if i % 3 else None, i or None, "x") for i, (source, text) in enumerate(rows)]


def test_equal_to_trees_built_one_by_one(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    arrived = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = {r["doc_id"]: tuple(r)[1:] for r in merkle_manifest.verify(docs, {"text": arrived}).collect()}
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(r for r in rows if r[2] == s) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    for k, source in enumerate(sources):
        for at, row in enumerate(own[source]):
            sides = [*path(trees[source], at), *path(top, k)]
            text = row[1].replace("\n", "") if row[1] and row[0] % 2 == 0 else row[1]
            folded = leaf((row[0], text, *row[2:]))
            for before, after in sides:
                folded = digest(before, folded, after)
            proof = digest(*(b + a for b, a in sides))
            assert found[row[0]] == (leaf(row), trees[source][-1][0], top[-1][0], proof, folded, text == row[1])
    nodes = merkle_manifest.manifest(docs).collect()
    assert len(nodes) == len(set(nodes)) == sum(len(level) for levels in [*trees.values(), top] for level in levels)
    big = [r for r in nodes if r["scope"] == "source" and r["source"] == "a"]
    assert {(r["level"], r["low"], r["high"]): r["digest"] for r in big} == {
        (k, i * 3**k, min((i + 1) * 3**k, 900)): d for k, level in enumerate(trees["a"]) for i, d in enumerate(level)
    }


def test_repeated_single_and_no_rows(spark):
    row = (1, "x", "a", "en", 1, "x")
    docs = spark.createDataFrame([row, row, (None, None, None, None, None, None)], SCHEMA)
    found = merkle_manifest.verify(docs).collect()
    assert len(found) == 3 and all(r["verified"] for r in found)
    [single] = merkle_manifest.verify(docs.where("doc_id = 1").limit(1)).collect()
    assert single["root"] == single["subroot"] == single["leaf"] == leaf(row) and single["proof_sha256"] == digest()
    assert merkle_manifest.verify(docs.limit(0)).count() == merkle_manifest.manifest(docs.limit(0)).count() == 0
