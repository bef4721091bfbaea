"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

Sketching fills a fixed number of coordinates in rounds. In round i each
shingle is thrown into a hashed coordinate; coordinates still empty take the
lowest value thrown at them. Later rounds visit the coordinates one by one, so
all are filled after a fixed number of rounds, and two sets agree in a
coordinate with the probability of their Jaccard similarity.

Bands of a few coordinates are bucket keys. Documents of a bucket are first
compared with one centre only, which joins nearly all copies of one text
without listing their pairs. Buckets that still hold several groups are then
searched whole for links between these, in tiles of bounded size, so no link
that a bucket shows is lost. Only links confirmed on the full sets count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus
from ledgerflow.llm.words import mix, set_digest, shingles
from ledgerflow.operators.components import connected_components
from ledgerflow.session import materialize

# 32 bands of 4 coordinates miss a pair at similarity 0.75 about 5 times in a million.
BANDS, ROWS = 32, 4
# Shingles compared in one task at most; twice as many between two tiles of a bucket.
TILE = 2_000_000


def sketch(values: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes."""
    out = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    for i in range(2 * size):
        thrown = mix(values ^ mix(np.array([i + 1], np.uint64)))
        if i < size:
            lowest = np.full(size, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(lowest, thrown % np.uint64(size), thrown // np.uint64(size))
            new = empty & (lowest != np.iinfo(np.uint64).max)
            out[new] = mix(lowest[new] + np.uint64(i))
            empty &= ~new
        elif empty[i - size]:
            out[i - size] = mix(thrown.min()[None] + np.uint64(i))[0]
            empty[i - size] = False
        if not empty.any():
            break
    return out


def band_keys(coordinates: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One bucket key per band of ``rows`` coordinates; keys of different bands differ."""
    bands = coordinates.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            values = shingles(text)
            rows.append((doc_id, len(values), set_digest(values), band_keys(sketch(values)) if len(values) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"]).astype({"doc_id": "Int64"})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc": batch["doc_id"], "set": [shingles(t).view(np.int64) for t in batch["text"]]})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least the given similarity."""
    near = pairs.join(sets.select(F.col("doc").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("set").alias("set_b")), "b"
    )
    both = F.size(F.array_intersect("set_a", "set_b"))
    return near.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _across(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs of groups (g, h) that a link between two of their documents joins.

    One document of such a link lies outside the largest group, so only those are looked up.
    """
    groups = rows["g"].to_numpy()
    names, members = np.unique(groups, return_counts=True)
    largest = names[members.argmax()]
    sets = rows["set"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
    values, sizes = sets.flatten().to_numpy(), np.diff(ends)
    order = np.argsort(values, kind="stable")
    ordered, owners = values[order], np.repeat(np.arange(len(groups)), sizes)[order]
    found = set()
    for i in np.flatnonzero(groups != largest):
        own = values[ends[i] : ends[i + 1]]
        low = np.searchsorted(ordered, own)
        lengths = np.searchsorted(ordered, own, "right") - low
        holders = owners[np.arange(lengths.sum()) + np.repeat(low - np.cumsum(lengths) + lengths, lengths)]
        both = np.bincount(holders, minlength=len(groups))
        near = 100 * both >= percent * (sizes[i] + sizes - both)
        found.update((min(groups[i], other), max(groups[i], other)) for other in np.unique(groups[near]) if other != groups[i])
    g, h = zip(*found) if found else ((), ())
    return pa.table({"g": pa.array(g, pa.int64()), "h": pa.array(h, pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of 5-word shingles are similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if 100 * intersection >= ``percent`` * union. Returns
    doc_id, n_shingles, component_id (smallest doc_id reachable over links) and
    kept (doc_id = component_id), a row for every input row.

    Null and wordless texts have no shingles and stand alone. Rows that share a
    doc_id count as one document. Rows without a doc_id stand alone: their
    component_id is null and they are kept. An empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(
        docs.mapInPandas(_sketched, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches"
    )
    # Equal sets are one class, searched once under its smallest doc_id.
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("class"))
    first = known.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("f")).select("f.*")
    members = first.select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"))
    centres = members.groupBy("key").agg(F.min(F.struct("doc", "n")).alias("c"), F.count("*").alias("size")).where("size > 1")
    buckets = materialize(members.join(centres.select("key", "c"), "key"), "buckets")

    similar_size = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    stars = buckets.where((F.col("doc") != F.col("c.doc")) & similar_size(F.col("n"), F.col("c.n")))
    stars = stars.select(F.col("c.doc").alias("a"), F.col("doc").alias("b")).distinct()
    searched = buckets.select(F.col("doc").alias("doc_id")).distinct()
    sets = materialize(docs.join(searched, "doc_id", "left_semi").mapInPandas(_sets, "doc long, set array<long>"), "sets")
    links = materialize(_confirmed(stars, sets, percent), "near-links")

    # What the centres did not join: compare across groups inside each larger bucket.
    groups = connected_components(links, "a", "b").select(F.col("node").alias("doc"), F.col("component").alias("g"))
    groups = materialize(searched.select(F.col("doc_id").alias("doc")).join(groups, "doc", "left").select("doc", F.coalesce("g", "doc").alias("g")), "near-groups")
    grouped = materialize(buckets.select("key", "doc", "n").join(groups, "doc"), "grouped")
    split = grouped.groupBy("key").agg(
        F.min("g").alias("low"), F.max("g").alias("high"), F.count("*").alias("size"),
        F.ceil(F.sum("n") / TILE).cast("int").alias("parts"),
    ).where("low < high AND size > 2")
    own = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda t: F.struct(F.least(t, own).alias("a"), F.greatest(t, own).alias("b")))
    tiled = grouped.join(split.select("key", "parts"), "key").select("key", "doc", "g", F.explode(tiles).alias("tile")).join(sets, "doc")
    across = tiled.groupBy("key", "tile").applyInArrow(lambda t: _across(t, percent), "g long, h long")
    joined = connected_components(across.distinct(), "g", "h").select(F.col("node").alias("g"), "component")
    near = groups.join(joined, "g", "left").select(F.col("doc").alias("class"), F.coalesce("component", "g").alias("component"))
    found = classes.join(near, "class", "left").select("digest", F.coalesce("component", "class").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(found, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), alone).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def distinct_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that stand for their group, with all their columns."""
    dropped = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(corpus.documents(spark, folder))
