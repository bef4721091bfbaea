"""A manifest that proves which documents a dataset holds, as a tree of digests.

Documents are the leaves of one tree per source, and the roots of these are the
leaves of a last tree. Every node carries the interval of leaf ranks that it covers.
So the ancestors of a leaf are the nodes whose intervals contain its rank, and its
siblings on a level are what its parent's interval holds besides its own.

Levels are taken in buckets of a few at a time. A bucket's nodes below one top node
are a chunk of bounded size, so a large source is spread over many tasks, and
attaching all ancestors takes one join per bucket, from the root downwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.keys import with_dense_index
from ledgerflow.session import materialize

FANOUT = 3  # Consecutive nodes below one parent.
LEVELS = 5  # Levels in a bucket; a chunk has up to FANOUT ** LEVELS nodes at its base.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "array<struct<level: int, low: long, high: long, digest: string>>"
SIDES = "array<struct<before: string, after: string>>"


def hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over fields written as byte length, colon and value, or a dash for null."""
    text = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while FANOUT**levels < leaves:
        levels += 1
    return levels


def chunk_nodes(base: int, chunk: int, size: int, digests: list[str]) -> list[tuple[int, int, int, str]]:
    """All nodes of a chunk as (level, low, high, digest), from its base level up to its top node.

    ``size`` is the number of leaves in the whole tree, where it ends early.
    """
    found, first = [], chunk * FANOUT**LEVELS
    for level in range(base, base + LEVELS + 1):
        width = FANOUT**level
        found += [(level, (first + k) * width, min((first + k + 1) * width, size), digest) for k, digest in enumerate(digests)]
        if level >= height(size):
            break
        digests = [hashed("".join(digests[k : k + FANOUT])) for k in range(0, len(digests), FANOUT)]
        first //= FANOUT
    return found


def siblings(nodes: list[dict]) -> list[list[tuple[str, str]]]:
    """For every node at a chunk's base, the digests before and after its ancestor on each level below the top."""
    levels: dict[int, list[dict]] = {}
    for node in nodes:
        levels.setdefault(node["level"], []).append(node)
    paths: list[list[tuple[str, str]]] = [[] for _ in levels[min(levels)]]
    for level in sorted(levels)[:-1]:
        beside, held = {}, iter(levels[level])
        for parent in levels[level + 1]:
            inside = [next(held)]
            while inside[-1]["high"] < parent["high"]:
                inside.append(next(held))
            for k, own in enumerate(inside):  # The parent's interval less the node's own.
                before, after = ("".join(n["digest"] for n in part) for part in (inside[:k], inside[k + 1 :]))
                beside[own["low"]] = (before, after)
        width = FANOUT**level
        for path, leaf in zip(paths, levels[min(levels)]):
            path.append(beside[leaf["low"] // width * width])
    return paths


def _grow(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The chunks of each level bucket, lowest first, over tree, pos, size and digest (and doc_id, claimed)."""
    buckets = []
    for base in range(0, max(height(largest), 1), LEVELS):

        def built(batches: Iterator[pd.DataFrame], base: int = base) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = zip(batch["chunk"], batch["size"], batch["members"])
                nodes = [chunk_nodes(base, chunk, size, [m["digest"] for m in members]) for chunk, size, members in rows]
                yield batch.assign(nodes=nodes, top=[n[-1][3] for n in nodes])

        members = F.array_sort(F.collect_list(F.struct("pos", *[c for c in leaves.columns if c not in ("tree", "pos", "size")])))
        grouped = leaves.groupBy("tree", "size", F.floor(F.col("pos") / FANOUT**LEVELS).alias("chunk")).agg(members.alias("members"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema)
        buckets.append(materialize(grouped.mapInPandas(built, f"{schema}, nodes {NODES}, top string"), "tree-chunks"))
        leaves = buckets[-1].select("tree", F.col("chunk").alias("pos"), "size", F.col("top").alias("digest"))
    return buckets


def _attach(buckets: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give every lowest chunk the siblings above it; ``above`` has tree, path, subroot and root."""
    above = above.withColumn("chunk", F.lit(0).cast("long"))

    def passed_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (row.tree, member["pos"], [*own, *((s["before"], s["after"]) for s in row.path)], row.subroot, row.root)
                for row in batch.itertuples()
                for member, own in zip(row.members, siblings(row.nodes))
            ]
            yield pd.DataFrame(rows, columns=["tree", "chunk", "path", "subroot", "root"])

    for bucket in reversed(buckets[1:]):
        joined = bucket.join(above, ["tree", "chunk"])
        above = materialize(joined.mapInPandas(passed_on, f"tree long, chunk long, path {SIDES}, subroot string, root string"), "ancestors")
    return buckets[0].join(above, ["tree", "chunk"])


def _ranked(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the sources, and every source's leaves by id, without bringing a source into one task.

    Returns the leaves with tree, pos and size, and the sources with tree and size.
    """
    order = [F.asc_nulls_first(c) for c in ("source", "doc_id", "digest", "row")]
    placed = materialize(leaves.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    # One row for each task and source.
    stretches = placed.groupBy("part", "source").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    stretches = materialize(stretches.withColumn("before", before), "stretches")
    sources = with_dense_index(stretches.groupBy("source").agg(F.sum("n").alias("size")), "tree", [F.asc_nulls_first("source")])
    sources = materialize(sources, "sources")
    known = lambda a, b: a["source"].eqNullSafe(b["source"])
    stretches = stretches.join(sources, known(stretches, sources)).select(stretches["source"], "part", "first", "before", "tree", "size")
    ranked = placed.join(stretches, (placed["part"] == stretches["part"]) & known(placed, stretches))
    return ranked.select("tree", (F.col("before") + F.col("at") - F.col("first")).alias("pos"), "size", "digest", "doc_id", "claimed"), sources


def _trees(docs: DataFrame, received: dict[str, Column]) -> tuple[list[DataFrame], list[DataFrame], DataFrame]:
    """The buckets of the sources' trees and of the last tree, and the sources."""
    own = [F.col(c) for c in FIELDS]
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*own).alias("digest"),
        leaf_digest(*(received.get(c, F.col(c)) for c in FIELDS)).alias("claimed"), F.monotonically_increasing_id().alias("row"),
    )
    ranked, sources = _ranked(materialize(leaves, "leaves"))
    count, largest = sources.agg(F.count("*"), F.max("size")).first()
    lower = _grow(ranked, largest or 0)
    roots = lower[-1].select((F.col("tree") - 1).alias("pos"), F.col("top").alias("digest"))
    return lower, _grow(roots.select(F.lit(0).cast("long").alias("tree"), "pos", F.lit(count).alias("size"), "digest"), count), sources


def manifest(docs: DataFrame) -> DataFrame:
    """Every node of the dataset's trees: scope, source, level, low, high and digest.

    ``scope`` is "source" for a source's own tree, whose leaves are documents in the
    order of doc_id, and "dataset" for the tree over the sources, whose last node is the
    root. A node covers the leaves of rank ``low`` up to, not including, ``high``.
    """
    lower, upper, sources = _trees(docs, {})

    def nodes(buckets: list[DataFrame], scope: str) -> DataFrame:
        # A chunk's top node is at the base of the next bucket as well.
        parts = [b.select("tree", F.explode("nodes").alias("n")).where((F.col("n.level") > k * LEVELS) | F.lit(k == 0)) for k, b in enumerate(buckets)]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        return every.select(F.lit(scope).alias("scope"), "tree", "n.*")

    every = nodes(lower, "source").unionByName(nodes(upper, "dataset"))
    return every.join(sources, "tree", "left").select("scope", "source", "level", "low", "high", "digest")


def verify(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Check every document, as someone received it, against the dataset's root.

    ``docs`` needs doc_id, source, lang, n_chars and text; other columns are ignored.
    ``received`` replaces some of them by expressions for the values that arrived.
    Returns doc_id, leaf, subroot (of the source), root, proof_sha256 (the digest of all
    siblings on the way to the root), folded_root (the root that the received document
    leads to with these siblings) and verified (whether it is the root).

    Nulls are values of their own, in doc_id and source too, and come first. Rows that
    repeat are leaves each. An empty table gives an empty one.
    """
    lower, upper, _ = _trees(docs, received or {})
    top = upper[-1].select("tree", F.array().cast(SIDES).alias("path"), F.lit("").alias("subroot"), F.col("top").alias("root"))

    def to_sources(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (member["pos"] + 1, [*own, *((s["before"], s["after"]) for s in row.path)], member["digest"], row.root)
                for row in batch.itertuples()
                for member, own in zip(row.members, siblings(row.nodes))
            ]
            yield pd.DataFrame(rows, columns=["tree", "path", "subroot", "root"])

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                shared = [(s["before"], s["after"]) for s in row.path]
                for member, own in zip(row.members, siblings(row.nodes)):
                    digest = member["claimed"]
                    for before, after in (path := own + shared):
                        digest = hashed(before + digest + after)
                    proof = hashed("".join(map("".join, path)))
                    rows.append((member["doc_id"], member["digest"], row.subroot, row.root, proof, digest, digest == row.root))
            found = pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
            yield found.astype({"doc_id": "Int64"})

    above = _attach(upper, top).mapInPandas(to_sources, f"tree long, path {SIDES}, subroot string, root string")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _attach(lower, materialize(above, "source-ancestors")).mapInPandas(folded, schema)
