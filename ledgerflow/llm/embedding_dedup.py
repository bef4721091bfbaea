"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Equal vectors are folded into one class first. The classes of a label are projected
onto many random lines and sorted along each. A window centred on a vector catches
most of its near neighbours on every line and few others, so pairs are counted over
all lines, and those that reach a count calibrated for recall are compared exactly.

What one task can't hold is compared in square tiles. A large label is first dealt
into cells, by the sides of a few random planes on which its vectors lie. A near pair
may be parted that way, so it is done again with other planes, in as many tables as
leave hardly a pair apart in all of them. Both numbers grow with the logarithm of the
label's size. A label whose vectors lie so close together that the tables would take
more comparisons than all pairs is left whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, comb, log, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerflow.llm import corpus
from ledgerflow.operators.components import connected_components
from ledgerflow.session import materialize

LINES = 32  # Lines on which collisions are counted.
CELL = 4096  # Vectors on either side of a tile at most, nearly.
MISSED = 1e-8  # Share of the pairs at the threshold that the count may miss, and that the tables may.
# Half a window, in standard deviations of a pair's distance on a line, and the
# share of pairs at the threshold that it catches there.
WINDOW, CAUGHT = 1.3, 0.8064
BLOCK, PAIRS = 64, 65536  # Vectors counted, and pairs compared exactly, at a time.


def least_count(lines: int = LINES, caught: float = CAUGHT, missed: float = MISSED) -> int:
    """The highest count that all but ``missed`` of the pairs at the threshold reach."""
    below = 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * caught**count * (1 - caught) ** (lines - count)
        if below > missed:
            return count
    return lines


@cache
def _lines(seed: int, size: int, dimensions: int) -> np.ndarray:
    """Random directions as columns, the same in every task."""
    return np.random.default_rng(seed).standard_normal((dimensions, size))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows at unit length, however large or small their components are."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_pairs(queries: np.ndarray, others: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors, one of either side, whose cosine is ``least`` or more, in portions."""
    lines = _lines(1, LINES, queries.shape[1])
    reach = WINDOW * np.sqrt(2 - 2 * least)
    centres, places = queries @ lines, others @ lines
    whole = np.min_scalar_type(len(others))
    ranks = np.empty((LINES, len(others)), whole)  # Where the others stand on each sorted line.
    first, width = np.empty((2, LINES, len(queries), 1), whole)  # Each query's window of ranks.
    for k in range(LINES):
        order = np.argsort(places[:, k])
        ranks[k, order] = np.arange(len(order))
        low = np.searchsorted(places[order, k], centres[:, k] - reach)
        first[k, :, 0], width[k, :, 0] = low, np.searchsorted(places[order, k], centres[:, k] + reach, "right") - low
    for start in range(0, len(queries), BLOCK):
        block = slice(start, start + BLOCK)
        counts = np.zeros((len(queries[block]), len(others)), np.uint8)
        for k in range(LINES):
            counts += ranks[k] - first[k, block] < width[k, block]  # Ranks before the window wrap around.
        i, j = np.nonzero(counts >= least_count())
        for k in range(0, len(i), PAIRS):
            a, b = i[k : k + PAIRS] + start, j[k : k + PAIRS]
            near = np.einsum("ij,ij->i", queries[a], others[b]) >= least
            yield a[near], b[near]


def _join(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the trees of linked nodes; every node points at its root afterwards."""
    while True:
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])


@F.pandas_udf(ArrayType(LongType()))
def _sides(vectors: pd.Series, planes: pd.Series, tables: pd.Series) -> pd.Series:
    """For each table the sides of its planes on which a vector lies, as the bits of a number."""
    keys = pd.Series([[]] * len(vectors), vectors.index, object)
    for (size, bits, count), rows in vectors.groupby([vectors.map(len), planes, tables]):
        if count:
            above = np.stack(rows.to_numpy()) @ _lines(2, bits * count, size) > 0
            keys[rows.index] = list(above.reshape(len(rows), count, bits) @ (1 << np.arange(bits)))
    return keys


def _cells(classes: DataFrame, least: float) -> DataFrame:
    """Deal the classes of each kind into cells (``table``, ``key``) and these into tiles (``a``, ``b``)."""
    parts = F.ceil(F.col("total") / CELL)
    together = F.pow(F.lit(1 - acos(least) / pi), F.col("planes"))  # Chance that no plane parts a pair.
    tables = F.coalesce(F.ceil(F.lit(log(MISSED)) / F.log(1 - together)), F.lit(1))
    kinds = classes.groupBy("kind").agg(F.count("*").alias("total")).withColumn("planes", (F.ceil(F.log2(parts)) + 1).cast("int"))
    large = materialize(kinds.withColumn("tables", tables.cast("int")).where(F.col("tables") < parts), "large-kinds")
    if large.isEmpty():
        dealt = classes.withColumns({"keys": F.array().cast("array<long>"), "table": F.lit(0), "key": F.lit(0).cast("long")})
    else:
        keys = _sides("vector", F.coalesce("planes", F.lit(0)), F.coalesce("tables", F.lit(0)))
        keyed = materialize(classes.join(large, "kind", "left").select(*classes.columns, keys.alias("keys")), "keyed-vectors")
        filled = keyed.where(F.size("keys") > 0).groupBy("kind", F.col("keys")[0], F.size("keys").alias("tables")).agg(F.count("*").cast("double").alias("c"))
        work = F.sum(F.col("c") * F.col("c") * F.col("tables"))
        spread = materialize(filled.groupBy("kind").agg((work < F.sum("c") * F.sum("c")).alias("spread")), "spread-kinds")
        used = F.when(F.col("spread"), F.col("keys")).otherwise(F.array(F.lit(0).cast("long")))
        dealt = keyed.join(spread, "kind", "left").select(*keyed.columns, F.posexplode(used).alias("table", "key"))
    cell = ["kind", "table", "key"]
    full = materialize(dealt.groupBy(cell).agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts")).where("parts > 1"), "full-cells")
    parts = F.coalesce("parts", F.lit(1))
    tiles = F.transform(F.sequence(F.lit(0), parts - 1), lambda t: F.struct(F.least(t, "own").alias("a"), F.greatest(t, "own").alias("b")))
    own = dealt.join(full, cell, "left").withColumn("own", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    return own.select(*dealt.columns, "own", F.inline(tiles))


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Returns vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable) and kept (vec_id = component_id), a row for every input row.

    Vectors that are null, empty, zero or hold a null or a non-finite number, and
    rows without label or id, link with nothing. Vectors of different length
    don't link. Of rows that share a vec_id only one counts, of the smallest label.
    """

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def links(tile: pa.Table) -> pa.Table:
        ids, size, own = (tile[name].to_numpy() for name in ("vec_id", "n", "own"))
        units = _units(matrix(tile["vector"]).astype(float))
        table, a, b = (tile[name][0].as_py() for name in ("table", "a", "b"))
        earlier = matrix(tile["keys"])[:, :table]
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        parent, n = np.arange(len(ids)), np.zeros(len(ids))
        for i, j in near_pairs(units[left], units[right], least):
            i, j = left[i], right[j]
            if a == b:
                i, j = i[i < j], j[i < j]
            new = ~(earlier[i] == earlier[j]).any(axis=1)  # A pair counts in the first table where it meets.
            i, j = i[new], j[new]
            n += np.bincount(i, size[j], len(ids)) + np.bincount(j, size[i], len(ids))
            parent = _join(parent, i, j)
        return pa.table({"vec_id": ids, "root": ids[parent], "n": n.astype(np.int64)}).filter(pa.array(n > 0))

    sound = vectors.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    )
    kind = F.concat_ws(" ", "label", F.size("embedding")).alias("kind")
    digest = F.unhex(F.md5(F.concat_ws(" ", F.col("embedding").cast("array<string>")))).alias("digest")
    chosen = sound.select("vec_id", F.struct(kind, digest).alias("s")).groupBy("vec_id").agg(F.min("s").alias("s"))
    members = materialize(chosen.select("vec_id", "s.*"), "vector-members")
    folded = members.groupBy("kind", "digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    own = sound.select("vec_id", kind, digest, F.col("embedding").alias("vector"))
    classes = materialize(own.join(folded, ["vec_id", "kind", "digest"]).dropDuplicates(["vec_id"]), "vector-classes")

    tile = ["kind", "table", "key", "a", "b"]  # Dealt by all of these, else a join by label would leave a label in one task.
    tiles = _cells(classes.drop("digest"), least).repartition(*tile).groupBy(tile)
    found = materialize(tiles.applyInArrow(links, "vec_id long, root long, n long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("links"))
    groups = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    linked = classes.join(counts.join(groups, "vec_id"), "vec_id", "left").where("n > 1 OR links > 0").select(
        "kind",
        "digest",
        (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    placed = members.join(linked, ["kind", "digest"]).select("vec_id", "n_links", "component")
    return vectors.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(corpus.embeddings(spark, folder))
