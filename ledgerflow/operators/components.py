"""Connected components of a link table, with logarithmically many rounds.

Every round hooks each node onto the neighbour of lowest random priority and
contracts the links onto the chosen nodes. At least about half of the nodes of
a long chain vanish per round, so the number of rounds grows with the logarithm
of the longest chain and needs no bound. Each round is a written table: a lost
executor costs at most the round it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label the nodes of ``links`` with the smallest node they can reach.

    Returns ``node`` and ``component``, one row per node that occurs in a link.
    Links count in both directions, repeated ones once; a link of a node with
    itself keeps the node in the result. Rows with a null end are ignored.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = materialize(ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct(), "links")
    rounds = []
    while True:
        priority = F.struct(F.xxhash64("v").alias("p"), F.col("v"))
        own = F.struct(F.xxhash64("u").alias("p"), F.col("u").alias("v"))
        chosen = edges.groupBy("u").agg(F.min(priority).alias("best")).select("u", F.least("best", own)["v"].alias("to"))
        chosen = materialize(chosen, "component-round")
        rounds.append(chosen)
        ahead = chosen.select(F.col("u").alias("v"), F.col("to").alias("v_to"))
        edges = materialize(
            edges.join(chosen, "u").join(ahead, "v").select(F.col("to").alias("u"), F.col("v_to").alias("v")).where("u <> v").distinct(),
            "links",
        )
        if edges.isEmpty():
            break
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("u").alias("to"), F.col("to").alias("root"))
        roots = rounds.pop().join(later, "to", "left").select("u", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots, "component-roots")
    smallest = roots.groupBy("to").agg(F.min("u").alias("component"))
    return roots.join(smallest, "to").select(F.col("u").alias("node"), "component")
