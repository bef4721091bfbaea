"""Shards of near-equal bytes through a fixed number of virtual slots.

A hash of the id puts each record into one of thousands of slots for good. Only
bytes and rows per slot are summed over the data, and a small map says which
shard a slot lies in. Rebalancing edits that map and moves the fewest slots;
records are never hashed anew. Maps are kept as numbered versions.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import corpus
from ledgerflow.session import materialize, run_dir

SLOTS = 4096


def assign_slots(sizes: Sequence[int], shards: int, earlier: Sequence[int] | None = None) -> list[int]:
    """The shard of every slot, with shards as equal in size as the slots allow.

    Without an ``earlier`` map the largest slots are dealt first, each to the
    lightest shard. With one, slots only leave shards that hold more than an
    equal share, or that no longer exist, for the lightest shard.
    """
    share = sum(sizes) / shards
    found = [-1] * len(sizes)
    filled = [0] * shards
    by_size = sorted(range(len(sizes)), key=lambda slot: (-sizes[slot], slot))
    if earlier is not None:
        for slot in by_size:
            if earlier[slot] < shards and filled[earlier[slot]] + sizes[slot] <= share:
                found[slot] = earlier[slot]
                filled[earlier[slot]] += sizes[slot]
    lightest = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(lightest)
    for slot in by_size:
        if found[slot] < 0:
            size, found[slot] = lightest[0]
            heapq.heapreplace(lightest, (size + sizes[slot], found[slot]))
    return found


def save_map(spark: SparkSession, shards: Sequence[int], path: str, version: int) -> DataFrame:
    """Write a slot-to-shard map as a new version under ``path``; an existing version is an error."""
    rows = [(slot, shard) for slot, shard in enumerate(shards)]
    folder = f"{path}/version={version}"
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(folder)
    return spark.read.parquet(folder)


def load_map(spark: SparkSession, path: str, version: int) -> list[int]:
    """A saved map as a list: one entry for each of a fixed number of slots."""
    return [r["shard"] for r in spark.read.parquet(f"{path}/version={version}").orderBy("slot").collect()]


def shard(docs: DataFrame, shards: int, path: str, slots: int = SLOTS, earlier: Sequence[int] | None = None, version: int = 1) -> DataFrame:
    """Put every row of ``doc_id``, ``text`` into a shard and save the map under ``path``.

    Returns doc_id, size (UTF-8 bytes of the text and 8 for the id), text_crc32,
    law ("bytes": shards are near equal in size), shard, slot (the row's place in
    its shard, from 0 without gaps), grown_shard (null under this law) and
    virtual_slot. Null texts count as empty, repeated rows each get a place, and
    rows without an id share one slot. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        ),
        "shard-rows",
    )
    # One row per slot, whatever the size of the data.
    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    held = {r["virtual_slot"]: (r["bytes"], r["n"]) for r in sums}
    placed = assign_slots([held.get(slot, (0, 0))[0] for slot in range(slots)], shards, earlier)
    save_map(docs.sparkSession, placed, path, version)
    before, places = [0] * shards, []
    for slot, where in enumerate(placed):
        places.append((slot, where, before[where]))
        before[where] += held.get(slot, (0, 0))[1]
    placed_slots = docs.sparkSession.createDataFrame(places, "virtual_slot int, shard int, first long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")) - 1
    return rows.withColumn("within", within).join(F.broadcast(placed_slots), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard(corpus.documents(spark, folder), 24, run_dir(spark, "shard-map"))
