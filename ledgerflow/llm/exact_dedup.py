"""Exact duplicates found by a stateful stream of text digests.

A stream keeps one entry per digest in disk-backed state that never expires: how
many rows had it, and the id and row number of the one that stays. Copies within
a micro-batch are summed before they reach the state, so a text that a third of
all rows share costs one row per task. Where a digest was met again, the full
texts are compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus
from ledgerflow.session import materialize, run_dir

# Keeps state on disk. Many small stores would each reserve megabytes of files in advance.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def track_digests(spark: SparkSession, records: str, state: str, updates: str) -> DataFrame:
    """Feed new files of ``records`` (digest, doc_id, row) into the digest state.

    ``state`` holds the stream's progress and entries; a later call with the same
    folders reads only files added since. Every batch writes its changed entries
    below ``updates``, and a batch replayed after a crash writes the same folder
    again. Returns the latest entry per digest: keep (doc_id, row) and group_size.
    """
    schema = spark.read.parquet(records).schema
    entries = spark.readStream.schema(schema).parquet(records).groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = entries.writeStream.outputMode("update").option("checkpointLocation", state)
        stream.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    latest = spark.read.schema("digest string, keep struct<doc_id: long, row: long>, group_size long").parquet(f"{updates}/*")
    return latest.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Mark which row of each text stays: the one with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256, a row for every
    row of ``docs`` (``doc_id`` and ``text`` are read). Null texts count as
    empty. A null doc_id is smaller than any other, and of rows that repeat with
    id and text exactly one stays. Different texts with one digest would stop
    the run, so nothing is dropped on a digest alone.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "digests")
    rows = docs.select(digest(F.col("text")).alias("digest"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows.write.parquet(f"{folder}/records")
    entries = materialize(track_digests(spark, f"{folder}/records", f"{folder}/state", f"{folder}/updates"), "digest-entries")
    met = entries.where("group_size > 1").select("digest")
    texts = docs.select(digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text")).join(met, "digest", "left_semi")
    equal = texts.groupBy("digest").agg((F.min("text") == F.max("text")).alias("equal"))
    checked = entries.join(equal, "digest", "left").withColumn(
        "group_size",
        F.when(F.coalesce("equal", F.lit(True)), F.col("group_size")).otherwise(
            F.raise_error(F.concat(F.lit("different texts share the digest "), "digest")).cast("long")
        ),
    )
    return spark.read.parquet(f"{folder}/records").join(checked, "digest").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def unique_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns and one row per distinct text."""
    keep = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"))
    # Ids spread the copies of a frequent text over all tasks.
    keyed = lambda df, doc_id: df.withColumns({"__key": F.coalesce(doc_id, F.lit(0)), "__none": doc_id.isNull()})
    marked = keyed(docs.withColumn("__digest", digest(F.col("text"))), F.col("doc_id"))
    keys = ["__key", "__none", "__digest"]
    return marked.join(keyed(keep, F.col("__id")).select(keys), keys, "left_semi").dropDuplicates(keys).select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_duplicates(corpus.documents(spark, folder))
