"""A running profile of the feed that never reads a file twice.

Each month's files leave one small row per column: how many values are missing, and a
sketch of the different ones. Sketches of several months merge into one of all their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import Warehouse

FEED_PROFILE = "feed_profile"
SKETCH_BITS = 14  # Estimates are off by about 0.8%, in 16 KB a sketch at most.


def profile_month(wh: Warehouse, lines: DataFrame, month: dt.date) -> None:
    """Store the profile of a month's ``lines`` in ``wh``, instead of an earlier one of that month."""
    columns = [
        F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(c).isNull()).alias("null_rows"),
            F.hll_sketch_agg(c, SKETCH_BITS).alias("sketch"),
        )
        for c in T.FEED_TEXT_COLUMNS
    ]
    profile = lines.agg(F.array(*columns).alias("p")).select(F.lit(month).alias("month"), F.inline("p"))
    wh.publish(parts={FEED_PROFILE: {f"{month:%Y-%m}": wh.stage(FEED_PROFILE, profile)}})


def profile_report(wh: Warehouse) -> DataFrame:
    """Missing and different values of every column by month, and different ones up to that month."""
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("column_name").orderBy("month"))
    return wh.read(FEED_PROFILE).withColumn("so_far", so_far).select(
        "month", "column_name", "rows", "null_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_values"), F.hll_sketch_estimate("so_far").alias("distinct_so_far"),
    )


def incremental_feed_profile(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Profile the feed month by month, as scheduled runs would, into ``warehouse`` (by default a new one)."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "warehouse"))
    feed = T.bank_feed(spark, folder)
    for month, names in T.files_by_month(feed).items():
        profile_month(wh, feed.where(F.col("file_name").isin(names)), month)
    return profile_report(wh)
