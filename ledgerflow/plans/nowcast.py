"""Estimates of recent days whose late lines are still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.session import materialize
from ledgerflow.sources import tables as T

DEFAULT_AS_OF = dt.date(2024, 10, 1)
# Weight of the usual day against the arrivals of the day itself, in days.
USUAL_DAY = 0.05


def arrivals(feed: DataFrame, as_of: dt.date, history_days: int) -> DataFrame:
    """Transactions by ``date`` and ``delay``, the days until their first line arrived.

    Only files dated before ``as_of`` are read, and only the days of the history
    before it are kept, so the result has at most a row per pair of days.
    """
    # Each spelling of a date is parsed once. Written, as Spark would otherwise move the comparisons to every line.
    dates = feed.select("transactiondate").distinct().withColumn("date", R.parse_short_date("transactiondate"))
    dates = materialize(dates, "nowcast_dates").where(
        (F.col("date") < F.lit(as_of)) & (F.col("date") >= F.lit(as_of - dt.timedelta(days=history_days)))
    )
    arrived = R.arrival_date("file_name")
    lines = feed.where(F.col("transactionid").isNotNull() & (arrived < F.lit(as_of))).join(dates, "transactiondate")
    lines = lines.select("transactionid", "date", arrived.alias("arrived"))
    first = lines.groupBy("transactionid", "date").agg(F.min("arrived").alias("arrived"))
    delay = F.greatest(F.datediff("arrived", "date"), F.lit(0))
    return first.groupBy("date", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))


def nowcast(arrived: DataFrame, as_of: dt.date, history_days: int, days: int) -> DataFrame:
    """Final numbers of transactions expected for the last ``days`` days before ``as_of``.

    For each delay, the share of new arrivals among all arrivals up to that delay is
    taken over the days old enough to show it. Multiplied up, these shares tell
    how much of a day of a given age is in. The missing part is set by the day's own
    arrivals and, with a small weight, by a usual day, so that a day without a file isn't taken for empty.
    """
    spark = arrived.sparkSession
    grid = spark.range(1, history_days + 1, numPartitions=1).select(
        F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("date"), (F.col("id") - 1).cast("int").alias("age")
    )
    grid = grid.withColumn("delay", F.explode(F.sequence(F.lit(0), "age"))).join(arrived, ["date", "delay"], "left").fillna(0, ["n"])
    so_far = F.sum("n").over(Window.partitionBy("date").orderBy("delay"))
    grid = grid.withColumn("so_far", so_far)
    shares = grid.groupBy("delay").agg(F.coalesce(F.try_divide(F.sum("n"), F.sum("so_far")), F.lit(0.0)).alias("new"))
    # One row per delay, so this window over all of them is small.
    later = Window.orderBy(F.col("delay").desc()).rowsBetween(Window.unboundedPreceding, -1)
    known = shares.select(F.col("delay").alias("age"), F.coalesce(F.product(1 - F.col("new")).over(later), F.lit(1.0)).alias("known"))
    latest = grid.where(F.col("delay") == F.col("age")).join(known, "age")
    # Days before the first file are no usual days.
    everything, seen = Window.partitionBy(), F.when(F.col("so_far") > 0, F.col("known"))
    usual = F.coalesce(F.sum("so_far").over(everything) / F.sum(seen).over(everything), F.lit(0.0))
    missing = (1 - F.col("known")) * (USUAL_DAY * F.col("usual") + F.col("so_far")) / (USUAL_DAY + F.col("known"))
    return latest.withColumn("usual", usual).where(F.col("age") < days).select(
        F.col("date").alias("transaction_date"), F.col("so_far").alias("arrived"), (F.col("so_far") + missing).alias("expected")
    )


def late_data_nowcast(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, history_days: int = 180, days: int = 7
) -> DataFrame:
    """Transactions of each of the last seven days: arrived, and expected once late lines are in."""
    return nowcast(arrivals(T.bank_feed(spark, folder), as_of, history_days), as_of, history_days, days)
