"""What became of each line of the bank's files in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.dedup import distinct_lines, latest_per_key
from ledgerflow.plans.warehouse import customer_verdicts
from ledgerflow.sources import tables as T


def line_outcomes(feed: DataFrame) -> DataFrame:
    """One row per distinct line with its outcome in the customers and transactions tables.

    A line is "loaded" if its key's row comes from it, "superseded" if the row comes
    from a later line, and "quarantined" if it has no key or the key's row is set
    aside. The line behind the transactions table's row is named too. Lines meet
    their customer's newest line by their own place in the files and by
    customer only the rejected ones, so a hot customer's lines stay spread.
    """
    lines = distinct_lines(feed.select(*T.LINE_KEY, "customerid", "transactionid"))
    verdicts = customer_verdicts(feed, extra=T.LINE_KEY)
    newest = verdicts.select(*T.LINE_KEY, F.lit(True).alias("newest"))
    rejected = verdicts.where(F.size("reasons") > 0).select(F.col("customer_id").alias("customerid"), F.lit(True).alias("rejected"))
    latest = latest_per_key(feed.where(F.col("transactionid").isNotNull()), "transactionid", values=["customerid", *T.LINE_KEY])
    current = latest.join(rejected, "customerid", "left_anti").select(
        "transactionid", F.col("file_name").alias("current_file_name"), F.col("line_no").alias("current_line_no")
    )
    traced = lines.join(newest, list(T.LINE_KEY), "left").join(rejected, "customerid", "left").join(current, "transactionid", "left")
    is_current = (F.col("file_name") == F.col("current_file_name")) & (F.col("line_no") == F.col("current_line_no"))

    def outcome(set_aside, loaded):
        return F.when(set_aside, "quarantined").when(loaded, "loaded").otherwise("superseded")

    return traced.select(
        *T.LINE_KEY,
        outcome(F.col("customerid").isNull() | F.col("rejected").isNotNull(), F.col("newest")).alias("customers_outcome"),
        outcome(F.col("current_file_name").isNull(), is_current).alias("transactions_outcome"),
        "current_file_name",
        "current_line_no",
    )


def feed_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every line of the feed to the warehouse, to answer a question from the bank's file."""
    return line_outcomes(T.bank_feed(spark, folder))
