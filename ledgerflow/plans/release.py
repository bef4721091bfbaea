"""Customer data for outside analysts, in which nobody can be singled out."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import canonical_location
from ledgerflow.plans.reports import clean_sum
from ledgerflow.plans.validation import loaded_customers
from ledgerflow.plans.warehouse import latest_transactions
from ledgerflow.session import materialize
from ledgerflow.sources import tables as T

TRAITS = ("birth_decade", "gender", "location")


def keyed_digest(value: Column, secret: str) -> Column:
    """Lower-case hexadecimal HMAC-SHA-256 of text under ``secret``, in built-in expressions.

    The secret's padded forms are literals of the query plan, so keep plans and
    event logs of such jobs from those who get the result.
    """
    block = hashlib.sha256().block_size
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > block else key).ljust(block, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def hide_rare(people: DataFrame, k: int) -> DataFrame:
    """``people`` in whose result at least ``k`` rows share each combination of ``TRAITS``.

    Rows in smaller groups lose their location; those that still have too few
    companions of their birth decade and gender are left out. NULL is a value like others.
    """
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    common = F.col("n") >= k
    # This window runs over groups, so it holds a row per town at most.
    rest = F.sum(F.when(~common, F.col("n"))).over(Window.partitionBy("birth_decade", "gender"))
    kept = groups.withColumn("rest", rest).where(common | (F.col("rest") >= k))
    kept = kept.select(*[F.col(c).alias(f"of_{c}") for c in TRAITS], common.alias("common"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in TRAITS]
    shown = F.when(F.col("common"), F.col("location"))
    return people.join(kept, same).withColumn("location", shown).select(people.columns)


def anonymised_customer_release(spark: SparkSession, folder: str, k: int = 10, secret: str = "example") -> DataFrame:
    """Loaded customers under pseudonyms, with their traits and spending, for outside analysts.

    Releases under one secret have the same pseudonyms, so they can be joined.
    """
    feed = T.bank_feed(spark, folder)
    # Written once: the groups are counted before the rows are chosen.
    people = materialize(loaded_customers(feed).select("customer_id", "birth_date", "gender", "location"), "release")
    spellings = people.select("location").where(F.col("location").isNotNull()).distinct()
    towns = spellings.select("location", canonical_location("location").alias("town"))
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    people = people.join(towns, "location", "left").select(
        "customer_id", decade.alias("birth_decade"), "gender", F.col("town").alias("location")
    )
    spending = latest_transactions(feed).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), clean_sum("transaction_amount").alias("total_amount")
    )
    return hide_rare(people, k).join(spending, "customer_id", "left").select(
        keyed_digest(F.col("customer_id"), secret).alias("pseudonym"),
        *TRAITS,
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )
