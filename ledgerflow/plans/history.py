"""Customer history: type-2 versions, a mart built on them, and identity clusters.

The jobs avoid one window or group holding a hot customer's lines:

* SCD2 finds change points inside buckets of (customer, day, drop file),
  compares each bucket's first row with the previous bucket's last row over
  a per-customer window of bucket heads (one row per bucket, not per line),
  and numbers only the change points.
* Identity clusters link each customer to a shared "group" node per
  (birth date, town) and per (birth date, balance) instead of emitting all
  pairs inside a group, and find connected components by contraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.functions.text import canonical_location
from ledgerflow.operators.components import connected_components
from ledgerflow.plans.validation import loaded_customers, loaded_transactions
from ledgerflow.session import materialize, run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import Warehouse


def _changed(a_g, a_l, b_g, b_l):
    return ~(a_g.eqNullSafe(b_g) & a_l.eqNullSafe(b_l))


def scd2_versions(lines: DataFrame) -> DataFrame:
    """Versions of (gender, location) per customer from dated lines.

    ``lines``: customer_id, date, file_name, line_no, gender, location.
    One window pass over buckets of (customer, date, file) marks changes
    inside a bucket and gives each bucket's first and last pair; a second
    window over one row per bucket compares a bucket with the one before.
    """
    bucket = Window.partitionBy("customer_id", "date", "file_name").orderBy("line_no")
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pair = F.struct("gender", "location")
    marked = lines.select(
        "customer_id", "date", "file_name", "line_no", "gender", "location",
        F.lag(pair).over(bucket).alias("_prev"),
        F.last(pair).over(whole).alias("_last"),
    )
    heads = marked.where(F.col("_prev").isNull())  # first line of each bucket
    inner = marked.where(
        F.col("_prev").isNotNull()
        & _changed(F.col("gender"), F.col("location"), F.col("_prev.gender"), F.col("_prev.location"))
    )
    per_cust = Window.partitionBy("customer_id").orderBy("date", "file_name")
    heads = heads.withColumn("_before", F.lag("_last").over(per_cust))
    starts = heads.where(
        F.col("_before").isNull()
        | _changed(F.col("gender"), F.col("location"), F.col("_before.gender"), F.col("_before.location"))
    )
    cols = ["customer_id", "date", "file_name", "line_no", "gender", "location"]
    points = starts.select(*cols).unionByName(inner.select(*cols))
    # Change points are few per customer; this window runs over them only.
    order = Window.partitionBy("customer_id").orderBy("date", "file_name", "line_no")
    return points.select(
        "customer_id",
        F.row_number().over(order).cast("int").alias("version"),
        "gender",
        "location",
        F.col("date").alias("valid_from"),
        F.lead("date").over(order).alias("valid_to"),
        F.lead("date").over(order).isNull().alias("is_current"),
    )


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each customer's gender and canonical town."""
    feed = T.bank_feed(spark, folder, spread=True)
    lines = feed.select(
        F.col("customerid").alias("customer_id"),
        R.parse_short_date("transactiondate").alias("date"),
        "file_name",
        "line_no",
        R.recode_gender("custgender").alias("gender"),
        "custlocation",
    ).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    # Canonical towns computed once per distinct spelling, then joined back.
    # The spellings come from the one column, without parsing the lines again.
    spellings = T.bank_feed(spark, folder).select("custlocation").where(F.col("custlocation").isNotNull()).distinct()
    canon = spellings.select("custlocation", canonical_location("custlocation").alias("location"))
    lines = lines.join(canon, "custlocation", "left").drop("custlocation")
    return scd2_versions(lines)


def states_by_day(versions: DataFrame, days: DataFrame) -> DataFrame:
    """``state``, a struct of version, gender and location, of each customer on each day.

    ``days`` holds the customer_id and date that are asked for. Versions and days
    are first reduced to one row per customer and day, so the window over a
    customer grows with its days, not with its lines or changes.
    """
    begun = versions.select("customer_id", F.col("valid_from").alias("date"), F.struct("version", "gender", "location").alias("state"))
    asked = days.select("customer_id", "date", F.lit(None).cast(begun.schema["state"].dataType).alias("state"))
    # The greatest version that begins on a day counts for the whole day.
    daily = begun.unionByName(asked).groupBy("customer_id", "date").agg(F.max("state").alias("state"))
    so_far = Window.partitionBy("customer_id").orderBy("date")
    return daily.withColumn("state", F.last("state", ignorenulls=True).over(so_far))


def point_in_time_mart(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Loaded transactions with the gender and town their customer had on the day.

    Writes the tables ``customer_history`` and ``transactions_in_time``, which refers
    to its versions, and publishes both together in ``warehouse`` (by default a new
    one). Transactions without a customer or a date have no version.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "warehouse"))
    history = wh.stage("customer_history", customer_scd2_history(spark, folder))
    # Written once: the days and the join both read it.
    rows = loaded_transactions(T.bank_feed(spark, folder)).drop("transaction_time")
    rows = materialize(rows, "transactions_in_time").withColumnRenamed("transaction_date", "date")
    days = rows.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull()).select("customer_id", "date").distinct()
    states = states_by_day(wh.read_staged(history), days)
    mart = rows.join(states, ["customer_id", "date"], "left").select(
        "transaction_id", "customer_id", F.col("date").alias("transaction_date"), "transaction_amount", "state.*"
    )
    path = wh.stage("transactions_in_time", mart)
    wh.publish({"customer_history": history, "transactions_in_time": path})
    return wh.read_staged(path)


def clusters(memberships: DataFrame) -> DataFrame:
    """Components of (node, group) memberships: node and component, its smallest node.

    Every member of a group is linked with the group's smallest one only.
    """
    smallest = memberships.groupBy("group").agg(F.min("node").alias("first"))
    return connected_components(memberships.join(smallest, "group"), "node", "first")


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of loaded customers sharing birth date and town or balance."""
    cust = loaded_customers(T.bank_feed(spark, folder))
    spellings = cust.select("location").where(F.col("location").isNotNull()).distinct()
    canon = spellings.select("location", canonical_location("location").alias("_town"))
    cust = cust.join(canon, "location", "left")
    bal = F.col("account_balance")
    by_town = cust.where(F.col("birth_date").isNotNull() & F.col("_town").isNotNull()).select(
        F.col("customer_id").alias("node"),
        F.concat_ws("|", F.lit("t"), F.col("birth_date").cast("string"), F.col("_town")).alias("group"),
    )
    by_balance = cust.where(F.col("birth_date").isNotNull() & bal.isNotNull() & ~F.isnan(bal)).select(
        F.col("customer_id").alias("node"),
        F.concat_ws("|", F.lit("b"), F.col("birth_date").cast("string"), (bal + F.lit(0.0)).cast("string")).alias("group"),
    )
    # Every customer is its own singleton group too, so unlinked ones remain.
    own = cust.select(F.col("customer_id").alias("node"), F.concat(F.lit("c|"), F.col("customer_id")).alias("group"))
    comps = clusters(by_town.unionByName(by_balance).unionByName(own))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
