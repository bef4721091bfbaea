"""Reports over the warehouse's customers and transactions.

The reports start from the rows a full refresh writes (one row per
transaction id, the latest correction winning; one row per accepted
customer), built as lazy plans from the feed so they need no prior load.
Sums leave NULL and NaN amounts out. Global rankings never pull every row
into one task: top-k uses Spark's partial top-k, and positions over all
customers come from a range-partitioned sort (``with_dense_index``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.functions.text import canonical_location
from ledgerflow.operators.dedup import latest_per_key
from ledgerflow.operators.keys import with_dense_index
from ledgerflow.plans.validation import loaded_customers, loaded_transactions
from ledgerflow.plans.warehouse import latest_transactions, without_rejected
from ledgerflow.session import materialize
from ledgerflow.sources import tables as T

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def clean_sum(c: Column | str) -> Column:
    """Sum leaving NULL and NaN out; 0.0 when nothing remains."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.when(~F.isnan(c), c)), F.lit(0.0))


def _transactions(spark: SparkSession, folder: str, with_line: bool = False) -> DataFrame:
    return loaded_transactions(T.bank_feed(spark, folder), with_line=with_line)


def daily_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction date: transactions, distinct customers, total amount."""
    tx = _transactions(spark, folder).where(F.col("transaction_date").isNotNull())
    return tx.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        clean_sum("transaction_amount").alias("total_amount"),
    )


def spend_summary(tx: DataFrame) -> DataFrame:
    """Per customer: count, total and mean amount, first and last date."""
    amount = F.col("transaction_amount")
    usable = F.when(~F.isnan(amount), amount)
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            clean_sum(amount).alias("total_amount"),
            F.avg(usable).alias("avg_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, total, average, first and last date per customer.

    Rejected customers are left out of the sums, not of the transactions, so a
    hot customer enters the join as one row.
    """
    feed = T.bank_feed(spark, folder)
    return without_rejected(spend_summary(latest_transactions(feed)), feed)


def top_customers_by_amount(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total amount, ranked 1..k."""
    summary = customer_spend_summary(spark, folder)
    order = [F.col("total_amount").desc(), F.col("customer_id").asc()]
    # orderBy + limit plans as a partial top-k per partition, then a merge of
    # k rows per partition; the window below runs over those k rows only.
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "total_amount",
    )


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and total amount per hour of the recorded time of day."""
    tx = _transactions(spark, folder).where(F.col("transaction_time").isNotNull())
    hour = F.substring("transaction_time", 1, 2).cast("int")
    return tx.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        clean_sum("transaction_amount").alias("total_amount"),
    )


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer.

    A score is the fifth of a total order in which the customer stands. Its four
    inner borders are found by a distributed sort, and every customer is compared
    with them, so nothing is joined back.
    """
    summary = customer_spend_summary(spark, folder).where(F.col("last_date").isNotNull())
    base = summary.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_date")).alias("recency_days"),
        F.col("transactions").alias("frequency"),
        F.col("total_amount").alias("monetary"),
    )
    # Computed once and cut from its lineage: three orderings read it.
    base = materialize(base, "rfm_base")
    n = base.count()
    borders = [-(-k * n // 5) + 1 for k in range(1, 5)]  # First position of the second to the fifth part.

    def score(value: Column) -> Column:
        ordered = with_dense_index(base.select(value.alias("value"), "customer_id"), "position", [F.col("value"), F.col("customer_id")])
        first = {r["position"]: r for r in ordered.where(F.col("position").isin(borders)).collect()}
        own, points = F.struct(value.alias("value"), "customer_id"), F.lit(1)
        for row in (first[p] for p in borders if p in first):
            border = F.struct(F.lit(row["value"]).alias("value"), F.lit(row["customer_id"]).alias("customer_id"))
            points += (own >= border).cast("int")
        return points

    return base.select(
        "*",
        score(-F.col("recency_days")).alias("r_score"),
        score(F.col("frequency")).alias("f_score"),
        score(F.col("monetary")).alias("m_score"),
    )


def rolling_30day_spend(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per customer and day: that day's amount and the trailing 30-day spend.

    Lines are first summed per (customer, day), so a window partition holds
    one row per active day of a customer, however many lines a hot customer
    sends.
    """
    feed = T.bank_feed(spark, folder)
    tx = latest_transactions(feed).where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    daily = tx.groupBy("customer_id", "transaction_date").agg(
        clean_sum("transaction_amount").alias("day_amount"),
        F.count(F.lit(1)).alias("_n"),
    )
    daily = without_rejected(daily, feed)
    day_no = F.unix_date("transaction_date")
    w = Window.partitionBy("customer_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "customer_id",
        "transaction_date",
        "day_amount",
        F.sum("day_amount").over(w).alias("spend_30d"),
        F.sum("_n").over(w).cast("bigint").alias("transactions_30d"),
    )


def dormant_customers(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Warehouse customers with no transaction in the ``days`` before ``as_of``."""
    feed = T.bank_feed(spark, folder)
    tx = latest_transactions(feed).where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < F.lit(as_of)))
    start = F.date_sub(F.lit(as_of), days)
    activity = tx.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_transaction_date"),
        F.max(F.col("transaction_date") >= start).alias("_recent"),
    )
    customers = T.dwh_customers(spark, folder).select("customer_id")
    joined = customers.join(without_rejected(activity, feed), "customer_id", "left")
    return joined.where(F.coalesce(F.col("_recent"), F.lit(False)) == F.lit(False)).select(
        "customer_id", "last_transaction_date"
    )


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting month have transactions in the months after it.

    Lines are first reduced to one row per customer and month, so the window that
    finds a customer's first month holds its active months only.
    """
    feed = T.bank_feed(spark, folder)
    tx = latest_transactions(feed).where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    active = without_rejected(tx.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct(), feed)
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    number = lambda month: 12 * F.year(month) + F.month(month)
    counts = active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


def age_band_balance_summary(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and mean balance per ten-year age band and gender."""
    cust = loaded_customers(T.bank_feed(spark, folder))
    # Whole years completed: compare month/day rather than trusting fractions.
    years = F.year(F.lit(as_of)) - F.year("birth_date") - F.when(
        (F.month(F.lit(as_of)) < F.month("birth_date"))
        | ((F.month(F.lit(as_of)) == F.month("birth_date")) & (F.dayofmonth(F.lit(as_of)) < F.dayofmonth("birth_date"))),
        1,
    ).otherwise(0)
    band = (F.floor(years / 10) * 10).cast("int")
    bal = F.col("account_balance")
    return cust.groupBy(band.alias("band_start"), "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.when(~F.isnan(bal), bal)).alias("avg_balance"),
    )


def location_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical towns ranked by total amount (dense rank, ties shared).

    Amounts are first summed per raw spelling, so only distinct spellings
    pass through the Unicode normaliser. The dense rank is the position of a
    town's total among the distinct totals, from a distributed sort.
    """
    # The kept line's raw town travels with it through the de-duplication,
    # so no join back to the feed is needed.
    joined = loaded_transactions(T.bank_feed(spark, folder), extra=("custlocation",)).where(
        F.col("custlocation").isNotNull()
    )
    amount = F.col("transaction_amount")
    per_raw = joined.groupBy("custlocation").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(~F.isnan(amount), amount)).alias("_s"),
    )
    towns = per_raw.groupBy(canonical_location("custlocation").alias("location")).agg(
        F.sum("_n").alias("transactions"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("total_amount"),
    )
    # Written once: totals added up again in another order could differ in the
    # last digit and miss their own rank.
    towns = materialize(towns, "town_totals")
    totals = with_dense_index(towns.select("total_amount").distinct(), "rank", [F.col("total_amount").desc()])
    return towns.join(totals, "total_amount").select(
        "location", "transactions", "total_amount", F.col("rank").cast("int")
    )


def transactions_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded transactions with their customer's birth date, gender and town."""
    feed = T.bank_feed(spark, folder)
    cust = loaded_customers(feed).select("customer_id", "birth_date", "gender", "location", F.lit(True).alias("_known"))
    # One join both finds the customer and leaves out those of rejected ones.
    joined = latest_transactions(feed).join(cust, "customer_id", "left")
    return joined.where(F.col("customer_id").isNull() | F.col("_known")).select(
        "transaction_id", "customer_id", "transaction_date", "transaction_time",
        "transaction_amount", "birth_date", "gender", "location",
    )


def join_bursts(spans: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Join the spans of one key that start at most ``gap`` after the end of the one before."""
    in_order = Window.partitionBy(*keys).orderBy("burst_start")
    before = F.lag("burst_end").over(in_order)
    first = before.isNull() | (F.col("burst_start") > before + gap)
    numbered = spans.withColumn("_first", first.cast("int")).withColumn("_burst", F.sum("_first").over(in_order))
    return numbered.groupBy(*keys, "_burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("transactions").alias("transactions"),
        F.sum("total_amount").alias("total_amount"),
    )


def transaction_bursts(spark: SparkSession, folder: str, gap_minutes: int = 60, min_count: int = 3) -> DataFrame:
    """Runs of a customer's transactions that follow each other within ``gap_minutes``.

    Transactions are summed per customer and second, joined into bursts within
    each day, and these are joined across midnight. So a hot customer is spread
    over its days, and its last window sees a few bursts a day. Every step is dealt
    to as many tasks as the feed's size asks for.
    """
    tasks = T.sorting_tasks(spark, folder, T.BANK_FEED)
    raw = ["customerid", "transactiondate", "transactiontime", "transactionamount_inr"]
    feed = T.bank_feed(spark, folder).where(F.col("transactionid").isNotNull())
    lines = latest_per_key(feed, "transactionid", values=raw, tasks=tasks)
    date, time = R.parse_short_date("transactiondate"), R.packed_time_of_day("transactiontime")
    moments = lines.select(
        F.col("customerid").alias("customer_id"),
        F.concat(date.cast("string"), F.lit(" "), time).cast("timestamp_ntz").alias("burst_start"),
        R.decimal_amount("transactionamount_inr").alias("amount"),
    ).where(F.col("customer_id").isNotNull() & F.col("burst_start").isNotNull())
    days = ["customer_id", "_day"]
    moments = moments.withColumn("_day", F.to_date("burst_start")).repartition(tasks, *days)
    spans = moments.groupBy(*days, "burst_start").agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount")
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    daily = join_bursts(spans.withColumn("burst_end", F.col("burst_start")), days, gap)
    bursts = join_bursts(daily.repartition(tasks, "customer_id"), ["customer_id"], gap)
    return bursts.where(F.col("transactions") >= min_count).select(
        "customer_id", "burst_start", "burst_end", "transactions", F.col("total_amount").cast("decimal(28,2)")
    )


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's balance at month end, from their last line that month."""
    feed = T.bank_feed(spark, folder, spread=True)
    lines = feed.select(
        F.col("customerid").alias("customer_id"),
        R.parse_short_date("transactiondate").alias("_date"),
        "file_name",
        "line_no",
        R.round_amount("custaccountbalance").alias("balance"),
    ).where(F.col("customer_id").isNotNull() & F.col("_date").isNotNull())
    lines = lines.withColumn("month", F.trunc("_date", "month"))
    # One aggregation gives both the last line and the line count.
    last = F.max(F.struct("_date", "file_name", "line_no", "balance"))
    out = lines.groupBy("customer_id", "month").agg(
        last.alias("_last"), F.count(F.lit(1)).alias("lines")
    )
    return out.select("customer_id", "month", F.col("_last.balance").alias("balance"), "lines")
