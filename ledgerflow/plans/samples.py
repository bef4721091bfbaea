"""Sketches and samples over the whole feed, in one pass each.

Approximate distinct counts use HyperLogLog++ (``approx_count_distinct``),
quantiles the Greenwald-Khanna summary behind ``percentile_approx``; both
merge partial sketches map-side, so a hot day or month costs one sketch per
task. Sampling decides per line from a seeded hash, so it is reproducible,
needs no shuffle to draw and keeps every customer's first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.functions.text import canonical_location
from ledgerflow.operators.dedup import distinct_lines
from ledgerflow.plans.reports import _transactions
from ledgerflow.sources import tables as T

# Relative standard deviation asked of the HyperLogLog sketches (2%).
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: error about 1 / accuracy of rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per transaction date."""
    feed = T.bank_feed(spark, folder, spread=True)
    rows = feed.select(
        R.parse_short_date("transactiondate").alias("transaction_date"), "customerid"
    ).where(F.col("transaction_date").isNotNull() & F.col("customerid").isNotNull())
    return rows.groupBy("transaction_date").agg(
        F.approx_count_distinct("customerid", DISTINCT_RSD).alias("customers")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 amount per month."""
    tx = _transactions(spark, folder)
    amount = F.col("transaction_amount")
    rows = tx.where(F.col("transaction_date").isNotNull() & amount.isNotNull() & ~F.isnan(amount))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return agg.select(
        "month", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_locations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest canonical towns by feed lines.

    One pass: lines are counted per raw spelling with map-side partial
    aggregation, the few distinct spellings are made canonical and summed,
    and ``orderBy().limit()`` keeps only a partial top-k per partition. The
    counts are exact, which is within any error bound.
    """
    feed = T.bank_feed(spark, folder).where(F.col("custlocation").isNotNull())
    per_raw = feed.groupBy("custlocation").agg(F.count(F.lit(1)).alias("_n"))
    towns = per_raw.groupBy(canonical_location("custlocation").alias("location")).agg(
        F.sum("_n").alias("lines")
    )
    return towns.orderBy(F.col("lines").desc(), F.col("location").asc()).limit(k)


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every raw feed column."""
    feed = T.bank_feed(spark, folder)
    cols = feed.columns
    one = feed.agg(
        *[F.approx_count_distinct(F.col(c), DISTINCT_RSD).alias(f"_d{i}") for i, c in enumerate(cols)]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct_values")) for i, c in enumerate(cols)]
    )
    return one.select(F.inline(pairs))


def stratified_sample(lines: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key's first line and every other line with ``fraction``.

    The draw is a seeded 64-bit hash of the line key mapped to [0, 1), so the
    same seed gives the same sample on any cluster layout.
    """
    draw = (F.xxhash64(F.lit(seed), *[F.col(c) for c in T.LINE_KEY]).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    sampled = lines.where(draw < F.lit(fraction)).select(*T.LINE_KEY, key)
    first = lines.groupBy(key).agg(F.min(F.struct(*T.LINE_KEY)).alias("_f")).select(
        F.col("_f.file_name").alias("file_name"), F.col("_f.line_no").alias("line_no"), key
    )
    return sampled.unionByName(first).dropDuplicates(list(T.LINE_KEY))


def sample_transactions_by_customer(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Per-customer stratified sample of feed lines; every customer appears."""
    feed = T.bank_feed(spark, folder).where(F.col("customerid").isNotNull())
    lines = distinct_lines(feed.select(*T.LINE_KEY, F.col("customerid").alias("customer_id")))
    return stratified_sample(lines, "customer_id", fraction, seed)
