"""Campaign reports: lookup labels joined in and subscription rates.

The two lookups are tiny, so Spark broadcasts them by their size in bytes; a
lookup that ever grew would fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import mapping as M
from ledgerflow.sources import tables as T


def with_lookup_labels(campaign: DataFrame, marital: DataFrame, education: DataFrame) -> DataFrame:
    """Campaign rows with ``marital_status`` and ``education_status`` labels.

    A left join on unique keys: no row dropped or repeated; NULL or unknown
    keys get a NULL label. Lookup keys are made unique first so a repeated
    key could not duplicate campaign rows.
    """
    def labels(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{key}")).agg(
            F.min("value").alias(name)
        )

    m = labels(marital, "marital_id", "marital_status")
    e = labels(education, "education_id", "education_status")
    out = campaign.join(m, campaign["marital_id"] == m["_marital_id"], "left")
    out = out.join(e, out["education_id"] == e["_education_id"], "left")
    return out.drop("_marital_id", "_education_id")


def campaign_with_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned campaign rows with their marital and education labels."""
    rows = M.clean_campaign(T.campaign(spark, folder))
    joined = with_lookup_labels(rows, T.marital_status(spark, folder), T.education_status(spark, folder))
    return joined.select(
        "loan_data_id", "age", "job", "balance", "duration", "campaign",
        "previous_campaign_outcome", "subscribed_deposit", "marital_status", "education_status",
    )


def _rates(df: DataFrame) -> list:
    subscribed = F.count_if(F.col("subscribed_deposit") == F.lit(True))
    return [F.count(F.lit(1)).alias("contacts"), subscribed.alias("subscribed")]


def campaign_conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rate per (job, marital, education), per job and overall.

    One ``rollup`` aggregation with ``grouping_id`` to tell the levels
    apart, since NULL is also a real group value.
    """
    rows = campaign_with_lookups(spark, folder)
    agg = rows.rollup("job", "marital_status", "education_status").agg(
        *_rates(rows), F.grouping_id().alias("_g")
    )
    # grouping_id bits: job=4, marital=2, education=1 (1 means aggregated away);
    # the (job, marital) level of the rollup is not reported.
    level = (
        F.when(F.col("_g") == 0, F.lit("segment"))
        .when(F.col("_g") == 3, F.lit("job"))
        .when(F.col("_g") == 7, F.lit("total"))
    )
    out = agg.withColumn("level", level).where(F.col("level").isNotNull())
    return out.select(
        "level", "job", "marital_status", "education_status", "contacts", "subscribed",
        (F.col("subscribed") / F.col("contacts")).alias("rate"),
    )


def campaign_conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rate and mean call duration per contact month and channel."""
    rows = M.clean_campaign(T.campaign(spark, folder))
    agg = rows.groupBy(F.lower("month").alias("month"), "contact").agg(
        *_rates(rows), F.avg("duration").alias("avg_duration")
    )
    return agg.select(
        "month", "contact", "contacts", "subscribed",
        (F.col("subscribed") / F.col("contacts")).alias("rate"), "avg_duration",
    )
