"""Models over the warehouse data, trained and scored with Spark ML.

* ``deposit_subscription_model``: a gradient-boosted tree classifier that
  predicts which campaign contacts subscribe to a term deposit. Categorical
  columns are indexed with an "unknown" bucket and numeric NULLs imputed, so
  no row is dropped. The fitted pipeline is saved and the held-out area
  under the ROC curve is written next to it.
* ``customer_segments_kmeans``: k-means over scaled recency, frequency and
  log spend of each customer.
* ``customer_churn_model``: a logistic regression on past activity that
  predicts which customers stop transacting.
* ``transaction_amount_anomalies``: per-customer robust profiles (median and
  median absolute deviation of log amount, usual hours) learnt with
  ``percentile_approx`` in two grouped passes, then each transaction scored
  against its own customer's profile.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.operators import mapping as M
from ledgerflow.plans.campaign import with_lookup_labels
from ledgerflow.plans.reports import DEFAULT_AS_OF, customer_spend_summary
from ledgerflow.plans.warehouse import latest_transactions, without_rejected
from ledgerflow.session import materialize, run_dir
from ledgerflow.sources import tables as T

log = logging.getLogger(__name__)

SEED = 42
HOLDOUT_MODULUS = 5  # rows with loan_data_id % 5 == 0 are held out for scoring

CATEGORICAL = ["job", "contact", "month_lc", "previous_campaign_outcome", "marital_status", "education_status"]
NUMERIC = [
    "age", "balance", "day", "duration", "campaign",
    "days_since_last_campaign", "previous_campaign_contacts",
]
BOOLEAN = ["default", "housing", "loan"]


def campaign_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = M.clean_campaign(T.campaign(spark, folder))
    rows = with_lookup_labels(rows, T.marital_status(spark, folder), T.education_status(spark, folder))
    rows = rows.withColumn("month_lc", F.lower("month"))
    for b in BOOLEAN:
        rows = rows.withColumn(f"{b}_n", F.col(b).cast("double"))
    for n in NUMERIC:
        rows = rows.withColumn(f"{n}_d", F.col(n).cast("double"))
    for c in CATEGORICAL:
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit("<null>")))
    return rows.withColumn("label", F.col("subscribed_deposit").cast("double"))


def fit_subscription_model(train: DataFrame) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    indexers = Pipeline(stages=indexers).fit(train).stages
    # A tree needs a bin for each value of its widest column and one for unseen values.
    bins = max(64, 1 + max(len(i.labels) for i in indexers))
    numeric = [f"{n}_d" for n in NUMERIC] + [f"{b}_n" for b in BOOLEAN]
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_i" for c in CATEGORICAL] + [f"{c}_f" for c in numeric],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=SEED, maxBins=bins)
    return Pipeline(stages=[*indexers, imputer, assembler, gbt]).fit(train)


def deposit_subscription_model(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Fit on non-held-out contacts, save the model, score the held-out ones."""
    data = campaign_features(spark, folder)
    held = F.pmod(F.col("loan_data_id"), F.lit(HOLDOUT_MODULUS)) == 0
    train = data.where(~held & F.col("label").isNotNull())
    test = data.where(held)
    model = fit_subscription_model(train)
    out_dir = model_dir or run_dir(spark, "models")
    model.write().save(f"{out_dir}/deposit_subscription")
    scored = model.transform(test).select(
        "loan_data_id", "label", vector_to_array("probability")[1].alias("probability")
    )
    labelled = scored.where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    metrics = spark.createDataFrame([("held_out_auc", float(auc))], "metric string, value double")
    metrics.coalesce(1).write.json(f"{out_dir}/deposit_subscription_metrics")
    log.info("deposit subscription model: held-out AUC %.4f", auc)
    return scored.select("loan_data_id", "probability")


def customer_segments_kmeans(
    spark: SparkSession, folder: str, k: int = 4, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Behavioural segments from recency, frequency and spend."""
    summary = customer_spend_summary(spark, folder).where(F.col("last_date").isNotNull())
    feats = summary.select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_date").cast("double").alias("recency_days"),
        F.col("transactions").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.col("total_amount"), F.lit(0.0))).alias("log_spend"),
        F.col("total_amount").alias("monetary"),
    )
    feats = materialize(feats, "segment_features")  # scaling, clustering and scoring read it
    assembler = VectorAssembler(inputCols=["recency_days", "frequency", "log_spend"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


# Robust z-score above which an amount is unusual for its customer.
ANOMALY_Z = 3.5
# Scale turning a median absolute deviation into a standard deviation.
MAD_SCALE = 1.4826


def amount_profiles(tx: DataFrame) -> DataFrame:
    """Usual amounts and hours of each customer.

    ``tx`` holds customer_id, log_amount and hour. Returns per customer: rows,
    the median (centre) of log_amount, the median distance from it (deviation)
    and hour_rows, an array of row counts for hours 0 to 23. The deviation takes
    a second grouped pass, as it needs the median beside every row.
    """
    profiles = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("log_amount", 0.5, 10_000).alias("centre"),
        F.array(*[F.count_if(F.col("hour") == h) for h in range(24)]).alias("hour_rows"),
    )
    distance = F.abs(F.col("log_amount") - F.col("centre"))
    deviations = tx.join(profiles.select("customer_id", "centre"), "customer_id").groupBy("customer_id").agg(
        F.percentile_approx(distance, 0.5, 10_000).alias("deviation")
    )
    return profiles.join(deviations, "customer_id")


def transaction_amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose amount or hour is unusual for their own customer.

    Rejected customers are left out of the profiles, so scoring joins each
    transaction once, and as nothing is grouped afterwards a hot customer's rows can
    be split over tasks.
    """
    feed = T.bank_feed(spark, folder)
    amount = F.col("transaction_amount")
    tx = latest_transactions(feed).where(F.col("customer_id").isNotNull() & amount.isNotNull() & ~F.isnan(amount))
    tx = tx.withColumn("log_amount", F.signum(amount) * F.log1p(F.abs(amount))).withColumn(
        "hour", F.substring("transaction_time", 1, 2).cast("int")
    )
    tx = materialize(tx, "amounts")  # both passes and scoring read it
    scored = tx.join(without_rejected(amount_profiles(tx), feed), "customer_id")
    z = (F.col("log_amount") - F.col("centre")) / F.greatest(F.col("deviation") * MAD_SCALE, F.lit(0.05))
    # An hour the customer used in under 1% of their transactions is rare.
    rare_hour = F.coalesce(F.get("hour_rows", F.col("hour")) < F.col("rows") * 0.01, F.lit(False))
    out = scored.select(
        "transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_amount",
        z.alias("amount_z"), rare_hour.alias("rare_hour"),
        ((F.abs(z) > ANOMALY_Z) & (F.col("rows") >= 10)).alias("unusual_amount"),
    )
    return out.where(F.col("unusual_amount") | (F.col("rare_hour") & (F.abs(F.col("amount_z")) > 2)))


# A customer has churned at a day if none of the following days has a transaction.
CHURN_DAYS = 90
CHURN_FEATURES = ["log_recency", "log_tenure", "log_lines", "log_days", "log_last_30", "log_last_90", "pace"]


def activity_before(lines: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each customer at ``day``: only earlier lines in earlier files."""
    seen = lines.where((F.col("date") < F.lit(day)) & (F.col("arrival") < F.lit(day)))
    # One row per customer and day first, so a hot customer costs few rows.
    days = seen.groupBy("customer_id", "date").agg(F.count(F.lit(1)).alias("n"))
    age = F.datediff(F.lit(day), "date")
    known = days.groupBy("customer_id").agg(
        F.log1p(F.min(age)).alias("log_recency"),
        F.log1p(F.max(age)).alias("log_tenure"),
        F.log1p(F.sum("n")).alias("log_lines"),
        F.log1p(F.count(F.lit(1))).alias("log_days"),
        F.log1p(F.count_if(age <= 30)).alias("log_last_30"),
        F.log1p(F.count_if(age <= 90)).alias("log_last_90"),
    )
    return known.withColumn("pace", F.col("log_days") - F.col("log_tenure"))


def with_churn(known: DataFrame, lines: DataFrame, day: dt.date) -> DataFrame:
    """``known`` customers with ``label`` 1 where no line is dated in the days from ``day`` on."""
    after = F.datediff("date", F.lit(day))
    active = lines.where((after >= 0) & (after < CHURN_DAYS)).select("customer_id").distinct()
    joined = known.join(active.withColumn("_active", F.lit(True)), "customer_id", "left")
    return joined.withColumn("label", F.col("_active").isNull().cast("double")).drop("_active")


def customer_churn_model(
    spark: SparkSession,
    folder: str,
    train_date: dt.date = dt.date(2024, 7, 1),
    score_date: dt.date = dt.date(2024, 10, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Probability that each customer known at ``score_date`` stops transacting.

    Fitted on the customers known at ``train_date`` with what files before
    ``score_date`` show of their next ``CHURN_DAYS`` days. The model is saved, and
    beside it the area under the ROC curve against the churn seen in all files.
    """
    lines = T.bank_feed(spark, folder, spread=True).select(
        F.col("customerid").alias("customer_id"),
        R.parse_short_date("transactiondate").alias("date"),
        R.arrival_date("file_name").alias("arrival"),
    )
    lines = materialize(lines.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull()), "churn_lines")
    train = with_churn(activity_before(lines, train_date), lines.where(F.col("arrival") < F.lit(score_date)), train_date)
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    regression = LogisticRegression(family="binomial", regParam=0.01)
    model = Pipeline(stages=[assembler, regression]).fit(train)
    out_dir = model_dir or run_dir(spark, "models")
    model.write().save(f"{out_dir}/customer_churn")
    # Stored before scoring: Spark would else put the model's functions into the tasks that
    # aggregate, which can then fail to be sent to the executors.
    known = materialize(activity_before(lines, score_date), "churn_features")
    scored = model.transform(known).select("customer_id", vector_to_array("probability")[1].alias("probability"))
    scored = materialize(scored, "churn_scores")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(with_churn(scored, lines, score_date))
    metrics = spark.createDataFrame([("auc_at_score_date", float(auc))], "metric string, value double")
    metrics.coalesce(1).write.json(f"{out_dir}/customer_churn_metrics")
    log.info("customer churn model: AUC %.4f", auc)
    return scored


def held_out_auc(model_dir: str, spark: SparkSession) -> float:
    """Read back the recorded held-out AUC of a saved subscription model."""
    row = spark.read.json(f"{model_dir}/deposit_subscription_metrics").first()
    return float(row["value"])
