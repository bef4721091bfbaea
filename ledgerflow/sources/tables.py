"""Typed access to the project's input tables stored as Parquet.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan, so callers select
only what they use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BANK_FEED = "bank_transaction_raw"
CAMPAIGN = "marketing_campaign_deposit"
EDUCATION = "education_status"
MARITAL = "marital_status"
DWH_CUSTOMERS = "dwh_customers"
AUDIT_HISTORY = "etl_log_history"

# The six inputs of the banking warehouse, in profile order.
INPUT_TABLES = (BANK_FEED, CAMPAIGN, EDUCATION, MARITAL, DWH_CUSTOMERS, AUDIT_HISTORY)

# The nine text columns of the CSV feed, under their table names.
FEED_TEXT_COLUMNS = (
    "transactionid",
    "customerid",
    "customerdob",
    "custgender",
    "custlocation",
    "custaccountbalance",
    "transactiondate",
    "transactiontime",
    "transactionamount_inr",
)
# Columns that identify one physical line of a drop file.
LINE_KEY = ("file_name", "line_no")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def folder_contents(spark: SparkSession, path: str):
    """Hadoop's summary of a file or folder, with the number and length of its files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath)


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Lazily read one input table from ``folder``.

    ``spread``: for jobs that run CPU-heavy cleansing on every row before
    their first shuffle. A file with fewer splits (row groups) than the
    cluster has cores would run that work on a few cores only, so such a
    scan is spread round-robin over all cores. Large tables have many splits
    and are left as scanned, and jobs that aggregate first never spread, so
    no shuffle is added where it does not pay.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


# Stored bytes of a table whose rows one task sorts. They take some thirty times that in memory.
TASK_BYTES = 4 << 20


def sorting_tasks(spark: SparkSession, folder: str, name: str) -> int:
    """Tasks to sort a whole table in, so that the memory of one doesn't grow with the table."""
    size = folder_contents(spark, table_path(folder, name)).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def bank_feed(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    return read_table(spark, folder, BANK_FEED, spread)


def files_by_month(feed: DataFrame) -> dict[dt.date, list[str]]:
    """The names of the feed's drop files by the month of their date, in order."""
    month = F.trunc(F.to_date(F.regexp_extract("file_name", r"(\d{8})", 1), "yyyyMMdd"), "month")
    files: dict[dt.date, list[str]] = {}
    for r in feed.select("file_name").distinct().select(month.alias("month"), "file_name").collect():
        files.setdefault(r["month"], []).append(r["file_name"])
    return dict(sorted(files.items()))


def campaign(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CAMPAIGN)


def education_status(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EDUCATION)


def marital_status(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARITAL)


def dwh_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DWH_CUSTOMERS)


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUDIT_HISTORY)
