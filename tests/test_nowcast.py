"""Estimates of days whose late lines are still to come."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.plans.nowcast import late_data_nowcast
from ledgerflow.sources import tables as T


@pytest.mark.parametrize("as_of", [dt.date(2024, 5, 15), dt.date(2024, 10, 1), dt.date(2024, 12, 1)])
def test_late_lines_are_foreseen(spark, data_dir, as_of):
    folder = os.path.join(data_dir, "sf0.1")
    lines = T.bank_feed(spark, folder).where("transactionid IS NOT NULL").select(
        "transactionid", R.parse_short_date("transactiondate").alias("date"), (R.arrival_date("file_name") < F.lit(as_of)).alias("in_time")
    )
    ids = lines.groupBy("date").agg(F.count_distinct("transactionid"), F.count_distinct(F.when(F.col("in_time"), F.col("transactionid"))))
    final = {date: (n, arrived) for date, n, arrived in ids.collect()}
    rows = late_data_nowcast(spark, folder, as_of).collect()
    assert sorted(r["transaction_date"] for r in rows) == [as_of - dt.timedelta(days=d) for d in range(7, 0, -1)]
    assert all(r["arrived"] == final[r["transaction_date"]][1] <= r["expected"] for r in rows)
    missing = sum(final[r["transaction_date"]][0] - r["arrived"] for r in rows)
    error = sum(abs(final[r["transaction_date"]][0] - r["expected"]) for r in rows)
    assert missing >= 300 and error <= 0.4 * missing


def feed(spark, rows):
    return spark.createDataFrame(rows, "transactionid string, transactiondate string, file_name string")


def test_days_without_lines_are_reported(spark, tmp_path):
    feed(spark, []).write.parquet(f"{tmp_path}/bank_transaction_raw.parquet")
    rows = late_data_nowcast(spark, str(tmp_path)).collect()
    assert [(r["arrived"], r["expected"]) for r in rows] == [(0, 0.0)] * 7


def test_copies_and_later_files_add_nothing(spark, tmp_path):
    name = "new_bank_transaction_{}_001.csv".format
    rows = [("T1", "30/9/24", name("20240930"))] * 2 + [
        ("T1", "29/9/24", name("20240930")),  # Another date of the same transaction counts there too.
        ("T2", "30/9/24", name("20241001")), (None, "30/9/24", name("20240930")), ("T3", "x", name("20240930")),
    ]
    feed(spark, rows).write.parquet(f"{tmp_path}/bank_transaction_raw.parquet")
    arrived = {r["transaction_date"].day: r["arrived"] for r in late_data_nowcast(spark, str(tmp_path)).collect()}
    assert arrived == {30: 1, 29: 1, 28: 0, 27: 0, 26: 0, 25: 0, 24: 0}
