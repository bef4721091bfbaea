"""Alerts on repeated load failures, over made-up audit events."""

import datetime as dt

from ledgerflow.operators.conform import ETL_LOG
from ledgerflow.session import run_dir
from ledgerflow.streaming.feed_stream import failure_alerts


def test_windows_start_at_midnight_in_any_zone(spark):
    def event(i, status, *time):
        return (str(i), "warehouse", "load", status, "csv", "customers", dt.datetime(2025, 3, *time), None)

    base = run_dir(spark, "test-alerts")
    log = [event(1, "failed", 1, 0, 10), event(2, "failed", 1, 23, 50), event(3, "failed", 2, 0, 5), event(4, "success", 2, 9, 0)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.createDataFrame(log, ETL_LOG.schema).write.parquet(f"{base}/log")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = failure_alerts(spark, f"{base}/log", f"{base}/out", f"{base}/checkpoint").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("customers", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2), 2)]


def test_each_day_is_alerted_once_when_it_closes(spark):
    def log(*times):
        events = [(str(t), "warehouse", "load", "failed", "csv", "customers", dt.datetime(2025, 3, *t), None) for t in times]
        spark.createDataFrame(events, ETL_LOG.schema).coalesce(1).write.mode("append").parquet(f"{base}/log")

    def alerted(day, hour):
        now = dt.datetime(2025, 3, day, hour)
        return sorted(r["window_start"].day for r in failure_alerts(spark, f"{base}/log", f"{base}/out", f"{base}/checkpoint", now=now).collect())

    base = run_dir(spark, "test-alerts")
    log((1, 8), (1, 9), (2, 8))
    assert alerted(2, 12) == []  # The first day isn't closed: events may be up to a day late.
    log((2, 13), (1, 23))
    assert alerted(3, 12) == [1]
    assert alerted(4, 1) == [1, 2]
    assert alerted(9, 1) == [1, 2]
