"""Erased customers are in no table, no older version and no later load."""

import glob
import os

from pyspark.sql import functions as F

from ledgerflow.plans.erasure import LOADED, STORED, customer_erasure_run, erase_customers, lines_without, load_from_stored_feed
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import Warehouse


def test_lines_without_a_customer_go_with_their_transaction(spark):
    rows = [("C1", "T1"), (None, "T1"), (None, None), ("C1", None), ("C2", "T1"), ("c1", "T2"), (None, "T2"), (None, "T2")]
    feed = spark.createDataFrame(rows, "customerid string, transactionid string")
    left = lines_without(feed, spark.createDataFrame([("C1",)], "customerid string")).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(None, None), ("C2", "T1"), ("c1", "T2"), (None, "T2"), (None, "T2")], key=repr)


def test_no_trace_is_left_in_the_warehouse(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, run_dir(spark, "test-erasure"))
    wh.publish({t: wh.stage(t, T.read_table(spark, folder, t)) for t in STORED})
    load_from_stored_feed(wh)
    busiest = wh.read("transactions").groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    set_aside = wh.read("quarantine_customers").where("key_value IS NOT NULL").first()["key_value"]
    ids = [busiest, set_aside, "C-nobody"]
    before = {t: wh.read(t).count() for t in (*STORED, *LOADED)}

    report = {r["table_name"]: (r["rows_removed"], r["rows_remaining"]) for r in erase_customers(wh, ids).collect()}
    assert {t: sum(n) for t, n in report.items()} == before
    assert report["customers"][0] == 1 and report["transactions"][0] > 0 and report[T.BANK_FEED][0] > report["transactions"][0]
    for path in glob.glob(f"{wh.root}/tables/*/*"):
        rows = spark.read.parquet(path)
        named = [c for c in ("customerid", "customer_id", "key_value") if c in rows.columns]
        assert named and all(rows.where(F.col(c).isin(ids)).count() == 0 for c in named)

    load_from_stored_feed(wh)
    assert {t: wh.read(t).count() for t in LOADED} == {t: report[t][1] for t in LOADED}
    assert all(r["rows_removed"] == 0 for r in erase_customers(wh, ids).collect())


def test_unknown_customers_remove_nothing(spark, data_dir):
    rows = customer_erasure_run(spark, os.path.join(data_dir, "sf0.001"), ["C-nobody"]).collect()
    assert [r["table_name"] for r in rows] == [*STORED, *LOADED] and all(r["rows_removed"] == 0 for r in rows)


def test_only_lines_without_a_customer_meet_the_erased_transactions(spark):
    # Made-up lines: T2 of the erased C1 is repeated without its customer.
    rows = [("T1", "C1", 1), ("T2", "C1", 2), ("T2", None, 3), ("T3", None, 4), (None, None, 5), ("T2", "C2", 6), ("T2", "C2", 6)]
    feed = spark.createDataFrame(rows, "transactionid string, customerid string, line_no int")
    left = lines_without(feed, spark.createDataFrame([("C1",), ("C9",)], "customerid string"))
    assert sorted(r["line_no"] for r in left.collect()) == [4, 5, 6, 6]
    assert "hashpartitioning(customerid" not in left._jdf.queryExecution().executedPlan().toString()
