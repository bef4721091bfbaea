"""Full-refresh runs: idempotent reruns, failures that keep old tables,
audit events, generated keys and cascades."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.keys import assign_serial, with_dense_index
from ledgerflow.plans import maintenance as MT
from ledgerflow.plans.warehouse import SourceTables, WarehouseLoad, customer_quarantine_report, run_load, transaction_candidates
from ledgerflow.session import run_dir
from ledgerflow.sources.warehouse import Warehouse

from comparison import rows_of

LOAD_TIME = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, small):
    wh = Warehouse(spark, run_dir(spark, "test-warehouse"))
    WarehouseLoad(spark, SourceTables.from_folder(spark, small), wh, LOAD_TIME).run()
    return wh


def test_run_writes_twelve_events_in_order(loaded):
    events = loaded.read_audit().orderBy("etl_date").collect()
    assert len(events) == 12
    assert {e["status"] for e in events} == {"success"}
    assert len({e["log_id"] for e in events}) == 12
    assert [e["process"] for e in events] == ["extraction"] * 4 + ["transformation"] * 3 + ["load"] * 5


def test_tables_hold_one_row_per_key(loaded):
    for table, key in (("customers", "customer_id"), ("transactions", "transaction_id")):
        df = loaded.read(table)
        assert df.count() == df.select(key).distinct().count()
        assert df.where(F.col(key).isNull()).count() == 0


def test_rerun_gives_identical_tables(spark, small, loaded):
    wh2, _ = run_load(spark, small, load_time=LOAD_TIME)
    for table in ("customers", "transactions", "marketing_campaign_deposit", "education_status"):
        assert rows_of(wh2.read(table)) == rows_of(loaded.read(table))


def test_failed_step_keeps_previous_tables(spark, small):
    wh, _ = run_load(spark, small, ["education_status"], load_time=LOAD_TIME)
    before = rows_of(wh.read("education_status"))

    def broken():
        raise RuntimeError("source unavailable password=hunter2")  # made-up secret for the test

    sources = SourceTables.from_folder(spark, small)
    sources.education = broken
    with pytest.raises(RuntimeError):
        WarehouseLoad(spark, sources, wh, LOAD_TIME).run(["education_status"])
    assert rows_of(wh.read("education_status")) == before
    failed = wh.read_audit().where(F.col("status") == "failed").collect()
    assert len(failed) == 1
    assert "hunter2" not in failed[0]["error_msg"]


def test_cascade_delete_keeps_null_customer_rows(spark, loaded):
    wh = Warehouse(spark, run_dir(spark, "test-cascade"))
    wh.publish({t: wh.stage(t, loaded.read(t)) for t in ("customers", "transactions")})
    victim = loaded.read("customers").first()["customer_id"]
    null_refs = wh.read("transactions").where(F.col("customer_id").isNull()).count()
    ids = spark.createDataFrame([(victim,), ("nobody",)], "customer_id string")
    MT.cascade_delete(wh, "customers", "customer_id", ids)
    assert wh.read("customers").where(F.col("customer_id") == victim).count() == 0
    assert wh.read("transactions").where(F.col("customer_id") == victim).count() == 0
    assert wh.read("transactions").where(F.col("customer_id").isNull()).count() == null_refs


def test_serial_keys_are_dense_and_restart(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("id * 3 AS v")
    for _ in range(2):
        keys = sorted(r[0] for r in assign_serial(df, "k").select("k").collect())
        assert keys == list(range(1, 1001))


def test_dense_index_follows_order(spark):
    df = spark.createDataFrame([(5,), (1,), (3,), (2,)], "v int").repartition(3)
    got = sorted((r["v"], r["p"]) for r in with_dense_index(df, "p", [F.col("v").asc()]).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (5, 4)]


def test_merge_stamps_only_changed_rows(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    cur = spark.createDataFrame(
        [("a", 1.0, t0, t0), ("b", float("nan"), t0, t0), ("c", 3.0, t0, t0)],
        "k string, v double, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    inc = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", 4.0), ("d", 5.0)], "k string, v double")
    got = {r["k"]: (r["created_at"], r["updated_at"]) for r in MT.merge_by_key(cur, inc, "k", ["v"], t1).collect()}
    assert got == {"a": (t0, t0), "b": (t0, t0), "c": (t0, t1), "d": (t1, t1)}


def test_subscription_model_ranks_held_out_contacts(spark, data_dir):
    from ledgerflow.plans.models import deposit_subscription_model, held_out_auc

    folder = os.path.join(data_dir, "sf0.01")
    out = run_dir(spark, "test-model")
    scored = deposit_subscription_model(spark, folder, model_dir=out)
    probs = [r["probability"] for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    assert held_out_auc(out, spark) >= 0.75


def test_incremental_files_equal_a_full_load(spark, small):
    cols = ["transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_amount"]
    t1, t2 = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)
    merged = MT.upsert_transactions(spark, small, cutoff="20240630", time1=t1, time2=t2)
    full, _ = run_load(spark, small, ["customers"], load_time=LOAD_TIME)
    assert rows_of(merged, cols) == rows_of(full.read("transactions"), cols)
    stamps = {(r["created_at"], r["updated_at"]) for r in merged.collect()}
    assert stamps <= {(t1, t1), (t1, t2), (t2, t2)}


def test_customer_upsert_keeps_untouched_rows(spark, small):
    from ledgerflow.sources import tables as T

    merged = MT.upsert_customers(spark, small)
    before = {r["customer_id"]: r for r in T.dwh_customers(spark, small).collect()}
    after = {r["customer_id"]: r for r in merged.collect()}
    assert set(before) <= set(after)
    fed = {r[0] for r in T.bank_feed(spark, small).select("customerid").distinct().collect()}
    for cid, row in before.items():
        if cid not in fed:
            assert after[cid] == row


@pytest.mark.parametrize("lookup", ["education_status", "marital_status"])
def test_refreshing_one_lookup_keeps_the_campaign_whole(spark, small, loaded, lookup):
    want = rows_of(loaded.read("marketing_campaign_deposit"))
    fresh, _ = run_load(spark, small, [lookup], load_time=LOAD_TIME)
    assert rows_of(fresh.read("marketing_campaign_deposit")) == want


def test_resumed_loads_go_to_the_given_warehouse(spark, small, loaded):
    wh, _ = run_load(spark, small, ["education_status"], load_time=LOAD_TIME)
    decisions = MT.resume_failed_loads(spark, small, warehouse=wh).collect()
    for r in decisions:
        if r["reload"]:
            assert rows_of(wh.read(r["table_name"])) == rows_of(loaded.read(r["table_name"]))


def test_failed_publish_is_one_failed_event(spark, small):
    wh = Warehouse(spark, run_dir(spark, "test-publish"))

    def broken(staged):
        raise OSError("disk full")

    wh.publish = broken
    with pytest.raises(OSError):
        WarehouseLoad(spark, SourceTables.from_folder(spark, small), wh, LOAD_TIME).run(["education_status"])
    assert wh.read_audit().where(F.col("status") == "failed").count() == 1
    assert not wh.exists("education_status")


def test_empty_and_unfinished_manifests_do_not_block(spark):
    wh = Warehouse(spark, run_dir(spark, "test-manifests"))
    wh.publish(parts={})
    wh.publish({"t": wh.stage("t", spark.range(3))})
    # What a crash while writing a manifest leaves: a folder without its success mark.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{wh.manifest_root}/version=3")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    again = Warehouse(spark, wh.root)
    assert again.version() == 2 and again.read("t").count() == 3
    assert again.publish({"t": again.stage("t", spark.range(5))}) == 4
    assert Warehouse(spark, wh.root).read("t").count() == 5


def test_stamps_do_not_depend_on_zones(spark):
    from ledgerflow.operators.conform import wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        text = spark.range(1).select(wall_clock(LOAD_TIME).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2025-01-01 00:00:00"


def test_scrubbed_messages_keep_addresses(spark):
    from ledgerflow.plans.audit import scrub_credentials, scrub_text

    cases = {  # made-up secrets for the test
        "at //db:5432/x?user=u&password=p@ss now": "at //db:5432/x?user=u&password=*** now",
        "pg://bob:p@ss@db:5432/x": "pg://bob:***@db:5432/x",
        "pg://bob:s3@db/x?mail=a@b": "pg://bob:***@db/x?mail=a@b",
        "pg://db:5432/x?mail=a@b": "pg://db:5432/x?mail=a@b",
    }
    assert [scrub_text(t) for t in cases] == list(cases.values())
    df = spark.createDataFrame([(t, w) for t, w in cases.items()], "t string, w string")
    assert df.where(scrub_credentials("t") != F.col("w")).count() == 0


@pytest.mark.parametrize("split", ["128m", "1k"])
def test_drop_file_lines_are_numbered_across_splits(spark, tmp_path, split):
    from ledgerflow.sources.csv_feed import FEED_HEADERS, read_drop_files

    headers = list(FEED_HEADERS.values())
    for k, order in enumerate((headers, headers[::-1])):
        # Made-up lines; the third is empty and lines 5 and 6 are copies.
        lines = ["" if n == 3 else ",".join(f'"{h}, {max(n, 6) if n == 5 else n}"' if h == "CustLocation" else "" for h in order) for n in range(2, 400)]
        (tmp_path / f"day{k}.csv").write_text("\n".join([",".join(order), *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = read_drop_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = sorted((r["file_name"], r["line_no"], r["custlocation"]) for r in rows)
    numbers = [n for n in range(2, 400) if n != 3]
    assert found == [(f"day{k}.csv", n, f"CustLocation, {6 if n == 5 else n}") for k in (0, 1) for n in numbers]
    assert all(r["transactionid"] is None for r in rows)


def test_customer_rejected_by_a_later_batch_leaves_the_table(spark):
    from ledgerflow.sources.tables import FEED_TEXT_COLUMNS
    from ledgerflow.streaming.feed_stream import append_customer_batch, fold_customers

    schema = ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS) + ", file_name string, line_no bigint"

    def batch(gender, file_name):
        line = ("T1", "C1", "1/2/90", gender, "PUNE", "10.5", "1/3/24", "101010", "5", file_name, 1)
        return spark.createDataFrame([line], schema)

    wh = Warehouse(spark, run_dir(spark, "test-rejected"))
    append_customer_batch(wh, batch("M", "a.csv"), 0)
    fold_customers(wh)
    assert [r["customer_id"] for r in wh.read("customers").collect()] == ["C1"]
    append_customer_batch(wh, batch("X", "b.csv"), 1)
    fold_customers(wh)
    assert wh.read("customers").count() == 0


def test_stream_batches_append_without_reading_the_table(spark):
    from ledgerflow.sources.tables import FEED_TEXT_COLUMNS
    from ledgerflow.streaming.feed_stream import append_transaction_batch, fold_transactions

    schema = ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS) + ", file_name string, line_no bigint"

    def batch(*lines):  # made-up lines: id, amount, file
        rest = ("C1", "1/2/90", "M", "PUNE", "10.5", "1/3/24", "101010")
        return spark.createDataFrame([(t, *rest, amount, name, n) for n, (t, amount, name) in enumerate(lines)], schema)

    def amounts():
        return {r["transaction_id"]: r["transaction_amount"] for r in wh.read("transactions").collect()}

    wh = Warehouse(spark, run_dir(spark, "test-append"))
    second = batch(("T1", "3", "b.csv"), (None, "9", "b.csv"))
    append_transaction_batch(wh, batch(("T1", "1", "a.csv"), ("T1", "2", "a.csv"), ("T2", "5", "a.csv")), 0)
    append_transaction_batch(wh, second, 1)
    wh.read = lambda table: pytest.fail(f"a batch read {table}")
    append_transaction_batch(wh, second, 1)  # replayed after a crash
    del wh.read
    fold_transactions(wh)
    assert amounts() == {"T1": 3.0, "T2": 5.0} and wh.read("quarantine_transactions").count() == 1
    # A later run goes on from the folded lines; an older file does not win.
    append_transaction_batch(wh, batch(("T1", "7", "a2.csv"), ("T2", "6", "c.csv")), 2)
    fold_transactions(wh)
    assert amounts() == {"T1": 3.0, "T2": 6.0} and wh.read("quarantine_transactions").count() == 1


def test_quarantine_report_counts_what_a_load_sets_aside(spark, small, loaded):
    want = {}
    for table in ("customers", "transactions", "marketing_campaign_deposit"):
        for r in loaded.read(f"quarantine_{table}").collect():
            for reason in r["reasons"]:
                want[r["table_name"], reason] = want.get((r["table_name"], reason), 0) + 1
    wh = Warehouse(spark, run_dir(spark, "test-report"))
    for load_time in (LOAD_TIME, LOAD_TIME.replace(year=2026), LOAD_TIME):
        report = customer_quarantine_report(spark, small, load_time, wh).collect()
        assert {(r["table_name"], r["reason"]): r["rows"] for r in report} == want
        assert {r["load_time"] for r in report} == {load_time}
    assert want and wh.read("quarantine_report").count() == 2 * len(want)


def test_upserts_go_on_in_a_standing_warehouse(spark, small):
    wh = Warehouse(spark, run_dir(spark, "test-standing"))
    first = rows_of(MT.upsert_customers(spark, small, LOAD_TIME, wh))
    # The same lines again change nothing, stamps included.
    again = MT.upsert_customers(spark, small, LOAD_TIME.replace(year=2026), Warehouse(spark, wh.root))
    assert first and rows_of(again) == first

    wh = Warehouse(spark, run_dir(spark, "test-standing"))
    first = rows_of(MT.upsert_transactions(spark, small, warehouse=wh))
    later = LOAD_TIME.replace(year=2026)
    again = MT.upsert_transactions(spark, small, time1=later, time2=later, warehouse=Warehouse(spark, wh.root))
    assert first and rows_of(again) == first


def test_customers_set_aside_reject_what_missing_customers_reject(spark):
    lines = spark.createDataFrame([("T1", "C1"), ("T2", "C2"), ("T3", None), (None, "C2")], "transaction_id string, customer_id string")
    known, aside = (spark.createDataFrame([(c,)], "customer_id string") for c in ("C1", "C2"))
    flagged = [
        sorted(((r["transaction_id"], r["reasons"]) for r in transaction_candidates(lines, customers, accepted).collect()), key=str)
        for customers, accepted in ((known, True), (aside, False))
    ]
    assert flagged[0] == flagged[1] == [("T1", []), ("T2", ["unknown_customer"]), ("T3", []), (None, ["missing_transaction_id"])]
