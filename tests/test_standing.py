"""Monthly runs into one warehouse against full loads of the same files."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans import feed_profile, standing
from ledgerflow.plans.warehouse import SourceTables, WarehouseLoad
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import Warehouse

from comparison import rows_of

DATA = {
    "customers": ["customer_id", "birth_date", "gender", "location", "account_balance"],
    "transactions": ["transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_amount"],
}


def full_load(spark, folder, feed):
    sources = SourceTables.from_folder(spark, folder)
    sources.feed = lambda: feed
    wh = Warehouse(spark, run_dir(spark, "test-full"))
    WarehouseLoad(spark, sources, wh).run(["customers"])
    return wh


@pytest.fixture(scope="module")
def quarter(spark, data_dir, tmp_path_factory):
    """A folder with the feed's first three months."""
    folder = str(tmp_path_factory.mktemp("quarter"))
    feed = T.bank_feed(spark, f"{data_dir}/sf0.01").where(F.col("file_name") < "new_bank_transaction_202404")
    feed.write.parquet(f"{folder}/{T.BANK_FEED}.parquet")
    return folder


def test_backfill_reports_add_up_to_a_full_load(spark, quarter):
    folder, root = quarter, run_dir(spark, "test-standing")
    report = standing.standing_warehouse_backfill(spark, folder, root, buckets=4).collect()
    for table in DATA:
        own, rows = [r for r in report if r["table_name"] == table], 0
        assert len(own) == len({r["month"] for r in own})
        for r in own:
            rows += r["inserted"] - r["deleted"]
            assert r["rows"] == rows
        assert sum(r["updated"] for r in own)
    want, wh = full_load(spark, folder, T.bank_feed(spark, folder)), Warehouse(spark, root)
    for table, columns in DATA.items():
        assert rows_of(wh.read(table), columns) == rows_of(want.read(table), columns)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merged_files_equal_a_full_load_so_far(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    feed = T.bank_feed(spark, folder)
    # Each part of the files has a writer of its own.
    wh, cut = Warehouse(spark, run_dir(spark, "test-standing")), "new_bank_transaction_20240616"
    for part, until in ((feed.where(F.col("file_name") < cut), cut), (feed, "z")):
        wh = Warehouse(spark, wh.root)
        before = {t: {r[0]: r for r in wh.read(t).collect()} for t in DATA}
        changes = {r["table_name"]: r for r in standing.merge_files(wh, part, dt.datetime(2025, 1, 1), buckets=4).collect()}
        want = full_load(spark, folder, feed.where(F.col("file_name") < until))
        for table, columns in DATA.items():
            assert rows_of(wh.read(table), columns) == rows_of(want.read(table), columns)
            after = {r[0]: r for r in wh.read(table).collect()}
            same = lambda k: str(before[table][k][: len(columns)]) == str(after[k][: len(columns)])
            assert changes[table]["inserted"] == len(after.keys() - before[table].keys())
            assert changes[table]["deleted"] == len(before[table].keys() - after.keys())
            assert changes[table]["updated"] == sum(not same(k) for k in after.keys() & before[table].keys())
            rejected = ["key_value", "file_name", "line_no", "reasons"]
            assert rows_of(wh.read(standing.quarantine(table)), rejected) == rows_of(want.read(f"quarantine_{table}").distinct(), rejected)
    # Files loaded before change nothing.
    again = standing.merge_files(wh, feed, dt.datetime(2026, 1, 1), buckets=4).collect()
    assert all((r["inserted"], r["updated"], r["deleted"]) == (0, 0, 0) for r in again)


def lines(spark, *rows):
    """Made-up feed lines: transaction id, customer id, gender, file."""
    values = [(t, c, "1/2/90", g, "PUNE", "10", "1/3/24", "101010", "5", f, n + 2) for n, (t, c, g, f) in enumerate(rows)]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in T.FEED_TEXT_COLUMNS) + ", file_name string, line_no bigint")


def test_a_small_file_rewrites_few_buckets_and_customers_take_transactions_along(spark):
    wh = Warehouse(spark, run_dir(spark, "test-buckets"))
    first = lines(spark, *[(f"T{n}", f"C{n}", "M", "a") for n in range(300)])
    standing.merge_files(wh, first, dt.datetime(2024, 1, 1), buckets=64)
    before = {t: wh.parts(t) for t in DATA}
    # C5's latest line has a gender that no rule accepts.
    standing.merge_files(wh, lines(spark, ("N1", "C5", "X", "b")), dt.datetime(2024, 2, 1))
    moved = {t: {p for p in {**before[t], **wh.parts(t)} if before[t].get(p) != wh.parts(t).get(p)} for t in DATA}
    assert len(moved["customers"]) == 1 and 1 <= len(moved["transactions"]) <= 2
    assert {r[0] for r in wh.read("transactions").where("customer_id = 'C5'").collect()} == set() and wh.read("customers").count() == 299
    standing.merge_files(wh, lines(spark, ("N2", "C5", "F", "c")), dt.datetime(2024, 3, 1))
    assert {r[0] for r in wh.read("transactions").where("customer_id = 'C5'").collect()} == {"T5", "N1", "N2"}


def test_a_run_leaves_stored_rows_alone_until_replaced_ones_outnumber_them(spark):
    wh = Warehouse(spark, run_dir(spark, "test-versions"))
    # Made-up lines: every file has lines of each customer, whose gender no rule accepts in the third.
    files = [lines(spark, *[(f"T{n % 30}-{n // 30 * k}", f"C{n % 30}", g, f"f{k}") for n in range(60)]) for k, g in enumerate("MFXF", 1)]
    stored = []
    for k, part in enumerate(files, 1):
        standing.merge_files(wh, part, dt.datetime(2024, k, 1), buckets=4)
        stored.append({t: wh.parts(t) for t in DATA})
    want = full_load(spark, "unused", reduce(DataFrame.unionByName, files))
    for table, columns in DATA.items():
        assert rows_of(wh.read(table), columns) == rows_of(want.read(table), columns)
    for table in DATA:
        assert stored[0][table].items() < stored[1][table].items()
    assert len(stored[-1]["customers"]) == 1
    plan = wh.read("transactions")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_sweep_leaves_what_manifests_name_and_what_others_wrote(spark):
    wh = Warehouse(spark, run_dir(spark, "test-sweep"))
    earlier = Warehouse(spark, wh.root)
    earlier.publish({"t": earlier.stage("t", spark.range(1))})
    reader = None
    for n in range(2, 12):
        wh.publish({"t": wh.stage("t", spark.range(n))})
        if reader is not None:
            wh.sweep()
            assert reader.count() == n - 1  # A reader of the version before isn't cut off.
        reader = wh.read("t")
    assert reader.count() == 11 and len(wh._subfolders(f"{wh.root}/tables/t", "")) == 3
    assert len(wh.unnamed()) == 2 and earlier.sweep(keep=1) == 0


def test_running_profile_reads_no_month_twice(spark, quarter):
    wh = Warehouse(spark, run_dir(spark, "test-profile"))
    report = sorted(feed_profile.incremental_feed_profile(spark, quarter, wh).collect())
    rows = T.bank_feed(spark, quarter).toPandas()
    month = rows["file_name"].str.extract(r"(\d{6})")[0]
    assert len(report) == 9 * month.nunique() == 27
    for r in report:
        own, so_far = (rows[chosen][r["column_name"]] for chosen in (month == f"{r['month']:%Y%m}", month <= f"{r['month']:%Y%m}"))
        assert (r["rows"], r["null_rows"]) == (len(own), own.isna().sum())
        assert abs(r["distinct_values"] - own.nunique()) <= 0.05 * own.nunique()
        assert abs(r["distinct_so_far"] - so_far.nunique()) <= 0.05 * so_far.nunique()
    # A month again changes nothing; one without values counts none.
    names = T.files_by_month(T.bank_feed(spark, quarter))
    first = min(names)
    feed_profile.profile_month(wh, T.bank_feed(spark, quarter).where(F.col("file_name").isin(names[first])), first)
    assert sorted(feed_profile.profile_report(wh).collect()) == report
    feed_profile.profile_month(wh, lines(spark).limit(0), dt.date(2024, 4, 1))
    assert {(r["rows"], r["distinct_values"]) for r in feed_profile.profile_report(wh).where("month = '2024-04-01'").collect()} == {(0, 0)}


def test_counts_come_from_the_write(spark):
    wh = Warehouse(spark, run_dir(spark, "test-counts"))
    for n in (0, 7):
        path, rows = wh.stage_counted("t", spark.range(20).where(F.col("id") < n))
        assert rows == n == wh.read_staged(path).count()
    assert wh.stage_counted("t", spark.createDataFrame([], "a int"))[1] == 0
