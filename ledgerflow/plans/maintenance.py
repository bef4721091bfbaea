"""Table maintenance: cascading deletes and truncates, merges, resumed loads.

Merges compare the incoming rows with the published table in one full outer
join on the key (both sides hold one row per key), decide per row whether it
is new, changed or untouched, and publish the result as a new version, so a
reader never sees a half-merged table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import mapping as M
from ledgerflow.operators.conform import CUSTOMERS, WAREHOUSE_TABLES, children_of, conform, wall_clock
from ledgerflow.plans.audit import reload_decisions
from ledgerflow.plans.standing import buckets_for, merge_files
from ledgerflow.plans.warehouse import (
    DEFAULT_LOAD_TIME,
    SourceTables,
    WarehouseLoad,
    accepted,
    customer_candidates,
    quarantined,
    run_load,
)
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import Warehouse

# Customers removed by the cascade_delete_customers job when none are given.
DEFAULT_DELETED_IDS = ("C1000007", "C100000000", "C-not-a-customer")


def _counts(wh: Warehouse, tables: Iterable[str]) -> dict[str, int]:
    return {t: wh.read(t).count() for t in tables}


def cascade_delete(wh: Warehouse, table: str, key: str, ids: DataFrame) -> dict[str, int]:
    """Delete rows of ``table`` whose ``key`` is in ``ids``, and their children.

    Children follow each foreign key; a child with a NULL reference stays.
    All changed tables are published together. Returns rows deleted per table.
    """
    doomed = ids.select(F.col(ids.columns[0]).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    before = _counts(wh, [table, *children_of(table)])
    staged = {table: wh.stage(table, wh.read(table).join(doomed, F.col(key) == doomed["_id"], "left_anti"))}
    for child in children_of(table):
        contract = next(c for c in WAREHOUSE_TABLES if c.name == child)
        fk = next(c for c, (p, _) in contract.foreign_keys.items() if p == table)
        rows = wh.read(child)
        staged[child] = wh.stage(child, rows.join(doomed, F.col(fk) == doomed["_id"], "left_anti"))
    wh.publish(staged)
    after = _counts(wh, before)
    return {t: before[t] - after[t] for t in before}


def cascade_truncate(wh: Warehouse, table: str) -> None:
    """Empty ``table`` and, entirely, every table below it (NULL refs too)."""
    targets = [table]
    for t in targets:
        targets.extend(c for c in children_of(t) if c not in targets)
    wh.publish({t: None for t in targets})


def cascade_delete_customers(
    spark: SparkSession, folder: str, deleted_ids: Sequence[str] = DEFAULT_DELETED_IDS
) -> DataFrame:
    """Load customers and transactions, delete given customers with cascade."""
    wh, _ = run_load(spark, folder, ["customers"])
    ids = spark.createDataFrame([(i,) for i in deleted_ids], "customer_id string")
    deleted = cascade_delete(wh, "customers", "customer_id", ids)
    rows = [(t, deleted[t], wh.read(t).count()) for t in ("customers", "transactions")]
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_remaining bigint")


def cascade_truncate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load, then empty customers the way the old refresh did."""
    wh, _ = run_load(spark, folder)
    cascade_truncate(wh, "customers")
    rows = [(c.name, wh.read(c.name).count()) for c in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_remaining bigint")


# ------------------------------------------------------------------ merges


def _same(a: Column, b: Column) -> Column:
    """NULL-safe equality; Spark also treats NaN as equal to NaN."""
    return a.eqNullSafe(b)


def merge_by_key(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    values: Sequence[str],
    load_time: dt.datetime,
    delete_missing: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` (no stamps) into ``current`` (with stamps).

    New keys are inserted stamped ``load_time``; keys in both take the
    incoming values, keep ``created_at`` and get ``updated_at = load_time``
    only when a value changed. Keys only in ``current`` stay unless
    ``delete_missing``.
    """
    stamp = wall_clock(load_time)
    cur = current.select(
        key, *[F.col(v).alias(f"_c_{v}") for v in values], "created_at", "updated_at",
        F.lit(True).alias("_cur"),
    )
    inc = incoming.select(key, *values, F.lit(True).alias("_in"))
    j = cur.join(inc, key, "full_outer")
    has_in = F.col("_in").isNotNull()
    is_cur = F.col("_cur").isNotNull()
    changed = F.lit(False)
    for v in values:
        changed = changed | ~_same(F.col(v), F.col(f"_c_{v}"))
    out = j.select(
        key,
        *[F.when(has_in, F.col(v)).otherwise(F.col(f"_c_{v}")).alias(v) for v in values],
        F.when(is_cur, F.col("created_at")).otherwise(stamp).alias("created_at"),
        F.when(~is_cur, stamp)
        .when(has_in & changed, stamp)
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
        has_in.alias("_incoming"),
    )
    if delete_missing:
        out = out.where(F.col("_incoming"))
    return out.drop("_incoming")


def upsert_customers_into(
    wh: Warehouse, feed: DataFrame, load_time: dt.datetime
) -> DataFrame:
    """Merge the feed's accepted customers into the published customers table."""
    cands = customer_candidates(feed)
    path = wh.stage("_candidates_customers", cands)
    cands = wh.read_staged(path)
    incoming = accepted(cands).select(*M.CUSTOMER_COLUMNS)
    values = [c for c in M.CUSTOMER_COLUMNS if c != "customer_id"]
    merged = merge_by_key(wh.read("customers"), incoming, "customer_id", values, load_time)
    wh.publish(
        {
            "customers": wh.stage("customers", conform(merged, CUSTOMERS, load_time)),
            "quarantine_customers": wh.stage("quarantine_customers", quarantined(cands, "customers", "customer_id")),
        }
    )
    return wh.read("customers")


def upsert_customers(
    spark: SparkSession, folder: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the feed's latest customers into those of ``warehouse``.

    A warehouse without customers, by default a new one, first takes over the
    ``dwh_customers`` table of an earlier load.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "warehouse"))
    if not wh.exists("customers"):
        wh.publish({"customers": wh.stage("customers", T.dwh_customers(spark, folder))})
    return upsert_customers_into(wh, T.bank_feed(spark, folder), load_time)


# ------------------------------------------------------ incremental files


def upsert_transactions(
    spark: SparkSession,
    folder: str,
    cutoff: str = "20240630",
    time1: dt.datetime = dt.datetime(2024, 7, 1),
    time2: dt.datetime = DEFAULT_LOAD_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load files up to ``cutoff`` stamped ``time1``, then merge the rest.

    Files that ``warehouse`` (by default a new one) has loaded before are left out.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "warehouse"))
    feed = T.bank_feed(spark, folder)
    file_day = F.regexp_extract("file_name", r"(\d{8})", 1)
    buckets = buckets_for(spark, folder)
    merge_files(wh, feed.where(file_day <= F.lit(cutoff)), time1, buckets)
    merge_files(wh, feed, time2, buckets)
    return wh.read("transactions")


# ------------------------------------------------------------- resumption


def resume_failed_loads(
    spark: SparkSession, folder: str, reload: bool = True, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decide from the audit history which tables to reload, then reload them.

    They go to ``warehouse``, the one whose load stopped, or to a new one.
    """
    decisions = reload_decisions(T.audit_history(spark, folder))
    if reload:
        tables = [r["table_name"] for r in decisions.where(F.col("reload")).collect()]
        if tables:
            wh = warehouse or Warehouse(spark, run_dir(spark, "warehouse"))
            WarehouseLoad(spark, SourceTables.from_folder(spark, folder), wh).run(tables)
    return decisions
