"""Erasure of customers who demand it, from all that a warehouse stores."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.warehouse import DEFAULT_LOAD_TIME, SourceTables, WarehouseLoad
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_ERASED_IDS = ("C1000007", "C100000000")
# The stored inputs and the tables loaded from them, which all hold customers.
STORED = (T.BANK_FEED, T.DWH_CUSTOMERS)
LOADED = ("customers", "transactions")


def load_from_stored_feed(wh: Warehouse, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> None:
    """Fully refresh customers and transactions from the feed that ``wh`` itself stores."""
    feed_only = SourceTables(feed=lambda: wh.read(T.BANK_FEED))
    WarehouseLoad(wh.spark, feed_only, wh, load_time).run(["customers"])


def lines_without(feed: DataFrame, ids: DataFrame) -> DataFrame:
    """``feed`` without the lines of the customers in ``ids`` (column ``customerid``).

    A line without a customer goes too if it repeats a transaction of theirs. Only such
    lines, which are few, are compared with these transactions; the rest of the feed meets
    the given ids alone and is not shuffled.
    """
    ids = F.broadcast(ids)
    theirs = feed.join(ids, "customerid", "left_semi").select("transactionid")
    orphans = feed.where(F.col("customerid").isNull()).join(theirs, "transactionid", "left_anti")
    others = feed.where(F.col("customerid").isNotNull()).join(ids, "customerid", "left_anti")
    return others.select(feed.columns).unionByName(orphans.select(feed.columns))


def erase_customers(wh: Warehouse, ids: Sequence[str], load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Erase the customers ``ids`` from the inputs stored in ``wh`` and from its tables.

    The inputs are rewritten first and the tables loaded anew from them, so no later
    load brings anyone back, and a run that was cut short can be repeated. Then all
    older versions and set-aside rows that ``wh`` has written are deleted. Versions that
    earlier processes left are logged for their owner to delete. Returns per table
    the rows removed and remaining.
    """
    before = {t: wh.read(t).count() for t in (*STORED, *LOADED)}
    gone = wh.spark.createDataFrame([(i,) for i in ids], "customerid string").distinct()
    feed, feed_rows = wh.stage_counted(T.BANK_FEED, lines_without(wh.read(T.BANK_FEED), gone))
    customers = wh.read(T.DWH_CUSTOMERS)
    kept = customers.join(F.broadcast(gone), customers["customer_id"] == gone["customerid"], "left_anti")
    dwh, dwh_rows = wh.stage_counted(T.DWH_CUSTOMERS, kept)
    wh.publish({T.BANK_FEED: feed, T.DWH_CUSTOMERS: dwh})
    load_from_stored_feed(wh, load_time)
    wh.sweep(keep=1)
    if left := wh.unnamed():
        log.warning("older versions may still hold erased customers; delete them: %s", left)
    after = {T.BANK_FEED: feed_rows, T.DWH_CUSTOMERS: dwh_rows, **{t: wh.read(t).count() for t in LOADED}}
    rows = [(t, before[t] - n, n) for t, n in after.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_remaining bigint")


def customer_erasure_run(spark: SparkSession, folder: str, ids: Sequence[str] = DEFAULT_ERASED_IDS) -> DataFrame:
    """Store the inputs of ``folder`` in a new warehouse, load it, and erase customers from all of it.

    The files in ``folder`` stay as they are.
    """
    wh = Warehouse(spark, run_dir(spark, "warehouse"))
    wh.publish({t: wh.stage(t, T.read_table(spark, folder, t)) for t in STORED})
    load_from_stored_feed(wh)
    return erase_customers(wh, ids)
