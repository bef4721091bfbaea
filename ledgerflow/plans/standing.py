"""Scheduled loads into one standing warehouse, which only read new drop files.

Customers and transactions are stored as versions of rows, in buckets by a hash of their
key. A run appends the new versions of the rows that its files touch, which replace the
earlier ones for readers, and publishes both tables together. As every part has the same
buckets, stored rows are compared with new lines where they lie. Once replaced versions
outnumber the rows that count, a run writes the whole table anew and the old parts can go.

Every row keeps the place of the line that it came from, so a later line can win over it,
and rows that a rule sets aside are kept beside the accepted ones until a later line
or a corrected customer lets them in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.checks import reasons_array
from ledgerflow.operators.conform import CONTRACTS, STAMP_COLUMNS, wall_clock
from ledgerflow.plans.warehouse import latest_customers, latest_transactions, lines_without_customer, lines_without_transaction
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.warehouse import QUARANTINE, RUN, VERSION_COLUMNS, Warehouse, newest

BUCKETS = 16  # For a new warehouse; thousands suit a table of terabytes.
BUCKET_BYTES = 16 << 20  # Stored bytes of a feed whose rows share a bucket, which one task merges.
MOST_PARTS = 50  # A table in more parts is written anew.
LOADED_FILES = "_loaded_files"
CHANGES = ("inserted", "updated", "deleted")


def quarantine(table: str) -> str:
    return f"{QUARANTINE}{table}"


def buckets_for(spark: SparkSession, folder: str) -> int:
    """Buckets of a new warehouse that will hold the whole feed in ``folder``."""
    return max(BUCKETS, -(-T.folder_contents(spark, T.table_path(folder, T.BANK_FEED)).getLength() // BUCKET_BYTES))


class MergedTable:
    """A table of the standing warehouse and the rows set aside from it."""

    def __init__(self, wh: Warehouse, name: str, buckets: int):
        self.wh, self.name, self.key = wh, name, CONTRACTS[name].key
        kinds = {f.name: f.dataType.simpleString() for f in CONTRACTS[name].schema.fields} | VERSION_COLUMNS
        self.fields = [*(c for c in CONTRACTS[name].columns if c not in (self.key, *STAMP_COLUMNS)), *T.LINE_KEY, "reasons"]
        self.held = [*self.fields, *STAMP_COLUMNS]
        self.nothing = F.lit(None).cast(f"struct<{', '.join(f'{c}: {kinds[c]}' for c in self.held)}>")
        # Folder of each part; none for parts that this run replaces, as it does those of a full refresh.
        self.parts: dict[str, str | None] = {n: path for n, path in wh.parts(name).items() if n.startswith(RUN)}
        # A standing table keeps its number of buckets, which its parts' names tell.
        self.buckets = int(next(iter(self.parts)).split("-of-")[1]) if self.parts else buckets
        self.run = max((int(n.split("-")[1]) for n in self.parts), default=0)
        self.changes = dict.fromkeys(CHANGES, 0)
        self.rows, replaced, stored = 0, 0, 0
        if self.parts:
            self.rows, replaced, stored = self.versions().agg(F.sum("added"), F.count_if("again"), F.count("*")).first()
        self.anew = replaced > stored - replaced or len(self.parts) > MOST_PARTS

    def versions(self) -> DataFrame:
        return self.wh.read_versions(self.name, [path for path in self.parts.values() if path])

    def append(self, rows: DataFrame, load_time: dt.datetime) -> str:
        """Stage rows as new versions of ``old``, the struct of what was stored, and count the changes."""
        self.run += 1
        was, now = F.coalesce(F.size("old.reasons") == 0, F.lit(False)), F.size("reasons") == 0
        same = F.lit(True)
        for c in self.fields[:-3]:
            same = same & F.col(c).eqNullSafe(F.col(f"old.{c}"))
        stamp, known = wall_clock(load_time), F.col("old").isNotNull()
        versions = rows.withColumns({
            "created_at": F.when(was & now, F.col("old.created_at")).when(now, stamp),
            "updated_at": F.when(was & now & same, F.col("old.updated_at")).when(now, stamp),
            "run": F.lit(self.run),
            "again": F.lit(False) if self.anew else known,
            "turned": known & (was != now),
            "added": now.cast("int") if self.anew else now.cast("int") - was.cast("int"),
        })
        # Counted in the tasks that write, so no row is read again for it.
        kinds, seen = {"inserted": now & ~was, "updated": was & now & ~same, "deleted": was & ~now}, Observation()
        path = self.wh.stage_versions(self.name, versions.observe(seen, *[F.count_if(k).alias(c) for c, k in kinds.items()]), self.buckets)
        if self.anew:
            self.parts, self.anew = dict.fromkeys(self.parts), False
        self.parts[f"{RUN}{self.run:06d}-of-{self.buckets}"] = path
        self.changes = {c: n + seen.get[c] for c, n in self.changes.items()}
        self.rows += seen.get["inserted"] - seen.get["deleted"]
        return path

    def merge(self, lines: DataFrame, missing: DataFrame, load_time: dt.datetime) -> str:
        """Let later lines win over what is stored; return the folder of the new versions.

        ``lines`` holds one line per key, dealt by it to a task per bucket, and
        ``missing`` the lines without a key, both with their ``reasons``.
        """
        incoming = lines.select(self.key, F.struct(*self.fields).alias("new"))
        missing = missing.dropDuplicates(list(T.LINE_KEY)).select(self.key, *self.fields)
        if self.parts:
            stored = self.versions()
            old = newest(stored, self.key).where(F.col(self.key).isNotNull()).select(self.key, F.struct(*self.held).alias("old"))
            # The stored versions stay where they lie.
            rows = old.join(incoming.hint("shuffle_hash"), self.key, "full_outer" if self.anew else "right_outer")
            if self.anew:
                missing = missing.unionByName(stored.where(F.col(self.key).isNull()).select(self.key, *self.fields))
        else:
            rows = incoming.withColumn("old", self.nothing)
        place = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in T.LINE_KEY])
        newer = F.col("old").isNull() | F.coalesce(place("new") > place("old"), F.lit(False))
        chosen = rows.select(self.key, *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in self.fields], "old")
        return self.append(chosen.unionByName(missing.withColumn("old", self.nothing)), load_time)

    def judge_again(self, verdicts: DataFrame, reason: str, load_time: dt.datetime) -> None:
        """Let in or set aside the rows that ``verdicts``, rows of a parent's key and ``accepted``, no longer agree with."""
        rows = newest(self.versions(), self.key).where(F.col(self.key).isNotNull()).join(verdicts, verdicts.columns[0])
        rows = rows.where((F.size("reasons") == 0) != F.col("accepted")).withColumn("old", F.struct(*self.held))
        reasons = F.when(~F.col("accepted"), F.array(F.lit(reason))).otherwise(F.array().cast("array<string>"))
        self.append(rows.withColumn("reasons", reasons).select(self.key, *self.fields, "old").repartition(self.buckets, self.key), load_time)


def merge_files(wh: Warehouse, feed: DataFrame, load_time: dt.datetime, buckets: int = BUCKETS) -> DataFrame:
    """Merge the files of ``feed`` that ``wh`` hasn't loaded into its customers and transactions.

    Afterwards both tables equal, stamps aside, a full load of all files so far. Returns
    a row per table: table_name, inserted, updated, deleted and rows. New rows are stamped
    ``load_time``, changed ones keep ``created_at``. Rows set aside are in the
    quarantine tables with their reasons. Tables that a full refresh has written are replaced.
    """
    if wh.exists(LOADED_FILES):
        feed = feed.join(wh.read(LOADED_FILES), "file_name", "left_anti")
    customers, transactions = MergedTable(wh, "customers", buckets), MergedTable(wh, "transactions", buckets)
    files, new = wh.stage_counted(LOADED_FILES, feed.select("file_name").distinct())
    if new:
        lines = latest_customers(feed).repartition(customers.buckets, "customer_id")
        merged = wh.read_staged(customers.merge(lines, lines_without_customer(feed), load_time))
        judged = merged.select("customer_id", (F.size("reasons") == 0).alias("accepted"), "turned")
        # Few customers are set aside or turn. Stored by themselves, they join as the small table they are.
        judged = wh.read_staged(wh.stage("_judged_customers", judged.where("customer_id IS NOT NULL AND (turned OR NOT accepted)")))

        # Every customer of the new lines has just been judged.
        aside = judged.where("NOT accepted").select(F.col("customer_id").alias("customerid"), F.lit(True).alias("aside"))
        lines = latest_transactions(feed.join(aside, "customerid", "left"), ("aside",), transactions.buckets)
        missing = lines_without_transaction(feed).withColumn("reasons", F.array(F.lit("missing_transaction_id")))
        transactions.merge(lines.withColumn("reasons", reasons_array({"unknown_customer": F.col("aside").isNotNull()})), missing, load_time)
        turned = judged.where("turned").select("customer_id", "accepted")
        if not turned.isEmpty():
            transactions.judge_again(turned, "unknown_customer", load_time)

        both = {t: merged.parts for merged in (customers, transactions) for t in (merged.name, quarantine(merged.name))}
        wh.publish(parts={**both, LOADED_FILES: {f"run-{len(wh.parts(LOADED_FILES)):06d}": files}})
    rows = [(t.name, *(t.changes[c] for c in CHANGES), t.rows) for t in (customers, transactions)]
    return wh.spark.createDataFrame(rows, "table_name string, inserted bigint, updated bigint, deleted bigint, rows bigint")


def standing_warehouse_backfill(spark: SparkSession, folder: str, root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load the feed month by month into the warehouse at ``root`` (by default a new one).

    Returns a row per month and table with what the run changed. Months follow the date in
    the files' names. Every run is stamped with the first day after its month, and
    removes what its predecessors' tables no longer need.
    """
    wh = Warehouse(spark, root or run_dir(spark, "warehouse"))
    feed, buckets = T.bank_feed(spark, folder), buckets or buckets_for(spark, folder)
    reports = []
    for first, names in T.files_by_month(feed).items():
        following = (first + dt.timedelta(days=31)).replace(day=1)
        changes = merge_files(wh, feed.where(F.col("file_name").isin(names)), dt.datetime.combine(following, dt.time()), buckets)
        reports += [(first, *r) for r in changes.collect()]
        wh.sweep()
    return spark.createDataFrame(reports, "month date, table_name string, inserted bigint, updated bigint, deleted bigint, rows bigint")
