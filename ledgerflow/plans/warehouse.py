"""Full-refresh loads of the five warehouse tables, validated and audited.

Every load computes its candidate rows, flags the rows that break the
table's rules (with all reasons), writes accepted rows as a new staged
version and the rejected rows to a quarantine table, and only when every
requested table has been staged publishes them together. A failure at any
step leaves all published tables as they were, records one failed audit
event and re-raises.

Foreign keys decide the order: lookups before the campaign table, customers
before transactions. Refreshing a parent also refreshes its children, as
emptying a parent used to empty them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.cleanse import GENDER_DOMAIN, recode_gender, text_over_limit
from ledgerflow.operators import mapping as M
from ledgerflow.operators.checks import reasons_array
from ledgerflow.operators.conform import (
    CONTRACTS,
    CUSTOMERS,
    MARKETING_CAMPAIGN,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    TableContract,
    children_of,
    conform,
    wall_clock,
)
from ledgerflow.operators.dedup import latest_per_key
from ledgerflow.plans.audit import AuditTrail
from ledgerflow.plans.extract import FEED_FILE_NAME, read_source_table
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T
from ledgerflow.sources.csv_feed import read_drop_files
from ledgerflow.sources.warehouse import Warehouse

# Load time used when a caller gives none, so reruns are reproducible.
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1)

QUARANTINE_COLUMNS = ("table_name", "key_value", "file_name", "line_no", "reasons")


class LoadRejected(ValueError):
    """A whole-table rule failed, so the table must not be replaced."""


# ------------------------------------------------------------ candidates


def customer_reasons() -> Column:
    """Why a cleaned customer line with an id is rejected; empty if it is not."""
    gender = F.col("gender")
    return reasons_array(
        {
            "bad_gender": gender.isNotNull() & ~gender.isin(*GENDER_DOMAIN),
            "long_customer_id": text_over_limit("customer_id", CUSTOMERS.text_limits["customer_id"]),
            "long_location": text_over_limit("location", CUSTOMERS.text_limits["location"]),
        }
    )


def latest_customers(feed: DataFrame) -> DataFrame:
    """Latest line per customer with its rejection reasons.

    Columns: the customer columns, ``file_name``, ``line_no``, ``reasons``.
    The latest raw line is chosen first and only that line is cleaned: the
    rules are per-row functions of the line, so the result is the same, and
    the regular-expression work shrinks from every line to one per customer.
    """
    raw_cols = ["file_name", "line_no", "customerdob", "custgender", "custlocation", "custaccountbalance"]
    keyed_raw = feed.where(F.col("customerid").isNotNull())
    latest = M.clean_customers(latest_per_key(keyed_raw, "customerid", values=raw_cols), keep=T.LINE_KEY)
    return latest.withColumn("reasons", customer_reasons())


def lines_without_customer(feed: DataFrame) -> DataFrame:
    """The lines without a customer id, cleaned, with that as their reason."""
    missing = M.clean_customers(feed.where(F.col("customerid").isNull()), keep=T.LINE_KEY)
    return missing.withColumn("reasons", F.array(F.lit("missing_customer_id")))


def customer_candidates(feed: DataFrame) -> DataFrame:
    """Latest line per customer with its rejection reasons, plus NULL-id lines."""
    return latest_customers(feed).unionByName(lines_without_customer(feed))


def customer_verdicts(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``customer_id`` and ``reasons`` per customer, computed from the columns
    the rules need only (no date or amount parsing).

    ``extra``: columns of the line key to carry along, naming the line that counts.
    """
    lines = feed.where(F.col("customerid").isNotNull()).select(
        F.col("customerid").alias("customer_id"), *T.LINE_KEY, "custgender", F.col("custlocation").alias("location"),
    )
    latest = latest_per_key(lines, "customer_id", values=["custgender", "location", *extra])
    latest = latest.withColumn("gender", recode_gender("custgender"))
    return latest.select("customer_id", *extra, customer_reasons().alias("reasons"))


def accepted_customer_ids(feed: DataFrame) -> DataFrame:
    """Ids of the customers a refresh accepts."""
    return accepted(customer_verdicts(feed))


def rejected_customer_ids(feed: DataFrame) -> DataFrame:
    """Ids of the customers a refresh rejects.

    Every customer of a transaction is a customer of the feed, so leaving these
    out of the feed's transactions keeps just those of accepted customers, and
    the few rejected ids make a far smaller join than the many accepted ones.
    """
    return customer_verdicts(feed).where(F.size("reasons") > 0).select("customer_id")


def without_rejected(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """``rows`` less those of rejected customers; rows without a customer stay."""
    return rows.join(rejected_customer_ids(feed), "customer_id", "left_anti")


def latest_transactions(feed: DataFrame, extra: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """The latest line per transaction id, cleaned, whoever its customer is.

    As for customers, the latest raw line per id is chosen before it is
    cleaned. ``extra`` raw feed columns of the line are carried along. The rows
    are dealt by their id to ``tasks`` tasks, by default as many as Spark thinks fit.
    """
    raw_cols = ["file_name", "line_no", "customerid", "transactiondate", "transactiontime",
                "transactionamount_inr", *extra]
    # Ids hardly repeat, so combining lines before they are dealt would only sort them for nothing.
    keyed_raw = feed.where(F.col("transactionid").isNotNull()).repartition(*[tasks] * bool(tasks), "transactionid")
    return M.clean_transactions(
        latest_per_key(keyed_raw, "transactionid", values=raw_cols), keep=(*T.LINE_KEY, *extra)
    )


def lines_without_transaction(feed: DataFrame) -> DataFrame:
    return M.clean_transactions(feed.where(F.col("transactionid").isNull()), keep=T.LINE_KEY)


def transaction_lines(feed: DataFrame) -> DataFrame:
    """Latest line per transaction id and every line without an id, cleaned."""
    return latest_transactions(feed).unionByName(lines_without_transaction(feed))


def transaction_candidates(lines: DataFrame, customers: DataFrame, accepted: bool = True) -> DataFrame:
    """``transaction_lines`` with the reasons to reject them.

    ``customers`` is the customers table written from the same input; a
    non-NULL customer id it lacks rejects the transaction. With ``accepted``
    false it holds the customers that were set aside from that input instead: far
    fewer, so the transactions need no shuffle to meet them.
    """
    listed = customers.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_listed"))
    # One row per customer on the right, so the left join never repeats a
    # transaction. No grouping by customer follows, so adaptive execution can
    # split a hot customer's partition.
    checked = lines.join(listed, lines["customer_id"] == listed["_cid"], "left")
    no_id = F.col("transaction_id").isNull()
    flags = {
        "missing_transaction_id": no_id,
        "unknown_customer": ~no_id & F.col("customer_id").isNotNull() & (F.col("_listed").isNull() == F.lit(accepted)),
    }
    return checked.withColumn("reasons", reasons_array(flags)).drop("_cid", "_listed")


def campaign_candidates(rows: DataFrame, marital: DataFrame, education: DataFrame) -> DataFrame:
    """Cleaned campaign rows with reasons: unknown lookup keys, over-long text."""
    for fk, lookup, pk in (("marital_id", marital, "marital_id"), ("education_id", education, "education_id")):
        keys = lookup.select(F.col(pk).alias(f"_{fk}_key")).where(F.col(f"_{fk}_key").isNotNull()).distinct()
        rows = rows.join(keys, rows[fk] == keys[f"_{fk}_key"], "left")
    flags = {
        "unknown_marital_id": F.col("marital_id").isNotNull() & F.col("_marital_id_key").isNull(),
        "unknown_education_id": F.col("education_id").isNotNull() & F.col("_education_id_key").isNull(),
    }
    for column, limit in MARKETING_CAMPAIGN.text_limits.items():
        flags[f"long_{column}"] = text_over_limit(column, limit)
    return rows.withColumn("reasons", reasons_array(flags)).drop("_marital_id_key", "_education_id_key")


def validate_lookup(df: DataFrame, contract: TableContract) -> None:
    """Fail when a lookup breaks its key, unique value or length rule."""
    value = contract.unique[0]
    key = contract.key
    stats = df.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeated_keys"),
        (F.count(F.col(value)) - F.count_distinct(F.col(value))).alias("repeated_values"),
        F.count_if(text_over_limit(value, contract.text_limits[value])).alias("long_values"),
    ).first()
    broken = {k: v for k, v in stats.asDict().items() if v}
    if broken:
        raise LoadRejected(f"{contract.name} breaks its rules: {broken}")


def accepted(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.size("reasons") == 0).drop("reasons")


def quarantined(candidates: DataFrame, table: str, key: str, with_line: bool = True) -> DataFrame:
    bad = candidates.where(F.size("reasons") > 0)
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        (F.col("file_name") if with_line else F.lit(None).cast("string")).alias("file_name"),
        (F.col("line_no") if with_line else F.lit(None).cast("bigint")).alias("line_no"),
        "reasons",
    )


# ---------------------------------------------------------------- sources


@dataclass
class SourceTables:
    """Where a run reads its four inputs; each is a zero-argument reader.

    A run that refreshes only customers and transactions needs only the feed.
    """

    feed: Callable[[], DataFrame]
    campaign: Callable[[], DataFrame] | None = None
    education: Callable[[], DataFrame] | None = None
    marital: Callable[[], DataFrame] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> SourceTables:
        return cls(
            feed=lambda: T.bank_feed(spark, folder),
            campaign=lambda: T.campaign(spark, folder),
            education=lambda: T.education_status(spark, folder),
            marital=lambda: T.marital_status(spark, folder),
        )

    @classmethod
    def from_origin(
        cls, spark: SparkSession, drop_dir: str, url: str, properties: dict[str, str] | None = None
    ) -> SourceTables:
        """The bank's CSV drop files and the source database behind a JDBC ``url``."""
        return cls(
            feed=lambda: read_drop_files(spark, drop_dir),
            campaign=lambda: read_source_table(spark, url, "marketing_campaign_deposit", properties),
            education=lambda: read_source_table(spark, url, "education_status", properties),
            marital=lambda: read_source_table(spark, url, "marital_status", properties),
        )


# ------------------------------------------------------------------- runs


def with_dependants(tables: Iterable[str]) -> list[str]:
    """The requested tables plus every table below them, in load order."""
    wanted = set(tables)
    changed = True
    while changed:
        changed = False
        for t in list(wanted):
            for child in children_of(t):
                if child not in wanted:
                    wanted.add(child)
                    changed = True
    return [c.name for c in WAREHOUSE_TABLES if c.name in wanted]


@dataclass
class WarehouseLoad:
    """One full-refresh run over a set of warehouse tables."""

    spark: SparkSession
    sources: SourceTables
    warehouse: Warehouse
    load_time: dt.datetime = DEFAULT_LOAD_TIME
    audit: AuditTrail | None = None
    staged: dict[str, str] = field(default_factory=dict)
    counts: dict[str, tuple[int, int]] = field(default_factory=dict)

    def __post_init__(self):
        if self.audit is None:
            self.audit = AuditTrail(self.spark, sink=self.warehouse)

    def _parent(self, table: str) -> DataFrame:
        if table in self.staged:
            return self.warehouse.read_staged(self.staged[table])
        return self.warehouse.read(table)

    def _stage(self, table: str, rows: DataFrame, rejects: DataFrame | None) -> None:
        path, written = self.warehouse.stage_counted(table, rows)
        rejected = 0
        if rejects is not None:
            self.staged[f"quarantine_{table}"], rejected = self.warehouse.stage_counted(f"quarantine_{table}", rejects)
        self.staged[table] = path
        self.counts[table] = (written, rejected)

    def _with_missing_parents(self, names: list[str]) -> list[str]:
        """``names`` plus every table they refer to that was never published."""
        while True:
            parents = {p for n in names for p, _ in CONTRACTS[n].foreign_keys.values()}
            missing = [p for p in parents - set(names) if not self.warehouse.exists(p)]
            if not missing:
                return names
            names = with_dependants([*names, *missing])

    def run(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Refresh ``tables`` (default: all five) and their dependants.

        Parents that were never loaded are loaded too: without them every row
        that refers to them would be rejected.
        """
        names = self._with_missing_parents(with_dependants(tables or [c.name for c in WAREHOUSE_TABLES]))
        a = self.audit
        src = {}
        try:
            # Extraction, in the order the audit trail lists it.
            needs = {
                "education_status": {"education_status", "marketing_campaign_deposit"},
                "marital_status": {"marital_status", "marketing_campaign_deposit"},
                "marketing_campaign_deposit": {"marketing_campaign_deposit"},
                FEED_FILE_NAME: {"customers", "transactions"},
            }
            readers = {
                "education_status": self.sources.education,
                "marital_status": self.sources.marital,
                "marketing_campaign_deposit": self.sources.campaign,
                FEED_FILE_NAME: self.sources.feed,
            }
            for name, users in needs.items():
                if users & set(names):
                    source = "csv" if name == FEED_FILE_NAME else "source_db"
                    with a.step("sources", "extraction", source, name):
                        src[name] = readers[name]()
            # Transformation: cleaned rows as lazy plans; lookups load as they are.
            clean = {n: src[n] for n in names if n in ("education_status", "marital_status")}
            if "customers" in names:
                with a.step("sources", "transformation", "csv", "customers"):
                    clean["customers"] = customer_candidates(src[FEED_FILE_NAME])
            if "transactions" in names:
                with a.step("sources", "transformation", "csv", "transactions"):
                    clean["transactions"] = transaction_lines(src[FEED_FILE_NAME])
            if "marketing_campaign_deposit" in names:
                with a.step("sources", "transformation", "source_db", "marketing_campaign_deposit"):
                    clean["marketing_campaign_deposit"] = M.clean_campaign(src["marketing_campaign_deposit"])
            # Loads, parents first. The last one also publishes all that is
            # staged, so a failure to publish is a failed load in the audit.
            for name in names:
                source = "csv" if name in ("customers", "transactions") else "source_db"
                with a.step("warehouse", "load", source, name):
                    self._load(name, clean[name])
                    if name == names[-1]:
                        self.warehouse.publish(dict(self.staged))
        finally:
            a.flush()
        rows = [(n, self.counts[n][0], self.counts[n][1]) for n in names]
        return self.spark.createDataFrame(
            rows, "table_name string, rows_written bigint, rows_quarantined bigint"
        )

    def _load(self, name: str, rows: DataFrame) -> None:
        """Check the cleaned ``rows`` of one table and stage them."""
        lt = self.load_time
        if name in ("education_status", "marital_status"):
            contract = CONTRACTS[name]
            validate_lookup(rows, contract)
            self._stage(name, rows.select(*contract.columns), None)
        elif name == "marketing_campaign_deposit":
            cands = campaign_candidates(rows, self._parent("marital_status"), self._parent("education_status"))
            path = self.warehouse.stage("_candidates_campaign", cands)
            cands = self.warehouse.read_staged(path)
            self._stage(
                name,
                accepted(cands).select(*MARKETING_CAMPAIGN.columns),
                quarantined(cands, name, "loan_data_id", with_line=False),
            )
        elif name == "customers":
            path = self.warehouse.stage("_candidates_customers", rows)
            cands = self.warehouse.read_staged(path)
            rows = conform(accepted(cands).select(*M.CUSTOMER_COLUMNS), CUSTOMERS, lt)
            self._stage(name, rows, quarantined(cands, name, "customer_id"))
        elif name == "transactions":
            if "customers" in self.staged:
                # Every customer of the feed was just accepted or set aside.
                aside = self.warehouse.read_staged(self.staged["quarantine_customers"])
                aside = aside.where(F.col("key_value").isNotNull()).withColumnRenamed("key_value", "customer_id")
                cands = transaction_candidates(rows, aside, accepted=False)
            else:
                cands = transaction_candidates(rows, self.warehouse.read("customers"))
            path = self.warehouse.stage("_candidates_transactions", cands)
            cands = self.warehouse.read_staged(path)
            rows = conform(accepted(cands).select(*M.TRANSACTION_COLUMNS), TRANSACTIONS, lt)
            self._stage(name, rows, quarantined(cands, name, "transaction_id"))
        else:
            raise ValueError(f"unknown warehouse table {name!r}")


def run_load(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] | None = None,
    warehouse_root: str | None = None,
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> tuple[Warehouse, DataFrame]:
    """Refresh warehouse tables from the inputs in ``folder``."""
    wh = Warehouse(spark, warehouse_root or run_dir(spark, "warehouse"))
    job = WarehouseLoad(spark, SourceTables.from_folder(spark, folder), wh, load_time)
    return wh, job.run(tables)


# ------------------------------------------------------------------- jobs


def warehouse_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, clean, validate and fully refresh all five tables, audited."""
    _, summary = run_load(spark, folder)
    return summary


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh customers (and, after it, transactions); return customers."""
    wh, _ = run_load(spark, folder, ["customers"])
    return wh.read("customers")


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh customers then transactions; return transactions."""
    wh, _ = run_load(spark, folder, ["customers"])
    return wh.read("transactions")


def load_marketing_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both lookups and then the campaign table; return the campaign."""
    wh, _ = run_load(spark, folder, ["education_status", "marital_status"])
    return wh.read("marketing_campaign_deposit")


def load_education_status(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the education lookup (and the campaign table after it)."""
    wh, _ = run_load(spark, folder, ["education_status"])
    return wh.read("education_status")


def load_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the marital lookup (and the campaign table after it)."""
    wh, _ = run_load(spark, folder, ["marital_status"])
    return wh.read("marital_status")


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows one full run appends to ``etl_log``."""
    wh, _ = run_load(spark, folder)
    return wh.read_audit()


QUARANTINE_REPORT = "quarantine_report"


def customer_quarantine_report(
    spark: SparkSession, folder: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rows that a load sets aside, per table and reason.

    The counts are kept in ``warehouse`` (by default a new one) as a part named
    after the load time, so a rerun replaces its own rows and no others. A key
    counts once under each of its reasons, rows without a key count each.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "warehouse"))
    feed = T.bank_feed(spark, folder)
    customers = customer_candidates(feed)
    transactions = transaction_candidates(transaction_lines(feed), accepted_customer_ids(feed))
    campaign = campaign_candidates(
        M.clean_campaign(T.campaign(spark, folder)), T.marital_status(spark, folder), T.education_status(spark, folder)
    )
    reasons = None
    for table, rows, key in (
        ("customers", customers, "customer_id"),
        ("transactions", transactions, "transaction_id"),
        (MARKETING_CAMPAIGN.name, campaign, "loan_data_id"),
    ):
        one = rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"), F.explode("reasons").alias("reason"))
        reasons = one if reasons is None else reasons.unionByName(one)
    counts = reasons.groupBy("table_name", "reason").agg(
        (F.count_distinct("key") + F.count_if(F.col("key").isNull())).alias("rows")
    )
    path = wh.stage(QUARANTINE_REPORT, counts.select(wall_clock(load_time).alias("load_time"), "table_name", "reason", "rows"))
    wh.publish(parts={QUARANTINE_REPORT: {load_time.isoformat(): path}})
    return wh.read_staged(path)
