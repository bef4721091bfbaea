"""The audit trail of warehouse runs, and reports over the audit history.

``AuditTrail`` records one event per step: the step's start time, its
outcome and, on failure, the error text with credentials removed. Events are
buffered on the driver (a run has a handful of steps) and appended to the
``etl_log`` table in one write when the run ends, successfully or not.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.conform import ETL_LOG, WAREHOUSE_TABLES, children_of
from ledgerflow.sources import tables as T

SUCCESS = "success"
FAILED = "failed"

# Credential patterns in error texts: a password= parameter, and the secret
# of a scheme://user:secret@host URL. Parameters are masked first, since their
# value may hold an @. A secret may hold one too; a port before a path with
# parameters is no secret.
PASSWORD_PARAM = r'(?i)(password=)[^\s&;"]*'
URL_SECRET = r"(://[^:/@\s]*:)(?!\d{1,5}/[^@\s]*\?)[^@\s]*(?:@[^/?#@\s]*(?=@))*(@)"
MASK = "***"


def scrub_text(text: str | None) -> str | None:
    """Remove credentials from one error text (driver-side, per event)."""
    if text is None:
        return None
    text = re.sub(PASSWORD_PARAM, r"\1" + MASK, text)
    return re.sub(URL_SECRET, r"\1" + MASK + r"\2", text)


def scrub_credentials(c: Column | str) -> Column:
    """Column version of ``scrub_text`` built from ``regexp_replace``."""
    c = F.col(c) if isinstance(c, str) else c
    no_parameter = F.regexp_replace(c, PASSWORD_PARAM, "$1" + MASK)
    return F.regexp_replace(no_parameter, URL_SECRET, "$1" + MASK + "$2")


@dataclass
class AuditTrail:
    """Buffered audit events of one run."""

    spark: SparkSession
    sink: object | None = None  # a Warehouse, or anything with append_audit(df)
    run_start: dt.datetime | None = None
    events: list[tuple] = field(default_factory=list)
    _last: dt.datetime | None = None

    def _now(self) -> dt.datetime:
        now = dt.datetime.now()
        for floor in (self.run_start, self._last):
            if floor is not None and now < floor:
                now = floor
        self._last = now
        return now

    @contextlib.contextmanager
    def step(self, step: str, process: str, source: str, table_name: str):
        """Record the step's outcome, stamped with its start; re-raise errors."""
        started = self._now()
        try:
            yield
        except Exception as exc:
            msg = scrub_text(f"{type(exc).__name__}: {exc}")
            self._record(step, process, FAILED, source, table_name, started, msg)
            raise
        self._record(step, process, SUCCESS, source, table_name, started, None)

    def _record(self, step, process, status, source, table_name, started, error) -> None:
        self.events.append(
            (str(uuid.uuid4()), step, process, status, source, table_name, started, error)
        )

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.events, ETL_LOG.schema)

    def flush(self) -> None:
        """Append the buffered events to the sink and clear the buffer."""
        if self.sink is not None and self.events:
            self.sink.append_audit(self.frame())
        self.events = []


# ---------------------------------------------------------------- reports


def audit_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (process, table_name): success and failure counts and last times."""
    log = T.audit_history(spark, folder)
    ok = F.col("status") == SUCCESS
    bad = F.col("status") == FAILED
    return log.groupBy("process", "table_name").agg(
        F.count_if(ok).alias("success_events"),
        F.count_if(bad).alias("failed_events"),
        F.max(F.when(ok, F.col("etl_date"))).alias("last_success_at"),
        F.max(F.when(bad, F.col("etl_date"))).alias("last_failure_at"),
    )


AUDIT_FIELDS = ("step", "process", "status", "source", "table_name", "etl_date", "error_msg")


def audit_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events written more than once: equal in every field but the id."""
    log = T.audit_history(spark, folder)
    return (
        log.groupBy(*AUDIT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def etl_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The single runs behind the audit history: start, end, tables loaded and failed.

    A run starts with the extraction of the education lookup; events belong to the
    latest start before them. Events are first summed per moment, starts are
    carried forward within each day, and only one row per day passes through
    the window that carries them from day to day.
    """
    log = T.audit_history(spark, folder).where(F.col("etl_date").isNotNull())
    starts = (F.col("step") == "sources") & (F.col("process") == "extraction") & (F.col("table_name") == "education_status")
    loaded = (F.col("process") == "load") & (F.col("status") == SUCCESS)
    loaded = loaded & F.col("table_name").isin([c.name for c in WAREHOUSE_TABLES])
    failed = F.col("status") == FAILED
    moments = log.groupBy("etl_date").agg(
        F.max(F.when(starts, F.col("etl_date"))).alias("start"),
        F.collect_set(F.when(loaded, F.col("table_name"))).alias("loaded"),
        F.collect_set(F.when(failed, F.col("table_name"))).alias("failed"),
        (F.count_if(failed) > 0).alias("any_failed"),
    ).withColumn("day", F.to_date("etl_date"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.max("start").alias("start")).select("day", F.max("start").over(earlier).alias("before"))
    so_far = F.max("start").over(Window.partitionBy("day").orderBy("etl_date"))
    events = moments.withColumn("latest", so_far).join(days, "day")
    runs = events.groupBy(F.coalesce("latest", "before").alias("started_at")).agg(
        F.max("etl_date").alias("last_event_at"),
        F.size(F.array_distinct(F.flatten(F.collect_list("loaded")))).alias("tables_loaded"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("failed")))).alias("failed_tables"),
        F.max("any_failed").alias("_failed"),
    )
    complete = (F.col("tables_loaded") == len(WAREHOUSE_TABLES)) & ~F.col("_failed")
    return runs.where(F.col("started_at").isNotNull()).withColumn("complete", complete).drop("_failed")


def scrubbed_audit(log: DataFrame) -> DataFrame:
    """The audit rows with credentials removed from ``error_msg``."""
    return log.withColumn("error_msg", scrub_credentials("error_msg"))


def scrub_audit_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Scrub the audit history and write the cleaned export; returns its rows.

    The export is a new folder under the session's shared folder; the source
    table is never modified in place.
    """
    from ledgerflow.session import run_dir

    out = run_dir(spark, "etl_log_scrubbed")
    scrubbed_audit(T.audit_history(spark, folder)).write.parquet(out)
    return spark.read.parquet(out).select("log_id", "error_msg")


def reload_decisions(log: DataFrame, tables=None) -> DataFrame:
    """Which warehouse tables must be reloaded after a stopped or failed run.

    A table reloads when it never loaded successfully or its latest failure
    is at or after its latest success; children of a reloading parent reload
    too, because emptying a parent empties them.
    """
    spark = log.sparkSession
    names = [c.name for c in WAREHOUSE_TABLES] if tables is None else list(tables)
    loads = log.where(F.col("process") == "load")
    last = loads.groupBy("table_name").agg(
        F.max(F.when(F.col("status") == SUCCESS, F.col("etl_date"))).alias("last_success"),
        F.max(F.when(F.col("status") == FAILED, F.col("etl_date"))).alias("last_failure"),
    )
    # One row per warehouse table: a fixed, five-row result, so the
    # propagation along foreign keys runs on the driver.
    found = {r["table_name"]: r for r in last.where(F.col("table_name").isin(*names)).collect()}
    rows, reload = [], {}
    for n in names:
        r = found.get(n)
        success = r["last_success"] if r else None
        failure = r["last_failure"] if r else None
        own = success is None or (failure is not None and failure >= success)
        rows.append([n, success, failure, own])
        reload[n] = own
    changed = True
    while changed:
        changed = False
        for n in names:
            for child in children_of(n):
                if reload[n] and child in reload and not reload[child]:
                    reload[child] = changed = True
    for row in rows:
        row[3] = reload[row[0]]
    return spark.createDataFrame(
        rows,
        "table_name string, last_success timestamp_ntz, last_failure timestamp_ntz, reload boolean",
    )
