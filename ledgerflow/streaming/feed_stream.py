"""Structured Streaming jobs over bank drop files and the audit log.

* ``ingest_transactions``: drop files arrive in a watched folder; each
  micro-batch is cleaned and appended; once the files at hand are read, all
  appended lines are merged into the warehouse transactions table together, by
  transaction id, the latest line (greatest file name, then line number)
  winning. Keeping the maximum of (file_name, line_no) per id is associative
  and idempotent, so a batch replayed after a crash changes nothing and the
  final table does not depend on how files were batched. NULL-id lines go to
  a quarantine table, de-duplicated by line.
* ``daily_totals``: event-time daily totals with a 7-day watermark taken
  from the files processed before each file; late lines are dropped.
* ``upsert_customers``: keeps the customers table current from the stream.
* ``failure_alerts``: one-day windows of failed loads per table from the
  audit log read as a stream.

Progress lives in a checkpoint folder under the session's shared folder;
every sink write goes through the versioned warehouse, so a restart resumes
where the checkpoint says without losing or doubling a line.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.operators import mapping as M
from ledgerflow.operators.conform import CUSTOMERS, ETL_LOG, TRANSACTIONS, conform, wall_clock
from ledgerflow.operators.dedup import distinct_lines, latest_per_key
from ledgerflow.plans.maintenance import merge_by_key
from ledgerflow.plans.warehouse import accepted, customer_reasons
from ledgerflow.sources.csv_feed import CSV_OPTIONS, feed_schema, normalize_feed
from ledgerflow.sources.tables import FEED_TEXT_COLUMNS, LINE_KEY, folder_contents
from ledgerflow.sources.warehouse import Warehouse, path_exists

TXN_LINES = "_stream_transaction_lines"
QUARANTINE = "quarantine_transactions"
CUSTOMER_LINES = "_stream_customer_lines"
CUSTOMERS_BASE = "_stream_customers_base"
# Part that holds what earlier runs of a stream appended.
FOLDED = "folded"
BatchHook = Callable[[int, str], None]


def read_drop_stream(spark: SparkSession, drop_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Drop files under ``drop_dir`` as a stream of raw feed rows.

    Streaming files share one schema, so drop files of a stream must use the
    standard column order; ``enforceSchema=false`` makes Spark verify each
    file's header against it.
    """
    reader = spark.readStream.options(**{**CSV_OPTIONS, "enforceSchema": "false"}).schema(feed_schema())
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return normalize_feed(reader.csv(drop_dir)).select(*FEED_TEXT_COLUMNS, "file_name", "line_no")


# Batches that the files at hand are dealt to at most when a stream catches up.
CATCH_UP_BATCHES = 12


def files_per_batch(spark: SparkSession, drop_dir: str, at_least: int = 40) -> int:
    """Files that each batch takes, so that any number of waiting files is done in few batches.

    A batch runs several jobs and publishes what it wrote, whatever its size. With a
    fixed number of files a long backlog would spend its time on that.
    """
    return max(at_least, -(-folder_contents(spark, drop_dir).getFileCount() // CATCH_UP_BATCHES))


@contextlib.contextmanager
def _state_partitions(spark: SparkSession, n: int):
    """Start a stateful query with ``n`` state partitions.

    A stateful stream fixes its partition count in the checkpoint at its
    first start, from the session's shuffle setting; a small keyed state
    (one row per day or per table and day) needs few. The setting is
    restored right after the query starts.
    """
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _run(query_writer, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None):
    writer = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if spark is not None and state_partitions:
        with _state_partitions(spark, state_partitions):
            q = writer.start()
    else:
        q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _part(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


# ------------------------------------------------------------ transactions


def fold_parts(wh: Warehouse, table: str, rows: DataFrame) -> dict:
    """Stage ``rows`` as the one part that replaces all present parts of ``table``."""
    return {table: {**dict.fromkeys(wh.parts(table)), FOLDED: wh.stage(table, rows)}}


def append_transaction_batch(wh: Warehouse, batch: DataFrame, batch_id: int, hook: BatchHook | None = None) -> None:
    """Append one micro-batch of raw feed lines: keyed lines, and NULL-id lines to quarantine.

    Lines are written as they are read, in one pass without a shuffle; which line of
    an id counts is settled once for all batches, when parts are folded.
    Nothing written before is read, so a batch costs the same however large the
    table is. A replayed batch replaces its own parts. Copies of a line stand in
    one file, and a file belongs to one batch.
    """
    lines = M.clean_transactions(batch, keep=LINE_KEY).withColumn("keyed", F.col("transaction_id").isNotNull())
    folders = wh.stage_parts(TXN_LINES, lines, "keyed")
    without_id = folders.get(("false",))
    null_ids = distinct_lines(wh.read_staged(without_id) if without_id else lines.limit(0)).select(
        F.lit("transactions").alias("table_name"), F.lit(None).cast("string").alias("key_value"),
        "file_name", "line_no", F.array(F.lit("missing_transaction_id")).alias("reasons"),
    )
    part, quarantined = _part(batch_id), wh.stage(QUARANTINE, null_ids)
    if hook:
        hook(batch_id, "staged")
    wh.publish(parts={TXN_LINES: {part: folders.get(("true",))}, QUARANTINE: {part: quarantined}})


def fold_transactions(wh: Warehouse) -> None:
    """Bring the transactions table up to date with the lines appended since the last fold."""
    if not set(wh.parts(TXN_LINES)) - {FOLDED}:
        return
    values = M.TRANSACTION_COLUMNS[1:]
    # Ids hardly repeat, so combining lines before they are dealt would only sort them for nothing.
    lines = wh.read(TXN_LINES).repartition("transaction_id")
    parts = fold_parts(wh, TXN_LINES, latest_per_key(lines, "transaction_id", values=[*LINE_KEY, *values]))
    latest = wh.read_staged(parts[TXN_LINES][FOLDED]).select(*M.TRANSACTION_COLUMNS)
    merged = merge_by_key(wh.read("transactions"), latest, "transaction_id", values, _now())
    parts |= fold_parts(wh, QUARANTINE, wh.read(QUARANTINE))
    wh.publish({"transactions": wh.stage("transactions", conform(merged, TRANSACTIONS, _now()))}, parts)


def ingest_transactions(
    spark: SparkSession,
    drop_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_trigger: int | None = None,
    hook: BatchHook | None = None,
) -> DataFrame:
    """Process every drop file now in ``drop_dir``; return the transactions."""
    stream = read_drop_stream(spark, drop_dir, files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: append_transaction_batch(warehouse, df, bid, hook)
    )
    _run(writer, checkpoint)
    fold_transactions(warehouse)
    return warehouse.read("transactions")


# --------------------------------------------------------------- customers


def append_customer_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append the lines of one micro-batch that name a customer."""
    lines = M.clean_customers(batch, keep=LINE_KEY).where(F.col("customer_id").isNotNull())
    wh.publish(parts={CUSTOMER_LINES: {_part(batch_id): wh.stage(CUSTOMER_LINES, lines)}})


def fold_customers(wh: Warehouse) -> None:
    """Bring the customers table up to date with the lines appended since the last fold.

    It is merged anew from the table before the stream and the latest lines, so
    a customer that a later line gets rejected is never left half-merged.
    """
    if not set(wh.parts(CUSTOMER_LINES)) - {FOLDED}:
        return
    values = M.CUSTOMER_COLUMNS[1:]
    parts = fold_parts(wh, CUSTOMER_LINES, latest_per_key(wh.read(CUSTOMER_LINES), "customer_id", values=[*LINE_KEY, *values]))
    # Rules over the latest lines give the same rows and reasons as over all
    # lines, since only the latest line per customer survives.
    latest = wh.read_staged(parts[CUSTOMER_LINES][FOLDED]).withColumn("reasons", customer_reasons())
    base = wh.read(CUSTOMERS_BASE) if wh.exists(CUSTOMERS_BASE) else wh.spark.createDataFrame([], CUSTOMERS.schema)
    merged = merge_by_key(base, accepted(latest).select(*M.CUSTOMER_COLUMNS), "customer_id", values, _now())
    wh.publish({"customers": wh.stage("customers", conform(merged, CUSTOMERS, _now()))}, parts)


def upsert_customers(
    spark: SparkSession,
    drop_dir: str,
    warehouse: Warehouse,
    base: DataFrame,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``warehouse``'s customers current from the drop-file stream.

    ``base`` is the customers table before the stream's first run, which stores
    it; later runs go on from there and don't read it.
    """
    if not warehouse.exists(CUSTOMERS_BASE):
        path = warehouse.stage(CUSTOMERS_BASE, base)
        warehouse.publish({CUSTOMERS_BASE: path, "customers": path})
    stream = read_drop_stream(spark, drop_dir, files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda df, bid: append_customer_batch(warehouse, df, bid)), checkpoint)
    fold_customers(warehouse)
    return warehouse.read("customers")


# ------------------------------------------------------------ daily totals

# A line dated more than this many days before the latest date of the files
# processed before its own file is late and dropped.
LATE_AFTER_DAYS = 7
# State partitions of the stateful streams: their keys are days and tables.
STATE_PARTITIONS = 4
DAILY_PARTIALS = "_daily_partials"
BATCH_MAX_DATES = "_batch_max_dates"


def merge_daily_batch(wh: Warehouse, batch: DataFrame, batch_id: int, known: dict) -> None:
    """Add one batch's on-time lines to the daily totals.

    Every file has a watermark of its own: the latest event date of all files
    before it, in name order, minus ``LATE_AFTER_DAYS``. Latest dates per file
    give it inside a batch, starting from the latest date of earlier batches,
    so any number of files per batch gives the same totals. Partial sums and
    the batch's latest date are published together as parts named after the
    batch, so a replayed batch replaces its own parts. ``known`` holds each
    published batch's latest date.
    """
    spark = batch.sparkSession
    part = _part(batch_id)
    events = distinct_lines(
        batch.select(
            *LINE_KEY,
            R.parse_short_date("transactiondate").alias("transaction_date"),
            R.round_amount("transactionamount_inr").alias("amount"),
        ).where(F.col("transaction_date").isNotNull())
    )
    events = events.persist()
    stored = max((d for p, d in known.items() if p < part and d is not None), default=None)
    # One row per file of the batch, so this window and the broadcast stay small.
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = events.groupBy("file_name").agg(F.max("transaction_date").alias("latest")).select(
        "file_name", F.greatest(F.max("latest").over(before), F.lit(stored).cast("date")).alias("earlier")
    )
    on_time = F.col("earlier").isNull() | (F.col("transaction_date") >= F.date_sub("earlier", LATE_AFTER_DAYS))
    kept = events.join(F.broadcast(files), "file_name").where(on_time)
    amount = F.col("amount")
    partial = kept.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(~F.isnan(amount), amount)), F.lit(0.0)).alias("total_amount"),
    )
    latest_here = events.agg(F.max("transaction_date")).first()[0]
    stats = spark.createDataFrame([(latest_here,)], "max_date date")
    wh.publish(
        parts={
            DAILY_PARTIALS: {part: wh.stage(DAILY_PARTIALS, partial)},
            BATCH_MAX_DATES: {part: wh.stage(BATCH_MAX_DATES, stats)},
        }
    )
    known[part] = latest_here
    events.unpersist()


def daily_totals(
    spark: SparkSession, drop_dir: str, warehouse: Warehouse, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Daily line counts and amounts, dropping lines more than 7 days late.

    Files are processed in arrival order; progress is checkpointed by the stream and the per-batch state by the warehouse.
    """
    # Latest date per published batch, read once (after a restart) and then
    # kept up to date by each batch.
    known = {}
    if warehouse.exists(BATCH_MAX_DATES):
        for p, path in warehouse.parts(BATCH_MAX_DATES).items():
            known[p] = spark.read.parquet(path).first()[0]
    stream = read_drop_stream(spark, drop_dir, files_per_trigger or files_per_batch(spark, drop_dir))
    _run(stream.writeStream.foreachBatch(lambda df, bid: merge_daily_batch(warehouse, df, bid, known)), checkpoint)
    if not warehouse.exists(DAILY_PARTIALS):
        return spark.createDataFrame([], "transaction_date date, lines bigint, total_amount double")
    return warehouse.read(DAILY_PARTIALS).groupBy("transaction_date").agg(
        F.sum("lines").alias("lines"), F.sum("total_amount").alias("total_amount")
    )


# ------------------------------------------------------------------ alerts


CLOCK = "(clock)"  # Stands for a table in events that only tell the time.
ALERTS = "table_name string, window_start timestamp_ntz, window_end timestamp_ntz, failures bigint"


def failure_alerts(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    checkpoint: str,
    k: int = 2,
    files_per_trigger: int = 1,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Alerts for tables whose loads failed at least ``k`` times in one calendar day.

    A day closes, and its alerts are written once, when a failure is read that is more than
    a day younger. None may follow the last day, so after the log's present files the clock
    (``now``) is read as if a load had just failed. Events older than a day before that don't count.
    """
    clock = f"{checkpoint}-clock"
    if not path_exists(spark, clock):
        spark.createDataFrame([], ETL_LOG.schema).write.parquet(clock)
    files = spark.readStream.schema(ETL_LOG.schema).option("maxFilesPerTrigger", str(files_per_trigger))
    events = files.parquet(log_dir).unionByName(files.parquet(clock))
    # Windows start at midnight UTC, so the log's wall-clock time is read as UTC
    # whatever the session's zone.
    events = events.withColumn("_t", F.concat(F.col("etl_date").cast("string"), F.lit("Z")).cast("timestamp"))
    counts = (
        events.withWatermark("_t", "1 day")
        .where((F.col("process") == "load") & (F.col("status") == "failed"))
        .groupBy(F.window("_t", "1 day").alias("w"), "table_name")
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") >= k)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date((F.unix_seconds("w.start") / 86_400).cast("int"))
        closed = batch.where(F.col("table_name") != CLOCK).select(
            "table_name",
            day.cast("timestamp_ntz").alias("window_start"),
            F.date_add(day, 1).cast("timestamp_ntz").alias("window_end"),
            "failures",
        )
        closed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")  # A replayed batch replaces its own alerts.

    for read_clock in (False, True):
        if read_clock:
            known = {"process": F.lit("load"), "status": F.lit("failed"), "table_name": F.lit(CLOCK), "etl_date": wall_clock(now or _now())}
            tick = spark.range(1).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ETL_LOG.schema])
            tick.write.mode("append").parquet(clock)
        _run(counts.writeStream.outputMode("append").foreachBatch(write), checkpoint, spark, STATE_PARTITIONS)
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/*")
