"""Validation jobs: rule checks, quarantine, feed diagnostics and profiles.

Every job reads the inputs from ``folder`` and returns the violations or
counts as a DataFrame. Checks aggregate first and join afterwards; profiles
compute all of a table's columns in one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.operators import checks as C
from ledgerflow.operators import mapping as M
from ledgerflow.operators.conform import CUSTOMERS, EDUCATION_STATUS, MARITAL_STATUS, MARKETING_CAMPAIGN
from ledgerflow.operators.dedup import distinct_lines
from ledgerflow.operators.profile import null_profile as profile_table
from ledgerflow.operators.profile import percent_half_up
from ledgerflow.plans.warehouse import (
    accepted,
    accepted_customer_ids,
    campaign_candidates,
    customer_candidates,
    latest_transactions,
    transaction_candidates,
    transaction_lines,
    without_rejected,
)
from ledgerflow.session import run_dir
from ledgerflow.sources import tables as T


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def loaded_customers(feed: DataFrame) -> DataFrame:
    """The customer rows a full refresh writes (without stamps), as a plan."""
    return accepted(customer_candidates(feed)).select(*M.CUSTOMER_COLUMNS)


def loaded_transactions(feed: DataFrame, with_line: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The transaction rows a full refresh writes (without stamps), as a plan.

    ``extra`` raw feed columns of each kept line are carried along.
    """
    rows = without_rejected(latest_transactions(feed, extra), feed)
    keep = [*M.TRANSACTION_COLUMNS, *(("file_name", "line_no") if with_line else ()), *extra]
    return rows.select(*keep)


# ------------------------------------------------------------------ rules


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys among the rows about to be loaded."""
    feed = T.bank_feed(spark, folder)
    return _union(
        [
            C.key_violations(feed.select(F.col("customerid").alias("k")), "k", "customers"),
            C.key_violations(feed.select(F.col("transactionid").alias("k")), "k", "transactions"),
            C.key_violations(T.campaign(spark, folder), "loan_data_id", MARKETING_CAMPAIGN.name),
            C.key_violations(T.education_status(spark, folder), "education_id", EDUCATION_STATUS.name),
            C.key_violations(T.marital_status(spark, folder), "marital_id", MARITAL_STATUS.name),
        ]
    )


def check_unique_values(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-NULL values of the lookups' unique ``value`` column."""
    return _union(
        [
            C.unique_violations(T.education_status(spark, folder), "value", EDUCATION_STATUS.name),
            C.unique_violations(T.marital_status(spark, folder), "value", MARITAL_STATUS.name),
        ]
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child references with no parent, with the rows carrying each."""
    camp = T.campaign(spark, folder)
    return _union(
        [
            C.foreign_key_orphans(
                camp, "marital_id", T.marital_status(spark, folder), "marital_id",
                MARKETING_CAMPAIGN.name,
            ),
            C.foreign_key_orphans(
                camp, "education_id", T.education_status(spark, folder), "education_id",
                MARKETING_CAMPAIGN.name,
            ),
            C.foreign_key_orphans(
                T.bank_feed(spark, folder), "customerid", T.dwh_customers(spark, folder),
                "customer_id", T.BANK_FEED,
            ),
        ]
    )


def check_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded genders outside Male, Female, Other, with their line counts."""
    rows = T.bank_feed(spark, folder).select(R.recode_gender("custgender").alias("gender"))
    return C.domain_violations(rows, "gender", R.GENDER_DOMAIN)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the audit table's NOT NULL columns."""
    return C.null_counts(T.audit_history(spark, folder), ["log_id", "etl_date"])


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Values over each limited text column's character limit."""
    customers = M.clean_customers(T.bank_feed(spark, folder))
    campaign = M.clean_campaign(T.campaign(spark, folder))
    return _union(
        [
            C.length_violations(customers, CUSTOMERS.text_limits, CUSTOMERS.name),
            C.length_violations(campaign, MARKETING_CAMPAIGN.text_limits, MARKETING_CAMPAIGN.name),
            C.length_violations(T.education_status(spark, folder), EDUCATION_STATUS.text_limits, EDUCATION_STATUS.name),
            C.length_violations(T.marital_status(spark, folder), MARITAL_STATUS.text_limits, MARITAL_STATUS.name),
        ]
    )


def validate_warehouse_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of every table with its violation count, zeros included."""

    def total(df: DataFrame, table: str, rule: str, col: str, where=None) -> DataFrame:
        if where is not None:
            df = df.where(where)
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    pk = check_primary_keys(spark, folder)
    uq = check_unique_values(spark, folder)
    camp = T.campaign(spark, folder)
    fk = _union(
        [
            C.foreign_key_orphans(camp, "marital_id", T.marital_status(spark, folder), "marital_id", MARKETING_CAMPAIGN.name),
            C.foreign_key_orphans(camp, "education_id", T.education_status(spark, folder), "education_id", MARKETING_CAMPAIGN.name),
        ]
    )
    # Transactions are checked against the customer ids of the same feed,
    # which by construction contain every non-NULL id: no orphans possible.
    txn_fk = spark.createDataFrame([], "orphan_rows bigint")
    dom = check_gender_domain(spark, folder)
    lng = check_text_lengths(spark, folder)
    t = F.col("table_name")
    parts = [
        total(pk, name, "primary_key", "occurrences", t == name)
        for name in ("customers", "transactions", MARKETING_CAMPAIGN.name, EDUCATION_STATUS.name, MARITAL_STATUS.name)
    ]
    parts += [total(uq, name, "unique", "occurrences", t == name) for name in (EDUCATION_STATUS.name, MARITAL_STATUS.name)]
    parts += [
        total(fk, MARKETING_CAMPAIGN.name, "foreign_key", "orphan_rows"),
        total(txn_fk, "transactions", "foreign_key", "orphan_rows"),
        total(dom, "customers", "domain", "rows"),
    ]
    parts += [
        total(lng, name, "length", "violations", t == name)
        for name in ("customers", MARKETING_CAMPAIGN.name, EDUCATION_STATUS.name, MARITAL_STATUS.name)
    ]
    return _union(parts)


def quarantine_reasons(feed: DataFrame) -> DataFrame:
    """Each distinct feed line with the sorted codes of every rule it fails."""
    def unreadable(raw: str, cleaned):
        return F.col(raw).isNotNull() & cleaned.isNull()

    def bad_number(raw: str):
        v = R.round_amount(raw)
        return F.col(raw).isNotNull() & (v.isNull() | F.isnan(v))

    gender = R.recode_gender("custgender")
    flags = {
        "missing_transaction_id": F.col("transactionid").isNull(),
        "missing_customer_id": F.col("customerid").isNull(),
        "bad_transaction_date": unreadable("transactiondate", R.parse_short_date("transactiondate")),
        "bad_birth_date": unreadable("customerdob", R.parse_short_date("customerdob")),
        "bad_time": unreadable("transactiontime", R.epoch_time_of_day("transactiontime")),
        "bad_amount": bad_number("transactionamount_inr"),
        "bad_balance": bad_number("custaccountbalance"),
        "bad_gender": gender.isNotNull() & ~gender.isin(*R.GENDER_DOMAIN),
        "long_location": R.text_over_limit("custlocation", CUSTOMERS.text_limits["location"]),
    }
    keep = [F.col("file_name"), F.col("line_no"), F.col("transactionid").alias("transaction_id")]
    # Copies of a line are equal, so their reasons are too: filter first and
    # fold copies afterwards, shuffling only the failing lines.
    return distinct_lines(C.rows_with_reasons(feed, keep, flags))


def quarantine_bank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of failing feed lines and return its rows."""
    out = run_dir(spark, "quarantine_bank_rows")
    quarantine_reasons(T.bank_feed(spark, folder, spread=True)).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ diagnostics


def duplicate_bank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines read more than once, with their number of copies."""
    return (
        T.bank_feed(spark, folder)
        .groupBy(*T.LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def transaction_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids sent on more than one distinct line."""
    feed = T.bank_feed(spark, folder).where(F.col("transactionid").isNotNull())
    lines = distinct_lines(feed.select("transactionid", "transactionamount_inr", *T.LINE_KEY))
    return (
        lines.groupBy(F.col("transactionid").alias("transaction_id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("transactionamount_inr").alias("distinct_amounts"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("lines") > 1)
    )


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose lines disagree on birth date, gender or town.

    A customer's lines are counted per file first, so a hot customer is spread over the
    files, and then put together. Both steps are dealt to as many tasks as the feed's
    size asks for.
    """
    tasks = T.sorting_tasks(spark, folder, T.BANK_FEED)
    compared = ["customerid", "customerdob", "custgender", "custlocation"]
    feed = T.bank_feed(spark, folder).where(F.col("customerid").isNotNull()).select(*compared, "file_name")
    per_file = feed.repartition(tasks, *feed.columns).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("lines"))
    spellings = per_file.repartition(tasks, "customerid").groupBy(*compared).agg(F.sum("lines").alias("lines"))
    rows = M.clean_customers(spellings.withColumn("custaccountbalance", F.lit(None).cast("string")), keep=["lines"])
    # Few values are left per customer. Distinct counts side by side would deal the rows anew.
    values = {"birth_dates": "birth_date", "genders": "gender", "locations": "location"}
    counts = rows.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), *[F.size(F.collect_set(c)).cast("bigint").alias(n) for n, c in values.items()]
    )
    return counts.where(
        (F.col("birth_dates") > 1) | (F.col("genders") > 1) | (F.col("locations") > 1)
    )


def late_arriving_lines(feed: DataFrame, max_days: int = 3) -> DataFrame:
    out = feed.select(
        "file_name",
        "line_no",
        F.col("transactionid").alias("transaction_id"),
        R.parse_short_date("transactiondate").alias("transaction_date"),
        R.arrival_date("file_name").alias("arrival_date"),
    ).withColumn("days_late", F.datediff("arrival_date", "transaction_date"))
    late = out.where(F.col("transaction_date").isNotNull() & (F.col("days_late") > max_days))
    # Filter before folding copies: only late lines are shuffled.
    return distinct_lines(late)


def late_arriving_transactions(spark: SparkSession, folder: str, max_days: int = 3) -> DataFrame:
    """Lines that arrived more than ``max_days`` days after their date."""
    return late_arriving_lines(T.bank_feed(spark, folder, spread=True), max_days)


def feed_arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines per drop file and days late, to choose a stream's watermark.

    Negative where a transaction is dated after its file, NULL without a date.
    """
    feed = T.bank_feed(spark, folder, spread=True)
    late = F.datediff(R.arrival_date("file_name"), R.parse_short_date("transactiondate"))
    lines = distinct_lines(feed.select(*T.LINE_KEY, late.alias("days_late")))
    return lines.groupBy("file_name", "days_late").agg(F.count(F.lit(1)).alias("lines"))


def rule_impact(source: DataFrame, table: str, mapping: Callable[[str], M.Mapping], columns: list[str]) -> DataFrame:
    """How many values of ``columns`` the documented rules would change, add or remove.

    Both sets of rules are applied to each row in one scan. NULL and NaN are no value.
    """
    code, documented = dict(mapping(M.CODE)), dict(mapping(M.DOCUMENTED))
    both = source.select(*[code[c].alias(f"{c}_now") for c in columns], *[documented[c].alias(f"{c}_then") for c in columns])
    kinds = dict(both.dtypes)

    def value(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name)) if kinds[name] == "double" else F.col(name)

    def impact(c: str) -> Column:
        now, then = value(f"{c}_now"), value(f"{c}_then")
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(now != then).alias("changed_rows"),
            F.count_if(now.isNull() & then.isNotNull()).alias("gained_rows"),
            F.count_if(now.isNotNull() & then.isNull()).alias("lost_rows"),
        )

    return both.agg(F.array(*[impact(c) for c in columns]).alias("impacts")).select(F.inline("impacts"))


def mapping_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What switching from the code's cleansing rules to the documented ones would change."""
    feed = T.bank_feed(spark, folder, spread=True)
    return _union(
        [
            rule_impact(feed, "customers", M.customer_mapping, ["birth_date", "gender", "account_balance"]),
            rule_impact(
                feed, "transactions", M.transaction_mapping, ["transaction_date", "transaction_time", "transaction_amount"]
            ),
            rule_impact(T.campaign(spark, folder), MARKETING_CAMPAIGN.name, M.campaign_mapping, ["balance"]),
        ]
    )


# ---------------------------------------------------------------- profiles


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every input table, repeats counted."""
    return _union(
        [
            T.read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            for name in T.INPUT_TABLES
        ]
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percent NULL of every column of every input table."""
    return _union([profile_table(T.read_table(spark, folder, n), n) for n in T.INPUT_TABLES])


def write_json_report(df: DataFrame, report_root: str) -> str:
    """Save rows as JSON Lines (NULL fields written out) as the newest report.

    Each report goes to a new ``version=<n>`` folder under ``report_root``;
    readers take the highest version, so a new report replaces the earlier
    one without deleting anything.
    """
    import time

    path = f"{report_root.rstrip('/')}/version={time.time_ns()}"
    df.coalesce(1).write.option("ignoreNullFields", False).json(path)
    return path


def read_latest_report(spark: SparkSession, report_root: str, schema: str) -> DataFrame:
    """The rows of the newest report under ``report_root``."""
    all_versions = spark.read.schema(f"{schema}, version bigint").json(report_root)
    newest = all_versions.agg(F.max("version")).first()[0]
    return all_versions.where(F.col("version") == newest).drop("version")


PROFILE_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, null_pct double"


def null_profile_report(spark: SparkSession, folder: str, report_root: str | None = None) -> DataFrame:
    """Write the feed's null profile as the newest JSON report; return it read back."""
    root = report_root or f"{run_dir(spark, 'reports')}/null_profile"
    write_json_report(profile_table(T.bank_feed(spark, folder), T.BANK_FEED), root)
    return read_latest_report(spark, root, PROFILE_SCHEMA)


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed column: NULLs, unreadable values and the valid percent."""
    feed = T.bank_feed(spark, folder, spread=True)

    def bad_number(raw: str):
        v = R.round_amount(raw)
        return v.isNull() | F.isnan(v)

    gender = R.recode_gender("custgender")
    invalid = {
        "transactionid": F.lit(False),
        "customerid": F.lit(False),
        "customerdob": R.parse_short_date("customerdob").isNull(),
        "custgender": ~gender.isin(*R.GENDER_DOMAIN),
        "custlocation": R.text_over_limit("custlocation", CUSTOMERS.text_limits["location"]),
        "custaccountbalance": bad_number("custaccountbalance"),
        "transactiondate": R.parse_short_date("transactiondate").isNull(),
        "transactiontime": R.epoch_time_of_day("transactiontime").isNull(),
        "transactionamount_inr": bad_number("transactionamount_inr"),
    }
    names = list(T.FEED_TEXT_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(names):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & invalid[c]).alias(f"_b{i}"))
    one = feed.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("null_rows"),
                F.col(f"_b{i}").alias("invalid_rows"),
            )
            for i, c in enumerate(names)
        ]
    )
    long = one.select(F.col("_rows").alias("rows"), F.inline(pairs))
    good = F.col("rows") - F.col("null_rows") - F.col("invalid_rows")
    return long.select(
        "column_name", "rows", "null_rows", "invalid_rows",
        percent_half_up(good, F.col("rows")).alias("valid_pct"),
    )


def source_target_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse table: source rows, loaded, rejected and superseded rows."""
    feed = T.bank_feed(spark, folder)
    cust = customer_candidates(feed)
    txn = transaction_candidates(transaction_lines(feed), accepted_customer_ids(feed))
    bad = F.size("reasons") > 0

    def feed_side(cands: DataFrame, key_raw: str, key: str, table: str) -> DataFrame:
        rejected_keys = cands.where(bad & F.col(key).isNotNull()).select(F.col(key).alias("_rk"))
        per_key = feed.groupBy(F.col(key_raw).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        joined = per_key.join(rejected_keys, per_key["_k"] == rejected_keys["_rk"], "left")
        # Candidates hold one row per non-NULL key, so the keys that are not
        # rejected are exactly the loaded rows.
        rejected = F.col("_k").isNull() | F.col("_rk").isNotNull()
        stats = joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("source_rows"),
            F.count_if(~rejected).alias("loaded_rows"),
            F.coalesce(F.sum(F.when(rejected, F.col("_n"))), F.lit(0)).cast("bigint").alias("rejected_rows"),
        )
        return stats.select(F.lit(table).alias("table_name"), "source_rows", "loaded_rows", "rejected_rows")

    camp = campaign_candidates(
        M.clean_campaign(T.campaign(spark, folder)), T.marital_status(spark, folder), T.education_status(spark, folder)
    )
    camp_stats = camp.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(~bad).alias("loaded_rows"),
        F.count_if(bad).alias("rejected_rows"),
    ).select(F.lit(MARKETING_CAMPAIGN.name).alias("table_name"), "source_rows", "loaded_rows", "rejected_rows")

    def lookup(name: str) -> DataFrame:
        n = T.read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("source_rows"))
        return n.select(F.lit(name).alias("table_name"), "source_rows", F.col("source_rows").alias("loaded_rows"), F.lit(0).cast("bigint").alias("rejected_rows"))

    out = _union(
        [
            lookup(EDUCATION_STATUS.name),
            lookup(MARITAL_STATUS.name),
            camp_stats,
            feed_side(cust, "customerid", "customer_id", "customers"),
            feed_side(txn, "transactionid", "transaction_id", "transactions"),
        ]
    )
    return out.withColumn(
        "superseded_rows", F.col("source_rows") - F.col("loaded_rows") - F.col("rejected_rows")
    )
