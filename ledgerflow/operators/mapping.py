"""Source-to-target mappings of the banking warehouse.

A mapping is an ordered list of ``(target column, Column expression)``. It is
applied in one ``select``, so each mapping is a single narrow projection over
its source: no shuffle, one whole-stage code-generated stage, and the Parquet
scan reads only the source columns the expressions use.

``rules="code"`` (the default) reproduces what the original job computed;
``rules="documented"`` applies the written mapping document's rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R

Mapping = Sequence[tuple[str, Column]]

CODE = "code"
DOCUMENTED = "documented"

# Renames the campaign mapping applies, source name -> warehouse name.
CAMPAIGN_RENAMES = {
    "pdays": "days_since_last_campaign",
    "previous": "previous_campaign_contacts",
    "poutcome": "previous_campaign_outcome",
}

# Warehouse column order of each mapped table.
CUSTOMER_COLUMNS = ("customer_id", "birth_date", "gender", "location", "account_balance")
TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_time",
    "transaction_amount",
)
CAMPAIGN_COLUMNS = (
    "loan_data_id",
    "age",
    "job",
    "marital_id",
    "education_id",
    "default",
    "balance",
    "housing",
    "loan",
    "contact",
    "day",
    "month",
    "duration",
    "duration_in_year",
    "campaign",
    "days_since_last_campaign",
    "previous_campaign_contacts",
    "previous_campaign_outcome",
    "subscribed_deposit",
    "created_at",
    "updated_at",
)


def apply_mapping(df: DataFrame, mapping: Mapping, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` to the mapping's targets, in order, after ``keep`` columns."""
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the input")
    return df.select(*[F.col(c) for c in keep], *[expr.alias(name) for name, expr in mapping])


def _check_rules(rules: str) -> None:
    if rules not in (CODE, DOCUMENTED):
        raise ValueError(f"rules must be {CODE!r} or {DOCUMENTED!r}, not {rules!r}")


def customer_mapping(rules: str = CODE) -> Mapping:
    """Feed line -> warehouse customer row."""
    _check_rules(rules)
    if rules == CODE:
        birth = R.parse_short_date("customerdob")
        gender = R.recode_gender("custgender")
        balance = R.round_amount("custaccountbalance")
    else:
        birth = R.parse_short_date_documented("customerdob")
        gender = R.recode_gender_documented("custgender")
        balance = R.decimal_amount("custaccountbalance")
    return [
        ("customer_id", F.col("customerid")),
        ("birth_date", birth),
        ("gender", gender),
        ("location", F.col("custlocation")),
        ("account_balance", balance),
    ]


def transaction_mapping(rules: str = CODE) -> Mapping:
    """Feed line -> warehouse transaction row."""
    _check_rules(rules)
    if rules == CODE:
        date = R.parse_short_date("transactiondate")
        time = R.epoch_time_of_day("transactiontime")
        amount = R.round_amount("transactionamount_inr")
    else:
        date = R.parse_short_date_documented("transactiondate")
        time = R.packed_time_of_day("transactiontime")
        amount = R.decimal_amount("transactionamount_inr")
    return [
        ("transaction_id", F.col("transactionid")),
        ("customer_id", F.col("customerid")),
        ("transaction_date", date),
        ("transaction_time", time),
        ("transaction_amount", amount),
    ]


def campaign_mapping(rules: str = CODE) -> Mapping:
    """Campaign source row -> warehouse campaign row (20 columns in, 21 out)."""
    _check_rules(rules)
    balance = R.currency_int("balance") if rules == CODE else R.currency_int_documented("balance")
    derived = {
        "balance": balance,
        "duration_in_year": R.duration_in_years("duration"),
    }
    source_of = {target: source for source, target in CAMPAIGN_RENAMES.items()}
    out = []
    for name in CAMPAIGN_COLUMNS:
        if name in derived:
            out.append((name, derived[name]))
        else:
            out.append((name, F.col(source_of.get(name, name))))
    return out


def clean_customers(feed: DataFrame, rules: str = CODE, keep: Sequence[str] = ()) -> DataFrame:
    """Every feed line as a customer row; nothing dropped or merged."""
    return apply_mapping(feed, customer_mapping(rules), keep)


def clean_transactions(feed: DataFrame, rules: str = CODE, keep: Sequence[str] = ()) -> DataFrame:
    """Every feed line as a transaction row; nothing dropped or merged."""
    return apply_mapping(feed, transaction_mapping(rules), keep)


def clean_campaign(source: DataFrame, rules: str = CODE) -> DataFrame:
    """Campaign table in its warehouse layout."""
    return apply_mapping(source, campaign_mapping(rules))


def split_entities(feed: DataFrame, rules: str = CODE) -> DataFrame:
    """Customer part and transaction part of each feed line, side by side.

    One projection over one scan: projecting the customer columns gives the
    customers table's rows, the transaction columns plus ``customer_id`` the
    transactions table's rows, and ``file_name``/``line_no`` link both back
    to the line.
    """
    transaction = [(n, e) for n, e in transaction_mapping(rules) if n != "customer_id"]
    return apply_mapping(
        feed, [*customer_mapping(rules), *transaction], keep=("file_name", "line_no")
    )
