"""Warehouse table contracts and conformance of rows to them.

A contract is plain data: an ordered schema, the primary key, unique columns,
foreign keys, text limits and the columns that default to the load time.
``conform`` gives rows the stored layout before a write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STAMP_COLUMNS = ("created_at", "updated_at")


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: StructType
    key: str
    unique: tuple[str, ...] = ()
    # column -> (parent table, parent key)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    # column -> maximum characters
    text_limits: dict[str, int] = field(default_factory=dict)
    # columns that take the load time when a write omits them
    load_time_defaults: tuple[str, ...] = STAMP_COLUMNS

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_STAMPS = (("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()))

MARITAL_STATUS = TableContract(
    "marital_status",
    _schema(("marital_id", LongType()), ("value", StringType()), *_STAMPS),
    key="marital_id",
    unique=("value",),
    text_limits={"value": 50},
)
EDUCATION_STATUS = TableContract(
    "education_status",
    _schema(("education_id", LongType()), ("value", StringType()), *_STAMPS),
    key="education_id",
    unique=("value",),
    text_limits={"value": 50},
)
MARKETING_CAMPAIGN = TableContract(
    "marketing_campaign_deposit",
    _schema(
        ("loan_data_id", LongType()),
        ("age", IntegerType()),
        ("job", StringType()),
        ("marital_id", LongType()),
        ("education_id", LongType()),
        ("default", BooleanType()),
        ("balance", IntegerType()),
        ("housing", BooleanType()),
        ("loan", BooleanType()),
        ("contact", StringType()),
        ("day", IntegerType()),
        ("month", StringType()),
        ("duration", IntegerType()),
        ("duration_in_year", IntegerType()),
        ("campaign", IntegerType()),
        ("days_since_last_campaign", IntegerType()),
        ("previous_campaign_contacts", IntegerType()),
        ("previous_campaign_outcome", StringType()),
        ("subscribed_deposit", BooleanType()),
        *_STAMPS,
    ),
    key="loan_data_id",
    foreign_keys={
        "marital_id": ("marital_status", "marital_id"),
        "education_id": ("education_status", "education_id"),
    },
    text_limits={"job": 100, "contact": 50, "month": 10, "previous_campaign_outcome": 50},
)
CUSTOMERS = TableContract(
    "customers",
    _schema(
        ("customer_id", StringType()),
        ("birth_date", DateType()),
        ("gender", StringType()),
        ("location", StringType()),
        ("account_balance", DoubleType()),
        *_STAMPS,
    ),
    key="customer_id",
    text_limits={"customer_id": 50, "gender": 10, "location": 255},
)
TRANSACTIONS = TableContract(
    "transactions",
    _schema(
        ("transaction_id", StringType()),
        ("customer_id", StringType()),
        ("transaction_date", DateType()),
        ("transaction_time", StringType()),
        ("transaction_amount", DoubleType()),
        *_STAMPS,
    ),
    key="transaction_id",
    foreign_keys={"customer_id": ("customers", "customer_id")},
)
ETL_LOG = TableContract(
    "etl_log",
    _schema(
        ("log_id", StringType()),
        ("step", StringType()),
        ("process", StringType()),
        ("status", StringType()),
        ("source", StringType()),
        ("table_name", StringType()),
        ("etl_date", TimestampNTZType()),
        ("error_msg", StringType()),
    ),
    key="log_id",
    load_time_defaults=(),
)

# Warehouse tables in load order: every parent before its children.
WAREHOUSE_TABLES = (EDUCATION_STATUS, MARITAL_STATUS, MARKETING_CAMPAIGN, CUSTOMERS, TRANSACTIONS)
CONTRACTS = {c.name: c for c in (*WAREHOUSE_TABLES, ETL_LOG)}


def children_of(table: str) -> list[str]:
    """Tables whose foreign keys point at ``table``."""
    return [c.name for c in WAREHOUSE_TABLES if any(p == table for p, _ in c.foreign_keys.values())]


def wall_clock(moment: dt.datetime) -> Column:
    """``moment`` as a zone-free literal.

    Built from text: a datetime literal would pass through the zones of the
    Python process and the session, and shift when they differ.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def conform(df: DataFrame, contract: TableContract, load_time: dt.datetime) -> DataFrame:
    """Give rows the table's column order and stored types.

    Omitted load-time columns take ``load_time``; a present column keeps its
    values, explicit NULLs included. A column the table does not know fails
    instead of being dropped silently.
    """
    unknown = [c for c in df.columns if c not in contract.columns]
    if unknown:
        raise ValueError(f"columns {unknown} are not in table {contract.name}")
    stamp = wall_clock(load_time)
    exprs = []
    for f in contract.schema.fields:
        if f.name in df.columns:
            exprs.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        elif f.name in contract.load_time_defaults:
            exprs.append(stamp.alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*exprs)
