"""Jobs that generate keys and conform rows to the stored layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import mapping as M
from ledgerflow.operators.conform import CUSTOMERS, conform
from ledgerflow.operators.keys import assign_serial, with_uuid
from ledgerflow.plans.warehouse import DEFAULT_LOAD_TIME
from ledgerflow.sources import tables as T


def assign_serial_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Number every campaign row 1..n as a keyless load into a serial column."""
    rows = T.campaign(spark, folder).select("loan_data_id")
    return assign_serial(rows, "serial_id").select("loan_data_id", "serial_id")


def assign_audit_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh version-4 UUID per audit row, fixed once assigned."""
    log = T.audit_history(spark, folder).select("log_id")
    return with_uuid(log, "new_log_id")


def conform_to_warehouse_schema(
    spark: SparkSession, folder: str, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Cleaned customer lines in the customers table's exact stored layout."""
    return conform(M.clean_customers(T.bank_feed(spark, folder)), CUSTOMERS, load_time)
