"""Integrity checks the warehouse declares, run as distributed jobs.

Parquet tables enforce no keys or CHECK constraints, so each rule becomes a
DataFrame job that returns the violations instead of failing an insert. All
checks aggregate before anything is joined: the child side of a foreign-key
check is reduced to one row per distinct key value (map-side partial
aggregation), so a hot key costs one row per task, not one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cleanse import text_over_limit


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Primary-key violations: NULL keys and keys on more than one row.

    Returns ``table_name, key_value, occurrences`` with the key as text.
    """
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col("_k").cast("string").alias("key_value"),
        "occurrences",
    )


def unique_violations(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-NULL values on more than one row; NULLs may repeat."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), F.col("value").cast("string").alias("value"), "occurrences"
    )


def foreign_key_orphans(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    child_table: str,
) -> DataFrame:
    """Distinct non-NULL child references with no parent, and their row counts.

    The child is aggregated to one row per reference before the anti join.
    """
    refs = (
        child.where(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_fk"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = refs.join(keys, refs["_fk"] == keys["_pk"], "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(fk).alias("fk_column"),
        F.col("_fk").cast("string").alias("fk_value"),
        "orphan_rows",
    )


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*allowed))
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column, one row per column, always all of them."""
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    return _unpivot(agg, columns, "_n", "column_name", "null_rows")


def length_violations(df: DataFrame, limits: dict[str, int], table_name: str) -> DataFrame:
    """Count values over each column's character limit (trailing spaces free)."""
    names = list(limits)
    agg = df.agg(
        *[F.count_if(text_over_limit(c, limits[c])).alias(f"_v{i}") for i, c in enumerate(names)]
    )
    out = _unpivot(agg, names, "_v", "column_name", "violations")
    limit_of = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(limits[c]))])
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        limit_of[F.col("column_name")].cast("int").alias("max_chars"),
        "violations",
    )


def _unpivot(one_row: DataFrame, names: Sequence[str], prefix: str, name_col: str, value_col: str) -> DataFrame:
    """Turn one aggregated row of ``prefix<i>`` columns into (name, value) rows."""
    pairs = F.array(
        *[
            F.struct(F.lit(n).alias(name_col), F.col(f"{prefix}{i}").alias(value_col))
            for i, n in enumerate(names)
        ]
    )
    return one_row.select(F.inline(pairs))


def reasons_array(flags: dict[str, Column]) -> Column:
    """Sorted array of the reason codes whose flag is true (empty if none)."""
    codes = [F.when(flag, F.lit(code)) for code, flag in sorted(flags.items())]
    return F.array_compact(F.array(*codes))


def rows_with_reasons(df: DataFrame, keep: Sequence[Column], flags: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``reasons`` for rows failing at least one flag.

    The reasons are computed in one projection and wrapped in a one-element
    ``inline``, so the filter on them stays above the projection: the rule
    expressions run once per row, after any repartition of the input,
    instead of once in a pushed-down filter and again in the projection.
    """
    row = F.struct(*keep, reasons_array(flags).alias("reasons"))
    return df.select(F.inline(F.array(row))).where(F.size("reasons") > 0)
