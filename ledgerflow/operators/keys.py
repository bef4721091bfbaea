"""Generated keys and global positions without a single-task window.

A global ``row_number()`` moves every row into one partition. Instead, rows
are numbered inside their partition (the low bits of
``monotonically_increasing_id``) and each partition adds the row count of the
partitions before it. Only the per-partition counts, one row per partition,
travel through a broadcast join, so nothing grows with the data except the
number of partitions. The numbered input is written once first, so the
counting pass and the numbering pass see exactly the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerflow.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 low bits


def _stable(df: DataFrame) -> DataFrame:
    """Fix the rows (and generated values) so later passes see the same ones."""
    return materialize(df, "stable")


def with_dense_index(df: DataFrame, name: str, order: Sequence[Column] | None = None) -> DataFrame:
    """Add ``name`` = 1..n, each once, with no gaps.

    With ``order`` the numbers follow that total order (a range-partitioned
    sort); without it the numbering follows the input's partitions.
    """
    if order:
        df = df.orderBy(*order)
    tagged = _stable(df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so a window over it is cheap.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    low = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + low + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def assign_serial(df: DataFrame, key: str) -> DataFrame:
    """Fill a serial key column with 1..n, as a freshly refreshed table does."""
    out = with_dense_index(df.drop(key) if key in df.columns else df, key)
    return out.select(key, *[c for c in out.columns if c != key])


def with_uuid(df: DataFrame, name: str) -> DataFrame:
    """Add a random version-4 UUID per row, materialised once.

    ``uuid()`` draws new values on every evaluation, so the result is
    written once: reading it again gives the same ids.
    """
    return _stable(df.withColumn(name, F.expr("uuid()")))
