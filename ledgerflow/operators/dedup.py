"""De-duplication operators built on aggregation, not on windows.

"Keep the latest row per key" is written as ``max(struct(order..., value...))``
grouped by the key. That is an aggregate with a map-side partial step (Spark
runs it sort-based, as struct buffers require), so a hot key (one customer
may hold a large share of all lines) collapses to one row per map task
before the shuffle instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import LINE_KEY


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str] = LINE_KEY,
    values: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    Returns the key columns followed by ``values`` (default: all other
    columns). ``order`` columns are kept when listed in ``values``. Rows with
    a NULL key form one group; filter them first if they are not wanted.

    ``tasks``: for keys that hardly repeat. Rows are dealt to that many tasks
    first, as combining them where they are read would sort them for nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    # An order column that is a value too is held once: rows are sorted and may be spilled.
    held = list(dict.fromkeys([*order, *values]))
    packed = F.struct(*[F.col(c).alias(f"__v{i}") for i, c in enumerate(held)])
    rows = df.select(*keys, packed.alias("__row"))
    if tasks:
        rows = rows.repartition(tasks, *keys)
    best = rows.groupBy(*keys).agg(F.max("__row").alias("__best"))
    return best.select(
        *keys, *[F.col(f"__best.__v{held.index(c)}").alias(c) for c in values]
    )


def distinct_lines(df: DataFrame, line_key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per physical line. Copies of a line are equal in every column."""
    return df.dropDuplicates(list(line_key))
