"""Text rules that Spark has no built-in expression for.

Spark SQL has no Unicode normalisation function, so the canonical town name
is computed by a vectorised pandas UDF (Arrow batches, no per-row JVM/Python
round trip). Callers should apply it to *distinct* raw values after an
aggregation, so the Python work grows with the number of spellings rather
than the number of feed lines.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's functions with the UDF by value, so Python workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_text(value: str | None) -> str | None:
    """NFC, outer white space removed, inner runs made one space, upper case."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    return " ".join(text.split()).upper()


@pandas_udf(StringType())
def _canonical_location_udf(values: pd.Series) -> pd.Series:
    return values.map(canonical_text, na_action="ignore")


def canonical_location(c: Column | str) -> Column:
    """Canonical town spelling: case, spacing and NFC/NFD no longer matter."""
    return _canonical_location_udf(F.col(c) if isinstance(c, str) else c)
