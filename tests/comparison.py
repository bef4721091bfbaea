"""Order-insensitive comparison of results."""

import math


def rows_of(df, columns=None):
    """Rows as sorted tuples, for order-insensitive comparison."""
    def norm(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "NaN"
            return round(v, 6)
        return v

    cols = columns or df.columns
    out = [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)
