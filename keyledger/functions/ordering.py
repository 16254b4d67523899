"""Sort expressions with missing values last in either direction.

Spark puts NULL first when ascending and NaN first when descending. The
tables here treat both as missing and want them after every number, so a
double key is first mapped NaN -> NULL and then sorted ``*_nulls_last``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from keyledger.functions.numeric import nan_to_null

SortSpec = str | tuple[str, bool]


def normalize_specs(specs: Sequence[SortSpec]) -> list[tuple[str, bool]]:
    """Turn ``"col"`` or ``("col", ascending)`` items into ``(name, ascending)`` pairs."""
    out = []
    for s in specs:
        if isinstance(s, str):
            out.append((s, True))
        else:
            name, asc = s
            out.append((name, bool(asc)))
    return out


def missing_last_key(df: DataFrame, name: str) -> Column:
    """The value to sort ``name`` by, with NaN folded into NULL for float columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return nan_to_null(c)
    return c


def sort_columns(df: DataFrame, specs: Sequence[SortSpec]) -> list[Column]:
    """Sort expressions for ``specs``; NULL and NaN go last in both directions."""
    cols = []
    for name, asc in normalize_specs(specs):
        key = missing_last_key(df, name)
        cols.append(key.asc_nulls_last() if asc else key.desc_nulls_last())
    return cols
