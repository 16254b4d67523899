"""Column-level operators: select, drop by pattern, rename, assign and conform.

All of them are projections: Catalyst folds them into the scan, so only the
needed columns are read and no data moves between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from keyledger.functions.numeric import nan_to_null, round_to_long

# Matches the blank or auto-named leading label column that CSV writers add:
# Spark names it _c0, pandas "Unnamed: 0".
LABEL_COLUMN_PATTERN = r"^(_c\d+|Unnamed: \d+|)$"


class UnknownColumnError(KeyError):
    """A requested column is not in the table."""


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names``, in that order; an unknown name raises.

    Names match exactly as written, regardless of the session's
    case-sensitivity setting.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise UnknownColumnError(f"unknown column(s) {missing}; table has {df.columns}")
    return df.select(*[df[n] for n in names])


def drop_columns_matching(df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Drop every column whose name contains a match of ``pattern`` (case-sensitive).

    The default pattern drops a leftover row-label column: a blank name, or
    an auto-generated one such as ``_c0`` or ``Unnamed: 0``.
    """
    rx = re.compile(LABEL_COLUMN_PATTERN if pattern is None else pattern)
    keep = [c for c in df.columns if not rx.search(c)]
    return df.select(*[df[c] for c in keep])


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the list must name each column once."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"rename needs {len(df.columns)} names for {df.columns}, got {len(names)}"
        )
    return df.toDF(*names)


def assign_columns(df: DataFrame, values: Mapping[str, Column | object], first: Sequence[str] = ()) -> DataFrame:
    """Set or overwrite columns with expressions or constants.

    Plain Python values become literals. Columns named in ``first`` are moved
    to the front; all others keep their order, new ones go last.
    """
    exprs = {k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()}
    out = df.withColumns(exprs)
    if first:
        rest = [c for c in out.columns if c not in first]
        out = out.select(*first, *rest)
    return out


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def conform_column(c: Column, source: DataType, target: DataType) -> Column:
    """Coerce one column to ``target`` as a database assignment would.

    Fractions entering an integer column are rounded half away from zero;
    NaN becomes NULL there. Other combinations are plain casts.
    """
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        return round_to_long(c).cast(target)
    return c.cast(target)


def conform_to_schema(
    df: DataFrame, target: StructType, require_all: bool = True, nan_as_null: bool = True
) -> DataFrame:
    """Coerce ``df``'s columns to the types of the same-named ``target`` fields.

    Columns match by name, never by position. Columns not in ``target`` pass
    through unchanged and keep their place. With ``require_all`` every
    target field must be present.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if require_all:
        missing = [f.name for f in target.fields if f.name not in types]
        if missing:
            raise UnknownColumnError(f"missing column(s) {missing} for the target schema")
    wanted = {f.name: f.dataType for f in target.fields}
    exprs = []
    for name in df.columns:
        if name in wanted:
            c = conform_column(F.col(name), types[name], wanted[name])
            if nan_as_null and isinstance(wanted[name], (FloatType, DoubleType)):
                c = nan_to_null(c)
            exprs.append(c.alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)
