"""Primary-key validation as a distributed data check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """A declared key has NULL parts or repeated values."""


def duplicate_key_values(
    df: DataFrame, key: Sequence[str], strict: bool = False, report_limit: int = 10
) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``.

    Rows whose key has a NULL part are grouped together (SQL grouping puts
    NULLs in one group), so a NULL key part shows up as a violation as soon
    as it is repeated. The count is one hash aggregate with partial
    aggregation. In ``strict`` mode any violation raises, naming up to
    ``report_limit`` offending values.
    """
    cols = list(key)
    bad = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .where(F.col("n") > 1)
    )
    if strict:
        sample = bad.limit(report_limit).collect()
        if sample:
            shown = [tuple(r[c] for c in cols) + (r["n"],) for r in sample]
            raise KeyViolationError(f"key {cols} is not unique: {shown}")
    return bad


def null_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any key part."""
    cond = None
    for c in key:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)
