"""Keyed upserts: replace matching rows, insert new keys, keep the rest.

Spark's Parquet tables have no ``MERGE``, so an upsert is a new snapshot:

* whole-row replacement: ``target LEFT ANTI JOIN changes ∪ changes``;
* a subset of columns: a left join of the target to the changes (for
  updates) plus the change rows whose key the target lacks (for inserts);
* newest day wins: as above, but a change only applies when its
  ``(drop_date, line_no)`` is not older than the one stored on the row.

The change set is materialized and measured once (:mod:`sizing`). When it
fits the broadcast threshold, every join broadcasts it and the large
target is streamed through map tasks without being shuffled; otherwise
the joins shuffle and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyledger.functions.names import DROP_DATE, KEY, LINE_NO
from keyledger.operators.columns import UnknownColumnError, conform_to_schema
from keyledger.operators.sizing import materialize_bounded


class DropKeyError(ValueError):
    """A drop holds a NULL key or repeats a key."""

    def __init__(self, message: str, offending: list | None = None):
        super().__init__(message)
        self.offending = offending or []


def key_violations(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Key values that are NULL or appear more than once, with their row count ``n``."""
    return changes.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        F.col(key).isNull() | (F.col("n") > 1)
    )


def check_unique_keys(changes: DataFrame, key: str = KEY, report_limit: int = 100) -> None:
    """Raise :class:`DropKeyError` naming offending keys when ``key`` is NULL or repeated.

    Only a bounded sample of offenders (``report_limit``) reaches the
    driver for the message; the check itself is one distributed aggregate.
    """
    bad = key_violations(changes, key)
    sample = [(r[key], r["n"]) for r in bad.limit(report_limit).collect()]
    if sample:
        raise DropKeyError(
            f"drop has NULL or repeated {key}: {sample[:10]}"
            + (" ..." if len(sample) > 10 else ""),
            offending=sample,
        )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    validate: bool = False,
) -> DataFrame:
    """Replace target rows whose key is in ``changes``, insert the other change rows.

    ``changes`` must hold at most one row per key and every target column
    (matched by name; values are conformed to the target's types, fractions
    rounded half away from zero). A NULL in a change overwrites. Applying the
    same changes twice gives the same table; empty changes change nothing.
    """
    if validate:
        check_unique_keys(changes, key)
    missing = [c for c in target.columns if c not in changes.columns]
    if missing:
        raise UnknownColumnError(f"changes lack target column(s) {missing}")
    conformed = conform_to_schema(changes.select(*target.columns), target.schema)
    bounded = materialize_bounded(conformed)
    side = bounded.for_join()
    kept = target.join(side.select(key), key, "left_anti")
    return kept.unionByName(side)


def upsert_columns(
    target: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    key: str = KEY,
) -> DataFrame:
    """Set ``columns`` from ``changes`` on matching keys; keep every other target column.

    New keys are inserted with ``columns`` set and every other column NULL.
    Target-only columns (a row label, extra measures) survive updates.
    """
    cols = list(columns)
    schema = StructType([target.schema[c] for c in [key] + cols])
    conformed = conform_to_schema(changes.select(key, *cols), schema)
    bounded = materialize_bounded(conformed.withColumn("__kl_hit", F.lit(True)))
    side = bounded.for_join()
    renamed = side.select(key, "__kl_hit", *[F.col(c).alias(f"__kl_new_{c}") for c in cols])
    joined = target.join(renamed, key, "left")
    updated = joined.select(
        *[
            (
                F.when(F.col("__kl_hit"), F.col(f"__kl_new_{c}")).otherwise(F.col(c)).alias(c)
                if c in cols
                else F.col(c)
            )
            for c in target.columns
        ]
    )
    if bounded.broadcast:
        matched = target.select(key).join(side.select(key), key, "left_semi")
        inserts = side.join(F.broadcast(matched), key, "left_anti")
    else:
        inserts = side.join(target.select(key), key, "left_anti")
    new_rows = inserts.select(
        *[
            (F.col(c) if c in cols or c == key else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in target.columns
        ]
    )
    return updated.unionByName(new_rows)


def upsert_newest(
    target: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    version: Sequence[str] = (DROP_DATE, LINE_NO),
) -> DataFrame:
    """Apply ``changes`` where they are not older than the row's stored version.

    ``target`` and ``changes`` both carry the ``version`` columns (NULL on
    target rows that no change has touched). A change replaces the whole row
    when its version is at least the stored one, so a late older drop never
    overrides a newer one and replaying a change is harmless. ``changes``
    holds one row per key.
    """
    ver = list(version)
    value_cols = [c for c in target.columns if c != key]
    missing = [c for c in target.columns if c not in changes.columns]
    if missing:
        raise UnknownColumnError(f"changes lack target column(s) {missing}")
    conformed = conform_to_schema(changes.select(*target.columns), target.schema)
    bounded = materialize_bounded(conformed)
    side = bounded.for_join()
    incoming = F.struct(*[F.col(f"__kl_in_{v}") for v in ver])
    stored = F.struct(*[F.col(v) for v in ver])
    renamed = side.select(key, F.lit(True).alias("__kl_hit"), *[F.col(c).alias(f"__kl_in_{c}") for c in value_cols])
    if bounded.broadcast:
        joined = target.join(renamed, key, "left")
        take = F.col("__kl_hit") & (
            F.col(ver[0]).isNull() | (incoming >= stored)
        )
        updated = joined.select(
            key,
            *[F.when(take, F.col(f"__kl_in_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        )
        matched = target.select(key).join(side.select(key), key, "left_semi")
        inserts = side.join(F.broadcast(matched), key, "left_anti")
        return updated.unionByName(inserts.select(*target.columns))
    joined = target.withColumn("__kl_present", F.lit(True)).join(renamed, key, "full_outer")
    take = F.col("__kl_hit") & (
        F.col("__kl_present").isNull() | F.col(ver[0]).isNull() | (incoming >= stored)
    )
    return joined.select(
        key,
        *[F.when(take, F.col(f"__kl_in_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
    )
