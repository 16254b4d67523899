"""Joins of keyed tables: pandas-style inner merge, aligned merge and key checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.names import KEY


def merge_inner(
    left: DataFrame,
    right: DataFrame,
    left_on: str = KEY,
    right_on: str | None = None,
    null_equal: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner equi-join with pandas ``merge`` naming.

    Equal key names give one key column; different names keep both. Other
    names present on both sides get ``suffixes``. Missing keys match each
    other by default (``null_equal=False`` gives SQL equality). Duplicate
    keys multiply. Catalyst picks the join algorithm; with adaptive
    execution, a key holding a large share of one side is split across
    tasks by the skew-join rule.
    """
    right_on = right_on or left_on
    l_alias, r_alias = f"l{uuid.uuid4().hex[:8]}", f"r{uuid.uuid4().hex[:8]}"
    lft, rgt = left.alias(l_alias), right.alias(r_alias)
    lk, rk = F.col(f"{l_alias}.`{left_on}`"), F.col(f"{r_alias}.`{right_on}`")
    cond = lk.eqNullSafe(rk) if null_equal else lk == rk
    joined = lft.join(rgt, cond, "inner")
    same_key = left_on == right_on
    common = (set(left.columns) & set(right.columns)) - ({left_on} if same_key else set())
    out = []
    for c in left.columns:
        name = c + suffixes[0] if c in common else c
        if same_key and c == left_on:
            # The right key is NULL-safe equal to the left one, so either side serves.
            out.append(F.col(f"{l_alias}.`{c}`").alias(c))
        else:
            out.append(F.col(f"{l_alias}.`{c}`").alias(name))
    for c in right.columns:
        if same_key and c == right_on:
            continue
        name = c + suffixes[1] if c in common else c
        out.append(F.col(f"{r_alias}.`{c}`").alias(name))
    return joined.select(*out)


def write_bucketed(
    df: DataFrame,
    location: str,
    key: str = KEY,
    buckets: int | None = None,
    table: str | None = None,
) -> str:
    """Store ``df`` bucketed and sorted by ``key`` as an external catalog table.

    Rows are hash-partitioned on ``key`` into exactly ``buckets`` tasks
    first, so each bucket is one file, sorted by ``key``. Two tables stored
    with the same key and bucket count join without an exchange. Returns
    the table name.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = table or f"kl_bucketed_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(n, F.col(key))
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(n, key)
        .sortBy(key)
        .option("path", location)
        .saveAsTable(name)
    )
    return name


def merge_on_index(spark: SparkSession, left_table: str, right_table: str, key: str = KEY) -> DataFrame:
    """Inner join of two tables stored with the same bucket layout on ``key``.

    Both scans already deliver rows hash-distributed by ``key``, so the
    sort-merge join needs no exchange on either side. NULL keys never match.
    """
    left = spark.table(left_table)
    right = spark.table(right_table)
    other = [c for c in right.columns if c != key]
    return left.join(right, key, "inner").select(key, *[c for c in left.columns if c != key], *other)


def join_row_count(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """One row: ``n_left``, ``n_right`` and ``n_joined``, the inner join's row count.

    Both key columns are stacked and counted per key in one aggregate (the
    partial aggregate collapses each task's keys before the shuffle); the
    join's size is the sum over non-null keys of left count times right count.
    """
    tagged = left.select(key, F.lit(1).alias("__kl_l"), F.lit(0).alias("__kl_r")).unionByName(
        right.select(key, F.lit(0).alias("__kl_l"), F.lit(1).alias("__kl_r"))
    )
    per_key = tagged.groupBy(key).agg(F.sum("__kl_l").alias("cl"), F.sum("__kl_r").alias("cr"))
    return per_key.agg(
        F.coalesce(F.sum("cl"), F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce(F.sum("cr"), F.lit(0)).cast("bigint").alias("n_right"),
        F.coalesce(
            F.sum(F.when(F.col(key).isNotNull(), F.col("cl") * F.col("cr"))), F.lit(0)
        ).cast("bigint").alias("n_joined"),
    )


def key_reconciliation(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Keys present in exactly one of two tables, with ``side`` 'left_only' or 'right_only'.

    Both key columns are stacked and grouped once; the partial aggregate
    collapses each task's keys before the shuffle.
    """
    tagged = left.select(key, F.lit(1).alias("__kl_l"), F.lit(0).alias("__kl_r")).unionByName(
        right.select(key, F.lit(0).alias("__kl_l"), F.lit(1).alias("__kl_r"))
    )
    sides = tagged.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("__kl_l").alias("__kl_l"), F.max("__kl_r").alias("__kl_r")
    )
    return sides.where(F.col("__kl_l") + F.col("__kl_r") == 1).select(
        key, F.when(F.col("__kl_l") == 1, "left_only").otherwise("right_only").alias("side")
    )


def join_target(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """The keyed target: one row per key in both base extracts, left measures then right."""
    other = [c for c in right.columns if c != key]
    return left.join(right, key, "inner").select(key, *[c for c in left.columns if c != key], *other)
