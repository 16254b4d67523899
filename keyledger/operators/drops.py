"""Operators over the landed delta log: winners, dedupe, quarantine and reports.

A drop is one ``drop_date``'s rows. Within a drop the row with the largest
``line_no`` wins for a repeated key; across drops the latest day wins.
Rows equal in ``(drop_date, line_no)`` are copies (republished drops and
repeated writes), so they can be collapsed freely.

Winners are computed with ``max(struct(order..., values...))`` in a hash
aggregate rather than a ranking window: each task first reduces its own rows
to one per key, so a key holding a third of all rows costs one row per task
in the shuffle instead of a third of the table in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.names import DROP_DATE, KEY, LINE_NO, LOADED_AT

WINNER = "__kl_win"


def _values(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def for_day(delta: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The rows of one day's drop; the filter is pushed into the scan."""
    return delta.where(F.col(DROP_DATE) == F.lit(run_date).cast("date"))


def up_to_day(delta: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The rows of every drop dated on or before ``as_of``, whenever they landed."""
    return delta.where(F.col(DROP_DATE) <= F.lit(as_of).cast("date"))


def drop_winners(
    delta: DataFrame, key: str = KEY, values: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``(drop_date, key)``: the row with the largest ``line_no``.

    Copies of a line that disagree (a corrected republication) resolve to
    the latest ``loaded_at``. NULL keys are left out. Output columns:
    ``drop_date``, ``key``, ``line_no`` and the value columns (default:
    everything except the bookkeeping columns).
    """
    vals = list(values) if values is not None else _values(delta, [DROP_DATE, LINE_NO, LOADED_AT, key])
    packed = F.struct(F.col(LINE_NO), F.col(LOADED_AT), *[F.col(v) for v in vals])
    best = (
        delta.where(F.col(key).isNotNull())
        .groupBy(DROP_DATE, key)
        .agg(F.max(packed).alias(WINNER))
    )
    return best.select(DROP_DATE, key, *[F.col(f"{WINNER}.{c}").alias(c) for c in [LINE_NO] + vals])


def latest_per_key(
    delta: DataFrame, key: str = KEY, values: Sequence[str] | None = None
) -> DataFrame:
    """One row per non-null ``key``: its row from the latest day, largest ``line_no``.

    Disagreeing copies of that line resolve to the latest ``loaded_at``.
    Output columns: ``key``, ``drop_date``, ``line_no`` and the value columns.
    """
    vals = list(values) if values is not None else _values(delta, [DROP_DATE, LINE_NO, LOADED_AT, key])
    packed = F.struct(F.col(DROP_DATE), F.col(LINE_NO), F.col(LOADED_AT), *[F.col(v) for v in vals])
    best = delta.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias(WINNER))
    return best.select(key, *[F.col(f"{WINNER}.{c}").alias(c) for c in [DROP_DATE, LINE_NO] + vals])


def change_history(delta: DataFrame, key: str = KEY) -> DataFrame:
    """Every change applied to each key: its winning row per day, with the next change's day.

    One row per non-null ``(key, drop_date)``: the day's winning row (largest
    ``line_no``, latest landing for disagreeing copies) and
    ``next_drop_date``, the day of the key's following change (NULL for the
    change that holds now). The window runs over each key's days, so even a
    key changed every day holds one row per day, not one per delta row.
    """
    winners = drop_winners(delta, key)
    following = F.lead(DROP_DATE).over(Window.partitionBy(key).orderBy(DROP_DATE))
    cols = [c for c in winners.columns if c not in (key, DROP_DATE)]
    return winners.select(key, DROP_DATE, *cols, following.alias("next_drop_date"))


def dedupe_drop_rows(delta: DataFrame) -> DataFrame:
    """One row per ``(drop_date, line_no)`` with the earliest ``loaded_at`` as ``first_loaded_at``.

    Copies normally agree on the key and values; when a republication
    corrected a line, the values of the latest publication are kept.
    """
    vals = _values(delta, [DROP_DATE, LINE_NO, LOADED_AT])
    packed = F.struct(*[F.col(v) for v in vals])
    latest = delta.groupBy(DROP_DATE, LINE_NO).agg(
        F.min(LOADED_AT).alias("first_loaded_at"),
        F.max_by(packed, F.col(LOADED_AT)).alias(WINNER),
    )
    return latest.select(
        DROP_DATE, LINE_NO, "first_loaded_at", *[F.col(f"{WINNER}.{v}").alias(v) for v in vals]
    )


def duplicate_keys_per_drop(delta: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that occur on two or more distinct ``line_no`` within one day's drop.

    ``n`` counts the distinct line numbers (copies count once) and
    ``last_line_no`` is the largest.
    """
    lines = delta.where(F.col(key).isNotNull()).select(DROP_DATE, key, LINE_NO).distinct()
    return (
        lines.groupBy(DROP_DATE, key)
        .agg(F.count(F.lit(1)).alias("n"), F.max(LINE_NO).alias("last_line_no"))
        .where(F.col("n") >= 2)
    )


def classify_rows(delta: DataFrame, key: str = KEY) -> DataFrame:
    """Give every delta row a status: ``null_id``, ``repeat``, ``superseded`` or ``ok``.

    Among rows identical in ``(drop_date, line_no, key)`` exactly one keeps a
    non-repeat status (the earliest ``loaded_at``); ``superseded`` marks a
    row whose key has a larger ``line_no`` in the same drop. Per drop, the
    ``ok`` rows have distinct keys.

    The copy ranking runs over groups of identical rows, which stay small
    even when one key is hot; the superseding line number comes from a hash
    aggregate joined back on ``(drop_date, key)``.
    """
    copy_rank = F.row_number().over(
        Window.partitionBy(DROP_DATE, LINE_NO, key).orderBy(F.col(LOADED_AT).asc_nulls_last())
    )
    ranked = delta.select(DROP_DATE, LINE_NO, LOADED_AT, key).withColumn("__kl_copy", copy_rank)
    last_line = (
        delta.where(F.col(key).isNotNull())
        .groupBy(DROP_DATE, key)
        .agg(F.max(LINE_NO).alias("__kl_last"))
    )
    joined = ranked.join(last_line, [DROP_DATE, key], "left")
    status = (
        F.when(F.col(key).isNull(), F.lit("null_id"))
        .when(F.col("__kl_copy") > 1, F.lit("repeat"))
        .when(F.col(LINE_NO) < F.col("__kl_last"), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(DROP_DATE, LINE_NO, LOADED_AT, key, status.alias("status"))


def drop_row_counts(delta: DataFrame, key: str = KEY) -> DataFrame:
    """Per day: rows, NULL keys, publications and rows repeating an identical row.

    ``repeated`` counts rows beyond the first among rows identical in every
    column; grouping treats NaN as equal to NaN and NULL as equal to NULL.
    """
    cols = delta.columns
    per_copy = delta.groupBy(*cols).agg(F.count(F.lit(1)).alias("__kl_c"))
    repeats = per_copy.groupBy(DROP_DATE).agg(
        F.sum(F.col("__kl_c") - 1).alias("repeated")
    )
    basics = delta.groupBy(DROP_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_ids"),
        F.count_distinct(LOADED_AT).alias("publications"),
    )
    return basics.join(repeats, DROP_DATE).select(
        DROP_DATE,
        F.col("rows").cast("bigint"),
        F.col("null_ids").cast("bigint"),
        F.col("publications").cast("bigint"),
        F.col("repeated").cast("bigint"),
    )


def late_drop_report(delta: DataFrame) -> DataFrame:
    """One row per publication ``(drop_date, loaded_at)``: rows, days late, republished.

    ``days_late`` is the calendar date of ``loaded_at`` minus ``drop_date``;
    ``republished`` is true when the same day was published earlier. The
    window runs over the small per-publication aggregate, not over rows.
    """
    pubs = delta.groupBy(DROP_DATE, LOADED_AT).agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(LOADED_AT).over(Window.partitionBy(DROP_DATE))
    return pubs.select(
        DROP_DATE,
        LOADED_AT,
        F.col("rows").cast("bigint"),
        F.datediff(F.to_date(F.col(LOADED_AT)), F.col(DROP_DATE)).cast("int").alias("days_late"),
        (F.col(LOADED_AT) > first).alias("republished"),
    )


def approx_distinct_keys_per_drop(
    delta: DataFrame, key: str = KEY, relative_sd: float | None = None
) -> DataFrame:
    """Per day: the distinct non-null keys touched and the exact row count.

    By default the key count is exact: a two-level aggregate whose exchange
    carries only distinct ``(day, key)`` pairs after map-side deduplication,
    so it meets any error bound, even for days with few keys. With
    ``relative_sd`` it is a HyperLogLog++ estimate instead, whose fixed-size
    sketches are cheaper for very many keys per day but can miss by a key
    or two on small days.
    """
    keys = (
        F.count_distinct(F.col(key))
        if relative_sd is None
        else F.approx_count_distinct(F.col(key), rsd=relative_sd)
    )
    return delta.groupBy(DROP_DATE).agg(
        keys.cast("bigint").alias("keys"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def running_day_counts(delta: DataFrame) -> DataFrame:
    """Per day: rows (repeats included) and the latest ``loaded_at``."""
    return delta.groupBy(DROP_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    )
