"""What the drops did to the keyed target over time: undo a day, compare days, follow totals.

None of these replays the drops. A key's state on any day is its winning row
of its latest day up to then, else its row of the first target. So one
aggregate over the delta log, which combines in each task before the shuffle,
gives several states of every key at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.names import DROP_DATE, KEY, LINE_NO, LOADED_AT, MEASURES
from keyledger.functions.numeric import round_to_long
from keyledger.operators.drops import drop_winners
from keyledger.operators.sizing import Bounded, materialize_bounded

RESTORE, DELETE = "restore", "delete"
INSERT, UPDATE = "insert", "update"


def _day(value: str | dt.date) -> Column:
    return F.lit(value).cast("date")


def _winner(until: Column | None = None) -> Column:
    """A key's winning row of its latest day, optionally only of the days that ``until`` is true for."""
    row = F.struct(DROP_DATE, LINE_NO, LOADED_AT, *[round_to_long(m).alias(m) for m in MEASURES])
    return F.max(row if until is None else F.when(until, row))


def _with_first_rows(changes: DataFrame, target: DataFrame) -> DataFrame:
    """``changes`` with ``first``, each key's row of the first target, NULL if it has none.

    A change set of bounded size is sent to the target, which then need not be shuffled.
    """
    bounded: Bounded = materialize_bounded(changes)
    held = target.join(bounded.for_join().select(KEY), KEY, "left_semi")
    return bounded.frame.join(held.select(KEY, F.struct(*MEASURES).alias("first")), KEY, "left")


def withdrawal(target: DataFrame, delta: DataFrame, day: str | dt.date) -> DataFrame:
    """What undoes the drop of ``day`` after later drops were applied too.

    One row per key whose current row comes from that drop. ``action`` is
    ``restore``, with the values and ``drop_date`` that the key had before,
    or ``delete`` for a key that the drop brought. Keys that a later drop has
    set again need nothing. ``target`` is the table before any drop.
    """
    newest = (
        delta.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(DROP_DATE).alias("latest"), _winner(F.col(DROP_DATE) < _day(day)).alias("before"))
        .where(F.col("latest") == _day(day))
        .drop("latest")
    )
    rows = _with_first_rows(newest, target)
    held = F.col("before").isNotNull() | F.col("first").isNotNull()
    return rows.select(
        KEY,
        F.when(held, RESTORE).otherwise(DELETE).alias("action"),
        F.col(f"before.{DROP_DATE}").alias(DROP_DATE),
        *[F.when(F.col("before").isNotNull(), F.col(f"before.{m}")).otherwise(F.col(f"first.{m}")).alias(m) for m in MEASURES],
    )


def apply_withdrawal(current: DataFrame, undo: DataFrame) -> DataFrame:
    """The current target without what :func:`withdrawal` undoes."""
    bounded = materialize_bounded(undo)
    kept = current.join(bounded.for_join().select(KEY), KEY, "left_anti")
    return kept.unionByName(bounded.frame.where(F.col("action") == RESTORE).select(*current.columns))


def changes_between(target: DataFrame, delta: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """The rows in which the target after the drops of ``last`` differs from that after ``first``.

    One row per differing key with its values on ``last``: ``change`` is
    ``insert`` or ``update``, ``changed`` lists the columns that differ, all of
    them for an insert. Upserting these rows into the earlier state gives the later one.
    """
    if _as_date(first) > _as_date(last):
        raise ValueError(f"{first} is after {last}")
    touched = (
        delta.where(F.col(KEY).isNotNull() & (F.col(DROP_DATE) <= _day(last)))
        .groupBy(KEY)
        .agg(_winner(F.col(DROP_DATE) <= _day(first)).alias("old"), _winner().alias("new"))
        .where(F.col(f"new.{DROP_DATE}") > _day(first))
    )
    rows = _with_first_rows(touched, target)
    new_key = F.col("old").isNull() & F.col("first").isNull()
    old = {m: F.when(F.col("old").isNotNull(), F.col(f"old.{m}")).otherwise(F.col(f"first.{m}")) for m in MEASURES}
    differs = [F.when(new_key | ~old[m].eqNullSafe(F.col(f"new.{m}")), F.lit(m)) for m in MEASURES]
    return rows.select(
        KEY,
        F.when(new_key, INSERT).otherwise(UPDATE).alias("change"),
        F.array_compact(F.array(*differs)).alias("changed"),
        *[F.col(f"new.{m}").alias(m) for m in MEASURES],
    ).where(F.size("changed") > 0)


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def daily_totals(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Rows, inserts, updates and column sums of the target after each day's drop.

    Each day's winning rows are compared with the key's row of the day before it,
    and only the differences are added up by day. Running sums over
    the days, one row each, start from the totals of the first target.
    """
    winners = drop_winners(delta).select(KEY, DROP_DATE, F.struct(*[round_to_long(m).alias(m) for m in MEASURES]).alias("new"))
    before = F.lag("new").over(Window.partitionBy(KEY).orderBy(DROP_DATE))
    first = target.select(KEY, F.struct(*MEASURES).alias("first"))
    steps = winners.withColumn("before", before).join(first, KEY, "left")
    held = F.coalesce("before", "first")
    value = lambda row, m: F.coalesce(row[m], F.lit(0))
    by_day = (
        steps.select(DROP_DATE, "new", held.alias("old"))
        .groupBy(DROP_DATE)
        .agg(
            F.count(F.when(F.col("old").isNull(), 1)).alias("inserts"),
            F.count(F.when(F.col("old").isNotNull(), 1)).alias("updates"),
            *[F.sum(value(F.col("new"), m) - value(F.col("old"), m)).alias(m) for m in MEASURES],
        )
    )
    days = delta.select(DROP_DATE).distinct().join(by_day, DROP_DATE, "left").fillna(0)
    start = target.agg(
        F.count(F.lit(1)).alias("inserts"), F.lit(0).cast("bigint").alias("updates"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]
    ).withColumn(DROP_DATE, F.lit(None).cast("date"))
    until = Window.orderBy(F.col(DROP_DATE).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = days.unionByName(start).select(
        DROP_DATE,
        F.sum("inserts").over(until).alias("rows"),
        "inserts",
        "updates",
        *[F.sum(m).over(until).alias(m) for m in MEASURES],
    )
    return running.where(F.col(DROP_DATE).isNotNull())


__all__ = ["apply_withdrawal", "changes_between", "daily_totals", "withdrawal"]
