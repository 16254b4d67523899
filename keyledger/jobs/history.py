"""Jobs over the keyed target's past: undo a day's drop, compare two days, follow daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.names import DROP_DATE, MEASURES
from keyledger.operators.stored import stored
from keyledger.plans import history
from keyledger.plans.keyed import build_target, target_as_of
from keyledger.session import run_folder
from keyledger.sinks.snapshots import SnapshotTable
from keyledger.sources.tables import base_left, base_right, delta_rows


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return build_target(base_left(spark, folder), base_right(spark, folder)), delta_rows(spark, folder)


def withdraw_drop(spark: SparkSession, folder: str, withdraw_date: str = "2024-06-14") -> DataFrame:
    """Undo one day's drop after later ones were applied: the rows restored or deleted.

    The whole repaired target is written as a new snapshot of the table that held
    the drop.
    """
    target, delta = _tables(spark, folder)
    table = SnapshotTable(spark, f"{run_folder(spark, 'withdraw_drop')}/target")
    table.commit(target_as_of(target, delta, "9999-12-31"))
    undo = stored(history.withdrawal(target, delta, withdraw_date), "withdrawal")
    table.commit(history.apply_withdrawal(table.read(), undo))
    return undo


def target_changes_between(
    spark: SparkSession, folder: str, from_date: str = "2024-05-31", to_date: str = "2024-06-30"
) -> DataFrame:
    """The target's rows that differ between two days, for systems that keep a copy of it."""
    return history.changes_between(*_tables(spark, folder), from_date, to_date)


def daily_target_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The target's rows, inserts, updates and column sums after each day's drop."""
    totals = history.daily_totals(*_tables(spark, folder))
    return totals.select(DROP_DATE, *[F.col(c).cast("bigint").alias(c) for c in ["rows", "inserts", "updates", *MEASURES]])


__all__ = ["daily_target_totals", "target_changes_between", "withdraw_drop"]
