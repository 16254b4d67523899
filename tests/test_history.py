"""Undoing a day, comparing two days and daily totals, on hand-written changes and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyledger.functions.names import MEASURES
from keyledger.operators.upsert import upsert
from keyledger.plans import history
from keyledger.plans.keyed import target_as_of
from keyledger.sources.tables import DELTA_ROWS_SCHEMA, TARGET_SCHEMA

DAYS = [dt.date(2024, 6, d) for d in range(1, 6)]


def change(day: int, line: int, key: int | None, a: float | None, copy: int = 0) -> tuple:
    landed = dt.datetime(2024, 6, day, 21, 40) + dt.timedelta(days=copy)
    return (DAYS[day - 1], line, landed, key, a, *[0.0] * (len(MEASURES) - 1))


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([(k, 10 * k, *[0] * (len(MEASURES) - 1)) for k in range(1, 6)], TARGET_SCHEMA)


@pytest.fixture(scope="module")
def delta(spark):
    rows = [
        change(1, 1, 1, 11.0), change(1, 2, 9, 90.5),
        change(2, 1, 2, 20.0), change(2, 2, 7, 1.0), change(2, 3, None, 5.0), change(2, 4, 7, None),
        change(3, 1, 1, 31.0), change(3, 2, 3, 33.0), change(3, 3, 8, 83.0), change(3, 3, 8, 84.0, copy=1),
        change(3, 4, 9, float("nan")), change(3, 5, 4, 40.0),
        change(4, 1, 3, 30.0), change(4, 2, 2, 21.0),
        change(5, 1, None, 1.0),
    ]
    return spark.createDataFrame(rows, DELTA_ROWS_SCHEMA)


def rows(df) -> list:
    return sorted(map(tuple, df.collect()))


def test_withdrawn_rows(target, delta):
    undo = {r.ID: (r.action, r.drop_date, r.A) for r in history.withdrawal(target, delta, "2024-06-03").collect()}
    assert undo == {
        1: ("restore", DAYS[0], 11), 4: ("restore", None, 40), 8: ("delete", None, None), 9: ("restore", DAYS[0], 91),
    }


@pytest.mark.parametrize("day", DAYS)
def test_repaired_target_equals_one_built_without_the_day(target, delta, day):
    current = target_as_of(target, delta, "2024-12-31")
    repaired = history.apply_withdrawal(current, history.withdrawal(target, delta, day))
    without = target_as_of(target, delta.where(F.col("drop_date") != F.lit(day)), "2024-12-31")
    assert repaired.exceptAll(without).isEmpty() and without.exceptAll(repaired).isEmpty()


def test_changes_between_two_days(target, delta):
    found = {r.ID: (r.change, r.changed, r.A) for r in history.changes_between(target, delta, "2024-06-01", "2024-06-04").collect()}
    assert found == {
        1: ("update", ["A"], 31), 2: ("update", ["A"], 21), 7: ("insert", MEASURES, None),
        8: ("insert", MEASURES, 84), 9: ("update", ["A"], None),
    }  # 3 changed and changed back, 4 got the value that it had


@pytest.mark.parametrize("first,last", [(0, 5), (1, 3), (2, 4), (3, 3)])
def test_earlier_state_with_the_changes_is_the_later_state(target, delta, first, last):
    day = lambda n: dt.date(2024, 5, 31) + dt.timedelta(days=n)
    state = lambda n: target_as_of(target, delta, day(n)).drop("drop_date")
    changes = history.changes_between(target, delta, day(first), day(last))
    after = upsert(state(first), changes.drop("change", "changed"))
    assert rows(after.fillna(-1)) == rows(state(last).fillna(-1))
    assert first != last or changes.isEmpty()


def test_days_in_the_wrong_order_are_an_error(target, delta):
    with pytest.raises(ValueError, match="is after"):
        history.changes_between(target, delta, "2024-06-02", "2024-06-01")


def test_totals_follow_the_target(target, delta):
    found = {r.drop_date: r for r in history.daily_totals(target, delta).collect()}
    assert sorted(found) == DAYS
    for day, total in found.items():
        state = target_as_of(target, delta, day).agg(F.count("*"), F.coalesce(F.sum("A"), F.lit(0))).first()
        assert (total.rows, total.A) == tuple(state)
    assert [(found[d].inserts, found[d].updates) for d in DAYS] == [(1, 1), (1, 1), (1, 4), (0, 2), (0, 0)]


def test_totals_of_empty_tables(target, delta):
    assert history.daily_totals(target, delta.limit(0)).isEmpty()
    first = history.daily_totals(target.limit(0), delta).orderBy("drop_date").first()
    assert (first.rows, first.inserts, first.A) == (2, 2, 102)
