"""Property tests: operators against brute-force Python models on generated small tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyledger.operators import ordering
from keyledger.operators.upsert import upsert
from keyledger.plans.keyed import newest_changes

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=30)
values = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


@SETTINGS
@given(
    target=st.dictionaries(keys, values, max_size=12),
    changes=st.dictionaries(keys, st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-9, max_value=9), st.sampled_from([2.5, -2.5, 0.5])), max_size=8),
)
def test_upsert_matches_dict_model_and_is_idempotent(spark, target, changes):
    t = spark.createDataFrame(list(target.items()), "ID long, A long")
    c = spark.createDataFrame([(k, v) for k, v in changes.items()], "ID long, A double")
    once = upsert(t, c)
    got = {r.ID: r.A for r in once.collect()}

    def conform(v):
        if v is None or math.isnan(v):
            return None
        return int(math.floor(abs(v) + 0.5)) * (1 if v >= 0 else -1)

    expected = dict(target)
    expected.update({k: conform(v) for k, v in changes.items()})
    assert got == expected
    twice = {r.ID: r.A for r in upsert(once, c).collect()}
    assert twice == got


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(-9, 9)), max_size=25))
def test_newest_change_per_key(spark, rows):
    df = spark.createDataFrame(
        [(k, d, ln, float(v)) for ln, (k, d, v) in enumerate(rows)],
        "ID long, day long, line_no long, A double",
    )
    got = {r.ID: r.A for r in newest_changes(df, ("day", "line_no")).collect()}
    model: dict[int, tuple] = {}
    for ln, (k, d, v) in enumerate(rows):
        if k not in model or (d, ln) > model[k][0]:
            model[k] = ((d, ln), float(v))
    assert got == {k: v for k, (_, v) in model.items()}


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 1000)), max_size=40, unique_by=lambda r: r[1]))
def test_row_index_is_a_sorted_dense_numbering(spark, rows):
    df = spark.createDataFrame(rows, "k long, i long")
    out = ordering.with_row_index(df, [("k", False), "i"], num_partitions=3)
    got = [(r.k, r.i) for r in out.orderBy("row_index").collect()]
    indexes = sorted(r.row_index for r in out.collect())
    assert indexes == list(range(len(rows)))
    present = sorted((k, i) for k, i in rows if k is not None)
    present.sort(key=lambda r: (-r[0], r[1]))
    missing = sorted((k, i) for k, i in rows if k is None)
    assert got == present + missing
