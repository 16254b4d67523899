"""Approximate jobs checked against exact answers computed on the same stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyledger.jobs import tables
from keyledger.operators.drops import approx_distinct_keys_per_drop
from keyledger.sources.tables import delta_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sketched_keys_per_day_within_five_percent_or_a_key(spark, folder):
    sketched = approx_distinct_keys_per_drop(delta_rows(spark, folder), relative_sd=0.01)
    est = {r.drop_date: (r.keys, r.rows) for r in sketched.collect()}
    exact = {
        r.drop_date: (r.keys, r.rows)
        for r in delta_rows(spark, folder)
        .groupBy("drop_date")
        .agg(F.count_distinct("ID").alias("keys"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, (keys, rows) in exact.items():
        assert est[day][1] == rows
        assert abs(est[day][0] - keys) <= max(1, 0.05 * keys)


def test_key_boundaries_within_one_percent_of_rank(spark, folder):
    keys = sorted(r.ID for r in delta_rows(spark, folder).where("ID IS NOT NULL").select("ID").collect())
    n = len(keys)
    import bisect

    for r in tables.key_range_boundaries(spark, folder).collect():
        lo = bisect.bisect_left(keys, r.boundary)
        hi = bisect.bisect_right(keys, r.boundary)
        goal = r.i * n / 100
        assert lo - 0.01 * n <= goal <= hi + 0.01 * n
