"""The bucketed keyed table rewrites only the buckets a merge touches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyledger.operators.upsert import upsert
from keyledger.sinks.bucketed import BUCKET, BucketedTable, bucket_count, bucket_of


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), buckets=8)
    base = spark.range(200).select(F.col("id").alias("ID"), (F.col("id") * 2).alias("A"))
    table.replace(base)
    before = table.current()
    assert len(before) == 8
    changes = spark.createDataFrame([(5, -1), (500, 7)], "ID long, A long")
    touched = {r[0] for r in changes.select(bucket_of("ID", 8)).collect()}
    table.merge(changes, lambda current, ch: upsert(current, ch))
    after = table.current()
    assert {b for b in after if after[b] != before[b]} == touched
    rows = {r.ID: r.A for r in table.read().collect()}
    assert len(rows) == 201 and rows[5] == -1 and rows[500] == 7 and rows[6] == 12
    assert table.read(sorted(touched)).count() < 201


def test_failed_merge_keeps_previous_state(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), buckets=4)
    table.replace(spark.range(20).select(F.col("id").alias("ID")))

    def broken(current, ch):
        return current.select((F.col("ID") / F.lit(0)).cast("bigint").alias("ID")).where(
            F.assert_true(F.lit(False)).isNull()
        )

    try:
        table.merge(spark.createDataFrame([(1,)], "ID long"), broken)
    except Exception:
        pass
    assert sorted(r.ID for r in table.read().collect()) == list(range(20))
    assert BUCKET not in table.read().columns


def test_daily_apply_in_place_matches_full_upsert(spark, small, scratch):
    from keyledger.plans.keyed import apply_day_in_place, build_target, upsert_day
    from keyledger.sources.tables import base_left, base_right, delta_rows

    target = build_target(base_left(spark, small), base_right(spark, small))
    delta = delta_rows(spark, small)
    table = BucketedTable(spark, os.path.join(scratch, "target"), buckets=16)
    table.replace(target)
    apply_day_in_place(table, delta, "2024-06-14")
    expected = sorted(tuple(r) for r in upsert_day(target, delta, "2024-06-14").collect())
    got = sorted(tuple(r) for r in table.read().select(*target.columns).collect())
    assert got == expected


def test_compaction_keeps_the_current_map(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), buckets=4)
    table.replace(spark.range(40).select(F.col("id").alias("ID"), F.lit(0).alias("A")))
    table.merge(spark.createDataFrame([(3, 9)], "ID long, A long"), lambda cur, ch: upsert(cur, ch))
    before = table.current()
    assert table.compact() == 1
    assert table.current() == before
    table.merge(spark.createDataFrame([(41, 1)], "ID long, A long"), lambda cur, ch: upsert(cur, ch))
    rows = {r.ID: r.A for r in table.read().collect()}
    assert len(rows) == 41 and rows[3] == 9 and rows[41] == 1


def test_days_build_on_each_other_and_repeats_change_nothing(spark, small, scratch):
    from keyledger.jobs.target import apply_day_in_place

    root = os.path.join(scratch, "daily")
    run = lambda day: sorted(map(tuple, apply_day_in_place(spark, small, day, root).collect()))
    first, second = run("2024-06-12"), run("2024-06-14")
    assert {r[0] for r in first} <= {r[0] for r in second} and first != second
    assert run("2024-06-14") == second
    log = spark.read.parquet(f"{root}_runs").collect()
    assert len(log) == 6 and all(r.rewritten <= r.buckets for r in log)


def test_a_table_keeps_its_bucket_count_and_replaces_in_one_commit(spark, scratch):
    root = os.path.join(scratch, "t")
    BucketedTable(spark, root, buckets=4).replace(spark.range(40).select(F.col("id").alias("ID")))
    table = BucketedTable(spark, root, buckets=9)
    assert table.buckets == BucketedTable(spark, root).buckets == 4
    table.replace(spark.range(1).select(F.col("id").alias("ID")))
    assert table.version() == 1 and [r.ID for r in table.read().collect()] == [0]
    assert bucket_count(10, 21) == 8 and bucket_count(10**10, 21) > 5_000
