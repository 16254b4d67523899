"""Tables stored as folders of part files, and tables that grow while a session is open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyledger.functions.hashing import seeded_draw
from keyledger.jobs import tables
from keyledger.operators.upsert import upsert_newest
from keyledger.sources.tables import base_left, delta_rows, base_right


def in_parts(spark, small: str, scratch: str) -> str:
    for name, read in (("base_left", base_left), ("base_right", base_right), ("delta_rows", delta_rows)):
        read(spark, small).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_row_index_sees_rows_that_land_later(spark, small, scratch):
    folder = in_parts(spark, small, scratch)
    before = tables.with_row_index(spark, folder).count()
    for name, read in (("base_left", base_left), ("base_right", base_right), ("delta_rows", delta_rows)):
        read(spark, small).write.mode("append").parquet(f"{folder}/{name}.parquet")
    assert tables.with_row_index(spark, folder).count() == 2 * before


def test_large_key_spaces_are_used_whole(spark):
    draws = spark.range(2_000).select(seeded_draw(1, "key", 10**12, F.col("id")).alias("k"))
    assert draws.agg(F.max("k")).first()[0] > 9 * 10**11


def test_newest_upsert_does_not_depend_on_broadcasting(spark):
    schema = "ID long, A long, drop_date date, line_no long"
    day = dt.date(2024, 1, 2)
    target = spark.createDataFrame([(1, 1, None, None), (2, 2, day, 5)], schema)
    changes = spark.createDataFrame([(1, 10, None, 1), (2, 20, None, 9), (3, 30, None, 1)], schema)
    found = []
    for limit in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found.append(sorted((r.ID, r.A) for r in upsert_newest(target, changes).collect()))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [[(1, 10), (2, 2), (3, 30)]] * 2
