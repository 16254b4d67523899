"""Edge cases of the operators on small rows built by the tests, odd rows included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.functions.draws import seeded_draws
from keyledger.functions.hashing import seeded_draw
from keyledger.functions.numeric import round_to_long
from keyledger.operators import columns, joins, ordering
from keyledger.operators.columns import UnknownColumnError
from keyledger.operators.drops import drop_winners, latest_per_key
from keyledger.operators.keys import KeyViolationError, duplicate_key_values
from keyledger.operators.upsert import DropKeyError, check_unique_keys, upsert, upsert_columns
from keyledger.plans.keyed import apply_newest, versioned
from keyledger.sources.generate import generate_base_tables, generate_daily_delta, random_order


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture()
def target(spark):
    return spark.createDataFrame(
        [(1, 10, 11, 100), (2, 20, 21, 101), (3, 30, 31, 102)], "ID long, A long, B long, extra long"
    )


def test_partial_upsert_keeps_target_only_columns(spark, target):
    drop = spark.createDataFrame([(2, 0, None), (4, 0, 0)], "ID long, A long, B long")
    out = upsert_columns(target, drop, ["A", "B"])
    assert rows(out, ["ID"]) == [(1, 10, 11, 100), (2, 0, None, 101), (3, 30, 31, 102), (4, 0, 0, None)]
    again = upsert_columns(out, drop, ["A", "B"])
    assert rows(again, ["ID"]) == rows(out, ["ID"])


def test_empty_drop_changes_nothing(spark, target):
    empty = spark.createDataFrame([], "ID long, A long, B long, extra long")
    assert rows(upsert(target, empty), ["ID"]) == rows(target, ["ID"])


def test_fractions_round_half_away_from_zero(spark, target):
    drop = spark.createDataFrame([(2, 2.5, -2.5)], "ID long, A double, B double")
    out = upsert_columns(target, drop, ["A", "B"])
    assert rows(out.where("ID = 2")) == [(2, 3, -3, 101)]


def test_columns_match_by_name_not_position(spark, target):
    shuffled = spark.createDataFrame([(0, 2, 0), (0, 4, 0)], "B long, ID long, A long")
    ordered = spark.createDataFrame([(2, 0, 0), (4, 0, 0)], "ID long, A long, B long")
    assert rows(upsert_columns(target, shuffled, ["A", "B"]), ["ID"]) == rows(
        upsert_columns(target, ordered, ["A", "B"]), ["ID"]
    )


@pytest.mark.parametrize(
    "data", [[(2, 0, 0), (2, 1, 1)], [(None, 0, 0)]], ids=["repeated key", "null key"]
)
def test_invalid_drop_keys_raise(spark, data):
    drop = spark.createDataFrame(data, "ID long, A long, B long")
    with pytest.raises(DropKeyError):
        check_unique_keys(drop)


def test_whole_row_upsert_null_overwrites(spark):
    t = spark.createDataFrame([(1, 5, 6), (2, 7, 8)], "ID long, A long, B long")
    d = spark.createDataFrame([(1, None, float("nan")), (3, 1.0, 2.0)], "ID long, A double, B double")
    assert rows(upsert(t, d), ["ID"]) == [(1, None, None), (2, 7, 8), (3, 1, 2)]


def test_merge_inner_pandas_semantics(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    right = spark.createDataFrame([(1, "p"), (None, "q"), (3, "r")], "k long, v string")
    out = joins.merge_inner(left, right, "k")
    assert out.columns == ["k", "v_x", "v_y"]
    assert sorted(rows(out), key=str) == sorted([(1, "a", "p"), (1, "b", "p"), (None, "c", "q")], key=str)
    strict = joins.merge_inner(left, right, "k", null_equal=False)
    assert sorted(rows(strict)) == [(1, "a", "p"), (1, "b", "p")]


def test_sort_puts_null_and_nan_last_both_ways(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 1.0), (4, float("nan"))], "i long, x double")
    asc = ordering.sort_with_position(df, ["x", "i"])
    desc = ordering.sort_with_position(df, [("x", False), "i"])
    assert [r.i for r in asc.orderBy("pos").collect()] == [3, 1, 2, 4]
    assert [r.i for r in desc.orderBy("pos").collect()] == [1, 3, 2, 4]


def test_row_index_dense_with_hot_sort_value(spark):
    n = 3000
    df = spark.range(n).select(
        F.col("id").alias("i"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k")
    )
    out = ordering.with_row_index(df, ["k", "i"], num_partitions=6)
    got = out.orderBy("row_index").collect()
    assert [r.row_index for r in got] == list(range(n))
    keys = [(r.k, r.i) for r in got]
    assert keys == sorted(keys)


def test_row_index_independent_of_partitioning(spark):
    df = spark.range(500).select((F.col("id") * 7919 % 500).alias("k"))
    one = rows(ordering.with_row_index(df.repartition(1), ["k"], num_partitions=1), ["row_index"])
    many = rows(ordering.with_row_index(df.repartition(5), ["k"], num_partitions=7), ["row_index"])
    assert one == many


def test_nlargest_ties_and_missing(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 5), (4, 9)], "ID long, A long")
    out = ordering.nlargest(df, 3, "A", tie_breakers=["ID"])
    assert rows(out, ["rank"]) == [(1, 4, 9), (2, 1, 5), (3, 3, 5)]
    assert ordering.nlargest(df, 10, "A", ["ID"]).count() == 4


def test_shuffle_is_seeded_permutation(spark):
    df = spark.range(200).select(F.col("id").alias("ID"))
    a = rows(ordering.shuffle_rows(df.repartition(3), "ID", seed=42), ["pos"])
    b = rows(ordering.shuffle_rows(df.repartition(1), "ID", seed=42), ["pos"])
    assert a == b
    assert sorted(p for p, _ in a) == list(range(200))
    assert [i for _, i in a] != list(range(200))


def test_key_range_boundaries_within_error(spark):
    # Made-up skewed keys: one value holds a third of the rows.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1021)).otherwise(F.col("id") * 13 % 5000).alias("ID")
    )
    keys = sorted(r.ID for r in df.collect())
    n = len(keys)
    out = rows(ordering.key_range_boundaries(df, "ID"), ["i"])
    assert [i for i, _ in out] == list(range(1, 100))
    assert [b for _, b in out] == sorted(b for _, b in out)
    for i, b in out:
        lo = sum(1 for k in keys if k < b)
        hi = sum(1 for k in keys if k <= b)
        target_rank = i * n / 100
        assert lo - 0.01 * n <= target_rank <= hi + 0.01 * n


def test_round_to_long(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,), (None,), (float("nan"),), (1e30,)], "x double")
    assert [r[0] for r in df.select(round_to_long("x")).collect()] == [3, -3, 0, None, None, None]


def test_select_unknown_column_names_it(spark, target):
    with pytest.raises(UnknownColumnError, match="nope"):
        columns.select_columns(target, ["ID", "nope"])


def test_select_is_case_exact(spark, target):
    with pytest.raises(UnknownColumnError):
        columns.select_columns(target, ["id"])


def test_drop_columns_default_removes_label(spark):
    df = spark.createDataFrame([(0, 1, 2)], "_c0 long, ID long, A long")
    assert columns.drop_columns_matching(df).columns == ["ID", "A"]
    assert columns.drop_columns_matching(df, "^A$").columns == ["_c0", "ID"]


def test_rename_wrong_length_fails(spark, target):
    with pytest.raises(ValueError):
        columns.rename_columns(target, ["a", "b"])


def test_conform_by_name(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    df = spark.createDataFrame([(2.5, "x", 7.0)], "B double, note string, ID double")
    schema = StructType([StructField("ID", LongType()), StructField("B", LongType())])
    out = columns.conform_to_schema(df, schema)
    assert out.columns == ["B", "note", "ID"]
    assert rows(out) == [(3, "x", 7)]


def test_late_older_drop_does_not_win(spark):
    target = versioned(
        spark.createDataFrame([(1, 0), (2, 0)], "ID long, A long").select(
            "ID", "A", *[F.lit(0).cast("bigint").alias(m) for m in "BCDEFGHIJZYXWVUTSRQ"]
        )
    )
    day2 = spark.createDataFrame([(1, 5.0, "2024-01-02", 1)], "ID long, A double, d string, line_no long")
    day1 = spark.createDataFrame(
        [(1, 9.0, "2024-01-01", 1), (2, 9.0, "2024-01-01", 2)], "ID long, A double, d string, line_no long"
    )

    def as_changes(df):
        return df.select(
            "ID", "A", *[F.lit(0.0).alias(m) for m in "BCDEFGHIJZYXWVUTSRQ"],
            F.to_date("d").alias("drop_date"), "line_no",
            F.lit("2024-01-03 00:00:00").cast("timestamp_ntz").alias("loaded_at"),
        )

    after2 = apply_newest(target, as_changes(day2))
    after1 = apply_newest(after2, as_changes(day1))
    assert rows(after1.select("ID", "A"), ["ID"]) == [(1, 5), (2, 9)]
    replay = apply_newest(after1, as_changes(day2))
    assert rows(replay.select("ID", "A"), ["ID"]) == [(1, 5), (2, 9)]


def test_drop_winners_largest_line_then_latest_landing(spark):
    df = spark.createDataFrame(
        [
            ("2024-01-01", 1, "2024-01-01 21:40:00", 7, 1.0),
            ("2024-01-01", 3, "2024-01-01 21:40:00", 7, 3.0),
            ("2024-01-01", 3, "2024-01-02 21:40:00", 7, 4.0),
            ("2024-01-01", 2, "2024-01-01 21:40:00", None, 9.0),
        ],
        "d string, line_no long, t string, ID long, A double",
    ).select(
        F.to_date("d").alias("drop_date"), "line_no", F.col("t").cast("timestamp_ntz").alias("loaded_at"), "ID", "A"
    )
    assert [(r.ID, r.line_no, r.A) for r in drop_winners(df).collect()] == [(7, 3, 4.0)]
    assert [(r.ID, r.A) for r in latest_per_key(df).collect()] == [(7, 4.0)]


def test_duplicate_key_values_strict(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (None, 3)], "a long, b long")
    found = rows(duplicate_key_values(df, ["a", "b"]), ["a"])
    assert sorted(found, key=str) == sorted([(1, 1, 2), (None, 3, 2)], key=str)
    with pytest.raises(KeyViolationError):
        duplicate_key_values(df, ["a", "b"], strict=True)


def drawn(name: str, modulus: int, ids) -> list[int]:
    """What seed 42 draws for each id, computed without Spark."""
    digests = (hashlib.md5(f"42:{name}:{i}".encode()).hexdigest() for i in ids)
    return [int(digest[:15], 16) % modulus for digest in digests]


def test_generators_match_published_hash_values(spark):
    left, right = generate_base_tables(spark, 3, seed=42)
    assert [r.A for r in left.orderBy("ID").collect()] == drawn("A", 100, range(3))
    assert [r.Z for r in right.orderBy("ID").collect()] == drawn("Z", 100, range(3))
    delta = generate_daily_delta(spark, 3, seed=42, key_space=40_000_000)
    assert [r.ID for r in delta.orderBy("pos").collect()] == drawn("key", 40_000_000, range(3))
    assert all(v == 0.0 for r in delta.collect() for v in r[2:])


def test_array_draws_equal_column_draws(spark):
    ids = [0, 9, 10, 99, 100, 12345, 10**9, 2**62]
    frame = spark.createDataFrame([(i,) for i in ids], "id long")
    # The last name makes a message longer than one block of MD5.
    names = ["A", "B", "order:3", "n" * 50]
    columns = frame.select("id", *[seeded_draw(42, n, 1_000_003, F.col("id")).alias(n) for n in names]).orderBy("id").collect()
    found = seeded_draws(42, names, 1_000_003, np.array(ids))
    assert [list(r)[1:] for r in columns] == found.T.tolist()


def test_base_tables_are_drawn_in_arrays(spark):
    plan = generate_base_tables(spark, 10)[0]._jdf.queryExecution().toString()
    assert "md5" not in plan and "Exchange" not in plan


def test_generators_do_not_depend_on_partitioning(spark):
    a, _ = generate_base_tables(spark, 300, seed=7, num_partitions=1)
    b, _ = generate_base_tables(spark, 300, seed=7, num_partitions=5)
    assert rows(a, ["ID"]) == rows(b, ["ID"])
    assert sorted(r.pos for r in a.collect()) == list(range(300))



def test_random_order_holds_every_number_once_without_a_shuffle(spark):
    for n in (0, 1, 2, 3, 10, 101, 1_000):
        order = random_order(spark, n, 7, "order")
        found = [(r.pos, r.ID) for r in order.collect()]
        assert [pos for pos, _ in found] == list(range(n))
        assert sorted(key for _, key in found) == list(range(n))
    assert "Exchange" not in order._jdf.queryExecution().toString()
    ids = [key for _, key in found]
    # In a random order of 1,000, neighbours and own places are met about once, and half the steps go up.
    assert sum(key == i for i, key in enumerate(ids)) < 10
    assert sum(abs(a - b) == 1 for a, b in zip(ids, ids[1:])) < 15
    assert 430 < sum(a < b for a, b in zip(ids, ids[1:])) < 570
