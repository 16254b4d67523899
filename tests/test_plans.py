"""Physical plans: pruned scans, shuffle-free bucketed joins, broadcast upserts, no Python."""

from __future__ import annotations

from keyledger.functions.names import KEY
from keyledger.operators.ordering import with_row_index
from keyledger.jobs import tables, target
from keyledger.operators.upsert import upsert
from keyledger.sources.tables import base_left, base_right, delta_rows
from keyledger.plans.keyed import build_target, conformed_drop


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_select_prunes_scan_columns(spark, small):
    plan = plan_of(tables.select_columns(spark, small))
    assert "ReadSchema: struct<ID:bigint,A:bigint,C:bigint>" in plan


def test_day_filter_reaches_the_scan(spark, small):
    plan = plan_of(conformed_drop(delta_rows(spark, small), "2024-06-14"))
    assert "PushedFilters" in plan and "drop_date" in plan.split("PushedFilters")[1][:200]


def test_bucketed_join_has_no_exchange(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan(tables.merge_on_index(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_small_drop_upsert_does_not_shuffle_target(spark, small):
    tgt = build_target(base_left(spark, small), base_right(spark, small))
    out = upsert(tgt, conformed_drop(delta_rows(spark, small), "2024-06-14"))
    plan = plan_of(out)
    assert "BroadcastHashJoin" in plan
    assert "LeftAnti" in plan


def test_no_python_in_any_plan(spark, small):
    for df in (
        target.upsert_partial_columns(spark, small),
        target.target_as_of_date(spark, small),
        tables.with_row_index(spark, small),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan



def test_newest_change_per_key_combines_map_side(spark, small):
    from keyledger.operators.drops import latest_per_key

    plan = plan_of(latest_per_key(delta_rows(spark, small)))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")


def test_row_numbering_never_uses_a_single_partition_window(spark, small):
    numbered = with_row_index(base_left(spark, small), [KEY], num_partitions=4)
    assert len(numbered.inputFiles()) == 4  # one written piece for each range of keys
    assert "SinglePartition" not in plan_of(numbered).split("BroadcastExchange")[0]
