"""Jobs over the stored keyed tables: projections, joins, sorts and key layouts.

Every job takes a session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.names import DROP_DATE, KEY, LEFT_MEASURES, LINE_NO, LOADED_AT
from keyledger.operators import columns as cols
from keyledger.operators import joins, ordering
from keyledger.session import run_folder
from keyledger.sources.tables import TARGET_SCHEMA, base_left, base_right, delta_rows


def select_columns(spark: SparkSession, folder: str, names=("ID", "C", "A")) -> DataFrame:
    """``ID, C, A`` of the first base extract; an unknown name fails the job."""
    return cols.select_columns(base_left(spark, folder), list(names))


def drop_columns_matching(spark: SparkSession, folder: str, pattern: str = r"^[A-J]$") -> DataFrame:
    """The delta log without its ``A``..``J`` columns (names matching ``pattern``)."""
    return cols.drop_columns_matching(delta_rows(spark, folder), pattern)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The second base extract with columns renamed ``key, v1..v10`` by position."""
    names = ["key"] + [f"v{i}" for i in range(1, 11)]
    return cols.rename_columns(base_right(spark, folder), names)


def with_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Delta rows numbered densely from 0 in arrival order (landing time, day, line)."""
    d = delta_rows(spark, folder).select(DROP_DATE, LINE_NO, LOADED_AT, KEY)
    return ordering.with_row_index(d, [LOADED_AT, DROP_DATE, LINE_NO], name="row_index")


def assign_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The first base extract with ``A``..``J`` zeroed and ``row_label`` set to ``ID``."""
    left = base_left(spark, folder)
    values = {m: F.lit(0).cast("bigint") for m in LEFT_MEASURES}
    values["row_label"] = F.col(KEY)
    return cols.assign_columns(left, values, first=["row_label"])


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Delta rows with ``ID`` and the measures coerced into ``bigint`` by name."""
    return cols.conform_to_schema(delta_rows(spark, folder), TARGET_SCHEMA)


def merge_inner(spark: SparkSession, folder: str, null_equal: bool = True) -> DataFrame:
    """Delta rows joined to the first base extract on ``ID``, clashing names suffixed."""
    return joins.merge_inner(delta_rows(spark, folder), base_left(spark, folder), KEY, null_equal=null_equal)


def merge_on_index(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Both base extracts stored with one bucket layout on ``ID``, then joined without a shuffle."""
    root = run_folder(spark, "merge_on_index")
    left = joins.write_bucketed(base_left(spark, folder), f"{root}/left", KEY, buckets)
    right = joins.write_bucketed(base_right(spark, folder), f"{root}/right", KEY, buckets)
    return joins.merge_on_index(spark, left, right, KEY)


def join_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of both base extracts and of their inner join on ``ID``."""
    return joins.join_row_count(base_left(spark, folder), base_right(spark, folder), KEY)


def base_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by only one of the two base extracts."""
    return joins.key_reconciliation(base_left(spark, folder), base_right(spark, folder), KEY)


def sort(spark: SparkSession, folder: str) -> DataFrame:
    """Delta rows by ``A`` descending (missing last), then day, line and landing time."""
    d = delta_rows(spark, folder).select(DROP_DATE, LINE_NO, LOADED_AT, KEY, "A")
    order = [("A", False), DROP_DATE, LINE_NO, LOADED_AT]
    return ordering.sort_with_position(d, order, position="pos", start=1)


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first base extract by ``A`` ascending, ``B`` descending, ``ID`` ascending."""
    left = base_left(spark, folder).select(KEY, "A", "B")
    return ordering.sort_with_position(left, ["A", ("B", False), KEY], position="pos", start=1)


def set_index(spark: SparkSession, folder: str, num_partitions: int | None = None) -> DataFrame:
    """The first base extract stored in ``ID`` ranges, each sorted, with its 1-based position."""
    location = f"{run_folder(spark, 'set_index')}/base_left_by_id"
    ordering.range_layout(base_left(spark, folder), KEY, num_partitions).write.parquet(location)
    stored = spark.read.parquet(location)
    return ordering.sort_with_position(stored, [KEY], position="pos", start=1)


def nlargest(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` rows of the first base extract with the largest ``A``, smaller ``ID`` first on ties."""
    left = base_left(spark, folder).select(KEY, "A")
    return ordering.nlargest(left, n, "A", tie_breakers=[KEY], rank="rank")


def head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` delta rows in arrival order."""
    return ordering.head(delta_rows(spark, folder), [LOADED_AT, DROP_DATE, LINE_NO], n, "pos")


def shuffle_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The first base extract in a seeded random order, numbered from 0."""
    return ordering.shuffle_rows(base_left(spark, folder), KEY, seed, "pos", start=0)


def key_range_boundaries(spark: SparkSession, folder: str, ranges: int = 100) -> DataFrame:
    """Key quantiles splitting the delta log's non-null keys into ``ranges`` near-equal ranges."""
    return ordering.key_range_boundaries(delta_rows(spark, folder), KEY, ranges, 0.001)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of rows in the delta log, repeats and NULL keys included."""
    return delta_rows(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


__all__ = [
    "assign_columns",
    "base_key_reconciliation",
    "conform_to_schema",
    "drop_columns_matching",
    "head",
    "join_row_count",
    "key_range_boundaries",
    "merge_inner",
    "merge_on_index",
    "nlargest",
    "rename_columns",
    "row_count",
    "select_columns",
    "set_index",
    "shuffle_rows",
    "sort",
    "sort_multi_key",
    "with_row_index",
]
