"""Jobs over the landed delta log: reports, cleaning, key checks and dated folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyledger.functions.names import DROP_DATE, KEY, LINE_NO, MEASURES
from keyledger.operators import drops as ops
from keyledger.operators.keys import duplicate_key_values
from keyledger.plans.keyed import build_target
from keyledger.session import run_folder
from keyledger.sinks.csv import publish_in_landing_order, read_dated_drops
from keyledger.sources.tables import DELTA_ROWS_SCHEMA, base_left, base_right, delta_rows


def delta_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every delta row with its status, stored in a table partitioned by status.

    The ``status=null_id``, ``status=repeat`` and ``status=superseded``
    partitions are the quarantine; ``status=ok`` holds the rows to apply.
    Classifying once and reading the stored table back avoids computing the
    classification twice.
    """
    location = f"{run_folder(spark, 'delta_quarantine')}/classified"
    classified = ops.classify_rows(delta_rows(spark, folder))
    classified.write.partitionBy("status").parquet(location)
    stored = spark.read.schema(classified.schema).parquet(location)
    return stored.select("drop_date", "line_no", "loaded_at", "ID", "status")


def drop_duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys appearing on two or more lines of one day's drop."""
    return ops.duplicate_keys_per_drop(delta_rows(spark, folder))


def dedupe_drop_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The delta log with exact repeats and republished copies collapsed."""
    return ops.dedupe_drop_rows(delta_rows(spark, folder))


def latest_delta_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """For each key, its newest change row across all drops."""
    return ops.latest_per_key(delta_rows(spark, folder))


def target_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, every day's applied change and the day of the next one, for auditing upserts."""
    return ops.change_history(delta_rows(spark, folder))


def _day_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's distinct keys, flagged when the target holds them."""
    target_keys = build_target(base_left(spark, folder), base_right(spark, folder)).select(KEY)
    day_keys = delta_rows(spark, folder).where(F.col(KEY).isNotNull()).select(DROP_DATE, KEY).distinct()
    hits = target_keys.withColumn("__kl_in", F.lit(True))
    return day_keys.join(hits, KEY, "left").select(
        DROP_DATE, KEY, F.coalesce(F.col("__kl_in"), F.lit(False)).alias("in_target")
    )


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct keys that would update target rows, and those that would insert."""
    keys = _day_keys(spark, folder)
    return keys.groupBy(DROP_DATE).agg(
        F.count(F.when(F.col("in_target"), 1)).cast("bigint").alias("updates"),
        F.count(F.when(~F.col("in_target"), 1)).cast("bigint").alias("inserts"),
    )


def delta_update_insert_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's distinct keys classified as an update or an insert of the target."""
    keys = _day_keys(spark, folder)
    return keys.select(
        DROP_DATE, KEY, F.when(F.col("in_target"), "update").otherwise("insert").alias("action")
    )


def approx_distinct_keys_per_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct keys touched (to size the merge) and exact row count."""
    return ops.approx_distinct_keys_per_drop(delta_rows(spark, folder))


def drop_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows, NULL keys, publications and repeated rows."""
    return ops.drop_row_counts(delta_rows(spark, folder))


def late_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each publication of a drop with its lateness and whether it repeats an earlier one."""
    return ops.late_drop_report(delta_rows(spark, folder))


def publish_dated_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every publication into ``drop_date=`` folders in landing order, read them back."""
    root = f"{run_folder(spark, 'publish_dated_drop')}/drops"
    columns = [LINE_NO, KEY, *MEASURES]
    publish_in_landing_order(delta_rows(spark, folder), root, columns)
    schema = StructType(
        [f for f in DELTA_ROWS_SCHEMA.fields if f.name in columns] + [DELTA_ROWS_SCHEMA[DROP_DATE]]
    )
    published = read_dated_drops(spark, root, schema)
    return published.select(DROP_DATE, *columns)


def validate_primary_key(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Values of the key ``(drop_date, line_no)`` held by more than one delta row."""
    return duplicate_key_values(delta_rows(spark, folder), [DROP_DATE, LINE_NO], strict=strict)


__all__ = [
    "approx_distinct_keys_per_drop",
    "dedupe_drop_rows",
    "delta_quarantine",
    "delta_update_insert_split",
    "drop_duplicate_keys_report",
    "drop_row_counts",
    "late_drop_report",
    "latest_delta_per_key",
    "publish_dated_drop",
    "target_history",
    "upsert_change_summary",
    "validate_primary_key",
]
