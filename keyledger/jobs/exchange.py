"""Jobs that hand the keyed table, or a day's changes to it, to other systems as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keyledger.functions.names import TARGET_COLUMNS
from keyledger.operators.columns import conform_to_schema
from keyledger.operators.stored import stored
from keyledger.plans.keyed import build_target, conformed_drop
from keyledger.session import run_folder
from keyledger.sinks import fixed_width, scripts
from keyledger.sinks.jdbc import primary_key_statements
from keyledger.sources.tables import TARGET_SCHEMA, base_left, base_right, delta_rows


def fixed_width_exchange(
    spark: SparkSession, folder: str, positions: Mapping[str, tuple[int, int]] | None = None
) -> DataFrame:
    """The target written as fixed-width text and read back by the same column positions."""
    places = positions or fixed_width.even_positions(TARGET_COLUMNS)
    location = f"{run_folder(spark, 'fixed_width_exchange')}/target.txt"
    fixed_width.write_fixed_width(build_target(base_left(spark, folder), base_right(spark, folder)), location, places)
    return fixed_width.read_fixed_width(spark, location, places, TARGET_SCHEMA, line="line")


def postgres_upsert_script(
    spark: SparkSession, folder: str, run_date: str = "2024-06-14", table: str = "newtable"
) -> DataFrame:
    """One day's drop as a PostgreSQL statement, one row per line.

    Two scripts are written: the upsert, and the statements that make ``ID`` the table's key.
    """
    root = run_folder(spark, "postgres_upsert_script")
    changes = conform_to_schema(conformed_drop(delta_rows(spark, folder), run_date), TARGET_SCHEMA)
    lines = stored(scripts.upsert_script(changes, table), "script_lines")
    scripts.write_script(lines, f"{root}/upsert.sql")
    key = [(i, f"{s};") for i, s in enumerate(primary_key_statements("jdbc:postgresql:", table), 1)]
    scripts.write_script(spark.createDataFrame(key, scripts.LINES), f"{root}/primary_key.sql")
    return lines


__all__ = ["fixed_width_exchange", "postgres_upsert_script"]
