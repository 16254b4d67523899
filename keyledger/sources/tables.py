"""Readers for the keyed tables and the landed drop logs, with explicit schemas.

Reading with a declared schema skips inference, fails loudly when a file
does not match, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keyledger.functions.names import (
    DROP_DATE,
    KEY,
    LEFT_MEASURES,
    LINE_NO,
    LOADED_AT,
    MEASURES,
    RIGHT_MEASURES,
)


def _long_table(names: list[str]) -> StructType:
    return StructType([StructField(n, LongType(), True) for n in names])


BASE_LEFT_SCHEMA = _long_table([KEY] + LEFT_MEASURES)
BASE_RIGHT_SCHEMA = _long_table([KEY] + RIGHT_MEASURES)
TARGET_SCHEMA = _long_table([KEY] + MEASURES)

DELTA_ROWS_SCHEMA = StructType(
    [
        StructField(DROP_DATE, DateType(), True),
        StructField(LINE_NO, LongType(), True),
        StructField(LOADED_AT, TimestampNTZType(), True),
        StructField(KEY, LongType(), True),
    ]
    + [StructField(m, DoubleType(), True) for m in MEASURES]
)

DROP_LINES_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)

SCHEMAS = {
    "base_left": BASE_LEFT_SCHEMA,
    "base_right": BASE_RIGHT_SCHEMA,
    "delta_rows": DELTA_ROWS_SCHEMA,
    "drop_lines": DROP_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def base_left(spark: SparkSession, folder: str) -> DataFrame:
    """The first base extract: ``ID`` and measures ``A``..``J``."""
    return read_table(spark, folder, "base_left")


def base_right(spark: SparkSession, folder: str) -> DataFrame:
    """The second base extract: ``ID`` and measures ``Z``..``Q``."""
    return read_table(spark, folder, "base_right")


def delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The landed log of daily change rows."""
    return read_table(spark, folder, "delta_rows")


def drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of the landed drop files: ``path, line_no, line``."""
    return read_table(spark, folder, "drop_lines")
