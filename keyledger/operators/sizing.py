"""Size checks behind every broadcast.

A broadcast copies one side of a join to every executor. It is only safe
for a side whose size is known, so :func:`materialize_bounded` first writes
the side as a Parquet table under the shared checkpoint folder (cutting its
lineage, so it is computed once and survives lost executors), reads it
back, counts it from the file footers, and broadcasts it only when
``rows * row width`` stays under the session's broadcast threshold. Larger
sides are returned unhinted and the join shuffles. Reading the written
table back also gives the optimizer exact file sizes for later decisions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

from keyledger.session import run_folder

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


@dataclass
class Bounded:
    """A materialized side of a join with its measured size."""

    frame: DataFrame
    rows: int
    estimated_bytes: int
    broadcast: bool

    def for_join(self) -> DataFrame:
        """The frame, hinted for broadcast only when it fits the threshold."""
        return F.broadcast(self.frame) if self.broadcast else self.frame


def type_width(dtype: DataType) -> int:
    """Estimated bytes of one value, following Spark's default sizes per type."""
    if isinstance(dtype, (BooleanType, ByteType)):
        return 1
    if isinstance(dtype, ShortType):
        return 2
    if isinstance(dtype, (IntegerType, FloatType, DateType)):
        return 4
    if isinstance(dtype, (StringType, BinaryType)):
        return 20
    if isinstance(dtype, DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, ArrayType):
        return 8 + type_width(dtype.elementType)
    if isinstance(dtype, MapType):
        return 8 + type_width(dtype.keyType) + type_width(dtype.valueType)
    if isinstance(dtype, StructType):
        return sum(type_width(f.dataType) for f in dtype.fields)
    return 8


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row: the default size of each field plus row overhead."""
    return 8 + sum(type_width(f.dataType) for f in df.schema.fields)


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is disabled."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if raw is None:
        return DEFAULT_BROADCAST_BYTES
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            value = int(raw[: -len(suffix)]) * units[suffix]
            return max(value, 0)
    try:
        return max(int(raw), 0)
    except ValueError:
        return DEFAULT_BROADCAST_BYTES


def materialize_bounded(df: DataFrame, max_bytes: int | None = None) -> Bounded:
    """Write ``df`` to the shared folder, count it, and decide whether it may be broadcast."""
    spark = df.sparkSession
    location = run_folder(spark, "materialized")
    df.write.parquet(location)
    frame = spark.read.parquet(location)
    rows = frame.count()
    size = rows * row_width(frame)
    limit = broadcast_threshold(frame) if max_bytes is None else max_bytes
    return Bounded(frame=frame, rows=rows, estimated_bytes=size, broadcast=size <= limit)
