"""Large, clean delimited extracts read with Spark's splittable CSV reader.

Drop files are small and dirty and go through the line parsers in
:mod:`keyledger.sources.drop_files`. Base extracts are large and regular:
they are read by Spark's own CSV source, split across tasks by
``spark.sql.files.maxPartitionBytes``. Spark binds an explicit schema by
position, so the schema is built from the header itself, in file order,
and every file's header is checked against it (``enforceSchema=false``):
a file whose columns differ fails the read instead of shifting values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructField, StructType

from keyledger.operators.columns import drop_columns_matching


class HeaderError(ValueError):
    """A delimited extract has no header or names a column without a type."""


def header_names(spark: SparkSession, location: str, sep: str = ",") -> list[str]:
    """The header names of the first file under ``location``, trimmed, a leading BOM removed."""
    first = spark.read.text(location).limit(1).collect()
    if not first:
        raise HeaderError(f"no header in {location}")
    line = first[0]["value"].lstrip("\ufeff").rstrip("\r")
    return [name.strip().strip('"') for name in line.split(sep)]


def read_delimited(
    spark: SparkSession,
    location: str,
    types: Mapping[str, DataType],
    sep: str = ",",
    keep_label: bool = False,
) -> DataFrame:
    """Read every delimited file under ``location`` with types given per column name.

    ``types`` maps header names to Spark types; a blank-named leading label
    column is typed ``bigint`` and dropped unless ``keep_label``. Every file
    must carry the same header as the first one.
    """
    names = header_names(spark, location, sep)
    fields = []
    for name in names:
        if name == "":
            fields.append(StructField(name, LongType(), True))
        elif name in types:
            fields.append(StructField(name, types[name], True))
        else:
            raise HeaderError(f"column {name!r} of {location} has no declared type")
    df = (
        spark.read.schema(StructType(fields))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(location)
    )
    if keep_label:
        return df.withColumnRenamed("", "row_label")
    return drop_columns_matching(df)


def as_types(schema: StructType) -> dict[str, DataType]:
    """Column name to type, for :func:`read_delimited`."""
    return {f.name: f.dataType for f in schema.fields}


__all__ = ["HeaderError", "as_types", "header_names", "read_delimited"]
