"""Delimited files of text, booleans and numbers read as one table, typed by all files together.

Every value is first read as text. Each task then notes which types the values of
a column could have; these notes combine in any order, so neither the order of the
files nor their split matters, and no file decides for the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.names import NULL_TOKENS
from keyledger.functions.numeric import is_integer, is_number
from keyledger.operators.stored import stored

#: A type and what all of a column's values must be for it, the narrowest first.
TYPES = {
    "bigint": is_integer,
    "double": is_number,
    "boolean": lambda text: text.isin("True", "False"),
}


def read_texts(spark: SparkSession, location: str, sep: str = ",") -> DataFrame:
    """One file, or a folder of files with one header, with every value as text.

    Quoted fields may hold separators, quotes and line breaks. Missing values, however
    spelled, are NULL; all other text stays as it is.
    """
    reader = spark.read.options(header=True, sep=sep, escape='"', multiLine=True, enforceSchema=False)
    first = reader.csv(location)
    whole = reader.schema(first.schema).csv(location)
    return whole.select(*[F.when(~F.col(f"`{c}`").isin(NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in whole.columns])


def derive_types(texts: DataFrame) -> dict[str, str]:
    """Each column's type: the first of ``TYPES`` that fits all its values, else string."""
    fits = lambda c, test: F.coalesce(F.bool_and(F.when(c.isNotNull(), test(c))), F.lit(False))
    notes = [fits(F.col(f"`{c}`"), test).alias(f"{i}_{t}") for i, c in enumerate(texts.columns) for t, test in TYPES.items()]
    row = texts.agg(*notes).first()
    return {c: next((t for t in TYPES if row[f"{i}_{t}"]), "string") for i, c in enumerate(texts.columns)}


def read_mixed_files(spark: SparkSession, locations: Sequence[str], sep: str = ",") -> DataFrame:
    """All files as one table: columns bound by header name, types derived from all values.

    A column that a file lacks is NULL there. A column without any value is text.
    """
    parts = [read_texts(spark, location, sep) for location in locations]
    texts = stored(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), "texts")
    types = derive_types(texts)
    typed: list[Column] = [F.col(f"`{c}`").cast(types[c]).alias(c) for c in texts.columns]
    return texts.select(*typed)
