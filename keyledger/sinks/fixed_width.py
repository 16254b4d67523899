"""Fixed-width text with stated column positions: written with a header in every file, and read back.

Positions are given as ``{name: (first character from 0, the one after the last)}``.
Nothing is inferred, so values may fill their columns and touch each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Positions = Mapping[str, tuple[int, int]]

# Spark's CSV writer is the one that can put a header into every file. With one
# column, no quotes and an unused separator it writes each line as it is.
_PLAIN_LINES = {
    "header": "true",
    "sep": "\u0001",
    "quote": "\u0000",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def even_positions(columns: Sequence[str], width: int = 20) -> dict[str, tuple[int, int]]:
    """Columns of one width, one after the other. Every 64-bit integer fits into 20 characters."""
    return {c: (i * width, (i + 1) * width) for i, c in enumerate(columns)}


def _ordered(positions: Positions) -> list[tuple[str, int, int]]:
    """Name, start and stop in the order of the line; overlapping columns are an error."""
    out = sorted(((name, a, b) for name, (a, b) in positions.items()), key=lambda c: c[1])
    for (name, a, b), follow in zip(out, [*out[1:], ("", 1 << 62, 0)]):
        if a < 0 or b <= a or follow[1] < b:
            raise ValueError(f"column {name!r} has no room of its own at {a}..{b}")
    return out


def header_line(positions: Positions) -> str:
    """The column names, each right-aligned in its column."""
    line = ""
    for name, _, stop in _ordered(positions):
        if len(name) > stop - len(line):
            raise ValueError(f"the name {name!r} is wider than its column")
        line += name.rjust(stop - len(line))
    return line


def fixed_width_line(positions: Positions) -> Column:
    """A row's text, its values right-aligned. NULL is blank; a value that does not fit fails the job."""
    fields, at = [], 0
    for name, start, stop in _ordered(positions):
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        bad = (F.length(text) > stop - start) | text.rlike(r"[\r\n]")
        problem = F.concat(F.lit(f"{name} does not fit into its {stop - start} characters: "), text)
        fields.append(F.when(bad, F.raise_error(problem).cast("string")).otherwise(F.lpad(text, stop - at, " ")))
        at = stop
    return F.concat(*fields)


def write_fixed_width(df: DataFrame, location: str, positions: Positions) -> None:
    """Write ``df`` as fixed-width text files, each with a header line; ``location`` must be new."""
    df.select(fixed_width_line(positions).alias(header_line(positions))).write.options(**_PLAIN_LINES).csv(location)


def read_fixed_width(
    spark: SparkSession, location: str, positions: Positions, schema: StructType, line: str | None = None
) -> DataFrame:
    """Read fixed-width files by stated positions, with the types of ``schema``.

    Fields are trimmed, blank ones are NULL, and one that is not of its type fails the
    job. ``line`` names a column for the whole text.
    """
    text = spark.read.option("lineSep", "\n").text(location).where(F.col("value") != header_line(positions))
    columns = []
    for field in schema.fields:
        start, stop = positions[field.name]
        value = F.trim(F.substring("value", start + 1, stop - start))
        columns.append(F.nullif(value, F.lit("")).cast(field.dataType).alias(field.name))
    return text.select(*columns, *([F.col("value").alias(line)] if line else []))
