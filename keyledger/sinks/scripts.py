"""SQL scripts for databases that the cluster cannot reach.

A script is a folder of text files. Put together in the order of their names
they are the statement, for instance ``cat upsert.sql/part-* | psql``. Every
task writes its own part, so a change set of any size needs no task that holds it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.names import KEY
from keyledger.operators.ordering import with_row_index
from keyledger.sinks.jdbc import quote

LINES = "line_no bigint, line string"


def table_name(name: str) -> str:
    """A table's name, quoted unless PostgreSQL reads it as it stands."""
    return name if re.fullmatch("[a-z_][a-z0-9_]*", name) else quote(name)


def upsert_script(changes: DataFrame, table: str, key: str = KEY) -> DataFrame:
    """One PostgreSQL statement that upserts ``changes`` (integers, one row per key), as numbered lines.

    Rows come in the order of the key. No changes give no lines.
    """
    names: Sequence[str] = changes.columns
    numbered = with_row_index(changes, [key], name="line_no", start=2)
    last = numbered.agg(F.max("line_no")).first()[0]
    if last is None:
        return changes.sparkSession.createDataFrame([], LINES)
    quoted = ", ".join(map(quote, names))
    sets = ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in names)
    values = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in names])
    end = F.when(F.col("line_no") == last, ")").otherwise("),")
    around = [
        (1, f"INSERT INTO {table_name(table)} ({quoted}) VALUES"),
        (last + 1, f"ON CONFLICT ({quote(key)}) DO UPDATE SET {sets};"),
    ]
    rows = numbered.select("line_no", F.concat(F.lit("("), values, end).alias("line"))
    return rows.union(changes.sparkSession.createDataFrame(around, LINES))


def write_script(lines: DataFrame, location: str) -> None:
    """Write numbered lines as a script; ``location`` must be new."""
    lines.orderBy("line_no").select("line").write.text(location)
