"""Fixed-width files and PostgreSQL scripts, on hand-written rows."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyledger.sinks.fixed_width import even_positions, header_line, read_fixed_width, write_fixed_width
from keyledger.sinks.scripts import upsert_script, write_script

SCHEMA = StructType([StructField("ID", LongType()), StructField("A", LongType()), StructField("B", LongType())])


def test_every_64_bit_integer_survives(spark, scratch):
    rows = [(-(2**63), 2**63 - 1, -(2**63)), (0, None, 1), (None, None, None), (7, -1, None)]
    places = even_positions(SCHEMA.names)
    write_fixed_width(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/t", places)
    found = read_fixed_width(spark, f"{scratch}/t", places, SCHEMA, line="line").collect()
    assert sorted(map(str, [tuple(r)[:3] for r in found])) == sorted(map(str, rows))
    lines = {r.ID: r.line for r in found}
    assert lines[-(2**63)] == "-9223372036854775808 9223372036854775807-9223372036854775808"
    assert {len(text) for text in lines.values()} == {60} and lines[None] == " " * 60


def test_every_file_has_a_header(spark, scratch):
    places = {"A": (2, 5), "ID": (5, 9), "B": (12, 13)}
    write_fixed_width(spark.createDataFrame([(i, i, 1) for i in range(9)], SCHEMA).repartition(3), f"{scratch}/t", places)
    files = spark.read.text(f"{scratch}/t", wholetext=True).collect()
    assert header_line(places) == "    A  ID   B"
    assert len(files) == 3 and all(f.value.startswith("    A  ID   B\n") for f in files)
    assert read_fixed_width(spark, f"{scratch}/t", places, SCHEMA).count() == 9


def test_values_that_do_not_fit_fail(spark, scratch):
    df = spark.createDataFrame([(12345, 1, 1)], SCHEMA)
    with pytest.raises(Exception, match="ID does not fit"):
        write_fixed_width(df, f"{scratch}/t", even_positions(SCHEMA.names, 4))
    text = StructType([StructField("A", StringType())])
    with pytest.raises(Exception, match="A does not fit"):
        write_fixed_width(spark.createDataFrame([("a\nb",)], text), f"{scratch}/u", even_positions(["A"]))
    with pytest.raises(ValueError, match="no room"):
        header_line({"A": (0, 5), "B": (4, 8)})


def test_upsert_script(spark, scratch):
    changes = spark.createDataFrame([(30, None, -1), (5, 0, 2), (1021, 7, 7)], SCHEMA).repartition(3)
    lines = upsert_script(changes, "newtable")
    assert [r.line for r in lines.orderBy("line_no").collect()] == [
        'INSERT INTO newtable ("ID", "A", "B") VALUES',
        "(5, 0, 2),",
        "(30, NULL, -1),",
        "(1021, 7, 7)",
        'ON CONFLICT ("ID") DO UPDATE SET "ID" = EXCLUDED."ID", "A" = EXCLUDED."A", "B" = EXCLUDED."B";',
    ]
    assert sorted(r.line_no for r in lines.collect()) == [1, 2, 3, 4, 5]
    write_script(lines, f"{scratch}/upsert.sql")
    parts = spark.read.text(f"{scratch}/upsert.sql", wholetext=True).selectExpr("_metadata.file_name", "value").collect()
    text = "".join(r.value for r in sorted(parts))
    assert text.splitlines() == [r.line for r in lines.orderBy("line_no").collect()]
    assert upsert_script(changes.limit(0), "newtable").isEmpty()
    assert 'INTO "New table"' in upsert_script(changes, "New table").where("line_no = 1").first().line
