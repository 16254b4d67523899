"""Files read in many splits, files of mixed types and real files, against plain Python on made-up content."""

from __future__ import annotations

import os
import random

import pytest
from keyledger.sources import large_files
from keyledger.sources.large_files import load_concatenated, read_numbered_lines
from keyledger.sources.mixed_files import read_mixed_files


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, value in old.items():
        spark.conf.set(n, value)


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return f"{folder}/{name}"


def test_line_numbers_are_exact_across_splits(spark, scratch, small_splits):
    rng, texts = random.Random(3), {}
    for name in ("a.txt", "b.txt"):
        texts[name] = ["x" * rng.choice([0, 1, 20, 700]) + str(i) * (i % 3) + "\r" * (i % 2) for i in range(200)]
        write(f"{scratch}/in", name, "\n".join(texts[name]) + "\n" * (name == "a.txt"))
    lines = read_numbered_lines(spark, f"{scratch}/in")
    assert lines.select("path", "split").distinct().count() > 20
    found = {(os.path.basename(r.path), r.line_no): r.line for r in lines.collect()}
    assert found == {(name, i): line for name, own in texts.items() for i, line in enumerate(own, 1)}


# Made-up drops: a line before any header, other columns, another separator, bad lines, a mark, line ends of Windows.
DROPS = """stray,1
,ID,A,B
1,1,2.5,NA
2,2,3,x

3,3,1
\ufeffB;"ID"
7;"8"\r
;9
ID,A
""" + "".join(f"{i},{i}\n" for i in range(100, 300)) + "B,ID\n5,6"


@pytest.mark.parametrize("split", ["300", "128m"])
def test_headers_hold_until_the_next_one(spark, scratch, small_splits, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", split)
    parsed = load_concatenated(spark, write(scratch, "all.csv", DROPS), ["ID", "A", "B"])
    rows = {r.line_no: (r.ID, r.A, r.B) for r in parsed.rows.collect()}
    assert rows == {
        3: (1, 2.5, None), 8: (8, None, 7.0), 9: (9, None, None),
        **{i - 89: (i, float(i), None) for i in range(100, 300)}, 212: (6, None, 5.0),
    }
    rejects = {r.line_no: (os.path.basename(r.path), r.reason) for r in parsed.rejects.collect()}
    assert rejects == {1: ("all.csv", "no_header"), 4: ("all.csv", "not_a_number"), 6: ("all.csv", "field_count")}


def test_sections_are_found_without_moving_lines(spark, scratch, small_splits, monkeypatch):
    monkeypatch.setattr(large_files, "BLOCK_LINES", 7)
    headers = [3, 4, 6, 7, 30, 140]
    text = "".join("ID,A\n" if i in headers else f"{i},1\n" for i in range(1, 200))
    found = large_files.sections(read_numbered_lines(spark, write(scratch, "all.csv", text)))
    assert {r.line_no: r.section for r in found.collect()} == {i: max((h for h in headers if h <= i), default=None) for i in range(1, 200)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan and "Exchange hashpartitioning" not in plan


def test_types_come_from_all_files(spark, scratch):
    first = 'id,text,n,ok,none,code\n1,"a ""b"",\n c ",1,True,,007\n2,NA,,False,NaN,8\n'
    second = "code,ok,n,text,id\nx,,1.5, y ,3\n"
    files = [write(scratch, "1.csv", first), write(scratch, "2.csv", second)]
    for order in (files, files[::-1]):
        table = read_mixed_files(spark, order)
        assert dict(table.dtypes) == {"id": "bigint", "text": "string", "n": "double", "ok": "boolean", "none": "string", "code": "string"}
        found = {r.id: (r.text, r.n, r.ok, r.none, r.code) for r in table.collect()}
        assert found == {1: ('a "b",\n c ', 1.0, True, None, "007"), 2: (None, None, False, None, "8"), 3: (" y ", 1.5, None, None, "x")}
