"""Large text files read in many splits at once, with exact line numbers.

Spark tells which split a line comes from, and rows of a split keep their
order. Counting the lines of each split gives every split's first line number, so no
task reads more than its own part. A file may hold several tables one after
the other: each header line begins a new section, which is then read like a file of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.names import KEY, MEASURES
from keyledger.functions.text import clean_field, strip_bom, strip_line_end
from keyledger.operators.sizing import materialize_bounded
from keyledger.operators.stored import stored
from keyledger.sources.drop_files import ParsedDrops, parse_delimited

# So many lines share one list of headers.
BLOCK_LINES = 1_000


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every line of the files at ``location``: ``path, split, line_no, line``.

    ``line_no`` counts all lines of a file from 1, ``split`` is where the line's part of
    the file begins. Lines end at a line feed only.
    """
    lines = stored(
        spark.read.option("lineSep", "\n").text(location).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        ),
        "lines",
    )
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    line_no = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(materialize_bounded(starts).for_join(), ["path", "split"]).select(
        "path", "split", line_no.alias("line_no"), "line"
    )


def is_header(line: Column, key: str = KEY) -> Column:
    """Whether one of a line's fields is the name of the key; fields are parted by ';' if there is one, else ','."""
    fields = F.when(line.contains(";"), F.split(line, ";")).otherwise(F.split(line, ","))
    return line.contains(key) & F.exists(fields, lambda f: F.coalesce(clean_field(f, []) == key, F.lit(False)))


def sections(lines: DataFrame, key: str = KEY) -> DataFrame:
    """``lines`` (path, split, line_no, line) with ``section``, the number of the header line that holds for each.

    It is NULL before a file's first header. No line is sorted or gathered with others: each block of
    lines has a short list of the headers in it, and the last one before it.
    """
    marked = lines.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES)).withColumn(
        "header", F.when(is_header(F.col("line"), key), F.col("line_no"))
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("path", "block").agg(F.max("header").alias("last")).select(
        "path", "block", F.max("last").over(earlier).alias("carried")
    )
    within = marked.where("header is not null").groupBy("path", "block").agg(F.collect_list("header").alias("headers"))
    blocks = materialize_bounded(carried.join(within, ["path", "block"], "left"))
    here = F.array_max(F.filter("headers", lambda header: header <= F.col("line_no")))
    return marked.join(blocks.for_join(), ["path", "block"]).select(
        "path", "split", "line_no", "line", F.coalesce(here, "carried").alias("section")
    )


def load_concatenated(spark: SparkSession, location: str, columns: Sequence[str] = (KEY, *MEASURES)) -> ParsedDrops:
    """Read a file of delimited drops put one after the other, whose headers change on the way.

    Rows have ``line_no`` and ``columns``, bound by the names in their own header; what it
    lacks is NULL. Rejected lines have their number and reason, ``no_header`` before the first header.
    """
    lines = read_numbered_lines(spark, location)
    clean = lines.withColumn("line", strip_bom(strip_line_end("line"))).where("line != ''")
    found = stored(sections(clean), "sections")
    parts = found.where("section is not null").select(F.concat_ws(":", "path", "section").alias("path"), "line_no", "line")
    parsed = parse_delimited(parts, columns, sep=None, require=[KEY])
    early = found.where("section is null").select("path", "line_no", F.lit("no_header").alias("reason"))
    file_of = F.regexp_replace("path", ":[0-9]+$", "")
    rejects = parsed.rejects.withColumn("path", file_of).union(early)
    return ParsedDrops(parsed.rows.withColumn("path", file_of), rejects, parsed.file_errors)
