"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of each node of ``edges`` (a, b).

    Each pass links a node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until every node hangs on its component's smallest.
    Edges that do so from the start need no pass. Minima are taken before the
    shuffle, so a hub costs no task more than its own edges. The tables between
    passes lie in the shared folder. Edges with a null end and loops link nothing.
    """
    down = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(down(edges.where("a != b")).distinct(), "components")
    while not _settled(links):
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a != b").distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least.select("a", F.col("least").alias("b")))
        links = stored(down(small.where("a != b")).distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _settled(links: DataFrame) -> bool:
    """Whether each node hangs on one smaller node at most, and that one on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("up").alias("n")).where("up > 0 and n > 1").isEmpty()
