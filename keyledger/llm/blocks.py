"""Compare all members of groups of any size in cells of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group that one block holds, about; a cell has two blocks at most.
BLOCK_ROWS = 1_024


def cells(members: DataFrame, group: str, sizes: DataFrame, node: str) -> DataFrame:
    """Deal each group of ``members`` into cells so that every two members share one.

    ``sizes`` has each group's ``n``. A small group is one cell. A larger one is
    dealt into blocks by a hash of ``node``, with a cell for every two blocks.
    Adds ``block``, ``low`` and ``high``: the member's block and its cell's.
    """
    sized = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    dealt = sized.withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        dealt.withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("n", "blocks", "other")
    )


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges from the first row of each connected part of the boolean matrix ``linked`` to its others."""
    edges, left = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            at = queue.pop()
            for found in np.flatnonzero(linked[at] & left).tolist():
                left[found] = False
                edges.append((root, found))
                queue.append(found)
    return edges
