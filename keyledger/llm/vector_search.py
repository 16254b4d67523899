"""Exact inner-product search with one KD-tree per shard of the vectors.

A tree splits at medians down to leaves with tight bounding boxes. A query
visits leaves from the largest inner product that the box allows, and stops
once that is below the k-th score found so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.stored import stored

LEAF_ROWS, SHARD_ROWS, QUERY_ROWS = 256, 16_384, 2_048


def leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: split at the median of the widest dimension."""
    out, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        own = vectors[rows]
        width = own.max(axis=0) - own.min(axis=0)
        if len(rows) <= LEAF_ROWS or not width.any():
            out.append(rows)
            continue
        order = np.argsort(own[:, width.argmax()], kind="stable")
        half = len(rows) // 2
        todo += [rows[order[:half]], rows[order[half:]]]
    return out


def search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a shard for each query, never the query's own row."""
    shard = shard.sort_values("vec_id", kind="stable")
    ids, vectors = shard.vec_id.to_numpy(), np.array(shard.units.tolist(), dtype=float)
    wanted = np.array(queries.units.tolist(), dtype=float)
    parts = leaves(vectors)
    low = np.array([vectors[rows].min(axis=0) for rows in parts])
    high = np.array([vectors[rows].max(axis=0) for rows in parts])
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    found = []
    for query_id, query, bound in zip(queries.vec_id, wanted, bounds):
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0)
        for leaf in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[leaf] < best[-1]:
                break
            rows = parts[leaf]
            own_ids = np.concatenate([best_ids, ids[rows]])
            score = np.concatenate([best, vectors[rows] @ query])
            if len(best) == k:  # only rows that reach the k-th score can matter
                some = score >= best[-1]
                own_ids, score = own_ids[some], score[some]
            other = own_ids != query_id
            own_ids, score = own_ids[other], score[other]
            top = np.lexsort((own_ids, -score))[:k]
            best_ids, best = own_ids[top], score[top]
        found += [(query_id, i, int(s)) for i, s in zip(best_ids.tolist(), best.tolist())]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best vectors for each query.

    Both tables have vec_id and ``units``, whole numbers as doubles; inner
    products must stay below 2^53 to be exact. Equal scores go to the smaller
    vec_id. Queries are compared in blocks with shards of bounded size.
    """
    vectors, queries = stored(vectors, "vectors"), stored(queries, "vector_queries")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_shard(left, right, k)

    found = (
        asked.groupBy("shard", "block")
        .cogroup(dealt.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame) -> DataFrame:
    """The five best other vectors for every fiftieth, by components times 256, rounded down.

    Null vectors and those with a null or non-finite component take no part.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(value, lambda x: F.floor(x * 256).cast("double"))
    usable = embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), units.alias("units"))
    return nearest(usable, usable.where(F.col("vec_id") % 50 == 0))
