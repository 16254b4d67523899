"""Global order: dense row numbers, sorts, top-n, seeded shuffles and key ranges.

A row number over an unpartitioned window moves every row into one task.
:func:`with_row_index` instead range-partitions the rows, numbers them
inside each partition, and adds each partition's offset, computed from one
small count per partition. Rows are spread over partitions by the sort keys
plus a per-row tie-breaker, so a single sort value held by a third of the
table is still split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.hashing import seeded_hash
from keyledger.functions.ordering import SortSpec, sort_columns
from keyledger.operators.stored import stored

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_PARTITION_SHIFT = 33
_LOCAL_MASK = (1 << _PARTITION_SHIFT) - 1


def with_row_index(
    df: DataFrame,
    order: Sequence[SortSpec],
    name: str = "row_index",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's dense position in ``order``, counting from ``start``.

    NULL and NaN sort last in either direction. Rows tied on every order
    column are numbered in input order. The new column comes first.

    Plan: one range exchange and per-partition sort of the rows, written to the
    shared folder; a count per range read from those same rows; the
    per-range offsets, one row per partition, are broadcast. Partition sizes
    are left to adaptive execution unless ``num_partitions`` fixes them.
    """
    tie = "__kl_tie"
    mid = "__kl_mid"
    part = "__kl_part"
    base = "__kl_base"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    sort_keys = sort_columns(keyed, order) + [F.col(tie).asc()]
    if num_partitions is None:
        # Adaptive execution sizes the range partitions (merging small
        # neighbours keeps them contiguous and ordered).
        ranged = keyed.repartitionByRange(*sort_keys)
    else:
        ranged = keyed.repartitionByRange(num_partitions, *sort_keys)
    # Counts and positions read the very same rows, whatever happens to the
    # input or the executors meanwhile.
    numbered = stored(
        ranged.sortWithinPartitions(*sort_keys)
        .withColumn(mid, F.monotonically_increasing_id())
        .withColumn(part, F.shiftright(F.col(mid), _PARTITION_SHIFT)),
        "row_index",
    )
    counts = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("__kl_n"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        part, F.coalesce(F.sum("__kl_n").over(before), F.lit(0)).alias(base)
    )
    position = F.col(base) + F.col(mid).bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(start)
    out = numbered.join(F.broadcast(offsets), part).withColumn(name, position.cast("bigint"))
    return out.select(name, *df.columns)


def sort_with_position(
    df: DataFrame,
    order: Sequence[SortSpec],
    position: str = "pos",
    start: int = 1,
) -> DataFrame:
    """Sort the whole table by ``order`` and number rows from ``start`` in that order.

    A DataFrame's row order does not survive shuffles or writes, so the order
    is delivered as an explicit position column; ``orderBy(position)`` on the
    result restores it cheaply.
    """
    return with_row_index(df, order, name=position, start=start)


def nlargest(
    df: DataFrame,
    n: int,
    column: str,
    tie_breakers: Sequence[SortSpec] = (),
    rank: str = "rank",
) -> DataFrame:
    """The top ``n`` rows by ``column``, largest first, with a 1-based ``rank``.

    Missing values rank after every number. Spark plans ``orderBy().limit()``
    as a per-partition top-n followed by one merge of ``n`` rows per
    partition, so the table is never fully sorted or shuffled.
    """
    order = [(column, False)] + list(tie_breakers)
    keys = sort_columns(df, order)
    top = df.orderBy(*keys).limit(int(n))
    w = Window.orderBy(*sort_columns(top, order))
    return top.select(F.row_number().over(w).cast("bigint").alias(rank), *df.columns)


def head(df: DataFrame, order: Sequence[SortSpec], n: int = 5, position: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1."""
    keys = sort_columns(df, order)
    top = df.orderBy(*keys).limit(int(n))
    w = Window.orderBy(*sort_columns(top, order))
    return top.select(F.row_number().over(w).cast("bigint").alias(position), *df.columns)


def shuffle_rows(
    df: DataFrame, key: str, seed: int = 42, position: str = "pos", start: int = 0
) -> DataFrame:
    """A seeded random permutation of the rows, numbered in the new order.

    The order is the MD5 hash of ``(seed, 'shuffle', key)``, ties broken by
    the key, so it depends only on the seed and each row's key, never on
    partitioning or input order. Unlike ``sample(1.0)``, which keeps input
    order, every row gets a new position.
    """
    draw = "__kl_draw"
    hashed = df.withColumn(draw, seeded_hash(seed, "shuffle", key))
    out = with_row_index(hashed, [draw, key], name=position, start=start)
    return out.select(position, *df.columns)


def key_range_boundaries(
    df: DataFrame, key: str, ranges: int = 100, relative_error: float = 0.001
) -> DataFrame:
    """Estimated quantiles of ``key`` that cut the table into ``ranges`` near-equal ranges.

    One row per ``i`` in ``1..ranges-1`` with the ``i/ranges`` quantile. The
    estimate is one aggregate of mergeable sketches (``percentile_approx``),
    so each task summarizes its own rows and only the sketches are shuffled.
    ``relative_error`` bounds the rank error as a fraction of the row count.
    """
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(1, int(round(1.0 / relative_error)))
    qs = df.where(F.col(key).isNotNull()).agg(
        F.percentile_approx(F.col(key), probs, accuracy).alias("__kl_q")
    )
    return qs.select(F.posexplode("__kl_q").alias("__kl_i", "boundary")).select(
        (F.col("__kl_i") + 1).cast("int").alias("i"), F.col("boundary").cast("bigint")
    )


def range_layout(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Lay ``df`` out by ``key``: disjoint, contiguous key ranges per partition, each sorted.

    Writing the result keeps the layout: each file holds one key range in
    key order, ready for range pruning through Parquet statistics.
    """
    keys = sort_columns(df, [key])
    ranged = df.repartitionByRange(*keys) if num_partitions is None else df.repartitionByRange(num_partitions, *keys)
    return ranged.sortWithinPartitions(*keys)

