"""Reproducible generators for base extracts and daily change drops.

Every generated value is a hash of ``(seed, column name, id)``, computed for
batches of ``spark.range`` at once. The output is therefore identical
for the same seed whatever the number of partitions or executors, and any
SQL engine with ``md5`` can recompute it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.draws import seeded_draws
from keyledger.functions.hashing import seeded_draw
from keyledger.functions.names import KEY, LEFT_MEASURES, MEASURES, RIGHT_MEASURES

# Base payload values are integers in [0, PAYLOAD_MODULUS).
PAYLOAD_MODULUS = 100
# Four rounds make a Feistel network's output look random in both halves.
FEISTEL_ROUNDS = 4
# Longer arrays take less time for each number; Spark's batches have 10,000 rows by default.
BATCHES_AT_ONCE = 8


def key_space_for(base: DataFrame, key: str = KEY) -> int:
    """Default key space of a drop: 4/3 of the base key range ``[0, max + 1)``, rounded down.

    About three quarters of uniformly drawn keys then fall inside the base
    table (updates) and one quarter beyond it (inserts).
    """
    top = base.agg(F.max(key)).first()[0]
    top = -1 if top is None else int(top)
    return max(1, (4 * (top + 1)) // 3)


def _permuted(numbers: np.ndarray, rows: int, seed: int, name: str) -> np.ndarray:
    """Where a seeded permutation of ``0..rows-1`` sends ``numbers``.

    A Feistel network permutes the numbers below the next square. The few that
    it sends beyond ``rows`` go through it again until they come back, which
    keeps every number once.
    """
    side = math.isqrt(max(rows, 1) - 1) + 1
    out, away = numbers.copy(), np.arange(len(numbers))
    while len(away):
        left, right = np.divmod(out[away], side)
        for i in range(FEISTEL_ROUNDS):
            left, right = right, (left + seeded_draws(seed, [f"{name}:{i}"], side, right)[0]) % side
        out[away] = left * side + right
        away = away[out[away] >= rows]
    return out


def base_table(
    spark: SparkSession,
    rows: int,
    measures: list[str],
    seed: int = 42,
    order_name: str = "order",
    position: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """One base extract: ``ID`` in ``0..rows-1`` and uniform integer measures.

    Rows come in the table's seeded random order, and ``position`` is a row's
    place in it. Each row computes its own ``ID`` and values, so nothing is
    sorted or shuffled.
    """
    rows, columns = int(rows), [position, KEY, *measures]

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while some := list(islice(batches, BATCHES_AT_ONCE)):
            places = np.concatenate([batch.column(0).to_numpy() for batch in some])
            ids = _permuted(places, rows, seed, order_name)
            values = seeded_draws(seed, measures, PAYLOAD_MODULUS, ids)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (places, ids, *values)], names=columns)

    return spark.range(0, rows, 1, num_partitions).mapInArrow(fill, ", ".join(f"`{c}` long" for c in columns))


def random_order(
    spark: SparkSession, rows: int, seed: int, name: str, position: str = "pos", num_partitions: int | None = None
) -> DataFrame:
    """``ID`` of each ``position``: a seeded permutation of ``0..rows-1``, in order of position."""
    return base_table(spark, rows, [], seed, name, position, num_partitions)


def generate_base_tables(
    spark: SparkSession, rows: int, seed: int = 42, num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Two base extracts that join one-to-one on ``ID``: ``A..J`` and ``Z..Q``.

    Each carries ``pos``, its row's position in that table's own shuffled order.
    """
    left = base_table(spark, rows, LEFT_MEASURES, seed, "order:left", num_partitions=num_partitions)
    right = base_table(spark, rows, RIGHT_MEASURES, seed, "order:right", num_partitions=num_partitions)
    return left, right


def generate_daily_delta(
    spark: SparkSession,
    rows: int = 100,
    seed: int = 42,
    key_space: int = 40_000_000,
    run_date: str | dt.date | None = None,
    position: str = "pos",
) -> DataFrame:
    """A day's change rows: ``rows`` keys drawn with replacement from ``[0, key_space)``.

    Each key is a hash of ``(seed, 'key', [run_date,] position)``, so the
    same parameters give the same rows and different days different keys.
    All twenty measures are ``0.0``, which makes applied changes easy to
    spot in the target.
    """
    name = "key" if run_date is None else f"key:{run_date}"
    pos = spark.range(0, int(rows)).select(F.col("id").alias(position))
    return pos.select(
        position,
        seeded_draw(seed, name, key_space, F.col(position)).alias(KEY),
        *[F.lit(0.0).alias(m) for m in MEASURES],
    )
