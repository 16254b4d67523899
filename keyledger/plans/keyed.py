"""Batch flows that build and maintain the keyed target table.

The target is the inner join of the two base extracts on ``ID``. Drops
change it: within one drop the largest ``line_no`` wins for a repeated key,
across drops the latest ``drop_date`` wins, NULL keys are rejected, and
values are rounded into the target's integer columns half away from zero.
Each flow returns a DataFrame; flows that persist write a new snapshot and
return what the snapshot holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from keyledger.functions.names import DROP_DATE, KEY, LINE_NO, LOADED_AT, MEASURES, TARGET_COLUMNS
from keyledger.operators.columns import drop_columns_matching
from keyledger.operators.drops import dedupe_drop_rows, drop_winners, for_day, latest_per_key, up_to_day
from keyledger.operators.joins import join_target
from keyledger.operators.ordering import range_layout, with_row_index
from keyledger.operators.upsert import DropKeyError, check_unique_keys, key_violations, upsert, upsert_columns, upsert_newest
from keyledger.sinks.bucketed import BucketedTable
from keyledger.sinks.snapshots import SnapshotTable
from keyledger.sources.tables import TARGET_SCHEMA


def build_target(left: DataFrame, right: DataFrame) -> DataFrame:
    """The keyed target: base extracts joined on ``ID``, leftover label columns dropped."""
    return join_target(drop_columns_matching(left), drop_columns_matching(right))


def conformed_drop(delta: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The winning change row per key of one day's drop, with the target's columns."""
    return drop_winners(for_day(delta, run_date)).select(*TARGET_COLUMNS)


def initial_load(
    left: DataFrame,
    right: DataFrame,
    table: SnapshotTable,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the target from the base extracts, validate its key, store it ordered by ``ID``.

    A NULL or repeated ``ID`` fails the job before anything is written. The
    table is range-partitioned and sorted by ``ID``, and committed as a new
    snapshot, so readers see the old or the new target, never a mix.
    """
    target = build_target(left, right)
    check_unique_keys(target, KEY)
    table.commit(range_layout(target, KEY, num_partitions))
    return table.read()


def upsert_day(target: DataFrame, delta: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The target after applying one day's drop (whole-row replacement)."""
    return upsert(target, conformed_drop(delta, run_date), KEY)


def strict_drop(delta: DataFrame, run_date: str | dt.date) -> DataFrame:
    """One day's rows for a strict upsert: the latest landed copy of each line."""
    return dedupe_drop_rows(for_day(delta, run_date)).select(*TARGET_COLUMNS)


def strict_drop_violations(delta: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Every ``ID`` that makes a strict upsert of the day fail, with its row count ``n``."""
    return key_violations(strict_drop(delta, run_date), KEY)


def upsert_day_strict(
    target: DataFrame, delta: DataFrame, run_date: str | dt.date
) -> tuple[DataFrame, DropKeyError | None]:
    """Apply one day's drop only when its keys are valid.

    Repeated and republished copies of a line count once, as landed last. A NULL
    ``ID``, or one on two lines, leaves the target untouched and returns the error, which
    names the offending keys.
    """
    drop = strict_drop(delta, run_date)
    try:
        check_unique_keys(drop, KEY)
    except DropKeyError as err:
        return target, err
    return upsert(target, drop, KEY), None


def upsert_day_columns(
    target: DataFrame, delta: DataFrame, run_date: str | dt.date, columns: Sequence[str]
) -> DataFrame:
    """Apply only ``columns`` of one day's drop; every other target column is kept."""
    drop = drop_winners(for_day(delta, run_date)).select(KEY, *columns)
    return upsert_columns(target, drop, columns, KEY)


def with_key_position(target: DataFrame, name: str = "row_label") -> DataFrame:
    """Add ``name``: each row's 0-based position in ``ID`` order."""
    return with_row_index(target, [KEY], name=name)


def target_as_of(target: DataFrame, delta: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The target as it stood after every drop dated on or before ``as_of``.

    Applying drops in day order means each key ends with its winning row of
    its latest day, so the whole replay is one aggregate per key followed by
    one upsert. ``drop_date`` is the day that last set the row (NULL if none).
    """
    latest = latest_per_key(up_to_day(delta, as_of)).select(*TARGET_COLUMNS, DROP_DATE)
    base = target.withColumn(DROP_DATE, F.lit(None).cast(DateType()))
    return upsert(base, latest, KEY)


# A change's version: its day, its line in the day's drop, and its landing
# time, which orders disagreeing republished copies of the same line.
VERSION_COLUMNS = (DROP_DATE, LINE_NO, LOADED_AT)

VERSIONED_TARGET_SCHEMA = StructType(
    list(TARGET_SCHEMA.fields)
    + [
        StructField(DROP_DATE, DateType(), True),
        StructField(LINE_NO, LongType(), True),
        StructField(LOADED_AT, TimestampNTZType(), True),
    ]
)


def versioned(target: DataFrame) -> DataFrame:
    """The target with empty version columns for newest-wins merges."""
    return target.select(
        *TARGET_COLUMNS,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in VERSIONED_TARGET_SCHEMA.fields[len(TARGET_COLUMNS):]],
    )


def newest_changes(rows: DataFrame, version: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """One row per non-NULL key: its change with the greatest ``version``."""
    vals = [c for c in MEASURES if c in rows.columns]
    packed = F.struct(*[F.col(v) for v in version], *[F.col(c) for c in vals])
    best = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(packed).alias("__kl_w"))
    return best.select(KEY, *[F.col(f"__kl_w.{c}").alias(c) for c in vals], *[F.col(f"__kl_w.{v}").alias(v) for v in version])


def apply_newest(
    current: DataFrame, rows: DataFrame, version: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Merge change rows into a versioned target; the newest version of a key wins."""
    changes = newest_changes(rows, version)
    return upsert_newest(current, changes, KEY, version)



def apply_day_in_place(table: BucketedTable, delta: DataFrame, run_date: str | dt.date) -> int:
    """Apply one day's drop to a stored bucketed target, rewriting only touched buckets.

    This is the daily step for a target kept by :class:`BucketedTable` (for
    example loaded once with ``table.replace(build_target(...))``): the
    drop's winning rows replace whole rows and insert new keys, and only the
    hash buckets holding one of the drop's keys are written. Returns the new
    version number.
    """
    drop = conformed_drop(delta, run_date)
    return table.merge(drop, lambda current, changes: upsert(current, changes, KEY))
