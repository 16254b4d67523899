"""Jobs that build, change, export and benchmark the keyed target table."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from keyledger.functions.names import KEY, LEFT_MEASURES, MEASURES, RIGHT_MEASURES, TARGET_COLUMNS
from keyledger.operators.stored import stored
from keyledger.operators import joins, ordering
from keyledger.operators.upsert import upsert as upsert_rows
from keyledger.plans import keyed
from keyledger.session import run_folder
from keyledger.sinks.bucketed import BucketedTable, bucket_count
from keyledger.sinks.csv import read_labeled_csv, write_labeled_csv
from keyledger.sinks.snapshots import SnapshotTable
from keyledger.sources import generate
from keyledger.sources.delimited import read_delimited
from keyledger.sources.tables import BASE_LEFT_SCHEMA, base_left, base_right, delta_rows

DEFAULT_RUN_DATE = "2024-06-14"


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.build_target(base_left(spark, folder), base_right(spark, folder))


def upsert(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The target after one day's drop, written as a new snapshot and read back."""
    table = SnapshotTable(spark, f"{run_folder(spark, 'upsert')}/target")
    table.commit(keyed.upsert_day(_target(spark, folder), delta_rows(spark, folder), run_date))
    return table.read()


def apply_day_in_place(
    spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, root: str | None = None
) -> DataFrame:
    """Apply the drops of ``run_date`` and the day before to a stored target, one run each.

    The target under ``root`` is loaded from the base extracts if there is
    none yet, else changed as the last run left it. A run rewrites only the
    hash buckets that hold one of its keys; how many is appended to
    ``<root>_runs``.
    """
    location = root or f"{run_folder(spark, 'apply_day_in_place')}/target"
    rows = base_left(spark, folder).count()
    table = BucketedTable(spark, location, bucket_count(rows, len(TARGET_COLUMNS)))
    if table.version() < 0:
        table.replace(_target(spark, folder))
    last = dt.date.fromisoformat(run_date)
    for day in (last - dt.timedelta(days=1), last):
        before = table.current()
        version = keyed.apply_day_in_place(table, delta_rows(spark, folder), day)
        rewritten = len(set(table.current().items()) - set(before.items()))
        run = [(day, version, rewritten, table.buckets)]
        log = spark.createDataFrame(run, "drop_date date, version long, rewritten int, buckets int")
        log.coalesce(1).write.mode("append").parquet(f"{location}_runs")
    return table.read().select(*TARGET_COLUMNS)


def upsert_strict(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The target after one day's drop when its keys are valid, else unchanged.

    On failure the offending keys are written next to the unchanged target.
    """
    root = run_folder(spark, "upsert_strict")
    table = SnapshotTable(spark, f"{root}/target")
    result, error = keyed.upsert_day_strict(_target(spark, folder), delta_rows(spark, folder), run_date)
    if error is not None:
        keyed.strict_drop_violations(delta_rows(spark, folder), run_date).write.parquet(f"{root}/rejected_keys")
    table.commit(result)
    return table.read()


def upsert_partial_columns(
    spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """A drop carrying only ``ID, A, B`` applied to a target with a row label."""
    target = keyed.with_key_position(_target(spark, folder), "row_label")
    return keyed.upsert_day_columns(target, delta_rows(spark, folder), run_date, ["A", "B"])


def target_as_of_date(spark: SparkSession, folder: str, as_of: str = "2024-06-30") -> DataFrame:
    """The target as it stood after every drop dated on or before ``as_of``."""
    return keyed.target_as_of(_target(spark, folder), delta_rows(spark, folder), as_of)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The validated target, stored ordered by ``ID`` as an atomically committed snapshot."""
    table = SnapshotTable(spark, f"{run_folder(spark, 'initial_load')}/target")
    return keyed.initial_load(base_left(spark, folder), base_right(spark, folder), table)


def _default_key_space(spark: SparkSession, folder: str) -> int:
    return generate.key_space_for(base_left(spark, folder).select(KEY))


DROP_CSV_SCHEMA = StructType(
    [StructField(KEY, LongType(), True)] + [StructField(m, DoubleType(), True) for m in MEASURES]
)


def publish_generated_drop(
    spark: SparkSession,
    drops_root: str,
    run_date: str,
    rows: int,
    seed: int,
    key_space: int,
) -> str:
    """Generate a day's zero-valued drop and write ``new_data_<run_date>.csv`` under ``drops_root``.

    The CSV has a blank-headed leading column repeating ``ID``. Spark writes
    a folder of part files under that name; readers open it like a file.
    """
    drop = generate.generate_daily_delta(spark, rows, seed, key_space, run_date)
    location = f"{drops_root}/new_data_{run_date}.csv"
    write_labeled_csv(
        drop.select(F.col(KEY).alias("row_label"), KEY, *MEASURES), location, single_file=True
    )
    return location


def daily_drop_generation(
    spark: SparkSession,
    folder: str,
    run_date: str = DEFAULT_RUN_DATE,
    rows: int = 100,
    seed: int = 42,
    key_space: int | None = None,
) -> DataFrame:
    """Generate and publish a day's zero-valued drop; return the file read back."""
    space = key_space or _default_key_space(spark, folder)
    root = f"{run_folder(spark, 'daily_drop_generation')}/drops"
    location = publish_generated_drop(spark, root, run_date, rows, seed, space)
    return read_labeled_csv(spark, location, DROP_CSV_SCHEMA)


def daily_etl(
    spark: SparkSession,
    folder: str,
    run_date: str = DEFAULT_RUN_DATE,
    rows: int = 100,
    seed: int = 42,
    key_space: int | None = None,
) -> DataFrame:
    """One day's run: generate the drop, publish it dated, read it back, upsert, snapshot.

    Any failure raises before the new snapshot is committed, so the target
    stays as it was.
    """
    space = key_space or _default_key_space(spark, folder)
    root = run_folder(spark, "daily_etl")
    location = publish_generated_drop(spark, f"{root}/drops", run_date, rows, seed, space)
    published = read_labeled_csv(spark, location, DROP_CSV_SCHEMA)
    changes = published.groupBy(KEY).agg(*[F.first(m).alias(m) for m in MEASURES])
    table = SnapshotTable(spark, f"{root}/target")
    table.commit(upsert_rows(_target(spark, folder), changes, KEY))
    return table.read()


def generate_base_tables(
    spark: SparkSession, folder: str, seed: int = 42, rows: int | None = None
) -> DataFrame:
    """Two generated base tables as large as the first base extract, joined on ``ID``."""
    n = rows if rows is not None else base_left(spark, folder).count()
    left, right = generate.generate_base_tables(spark, n, seed)
    joined = left.withColumnRenamed("pos", "pos_left").join(
        right.withColumnRenamed("pos", "pos_right"), KEY
    )
    return joined.select(KEY, *LEFT_MEASURES, *RIGHT_MEASURES, "pos_left", "pos_right")


def generate_daily_delta(
    spark: SparkSession, folder: str, rows: int = 100, seed: int = 42, key_space: int | None = None
) -> DataFrame:
    """A generated day's drop: ``rows`` keys drawn from the key space, values zero."""
    space = key_space or _default_key_space(spark, folder)
    return generate.generate_daily_delta(spark, rows, seed, space)


BASE_FILE_SCHEMAS = {
    "numbers1": BASE_LEFT_SCHEMA,
    "numbers2": StructType([StructField(c, LongType(), True) for c in [KEY] + RIGHT_MEASURES]),
}


def bootstrap_base_files(
    spark: SparkSession, folder: str, seed: int = 42, rows: int | None = None
) -> DataFrame:
    """Generate both base tables and publish them as ``numbers1_<rows>.csv`` and ``numbers2_<rows>.csv``.

    Each file lists rows in its seeded random order under a blank-headed
    position column. Returns the first file read back.
    """
    n = rows if rows is not None else base_left(spark, folder).count()
    left, right = generate.generate_base_tables(spark, n, seed)
    root = f"{run_folder(spark, 'bootstrap_base_files')}/base"
    for name, table in (("numbers1", left), ("numbers2", right)):
        write_labeled_csv(table.withColumnRenamed("pos", "row_label"), f"{root}/{name}_{n}.csv")
    return read_labeled_csv(spark, f"{root}/numbers1_{n}.csv", BASE_FILE_SCHEMAS["numbers1"])


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The first base extract written as labelled CSV in ``ID`` order, then read back."""
    location = f"{run_folder(spark, 'csv_sink')}/base_left.csv"
    labelled = ordering.with_row_index(base_left(spark, folder), [KEY], name="row_label")
    write_labeled_csv(labelled.orderBy("row_label"), location)
    return read_labeled_csv(spark, location, BASE_LEFT_SCHEMA)


def export_keyed_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The target exported as one labelled CSV folder ordered by ``ID``, then read back."""
    location = f"{run_folder(spark, 'export_keyed_table_csv')}/target.csv"
    labelled = keyed.with_key_position(_target(spark, folder), "row_label")
    write_labeled_csv(labelled.orderBy("row_label"), location)
    schema = StructType([StructField(c, LongType(), True) for c in TARGET_COLUMNS])
    return read_labeled_csv(spark, location, schema)


def _timed(label: str, action, log: list[dict]) -> None:
    start = time.perf_counter()
    action()
    log.append({"step": label, "seconds": time.perf_counter() - start})


def _force(df: DataFrame) -> None:
    """Compute every row and column of ``df`` without collecting it."""
    df.write.format("noop").mode("overwrite").save()


def read_join_sort_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Read both base extracts, join on ``ID``, sort by ``ID``; each step forced and timed.

    Each step writes its result, and the next step starts from what was
    written, so no step's time holds another's work. Timings, with the row count, cores and
    memory, are written as a side table under the run folder; the returned
    rows are the sorted join with ``pos``.
    """
    root = run_folder(spark, "read_join_sort_workload")
    log: list[dict] = []
    frames: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> None:
        frames[name] = stored(df, f"read_join_sort_{name}")

    def read() -> None:
        keep("left", base_left(spark, folder))
        keep("right", base_right(spark, folder))

    _timed("read", read, log)
    _timed("join", lambda: keep("joined", joins.join_target(frames["left"], frames["right"])), log)
    joined = frames["joined"]
    order = lambda: ordering.sort_with_position(joined, [KEY], position="pos", start=1)
    _timed("sort", lambda: keep("ordered", order()), log)
    ordered = frames["ordered"]
    _write_timings(spark, log, f"{root}/timings", rows=joined.count())
    return ordered.select(*TARGET_COLUMNS, "pos")


def _write_timings(spark: SparkSession, log: list[dict], location: str, rows: int | None) -> None:
    cores = spark.sparkContext.defaultParallelism
    memory = spark.sparkContext.getConf().get("spark.driver.memory", "default")
    records = [
        (e["step"], e.get("size", "given"), e.get("rows", rows), float(e["seconds"]), int(cores), memory)
        for e in log
    ]
    spark.createDataFrame(
        records, "step string, size string, rows long, seconds double, cores int, memory string"
    ).coalesce(1).write.mode("overwrite").parquet(location)


def indexed_join_workload(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Store both base extracts bucketed by ``ID``, join the stored layouts, show the first 5 rows."""
    root = run_folder(spark, "indexed_join_workload")
    left = joins.write_bucketed(base_left(spark, folder), f"{root}/left", KEY, buckets)
    right = joins.write_bucketed(base_right(spark, folder), f"{root}/right", KEY, buckets)
    joined = joins.merge_on_index(spark, left, right, KEY)
    return joined.orderBy(KEY).limit(5)


def unindexed_join_nlargest_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Join the base extracts with no prior layout, then rank the whole result by ``ID`` descending."""
    joined = joins.join_target(base_left(spark, folder), base_right(spark, folder))
    ranked = ordering.sort_with_position(joined, [(KEY, False)], position="rank", start=1)
    return ranked.select(*TARGET_COLUMNS, "rank")


def baseline_timings(spark: SparkSession, folder: str, scales: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Elapsed seconds of read, join, sort, load and upsert, per table size.

    Sizes: the stored base extracts as given, and generated base tables
    with ``k`` times as many rows for each ``k`` in ``scales``. Every step is
    forced with a full write (``noop`` or Parquet) before its time is taken.
    """
    root = run_folder(spark, "baseline_timings")
    log: list[dict] = []
    n = base_left(spark, folder).count()
    drop = delta_rows(spark, folder)

    def measure(size: str, left: DataFrame, right: DataFrame, rows: int) -> None:
        steps: list[dict] = []
        frames: dict[str, DataFrame] = {}

        def keep(name: str, df: DataFrame) -> None:
            frames[name] = stored(df, f"baseline_{name}")

        _timed("read", lambda: (keep("left", left), keep("right", right)), steps)
        _timed("join", lambda: keep("joined", joins.join_target(frames["left"], frames["right"])), steps)
        _timed("sort", lambda: keep("ordered", ordering.range_layout(frames["joined"], KEY)), steps)
        ordered = frames["ordered"]
        table = SnapshotTable(spark, f"{root}/{size}/target")
        _timed("load", lambda: table.commit(ordered), steps)
        loaded = table.read()
        _timed(
            "upsert",
            lambda: table.commit(keyed.upsert_day(loaded, drop, DEFAULT_RUN_DATE)),
            steps,
        )
        for s in steps:
            s.update(size=size, rows=rows)
        log.extend(steps)

    measure("given", base_left(spark, folder), base_right(spark, folder), n)
    for k in scales:
        gl, gr = generate.generate_base_tables(spark, n * k)
        stage = f"{root}/generated_{k}x"
        gl.drop("pos").write.parquet(f"{stage}/left")
        gr.drop("pos").write.parquet(f"{stage}/right")
        measure(
            f"generated_{k}x",
            spark.read.parquet(f"{stage}/left"),
            spark.read.parquet(f"{stage}/right"),
            n * k,
        )
    _write_timings(spark, log, f"{root}/timings", rows=None)
    return spark.read.parquet(f"{root}/timings")


__all__ = [
    "apply_day_in_place",
    "baseline_timings",
    "bootstrap_base_files",
    "csv_sink",
    "daily_drop_generation",
    "daily_etl",
    "export_keyed_table_csv",
    "generate_base_tables",
    "generate_daily_delta",
    "indexed_join_workload",
    "initial_load",
    "read_join_sort_workload",
    "target_as_of_date",
    "unindexed_join_nlargest_workload",
    "upsert",
    "upsert_partial_columns",
    "upsert_strict",
]


def load_base_files(spark: SparkSession, folder: str, seed: int = 42, rows: int | None = None) -> DataFrame:
    """Publish generated base extracts as CSV files, read them back in parallel and load the target.

    The extracts are as large as the first stored base extract. Reading uses
    Spark's splittable CSV reader with schemas built from the files'
    headers; the blank-headed label column is dropped; the joined target is
    validated and committed as a snapshot ordered by ``ID``.
    """
    n = rows if rows is not None else base_left(spark, folder).count()
    left, right = generate.generate_base_tables(spark, n, seed)
    root = run_folder(spark, "load_base_files")
    for name, table in (("numbers1", left), ("numbers2", right)):
        write_labeled_csv(table.withColumnRenamed("pos", "row_label"), f"{root}/base/{name}_{n}.csv")
    types = {c: LongType() for c in TARGET_COLUMNS}
    read_left = read_delimited(spark, f"{root}/base/numbers1_{n}.csv", types)
    read_right = read_delimited(spark, f"{root}/base/numbers2_{n}.csv", types)
    table = SnapshotTable(spark, f"{root}/target")
    return keyed.initial_load(read_left, read_right, table)


__all__.append("load_base_files")
