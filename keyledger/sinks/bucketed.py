"""A keyed table stored in hash buckets, where a merge rewrites only the buckets it touches.

A daily drop changes a tiny share of a large keyed table. Rewriting the
whole table for it costs the table's size every day; rewriting only the
hash buckets that hold a changed key costs the share of buckets touched.

Layout under ``root``:

* data: ``<root>/version=<n>-<id>/bucket=<b>/part-*.parquet``; a version
  folder holds only the buckets that version wrote;
* commits: ``<root>/_commits/version=<n>``, one row ``(bucket, location)``
  per bucket version ``n`` wrote, appended after the data is written;
* layout: ``<root>/_layout``, one row with the number of buckets;
* bases: ``<root>/_bases/version=<n>``, written by :meth:`compact`, the whole
  bucket -> location map as of version ``n``.

The current table is, per bucket, the location of the highest committed
version that wrote it: the newest base overlaid with the commits after it.
Commits are partitioned by version, so after a compaction readers prune the
older commit folders instead of reading every commit ever made. A failed write leaves an orphan folder that no commit
names, so readers see the old or the new state of every bucket. The
bucket of a key is ``pmod(xxhash64(key), buckets)``: contiguous or hot key
ranges spread over all buckets, and the mapping never changes for a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.names import KEY

BUCKET = "bucket"
#: Plain values that one bucket holds, about, and the least number of buckets.
BUCKET_BYTES, MIN_BUCKETS = 256 * 1024**2, 8


def bucket_count(rows: int, columns: int) -> int:
    """Buckets for a table of 8-byte values, so that one task can rewrite one bucket."""
    return max(MIN_BUCKETS, -(-rows * columns * 8 // BUCKET_BYTES))


def bucket_of(key: Column | str, buckets: int) -> Column:
    """The bucket of ``key``: ``pmod(xxhash64(key), buckets)``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(int(buckets))).cast("int")


class BucketedTable:
    """A keyed table kept as hash buckets with per-bucket committed versions.

    The number of buckets is fixed when the table is first written; a table
    that exists keeps its own, whatever ``buckets`` says.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, key: str = KEY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        layout = self._read_log(f"{self.root}/_layout")
        self.is_new = layout is None
        if self.is_new and buckets is None:
            raise ValueError(f"{root} holds no table yet: say how many buckets it shall have")
        self.buckets = int(buckets) if self.is_new else int(layout.first()["buckets"])

    @property
    def commits_location(self) -> str:
        return f"{self.root}/_commits"

    @property
    def bases_location(self) -> str:
        return f"{self.root}/_bases"

    def _read_log(self, location: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(location)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _base(self) -> tuple[int, DataFrame | None]:
        """The newest compacted map and its version (-1 and None when never compacted)."""
        bases = self._read_log(self.bases_location)
        if bases is None:
            return -1, None
        top = bases.agg(F.max("version")).first()[0]
        return int(top), bases.where(F.col("version") == int(top))

    def state(self) -> tuple[int, dict[int, str]]:
        """The newest committed version and the bucket -> folder map, in one pass over the log.

        Every version writes at least one bucket, so the newest version is
        the largest of the per-bucket newest versions.
        """
        base_version, base = self._base()
        commits = self._read_log(self.commits_location)
        entries = None
        if base is not None:
            entries = base.select("version", BUCKET, "location")
        if commits is not None:
            recent = commits.where(F.col("version") > base_version).select("version", BUCKET, "location")
            entries = recent if entries is None else entries.unionByName(recent)
        if entries is None:
            return -1, {}
        latest = entries.groupBy(BUCKET).agg(
            F.max_by("location", "version").alias("location"), F.max("version").alias("version")
        ).collect()
        if not latest:
            return base_version, {}
        return max(int(r["version"]) for r in latest), {int(r[BUCKET]): r["location"] for r in latest}

    def current(self) -> dict[int, str]:
        """Bucket -> folder of its newest committed version (at most one row per bucket)."""
        return self.state()[1]

    def version(self) -> int:
        """The newest committed version, -1 before the first commit."""
        return self.state()[0]

    def compact(self) -> int:
        """Write the current bucket map as a base, so readers skip all earlier commits."""
        version, current = self.state()
        if version < 0:
            return version
        mapping = sorted(current.items())
        when = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame(
            [(b, loc, when) for b, loc in mapping],
            "bucket int, location string, committed_at timestamp_ntz",
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.bases_location}/version={version}")
        return version

    def _write(
        self, rows: DataFrame, version: int, buckets: list[int] | None = None
    ) -> tuple[int, str, list[int]]:
        """Write ``rows`` (with a bucket column) as ``version``; returns its buckets.

        ``buckets``, when known, are the buckets the rows fall in; otherwise
        they are read back from the written folder names.
        """
        location = f"{self.root}/version={version:08d}-{uuid.uuid4().hex[:12]}"
        (
            rows.repartition(F.col(BUCKET))
            .sortWithinPartitions(self.key)
            .write.mode("errorifexists")
            .partitionBy(BUCKET)
            .parquet(location)
        )
        if buckets is not None:
            return version, location, sorted(buckets)
        written = [
            int(r[BUCKET])
            for r in self.spark.read.schema(rows.schema).parquet(location).select(BUCKET).distinct().collect()
        ]
        return version, location, written

    def _commit(self, version: int, location: str, buckets: list[int]) -> None:
        self._append(version, [(b, f"{location}/{BUCKET}={b}") for b in buckets])

    def _append(self, version: int, entries: list[tuple[int, str]]) -> None:
        when = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = self.spark.createDataFrame(
            [(b, loc, when) for b, loc in entries],
            "bucket int, location string, committed_at timestamp_ntz",
        )
        records.coalesce(1).write.mode("append").parquet(f"{self.commits_location}/version={version}")

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the whole table (every bucket) and commit it."""
        if self.is_new:
            layout = self.spark.createDataFrame([(self.buckets,)], "buckets int")
            layout.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_layout")
            self.is_new = False
        rows = df.withColumn(BUCKET, bucket_of(self.key, self.buckets))
        last, mapping = self.state()
        version, location, written = self._write(rows, last + 1)
        entries = [(b, f"{location}/{BUCKET}={b}") for b in written]
        # A table without rows has one empty bucket, so that it has a version and a schema.
        if emptied := sorted(set(mapping) - set(written)) or [0] * (not written):
            nothing = f"{self.root}/empty-{uuid.uuid4().hex[:12]}"
            df.limit(0).write.parquet(nothing)
            entries += [(b, nothing) for b in emptied]
        self._append(version, entries)  # one commit: readers never see a mix
        return version

    def read(self, buckets: list[int] | None = None, mapping: dict[int, str] | None = None) -> DataFrame:
        """The current rows, optionally of some buckets only (only their files are read)."""
        current = self.current() if mapping is None else mapping
        if not current:
            raise FileNotFoundError(f"bucketed table {self.root} has no committed version")
        chosen = sorted(current) if buckets is None else sorted(set(buckets) & set(current))
        paths = [current[b] for b in chosen]
        if not paths:
            return self.spark.read.parquet(current[min(current)]).limit(0)
        return self.spark.read.parquet(*paths)

    def merge(self, changes: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Rewrite only the buckets that hold a key of ``changes``.

        ``apply(current_rows, changes)`` returns the new rows of those
        buckets (for example an upsert); it must keep every current row's key
        and every change's key. The touched bucket list is one small
        aggregate, at most one value per bucket.
        """
        touched = [
            int(r[BUCKET])
            for r in changes.select(bucket_of(self.key, self.buckets).alias(BUCKET))
            .distinct()
            .collect()
        ]
        last, mapping = self.state()
        if not touched:
            return last
        if not mapping:
            raise FileNotFoundError(f"bucketed table {self.root} has no committed version")
        current = self.read(touched, mapping)
        merged = apply(current, changes).withColumn(BUCKET, bucket_of(self.key, self.buckets))
        # Rows are never removed and each touched bucket holds a changed key,
        # so the new rows fall in exactly the touched buckets.
        version, location, written = self._write(merged, last + 1, touched)
        self._commit(version, location, written)
        return version
