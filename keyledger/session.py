"""Session settings and the shared working folder.

Jobs that write intermediate tables, snapshots, quarantines or stream
checkpoints put them under the cluster's shared checkpoint folder, named
by ``spark.checkpoint.dir``. Only when a session has none (a laptop or a
test) does :func:`shared_root` create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_FALLBACK_ROOTS: dict[int, str] = {}

# Settings every job relies on: adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion), UTC for
# timestamps without zone, and no UI server. Capturing the Python call site
# of every column expression is turned off: the parsers build thousands of
# expressions and the capture dominated their planning time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "keyledger",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work files.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Otherwise a
    private folder is created once per session and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too. Executors on
    other machines could not read it, so a cluster without the setting is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    registered = spark.sparkContext.getCheckpointDir()
    if registered and key not in _FALLBACK_ROOTS:
        return registered.rstrip("/")
    if key not in _FALLBACK_ROOTS:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="keyledger-")
        _FALLBACK_ROOTS[key] = root
        spark.sparkContext.setCheckpointDir(root)
    return _FALLBACK_ROOTS[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/keyledger/{job}/{uuid.uuid4().hex}"
