"""Session settings and the shared work folder.

The jobs rely on a few settings: adaptive execution (runtime coalescing and
skew-join splitting), UTC as the session time zone for timestamp display, and
a shared folder for checkpoints and intermediate tables.  ``configure``
applies the settings to an existing session without overriding anything the
cluster already set; ``work_root`` returns the shared folder.
"""

from __future__ import annotations

import atexit
import logging
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("airshed")

# Settings the plans are tuned for; applied only where the session has none.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF where the session leaves a setting unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "airshed", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no UI, UTC, AQE)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own, so that
    development runs work out of the box; a cluster session without it is an
    error, because a machine-local folder would not survive losing a node.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running airshed jobs")
    root = tempfile.mkdtemp(prefix="airshed-")
    sc.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir was unset; using local folder %s", root)
    return sc.getCheckpointDir().rstrip("/")


TASK_ROWS = 500_000


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` in number, dealt by ``keys`` with about TASK_ROWS in each partition.

    What sorts or groups them by these keys then takes as much memory in a task on a large
    table as on a small one, whatever number of shuffle partitions the session has.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_ROWS)), *keys)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet table in the shared work folder and read it back.

    Cuts the lineage, so later plans start from the stored rows and a lost
    executor re-reads them instead of recomputing the upstream joins.  Unlike
    ``DataFrame.checkpoint``, which computes the plan once for its eager count
    and again to save the rows, the plan is computed once, and the stored
    table keeps column pruning and statistics for the plans that read it.
    The table goes when ``release`` gets it, and at the latest when the
    process ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    if not _staged:
        atexit.register(_remove_staged)
    _staged.add(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(*tables: DataFrame) -> None:
    """Remove tables that ``checkpoint`` made in this process, once nothing reads them any more."""
    for path in _paths(*tables):
        _remove(path)


def staged() -> frozenset[str]:
    """The folders of all tables that ``checkpoint`` made in this process and that still stand."""
    return frozenset(_staged)


def release_all_but(others: frozenset[str], *tables: DataFrame) -> None:
    """Remove what ``checkpoint`` made since ``others`` were staged, apart from ``tables``."""
    for path in _staged - others - _paths(*tables):
        _remove(path)


_staged: set[str] = set()


def _paths(*tables: DataFrame) -> set[str]:
    """The staged folders that ``tables`` read."""
    folders = {name.rsplit("/", 1)[0] for table in tables for name in table.inputFiles()}
    return {path for path in _staged if any(x.endswith(path.split("://")[-1].removeprefix("file:")) for x in folders)}


def _remove(path: str) -> None:
    context = SparkContext._active_spark_context
    jvm = SparkContext._jvm
    settings = context._jsc.hadoopConfiguration() if context and context._jsc else jvm.org.apache.hadoop.conf.Configuration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(settings).delete(folder, True)
    _staged.discard(path)


def _remove_staged() -> None:
    """At the end of the process: nothing can read the staged tables after it."""
    for path in list(_staged):
        try:
            _remove(path)
        except Exception as error:  # the JVM may have gone first
            log.warning("left staged table %s: %s", path, error)
