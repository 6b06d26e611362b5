"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the lake jobs at any size: adaptive execution re-plans
# joins and shuffle partition counts from runtime sizes, splits skewed join
# partitions, and dynamic partition overwrite lets a rerun replace exactly the
# partitions it writes.
LAKE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the lake jobs.

    On a cluster leave ``master`` unset so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in LAKE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system; it is read from the
    session.  Only a local session without the setting gets a fresh local
    folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="quayside-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quayside/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders ``<column>=<value>`` right below ``path``."""
    hpath, fs = _hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory() and "=" in status.getPath().getName())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_paths_together(spark: SparkSession) -> None:
    """Let each task look up many paths when Spark lists files.

    By default every path gets a task of its own, up to 10,000, and with many small files
    these tasks take longer than reading them.  A number set by the session's owner stays.
    """
    if spark.conf.get(_LISTING_TASKS, None) in (None, "10000"):
        spark.conf.set(_LISTING_TASKS, str(spark.sparkContext.defaultParallelism))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quayside`` importable in the Python workers of this application.

    Functions that run Python inside tasks (``mapInPandas``) are shipped by
    reference to this package; on a cluster submitted with ``--py-files`` it is
    already there, otherwise a zip of the package is added once per
    application with ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="quayside-pkg-"), "quayside.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


__all__ = ["build_session", "checkpoint_root", "work_dir", "path_exists",
           "ship_package", "LAKE_CONF"]
