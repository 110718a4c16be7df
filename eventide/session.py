"""Spark session settings and the shared work folder.

All time arithmetic in this library works on epoch microseconds, so results
do not depend on the session time zone; the session is still pinned to UTC so
that displayed timestamps read the same everywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (windows, joins, keyed patterns, de-duplication) lives in
    # RocksDB, off the JVM heap, so large state spills to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Streaming session windows merge a partition's sessions before the
    # shuffle, so a very active user's rows do not all travel to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own (as in tests); on a cluster the
    setting is required, because a machine-local folder is not visible to
    every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or an object store)")
    folder = tempfile.mkdtemp(prefix="eventide-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, under the shared work root."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, if it is one."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


def ship_python_code() -> None:
    """Send this package's functions to Python workers by value.

    Functions handed to ``mapInPandas``, ``applyInPandas`` and the stateful
    streaming operators are pickled; by value, workers need not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)
