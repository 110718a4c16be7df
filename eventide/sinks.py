"""Writing results.

Batch outputs are published as versioned tables: every run writes a new,
time-stamped folder under the table's root, and readers take the newest
complete one. A rerun therefore replaces what readers see without this
library ever deleting a folder that an argument or setting names; retention
of old versions is left to the storage's own life-cycle rules.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_root


def _run_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Where the versions of table ``name`` live."""
    return f"{(root or work_root(spark) + '/tables').rstrip('/')}/{name}"


def publish(df: DataFrame, spark: SparkSession, name: str, root: str | None = None,
            fmt: str = "parquet", partition_by: list[str] | None = None,
            options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name``; return its folder."""
    path = f"{table_root(spark, name, root)}/{_run_name()}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the newest complete version of ``name``, or None."""
    base = table_root(spark, name, root)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(base)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    versions = sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path)
        if status.isDirectory() and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
    return f"{base}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, name: str, root: str | None = None,
                fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest complete version of table ``name``."""
    path = latest_version(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"table {name} has no published version")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_and_read(df: DataFrame, spark: SparkSession, name: str,
                     root: str | None = None) -> DataFrame:
    """Publish ``df`` and return the published rows, lineage cut."""
    path = publish(df, spark, name, root)
    return spark.read.parquet(path)


def keyed_json(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """``(key, value)`` records as a message bus expects them.

    The key is the key columns joined by ``|``; the value is the whole row as
    a JSON object.
    """
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    return df.select(key.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists."""
    _, p, fs = _fs(spark, path)
    fs.mkdirs(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path``, by name."""
    _, p, fs = _fs(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    jvm, p, fs = _fs(spark, batch_dir)
    if not fs.exists(p):
        return None
    done = sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return f"{batch_dir}/{done[0]}" if done else None


def write_batch_output(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                       partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows so that a replayed batch is never counted twice.

    Each attempt writes a new folder under ``root/batch=<id>``; an attempt
    is complete once Spark has written its ``_SUCCESS`` marker. A replay of
    a batch that already has a complete attempt writes nothing; readers take
    exactly one complete attempt per batch, so crashed attempts are ignored
    without being deleted.
    """
    batch_dir = f"{root.rstrip('/')}/batch={batch_id:012d}"
    spark = df.sparkSession
    if _complete_attempt(spark, batch_dir) is not None:
        return
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def read_batch_output(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """What the micro-batch ``batch_id`` wrote under ``root``; no rows if it wrote nothing."""
    attempt = _complete_attempt(spark, f"{root.rstrip('/')}/batch={batch_id:012d}")
    return spark.read.schema(schema).parquet(attempt) if attempt else spark.createDataFrame([], schema)


def read_batch_outputs(spark: SparkSession, root: str, schema, fmt: str = "parquet",
                       partitioned: bool = False) -> DataFrame:
    """All committed micro-batch outputs under ``root``, one attempt per batch.

    ``partitioned`` says the batches were written with ``partition_by``.
    """
    jvm, p, fs = _fs(spark, root)
    paths = []
    if fs.exists(p):
        for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                attempt = _complete_attempt(spark, f"{root.rstrip('/')}/{name}")
                if attempt:
                    paths.append(attempt)
    if not paths:
        return spark.createDataFrame([], schema)
    if not partitioned:
        return spark.read.format(fmt).schema(schema).load(paths)
    names = [f.name for f in schema.fields]
    return spark.read.format(fmt).schema(schema).option("basePath", root).load(paths).select(*names)
