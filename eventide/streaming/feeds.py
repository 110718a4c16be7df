"""Windowed SQL text over a live feed, appending to a named table."""

from __future__ import annotations

import functools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import sinks
from eventide.streaming.common import start
from eventide.streaming.documents import arriving_lines

ROOM_VIEWS = """
INSERT INTO target
SELECT room, window.start AS win_start, window.end AS win_end, COUNT(room) AS pv
FROM feed GROUP BY room, window(arrival_time, '2 minutes')
"""
ROOM_VIEWS_TARGET = "room string, win_start timestamp, win_end timestamp, pv long"
INSERT = re.compile(r"\s*INSERT\s+INTO\s+(?:TABLE\s+)?target\b(?:\s*\(([^)]*)\))?(.*)", re.IGNORECASE | re.DOTALL)


def sql_window_stream(spark: SparkSession, landing: str, target_folder: str, checkpoint: str, marks: str | None = None,
                      statement: str = ROOM_VIEWS, target_columns: str = ROOM_VIEWS_TARGET, job: str = "room-views",
                      every: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Run ``statement``, an ``INSERT INTO target`` with a windowed query of ``feed``, for as long as lines arrive.

    ``feed`` has ``room``, ``line`` and ``arrival_time``. The rows of each window are appended to the
    table in ``target_folder`` when it closes; each ``job`` has a folder of its own in it, and what
    others have appended stays. Columns go by position unless the statement names them.
    """
    parts = INSERT.fullmatch(statement)
    if parts is None:
        raise ValueError("the statement must start with INSERT INTO target")
    session = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"):
        session.conf.set(name, spark.conf.get(name))
    feed = arriving_lines(session, landing, marks, files_per_batch)
    feed.select(F.col("bus_key").alias("room"), "line", "arrival_time").createOrReplaceTempView("feed")
    found = session.sql(parts[2])
    fields = T.StructType.fromDDL(target_columns).fields
    named = [n.strip() for n in parts[1].split(",")] if parts[1] else [f.name for f in fields]
    found = found.toDF(*named)
    rows = found.select(*[(F.col(f.name) if f.name in named else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    return start(rows.writeStream.format("parquet").outputMode("append").option("path", f"{target_folder.rstrip('/')}/{job}"), checkpoint, every)


def read_target(spark: SparkSession, target_folder: str, target_columns: str = ROOM_VIEWS_TARGET) -> DataFrame:
    """All rows that jobs have appended to the table."""
    jobs = [spark.read.schema(target_columns).parquet(folder) for folder in sinks.folders(spark, target_folder)]
    return functools.reduce(DataFrame.unionByName, jobs, spark.createDataFrame([], target_columns))
