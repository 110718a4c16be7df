"""Sensor lines as a stream: points appended with rejects quarantined, and live snapshots of every turbine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide import sinks
from eventide.functions.time import utc_day
from eventide.session import ship_python_code
from eventide.sources.sensors import POINT_COLUMNS, parse_readings, whole_readings
from eventide.streaming.common import landing_stream, run, start

LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])
POINT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("error", T.StringType()),
])
REPORT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                              T.StructField("written", T.LongType()),
                              T.StructField("rejected", T.LongType())])


def telemetry_ingest_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Parse each micro-batch of lines and append its points, rejects and counts.

    A redelivered line is dropped by a ``line_id`` de-duplication kept in the
    stream's state, so replays add no rows. That state holds one entry per
    line ever seen; on a cluster it belongs in the RocksDB state store.
    """
    readings = parse_readings(landing_stream(spark, landing, LINE_SCHEMA,
                                             files_per_batch=files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where(F.col("error").isNull())
        day = utc_day(F.timestamp_micros(F.try_multiply(F.col("timestamp"), F.lit(1_000_000).cast("long"))))
        sinks.write_batch_output(valid.withColumn("day", day), f"{out_root}/points", batch_id,
                                 partition_by=["metric", "day"])
        sinks.write_batch_output(batch.where(F.col("error").isNotNull()), f"{out_root}/quarantine", batch_id)
        report = batch.agg(F.lit(batch_id).cast("long").alias("batch_id"),
                           F.count_if(F.col("error").isNull()).alias("written"),
                           F.count_if(F.col("error").isNotNull()).alias("rejected"))
        sinks.write_batch_output(report, f"{out_root}/report", batch_id)
        batch.unpersist()

    query = (readings.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run(query)


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Stored points and quarantined rows, in the batch result's columns."""
    stored = sinks.read_batch_outputs(spark, f"{out_root}/points",
                                      T.StructType([*POINT_SCHEMA.fields, T.StructField("day", T.DateType())]),
                                      partitioned=True)
    rejected = sinks.read_batch_outputs(spark, f"{out_root}/quarantine", POINT_SCHEMA)
    return stored.select(*POINT_COLUMNS).unionByName(rejected.select(*POINT_COLUMNS))


def read_report(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batch_outputs(spark, f"{out_root}/report", REPORT_SCHEMA)


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("fan_number", T.StringType()), T.StructField("reading_number", T.LongType()),
    T.StructField("line_id", T.LongType()), T.StructField("readings", T.LongType()),
    T.StructField("power_sum", T.DoubleType()), T.StructField("mean_wind_speed", T.DoubleType()),
    T.StructField("max_fuselage_temperature", T.DoubleType()),
])
RECENT = ["powerGeneration", "windSpeed", "fuselageTemperature"]
RECENT_STATE = T.StructType([T.StructField("number", T.LongType()), T.StructField("last_line", T.LongType()),
                             *[T.StructField(m, T.ArrayType(T.DoubleType())) for m in RECENT]])


def _snapshots(size: int, step: int) -> Callable:
    """Keeps a turbine's last ``size`` readings and describes them at every ``step``-th one."""
    def run_turbine(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        number, last_line, *recent = state.get if state.exists else (0, None, [], [], [])
        new = pd.concat(list(frames)).drop_duplicates("line_id").sort_values("line_id")
        if last_line is not None:
            new = new[new["line_id"] > last_line]
        if new.empty:
            return
        power, wind, heat = (pd.Series([*kept, *new[m]], dtype="float64") for kept, m in zip(recent, RECENT))
        lines, before, found = new["line_id"].tolist(), len(recent[0]), []
        for i in range(step - 1 - number % step, len(lines), step):
            last = slice(max(0, before + i + 1 - size), before + i + 1)
            found.append((key[0], number + i + 1, lines[i], last.stop - last.start,
                          power[last].sum(), wind[last].mean(), heat[last].max()))
        state.update((number + len(lines), lines[-1], *(m[-size:].tolist() for m in (power, wind, heat))))
        if found:
            yield pd.DataFrame(found, columns=SNAPSHOT_SCHEMA.fieldNames())

    return run_turbine


def turbine_snapshots_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, size: int = 100, step: int = 10,
                             every: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """After every ``step`` readings of a turbine: power, wind and temperature over its last ``size``.

    Readings count in the order of their lines, which is the order of arrival, so a line up to the
    last one taken is a redelivered copy. A turbine keeps its last readings as state, for good.
    """
    ship_python_code()
    readings = whole_readings(landing_stream(spark, landing, LINE_SCHEMA, files_per_batch=files_per_batch))
    rows = (readings.select("fan_number", "line_id", *RECENT).groupBy("fan_number")
            .applyInPandasWithState(_snapshots(size, step), SNAPSHOT_SCHEMA, RECENT_STATE, "append", GroupStateTimeout.NoTimeout))
    return start(rows.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint, every)
