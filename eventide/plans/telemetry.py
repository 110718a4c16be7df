"""Turbine telemetry jobs: ingestion, time-series queries, count windows, severity grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import sinks
from eventide.delivery import Receiver, accept_all
from eventide.functions.severity import band_severity
from eventide.functions.time import floor_div, floor_ts, utc_day
from eventide.operators.sequences import count_windows, sliding_count_sums
from eventide.operators.timeseries import (Subquery, answer_request, downsample, export_batches, query_metric,
                                           series_rate)
from eventide.sources.sensors import POINT_COLUMNS, parse_readings, valid_points
from eventide.sources.tables import read_table

POWER = "powerGeneration"
FUSELAGE = "fuselageTemperature"
ORDER = ["timestamp", "line_id"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, data_dir, "sensor_lines"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(_readings(spark, data_dir))


def _bucket(bucket_seconds: int = 3600):
    return floor_div(F.col("timestamp"), bucket_seconds)


def telemetry_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Readings to points: valid ones go to the time-series table (partitioned by
    metric and day), rejected points and lines to a quarantine table, and the
    written and rejected counts to a small report table."""
    readings = _readings(spark, data_dir)
    staged = sinks.publish_and_read(readings, spark, "telemetry_staging", out_root)
    valid = staged.where(F.col("error").isNull()).withColumn("day", utc_day(F.timestamp_micros(
        F.try_multiply(F.col("timestamp"), F.lit(1_000_000).cast("long")))))
    # Each task sorts its points by metric and day to write them; a staged file's part holds too many for that.
    sinks.publish(valid.hint("rebalance", "metric", "day"), spark, "telemetry_points", out_root, partition_by=["metric", "day"])
    sinks.publish(staged.where(F.col("error").isNotNull()), spark, "telemetry_quarantine", out_root)
    report = staged.agg(F.count_if(F.col("error").isNull()).alias("written"),
                        F.count_if(F.col("error").isNotNull()).alias("rejected"))
    sinks.publish(report, spark, "telemetry_ingest_report", out_root)
    return staged.select(*POINT_COLUMNS)


def metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly average power per turbine, summed across the turbines of each model."""
    return query_metric(_points(spark, data_dir), POWER, group_tags=["model"],
                        downsample_seconds=3600, downsample_agg="avg", aggregate="sum")


#: Highest fuselage temperatures by model, mean wind speed, and energy per turbine of one model.
TURBINE_REPORT = (
    Subquery(FUSELAGE, 600, "max", "max", {"model": "MX-*"}, ["model"]),
    Subquery("windSpeed", 3600, "avg", "avg"),
    Subquery(POWER, 86400, "sum", "sum", {"model": "MX-2500"}, ["model", "fanNumber"]),
)


def metric_request(spark: SparkSession, data_dir: str, subqueries: Sequence[Subquery] = TURBINE_REPORT,
                   start: int = 0, end: int | None = None) -> DataFrame:
    """One time-series request of several subqueries, answered per group and bucket."""
    return answer_request(_points(spark, data_dir), subqueries, start, end)


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and hour: mean, min, max and number of points."""
    return downsample(_points(spark, data_dir), 3600)


def metric_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change per second between consecutive points of each series."""
    return series_rate(_points(spark, data_dir))


def _power(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir).where(F.col("metric") == POWER)


def fan_power_per_100(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Total power of each full run of ``size`` consecutive readings per turbine."""
    runs = count_windows(_power(spark, data_dir), ["fan_number"], _bucket(), ORDER, size)
    return (runs.groupBy("fan_number", "run_index")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"), F.sum("value").alias("power_sum"))
            .where(F.col("_n") == size).drop("_n"))


def fan_power_sliding_100(spark: SparkSession, data_dir: str, size: int = 100,
                          step: int = 10) -> DataFrame:
    """Every ``step`` readings of a turbine, the total power of its last ``size``."""
    sums, numbered = sliding_count_sums(_power(spark, data_dir), ["fan_number"], _bucket(), ORDER,
                                        "value", size, step)
    stamps = numbered.select("fan_number", F.col("_pos").alias("point_number"), "timestamp")
    return (sums.join(stamps, on=["fan_number", "point_number"])
            .select("fan_number", "point_number", "timestamp", "points",
                    F.col("value_sum").alias("power_sum")))


def fan_integer_mean_every_3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """After every ``n`` readings of a turbine, their integer mean power."""
    # A reading too large for an integer is left out.
    readings = _power(spark, data_dir).where(F.col("value").try_cast("long").isNotNull())
    groups = count_windows(readings, ["fan_number"], _bucket(), ORDER, n, "group_index")
    totals = (groups.groupBy("fan_number", "group_index")
              .agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("last_timestamp"),
                   # Three large readings can pass 64 bits.
                   F.sum(F.col("value").try_cast("long").cast("decimal(20,0)")).alias("_sum")))
    return (totals.where(F.col("_n") == n)
            .select("fan_number", "group_index", "last_timestamp",
                    F.expr(f"_sum div {n}").alias("mean_power")))


def fuselage_temp_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each fuselage temperature against its turbine's mean.

    The per-turbine means form a table with one row per turbine, computed
    with a partial aggregation. Adaptive execution measures it after its
    stage and broadcasts it when it is small; otherwise its skew-join
    splitting keeps a busy turbine's readings from landing in one task. The
    readings are scanned once either way.
    """
    temps = _points(spark, data_dir).where(F.col("metric") == FUSELAGE)
    means = temps.groupBy("fan_number").agg(F.avg("value").alias("mean_value"))
    graded = temps.join(means, on="fan_number")
    return graded.select("line_id", "fan_number", "timestamp", "value", "mean_value",
                         band_severity(F.col("value"), F.col("mean_value")).alias("severity"))


def fan_hourly_power_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean power per turbine without its single highest and lowest reading."""
    power = _power(spark, data_dir).withColumn("hour_start", floor_ts("event_time", 3600))
    hour = Window.partitionBy("fan_number", "hour_start")
    # The two are left out before summing: taking them off a sum would lose small values.
    ranked = (power.withColumn("readings", F.count(F.lit(1)).over(hour))
              .withColumn("_place", F.row_number().over(hour.orderBy("value"))))
    return (ranked.where((F.col("_place") > 1) & (F.col("_place") < F.col("readings")))
            .groupBy("fan_number", "hour_start", "readings").agg(F.avg("value").alias("trimmed_mean")))


def export_metric_batches(spark: SparkSession, data_dir: str, receiver: Receiver = accept_all, batch_size: int = 50) -> DataFrame:
    """Send valid points to a time-series store in batches of at most ``batch_size``.

    One row per batch with the numbers of points that the store took and did not take, and one
    per kind of point that was never sent because it is faulty.
    """
    readings = _readings(spark, data_dir)
    sent = export_batches(valid_points(readings), receiver, batch_size)
    faulty = (readings.where(F.col("error").isNotNull()).groupBy(F.concat(F.lit("rejected:"), "error").alias("batch_id"))
              .agg(F.count(F.lit(1)).alias("points"), F.lit(0).cast("long").alias("success"), F.count(F.lit(1)).alias("failed"),
                   F.lit(0).alias("attempts")))
    return sent.unionByName(faulty)
