"""Telemetry jobs against their plain-SQL statements, plus parsing and export cases."""

import json

import pytest

from eventide.operators.timeseries import export_batches
from eventide.plans.telemetry import fan_integer_mean_every_3
from eventide.sources.sensors import parse_readings, valid_points

EXACT = ["telemetry_ingest", "metric_query", "metric_downsample", "metric_rate", "fan_power_per_100",
         "fan_power_sliding_100", "fan_integer_mean_every_3", "fuselage_temp_severity",
         "fan_hourly_power_trimmed"]


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")


def test_reading_becomes_four_points(spark):
    out = parse_readings(_lines(spark, ["1546300800,f1,m1,20.5,41.0,7.2,1500",
                                        "0,f1,m1,1,2,3,4", "5,,m1,1,2,3,4",
                                        "5,f1,m1,NaN,, 7.5,4", "1,2,3"])).collect()
    by_line = {}
    for r in out:
        by_line.setdefault(r.line_id, []).append(r)
    assert sorted((r.metric, r.value, r.error) for r in by_line[0]) == [
        ("ambientTemperature", 20.5, None), ("fuselageTemperature", 41.0, None),
        ("powerGeneration", 1500.0, None), ("windSpeed", 7.2, None)]
    assert {r.error for r in by_line[1]} == {"timestamp"}
    assert {r.error for r in by_line[2]} == {"tags"}
    assert sorted((r.metric, r.error) for r in by_line[3]) == [
        ("ambientTemperature", "value"), ("fuselageTemperature", "value"),
        ("powerGeneration", None), ("windSpeed", None)]
    assert [(r.metric, r.error) for r in by_line[4]] == [(None, "format")]


def test_lines_of_any_shape_are_read_once(spark, tmp_path):
    rows = [(1, "5,f1,m1,1,2,3,4"), (1, "5,f1,m1,1,2,3,4"), (2, "5,f1,m1,1,2,3,4,9"), (3, ""), (4, "x, f1 ,m1,1e999,2,,4"), (5, None)]
    spark.createDataFrame(rows, "line_id long, line string").write.parquet(f"{tmp_path}/lines")
    out = parse_readings(spark.read.parquet(f"{tmp_path}/lines"))
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    tags = {"fanNumber": "f1", "model": "m1"}
    unread = (None, None, None, None, "format")
    assert sorted((tuple(r) for r in out.collect()), key=str) == [
        (1, "ambientTemperature", 5, 1.0, tags, None), (1, "fuselageTemperature", 5, 2.0, tags, None),
        (1, "powerGeneration", 5, 4.0, tags, None), (1, "windSpeed", 5, 3.0, tags, None), (2, *unread), (3, *unread),
        (4, "ambientTemperature", None, None, tags, "timestamp"), (4, "fuselageTemperature", None, 2.0, tags, "timestamp"),
        (4, "powerGeneration", None, 4.0, tags, "timestamp"), (4, "windSpeed", None, None, tags, "timestamp")]


def test_export_counts_what_the_store_took(spark, sf001):
    points = valid_points(parse_readings(spark.read.parquet(f"{sf001}/sensor_lines.parquet")))

    def store(rows):
        sent = [json.loads(r) for r in rows]
        if len(sent) < 7:
            raise ConnectionError("made up: the store drops small batches")
        return [i for i, p in enumerate(sent) if p["metric"] == "windSpeed"]

    batches = export_batches(points, store, 7).collect()
    assert all(b.points <= 7 and b.success + b.failed == b.points for b in batches)
    assert sum(b.points for b in batches) == points.count()
    assert all(b.failed == b.points and b.attempts == 5 for b in batches if b.points < 7)
    taken = sum(b.success for b in batches)
    assert 0 < taken <= points.where("metric != 'windSpeed'").count()


def test_large_readings_have_an_integer_mean(spark, tmp_path):
    lines = [(i, f"{i + 1},f,m,1,1,1,5e18") for i in range(3)]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{tmp_path}/sensor_lines.parquet")
    assert [r.mean_power for r in fan_integer_mean_every_3(spark, str(tmp_path)).collect()] == [5 * 10 ** 18]
