"""Wind-turbine reading lines to validated time-series points.

A line is ``epoch_seconds,fanNumber,model,ambientTemperature,
fuselageTemperature,windSpeed,powerGeneration``. Each line with exactly seven
fields gives one point per measure, tagged with the turbine and its model. A
point is valid with a positive timestamp, a finite value and non-empty tag
values; ``error`` names the first failing check. Lines of another shape give
one row with error 'format'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import to_number

# Measures of a reading, in field order after the three leading fields.
MEASURES = ["ambientTemperature", "fuselageTemperature", "windSpeed", "powerGeneration"]
FIELD_COUNT = 7
POINT_COLUMNS = ["line_id", "metric", "timestamp", "value", "tags", "error"]


def parse_readings(lines: DataFrame) -> DataFrame:
    """All point rows (valid and rejected), one line_id taken once."""
    d = (lines.dropDuplicates(["line_id"])
         .withColumn("_f", F.transform(F.split("line", ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))))
    well_formed = F.size("_f") == FIELD_COUNT
    measures = F.array(*[F.struct(F.lit(m).alias("metric"), F.get("_f", F.lit(3 + i)).alias("text"))
                         for i, m in enumerate(MEASURES)])
    # One pass over the lines: those of another shape go on as one row without a metric.
    no_measure = F.array(F.struct(F.lit(None).cast("string").alias("metric"), F.lit(None).cast("string").alias("text")))
    stacked = d.select("line_id", "_f", F.explode(F.when(well_formed, measures).when(~well_formed, no_measure)).alias("_m"))
    shaped = F.col("_m.metric").isNotNull()
    timestamp = F.when(shaped, F.get("_f", F.lit(0)).try_cast("long"))
    fan, model = F.get("_f", F.lit(1)), F.get("_f", F.lit(2))
    value = to_number(F.col("_m.text"))
    error = (F.when(~shaped, F.lit("format"))
              .when(F.coalesce(timestamp <= 0, F.lit(True)), F.lit("timestamp"))
              .when(value.isNull(), F.lit("value"))
              .when((fan == "") | (model == ""), F.lit("tags")))
    return stacked.select(
        "line_id", F.col("_m.metric").alias("metric"), timestamp.alias("timestamp"), value.alias("value"),
        F.when(shaped, F.create_map(F.lit("fanNumber"), fan, F.lit("model"), model)).alias("tags"),
        error.alias("error"))


def valid_points(readings: DataFrame) -> DataFrame:
    """Valid points with ``fan_number``, ``model`` and ``event_time`` columns."""
    return (readings.where(F.col("error").isNull())
            .withColumn("fan_number", F.col("tags")["fanNumber"])
            .withColumn("model", F.col("tags")["model"])
            .withColumn("event_time", F.timestamp_micros(
                F.try_multiply(F.col("timestamp"), F.lit(1_000_000).cast("long")))))


def whole_readings(lines: DataFrame) -> DataFrame:
    """One row per line of which every point is valid: ``line_id``, ``timestamp``, ``fan_number``, ``model``, the measures.

    Redelivered lines stay.
    """
    cells = F.transform(F.split("line", ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    split = lines.select("line_id", cells.alias("_f")).where(F.size("_f") == FIELD_COUNT)
    read = split.select("line_id", F.col("_f")[0].try_cast("long").alias("timestamp"), F.col("_f")[1].alias("fan_number"),
                        F.col("_f")[2].alias("model"), *[to_number(F.col("_f")[3 + i]).alias(m) for i, m in enumerate(MEASURES)])
    return read.where((F.col("timestamp") > 0) & (F.col("fan_number") != "") & (F.col("model") != "")).dropna(subset=MEASURES)
