"""User-supplied aggregation, shown on the clickstream and the application logs.

An accumulator (count, earliest and latest time) runs per behavior and hour
over the whole clickstream in two phases; a whole-window function computes
the same figures per log source and hour. Both return one row per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_ts, seconds_to_ts
from eventide.operators.custom import Accumulator, accumulate, apply_per_window
from eventide.sources.logs import ok_logs
from eventide.sources.tables import read_clickstream, read_table

SPAN_TYPE = T.StructType([
    T.StructField("events", T.LongType()),
    T.StructField("first_us", T.LongType()),
    T.StructField("last_us", T.LongType()),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("input", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("first_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType()),
])


def _add(state, row):
    t = row["t"]
    return [state[0] + 1, t if state[1] is None else min(state[1], t),
            t if state[2] is None else max(state[2], t)]


def _merge(a, b):
    firsts = [x for x in (a[1], b[1]) if x is not None]
    lasts = [x for x in (a[2], b[2]) if x is not None]
    return [a[0] + b[0], min(firsts) if firsts else None, max(lasts) if lasts else None]


def _add_frame(state, frame):
    t = frame["t"].dropna()
    if t.empty:
        return [state[0] + len(frame), state[1], state[2]]
    return _merge(state, [len(frame), int(t.min()), int(t.max())])


# Events, earliest and latest epoch microseconds of a group.
SPAN = Accumulator(zero=lambda: [0, None, None], add=_add, merge=_merge,
                   finish=lambda s: tuple(s), result_type=SPAN_TYPE, add_frame=_add_frame)


def _window_span(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    events, first, last, head = 0, None, None, None
    for pdf in batches:
        if pdf.empty:
            continue
        head = pdf.iloc[0] if head is None else head
        times = pdf["event_time"]
        events += len(pdf)
        first = times.min() if first is None else min(first, times.min())
        last = times.max() if last is None else max(last, times.max())
    if head is not None:
        yield pd.DataFrame({
            "input": ["log_messages"], "group": [head["source"]],
            "window_start": [head["window_start"]], "events": [events],
            "first_time": [first], "last_time": [last]})


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per behavior and hour (accumulator) and per log source and hour (window function):
    number of events, earliest and latest event time."""
    clicks = (read_clickstream(spark, data_dir)
              .withColumn("event_time", seconds_to_ts("ts"))
              .select(F.coalesce("behavior", F.lit("")).alias("group"),
                      floor_ts("event_time", 3600).alias("window_start"),
                      F.unix_micros("event_time").alias("t")))
    spans = accumulate(clicks, ["group", "window_start"], SPAN, ["t"], out="span")
    from_clicks = spans.select(
        F.lit("user_behavior").alias("input"), "group", "window_start",
        F.col("span.events").alias("events"),
        F.timestamp_micros("span.first_us").alias("first_time"),
        F.timestamp_micros("span.last_us").alias("last_time"))
    logs = ok_logs(read_table(spark, data_dir, "log_messages")).select("source", "event_time")
    from_logs = apply_per_window(logs, ["source"], "event_time", 3600, _window_span, RESULT_SCHEMA)
    return from_clicks.unionByName(from_logs)
