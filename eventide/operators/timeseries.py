"""Time-series operators over a long table of points.

A point is ``(metric, timestamp, value, tags)`` with ``timestamp`` in epoch
seconds; here the tags are a turbine (``fan_number``) and its ``model``. A
series is a metric together with its tag values.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.delivery import Receiver, deliver, delivery_report
from eventide.functions.time import floor_div, floor_ts
from eventide.operators import ordered

SERIES = ["metric", "fan_number", "model"]
AGGREGATORS = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}


def select_points(points: DataFrame, metric: str, start=None, end=None,
                  tag_filters: dict[str, str] | None = None) -> DataFrame:
    """Points of ``metric`` in ``[start, end]`` (epoch seconds, either may be open).

    A tag filter value ``*`` matches any value, one starting with ``regexp(``
    is a regular expression, anything else must match literally.
    """
    d = points.where(F.col("metric") == metric)
    if start is not None:
        d = d.where(F.col("timestamp") >= start)
    if end is not None:
        d = d.where(F.col("timestamp") <= end)
    for tag, pattern in (tag_filters or {}).items():
        if pattern == "*":
            d = d.where(F.col(tag).isNotNull())
        elif pattern.startswith("regexp(") and pattern.endswith(")"):
            d = d.where(F.col(tag).rlike(pattern[len("regexp("):-1]))
        else:
            d = d.where(F.col(tag) == pattern)
    return d


def downsample(points: DataFrame, interval_seconds: int) -> DataFrame:
    """One row per series and interval: mean, min, max and number of points."""
    return (points.groupBy(*SERIES, floor_ts("event_time", interval_seconds).alias("hour_start"))
            .agg(F.avg("value").alias("value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.count(F.lit(1)).alias("points")))


def query_metric(points: DataFrame, metric: str, group_tags: Sequence[str],
                 downsample_seconds: int, downsample_agg: str = "avg", aggregate: str = "sum",
                 start=None, end=None, tag_filters: dict[str, str] | None = None) -> DataFrame:
    """Downsample each series, then aggregate across the series of each group.

    No interpolation: an interval aggregates only the series that have
    points in it.
    """
    chosen = select_points(points, metric, start, end, tag_filters or {"model": "*"})
    per_series = (chosen.groupBy(*SERIES, floor_ts("event_time", downsample_seconds).alias("hour_start"))
                  .agg(AGGREGATORS[downsample_agg]("value").alias("_v")))
    return (per_series.groupBy(*group_tags, "hour_start")
            .agg(AGGREGATORS[aggregate]("_v").alias("value"),
                 F.count(F.lit(1)).alias("series_count")))


@dataclass(frozen=True)
class Subquery:
    """One part of a request: choose series of a metric, reduce each per bucket, combine them per group.

    A filter is exact text, text with ``*`` for anything, or ``regexp(...)`` on the whole value.
    """

    metric: str
    bucket_seconds: int
    per_series: str
    across: str
    filters: Mapping[str, str] = field(default_factory=dict)
    group_tags: Sequence[str] = ()

    def accepts(self) -> Column:
        chosen = F.col("metric") == self.metric
        for tag, wanted in self.filters.items():
            if wanted.startswith("regexp(") and wanted.endswith(")"):
                pattern = wanted[len("regexp("):-1]
            else:
                pattern = ".*".join(re.escape(part) for part in wanted.split("*"))
            chosen &= F.col("tags")[tag].rlike(rf"(?s)\A(?:{pattern})\z")
        return chosen


def answer_request(points: DataFrame, subqueries: Sequence[Subquery], start: int, end: int | None = None) -> DataFrame:
    """All subqueries over the points from ``start`` to ``end`` (epoch seconds, inclusive) in one pass.

    Series are combined without interpolation: a bucket holds those with points in it.
    """
    if start is None or not subqueries:
        raise ValueError("a request needs a start and at least one subquery")
    chosen = points.where(F.col("timestamp") >= start)
    if end is not None:
        chosen = chosen.where(F.col("timestamp") <= end)
    asked = [F.when(q.accepts(), F.struct(
        F.lit(number).alias("subquery"),
        F.array(*[F.col("tags")[tag] for tag in q.group_tags]).cast("array<string>").alias("group_values"),
        floor_ts("event_time", q.bucket_seconds).alias("bucket_start"))) for number, q in enumerate(subqueries)]

    def reduced(value: str, kinds: Sequence[str]) -> Column:
        return F.coalesce(*[F.when(F.col("subquery") == number, AGGREGATORS[kind](value).cast("double"))
                            for number, kind in enumerate(kinds)])

    keys = ["subquery", "group_values", "bucket_start"]
    series = F.array_sort(F.map_entries("tags")).alias("series")
    return (chosen.select("value", series, F.explode(F.array_compact(F.array(*asked))).alias("_q"))
            .select("value", "series", "_q.*")
            .groupBy(*keys, "series").agg(reduced("value", [q.per_series for q in subqueries]).alias("_v"))
            .groupBy(*keys).agg(reduced("_v", [q.across for q in subqueries]).alias("value"),
                                F.count(F.lit(1)).alias("series_count")))


def series_rate(points: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Change per second from each series' previous point; null for equal times."""
    with_prev = ordered.neighbour(points, SERIES, floor_div(F.col("timestamp"), bucket_seconds),
                                  ["timestamp", "line_id"], ["timestamp", "value"], "_prev")
    dt = F.col("timestamp") - F.col("_prev.timestamp")
    rate = F.when(dt != 0, (F.col("value") - F.col("_prev.value")) / dt)
    return (with_prev.where(F.col("_prev").isNotNull())
            .select(*SERIES, "timestamp", "line_id", rate.alias("rate")))


def export_batches(points: DataFrame, receiver: Receiver, batch_size: int) -> DataFrame:
    """Send points as ``{metric, timestamp, value, tags}`` objects, and return how each batch fared.

    Batches are cut inside partitions, so points are not moved for it.
    """
    rows = points.select("metric", "timestamp", "value", "tags")
    return delivery_report(deliver(rows, F.struct("*"), receiver, batch_size))
