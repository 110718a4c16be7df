"""Time windows.

Windows are epoch-aligned and half-open ``[start, end)``, as Spark's
``window`` function defines them.

Sliding windows are computed from pre-aggregated slots: rows are first
summed per key and slide-sized slot (a partial aggregate that runs before any
shuffle), and only those slot totals are copied into the ``size / slide``
windows that contain them. Copying raw rows instead would multiply the
shuffled data by ``size / slide``. The slot totals are partitioned by key
before they are copied, so the window totals are summed without a further
shuffle of the copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import MICROS, col_of, floor_div

# How a measure's per-slot partial values merge into a window value.
_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def _partial(kind: str, value: str | None) -> Column:
    if kind == "count":
        return F.count(F.lit(1)) if value is None else F.count(value)
    return {"sum": F.sum, "min": F.min, "max": F.max}[kind](value)


def tumbling_window(df: DataFrame, keys: Sequence[str], ts, size_seconds: int,
                    aggs: Mapping[str, Column]) -> DataFrame:
    """Aggregate per key and fixed window.

    Returns ``keys``, ``window_start``, ``window_end`` and one column per entry
    of ``aggs`` (output name to aggregate expression).
    """
    w = F.window(col_of(ts), f"{size_seconds} seconds")
    return (df.groupBy(w.alias("_w"), *keys)
              .agg(*[agg.alias(name) for name, agg in aggs.items()])
              .select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *aggs.keys()))


def sliding_window(df: DataFrame, keys: Sequence[str], ts, size_seconds: int,
                   slide_seconds: int,
                   measures: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Aggregate per key over windows of ``size`` that start every ``slide``.

    ``measures`` maps an output name to ``(kind, column)`` with kind one of
    count, sum, min, max (``column`` None counts rows). Returns ``keys``,
    ``window_start``, ``window_end`` and the measures, one row per key and
    window holding at least one row.
    """
    if size_seconds % slide_seconds:
        raise ValueError("size must be a multiple of slide")
    copies = size_seconds // slide_seconds
    slot_us = slide_seconds * MICROS
    slot = floor_div(F.unix_micros(col_of(ts)), slot_us)
    partial = (df.groupBy(*keys, slot.alias("_slot"))
                 .agg(*[_partial(kind, value).alias(name)
                        for name, (kind, value) in measures.items()]))
    if keys:
        # One row per key and slot: hash them by key alone, so the copies into
        # windows are merged where they are made and only window totals move on.
        # Each row becomes ``copies``, so as many times the usual partitions keep tasks small.
        partial = partial.repartition(copies * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    # A slot [s, s + slide) lies in the windows that end at s + j * slide, j = 1..copies.
    spread = partial.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    end_us = (F.col("_slot") + F.col("_j")) * F.lit(slot_us)
    merged = (spread.groupBy(*keys, end_us.alias("_end"))
                    .agg(*[_MERGE[kind](name).alias(name)
                           for name, (kind, _) in measures.items()]))
    return merged.select(
        *keys,
        F.timestamp_micros(F.col("_end") - F.lit(size_seconds * MICROS)).alias("window_start"),
        F.timestamp_micros(F.col("_end")).alias("window_end"),
        *measures.keys())


def window_details(df: DataFrame, keys: Sequence[str], ts: str, size_seconds: int,
                   order: Sequence[str], label, prefix: str = "Details :",
                   sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Per key and tumbling window: the row count, optional sums, and a details text.

    ``details`` is ``prefix`` followed, for each row in ``order``, by one
    space and the row's ``label`` as text. Returns ``keys``,
    ``window_start``, ``event_count``, the ``sums`` and ``details``.
    """
    w = F.window(col_of(ts), f"{size_seconds} seconds")
    entry = F.struct(*[F.col(c) for c in order], col_of(label).cast("string").alias("_label"))
    grouped = (df.groupBy(*keys, w["start"].alias("window_start"))
               .agg(F.count(F.lit(1)).alias("event_count"),
                    *[agg.alias(name) for name, agg in (sums or {}).items()],
                    F.array_sort(F.collect_list(entry)).alias("_seq")))
    details = F.concat(F.lit(prefix), F.array_join(
        F.transform("_seq", lambda e: F.concat(F.lit(" "), e["_label"])), ""))
    return grouped.select(*keys, "window_start", "event_count", *(sums or {}).keys(),
                          details.alias("details"))
