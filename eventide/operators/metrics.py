"""Rule-driven log metrics: matching logs to rules, minute totals, multi-period rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import rules as R
from eventide.functions.time import MICROS, floor_ts
from eventide.operators.joins import asof_join, bounded_broadcast

MAX_PERIOD_SECONDS = 3600


def rules_in_force(logs: DataFrame, versions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per log and rule of the snapshot in force at the log's ``recv_time``."""
    snapshots = versions.select("snapshot_id", "valid_from", "valid_to").distinct()
    with_snapshot = asof_join(logs, snapshots, [], "recv_time", ["snapshot_id"],
                              out="_snap", bucket_seconds=bucket_seconds)
    rules = versions.select(F.col("snapshot_id").alias("_sid"), "rule_id", "groupby",
                            "filters", "periods")
    return (with_snapshot.join(bounded_broadcast(rules),
                               F.col("_snap.snapshot_id") == F.col("_sid"))
            .drop("_snap", "_sid"))


def match_rules(logs: DataFrame, versions: DataFrame, combine: str = "all") -> DataFrame:
    """Rule matches with their dimension values and measures.

    ``combine='all'`` requires every applicable filter to hold;
    ``combine='last'`` lets the last applicable filter alone decide. Logs
    whose ``rt`` is present but not a number give no rows.
    """
    pairs = rules_in_force(logs, versions)
    if combine == "all":
        keep = R.all_filters_hold(F.col("filters"))
    elif combine == "last":
        keep = R.last_applicable_filter_holds(F.col("filters"))
    else:
        raise ValueError("combine is 'all' or 'last'")
    matched = pairs.where(keep & R.rt_is_usable())
    dims = R.dimension_values(F.col("groupby"))
    return matched.select(
        "msg_offset", "rule_id", dims.alias("dims"),
        floor_ts("event_time", 60).alias("minute"),
        R.response_time().alias("rt"), R.success_flag().alias("success"),
        "periods")


def with_metric_key(df: DataFrame) -> DataFrame:
    return df.withColumn("metric_key", R.hash_key(F.col("rule_id"), F.col("dims")))


def minute_totals(matches: DataFrame) -> DataFrame:
    """Response-time total, request count and success count per rule, dims and minute."""
    return (matches.groupBy("rule_id", "dims", "periods", "minute")
            .agg(F.sum("rt").alias("rt"), F.count(F.lit(1)).alias("count"),
                 F.sum("success").cast("long").alias("success_count")))


def period_rollup(minutes: DataFrame, max_period: int = MAX_PERIOD_SECONDS) -> DataFrame:
    """Totals over each of a rule's trailing periods, every minute.

    For window end ``E`` and period ``p`` it sums the minute rows starting in
    ``[E - min(p, max_period), E)``; a period under a minute covers nothing.
    Each minute row is copied to the window ends that cover it, at most
    ``max_period / 60`` per period, and the copies are summed per end.
    """
    # One row per rule, dims and minute: partitioned by rule and dims, the
    # copies into window ends are summed where they are made.
    per_period = (minutes.repartition("rule_id", "dims")
                  .select("rule_id", "dims", "minute", "rt", "count", "success_count",
                          F.explode(F.array_distinct("periods")).alias("period")))
    reach = F.floor(F.least(F.col("period"), F.lit(max_period)) / 60).cast("int")
    spread = (per_period.where(reach >= 1)
              .withColumn("_k", F.explode(F.sequence(F.lit(1), reach)))
              .withColumn("window_end", F.timestamp_micros(
                  F.unix_micros("minute") + F.col("_k").cast("long") * F.lit(60 * MICROS))))
    totals = (spread.groupBy("rule_id", "dims", "window_end", "period")
              .agg(F.sum("rt").alias("rt"), F.sum("count").alias("count"),
                   F.sum("success_count").alias("success_count")))
    return totals.select(
        "rule_id", "dims", "window_end", "period",
        F.timestamp_micros(F.unix_micros("window_end") - F.col("period") * F.lit(MICROS))
        .alias("start_time"),
        "rt", "count", "success_count",
        F.concat(R.hash_key(F.col("rule_id"), F.col("dims")), F.col("period").cast("string"))
        .alias("metric_key"))
