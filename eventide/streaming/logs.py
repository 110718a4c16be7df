"""Rule-driven log metrics as a stream, with rules that change while it runs.

The job runs as two queries over a shared work folder.

1. ``rule_match_stream`` reads the log messages, drops redelivered copies
   within the watermark, and per micro-batch re-reads the rule snapshots, so
   a snapshot written while the stream runs applies from the next batch on.
   It matches each log to the rules in force at its receipt and sums the
   matches per rule, dimensions and minute inside the batch, so one row per
   group, not per log, leaves the batch. Each batch's sums are written once
   (``eventide.sinks.write_batch_output``).
2. ``period_metric_stream`` reads those minute sums as a stream and keeps,
   per rule and dimensions, the last hour of minutes in keyed state. Once
   the watermark passes a window end it emits that window's totals for every
   period of the rule, exactly once, to a table and as keyed JSON records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import sinks
from eventide.functions import rules as R
from eventide.operators import metrics
from eventide.session import ship_python_code
from eventide.sources import logs as L
from eventide.sources.rules import rule_set_versions
from eventide.streaming.common import landing_stream, on_time, run
from eventide.streaming.keyed import SequenceLogic, ordered_sequences

LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("recv_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
PARTIAL_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("dims", T.ArrayType(T.StringType())),
    T.StructField("periods", T.ArrayType(T.LongType())),
    T.StructField("minute", T.TimestampType()),
    T.StructField("rt", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("success_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("part_no", T.LongType()),
])
RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("dims", T.ArrayType(T.StringType())),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("period", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("rt", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("success_count", T.LongType()),
    T.StructField("metric_key", T.StringType()),
])

MINUTE_US = 60_000_000


def rule_match_stream(spark: SparkSession, landing: str, rules_path: str, partials_root: str,
                      checkpoint: str, delay_seconds: int = 60,
                      files_per_batch: int | None = None) -> None:
    """Match logs to the rules in force and write per-batch minute sums."""
    raw = landing_stream(spark, landing, LOG_SCHEMA, files_per_batch=files_per_batch)
    logs = (L.ok_logs(raw, dedupe=False, labelled=False)
            .withWatermark("event_time", on_time(delay_seconds))
            .dropDuplicatesWithinWatermark(["msg_offset"]))

    def match(batch: DataFrame, batch_id: int) -> None:
        # Every join below counts and reads the rules: worked out once, they cost one small job.
        versions = rule_set_versions(spark.read.parquet(rules_path)).persist()
        minutes = metrics.minute_totals(metrics.match_rules(batch, versions, "all"))
        partials = minutes.select(
            *[F.col(f.name).cast(f.dataType) for f in PARTIAL_SCHEMA.fields[:7]],
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.monotonically_increasing_id().alias("part_no"))
        sinks.write_batch_output(partials, partials_root, batch_id)
        versions.unpersist()

    query = (logs.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run(query)


def _reach(period: int, max_period: int) -> int:
    """How many minute ends one minute counts towards for ``period``."""
    return min(period, max_period) // 60


class PeriodRollup(SequenceLogic):
    """Minute sums of one rule and dimensions, rolled up into trailing periods."""

    rows = T.StructType([
        T.StructField("t", T.LongType()), T.StructField("batch_id", T.LongType()),
        T.StructField("part_no", T.LongType()), T.StructField("periods", T.ArrayType(T.LongType())),
        T.StructField("rt", T.DoubleType()), T.StructField("count", T.LongType()),
        T.StructField("success_count", T.LongType())])
    minute_type = T.StructType([
        T.StructField("t", T.LongType()), T.StructField("periods", T.ArrayType(T.LongType())),
        T.StructField("rt", T.DoubleType()), T.StructField("count", T.LongType()),
        T.StructField("success_count", T.LongType())])
    memory = T.StructType([T.StructField("minutes", T.ArrayType(minute_type)),
                           T.StructField("emitted_until", T.LongType())])
    output = T.StructType([
        T.StructField("rule_id", T.IntegerType()), T.StructField("dims", T.ArrayType(T.StringType())),
        T.StructField("end_us", T.LongType()), T.StructField("period", T.LongType()),
        T.StructField("rt", T.DoubleType()), T.StructField("count", T.LongType()),
        T.StructField("success_count", T.LongType())])

    def __init__(self, max_period: int = metrics.MAX_PERIOD_SECONDS):
        self.max_period = max_period

    def step(self, key, memory, rows):
        minutes = [tuple(m) for m in memory["minutes"]] if memory else []
        until = memory["emitted_until"] if memory else None
        minutes.extend((r.t, list(r.periods or []), r.rt, r.count, r.success_count) for r in rows)
        return [], {"minutes": minutes, "emitted_until": until}

    def expire(self, key, memory, watermark_us):
        if memory is None:
            return [], None
        minutes = [tuple(m) for m in memory["minutes"]]
        until = memory["emitted_until"]
        totals: dict[tuple[int, int], list] = {}
        for t, periods, rt, count, success in minutes:
            for period in dict.fromkeys(periods):
                for k in range(1, _reach(period, self.max_period) + 1):
                    end = t + k * MINUTE_US
                    if end > watermark_us or (until is not None and end <= until):
                        continue
                    acc = totals.setdefault((end, period), [0.0, 0, 0])
                    acc[0] += rt
                    acc[1] += count
                    acc[2] += success
        rule_id, dims = key[0], list(key[1])
        out = [(rule_id, dims, end, period, acc[0], acc[1], acc[2])
               for (end, period), acc in sorted(totals.items())]
        until = watermark_us if until is None else max(until, watermark_us)
        horizon = self.max_period * 1_000_000
        kept = [m for m in minutes if m[0] + horizon > until]
        return out, ({"minutes": kept, "emitted_until": until} if kept else None)

    def deadline(self, memory):
        if memory is None:
            return None
        return (memory["emitted_until"] // MINUTE_US + 1) * MINUTE_US


def period_metric_stream(spark: SparkSession, partials_root: str, out_root: str, checkpoint: str,
                         delay_seconds: int = 60) -> None:
    """Roll minute sums up into every period of their rule as windows close."""
    ship_python_code()
    delay_minutes = -(-delay_seconds // 60) + 1
    partials = (spark.readStream.schema(PARTIAL_SCHEMA).parquet(f"{partials_root}/batch=*/attempt=*")
                .withColumn("t", F.unix_micros("minute"))
                .withWatermark("minute", on_time(60 * delay_minutes)))
    rolled = ordered_sequences(partials, ["rule_id", "dims"], ["t", "batch_id", "part_no"],
                               PeriodRollup())
    results = rolled.select(
        "rule_id", "dims", F.timestamp_micros("end_us").alias("window_end"), "period",
        F.timestamp_micros(F.col("end_us") - F.col("period") * 1_000_000).alias("start_time"),
        "rt", "count", "success_count",
        F.concat(R.hash_key(F.col("rule_id"), F.col("dims")), F.col("period").cast("string"))
        .alias("metric_key"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.write_batch_output(batch, f"{out_root}/metrics", batch_id)
        sinks.write_batch_output(sinks.keyed_json(batch, ["metric_key", "window_end"]),
                                 f"{out_root}/records", batch_id, fmt="json")
        batch.unpersist()

    query = (results.writeStream.outputMode("append").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run(query)


def read_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batch_outputs(spark, f"{out_root}/metrics", RESULT_SCHEMA)
