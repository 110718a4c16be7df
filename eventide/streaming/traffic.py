"""Live log counts that are corrected while late logs arrive, and runs of failed requests.

A minute's count appears once the latest event is ``delay`` past its end, and again each time
late logs change it, for as long as the grace period lasts. Logs after that are set aside.

Each micro-batch starts from the counts that the one before it left open, which it finds as a
small table beside the output, and leaves its own. A micro-batch that is repeated after a crash
therefore comes to the same result, and what it had written in full counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import sinks
from eventide.functions.time import MICROS, floor_ts
from eventide.plans.logs import RUN_SCHEMA, answered_requests, longest_error_run
from eventide.sources import logs as L
from eventide.streaming.aggregates import apply_per_window_stream
from eventide.streaming.common import END, END_US, landing_stream, on_time, start, watermarked, with_end_marks

LOG_SCHEMA = "msg_offset long, recv_time timestamp, value string"
COUNT_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("minute", T.TimestampType()),
                             T.StructField("log_count", T.LongType()), T.StructField("revision", T.LongType())])
OPEN_SCHEMA = T.StructType(COUNT_SCHEMA.fields[:3])
PROGRESS_SCHEMA = "latest_us long, last_offset long"
ASIDE_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("source", T.StringType()),
                             T.StructField("event_time", T.TimestampType())])
MINUTE = 60


def _correct_counts(batch: DataFrame, batch_id: int, out_root: str, delay_us: int, grace_us: int) -> None:
    spark = batch.sparkSession
    before = sinks.read_batch_output(spark, f"{out_root}/progress", batch_id - 1, PROGRESS_SCHEMA).first()
    seen_us, last_offset = before if before else (None, None)
    ended = F.col("recv_time") >= F.lit(END).cast("timestamp")
    logs = L.ok_logs(batch.where(F.coalesce(~ended, F.lit(True))), dedupe=False).select("msg_offset", "source", "event_time")
    if last_offset is not None:
        logs = logs.where(F.col("msg_offset") > last_offset)
    logs = L.once(logs).persist()
    at_end, newest = batch.agg(F.bool_or(ended), F.max("msg_offset")).first()
    latest_us = logs.agg(F.max(F.unix_micros("event_time"))).first()[0]
    latest_us = END_US if at_end else max((us for us in (seen_us, latest_us) if us is not None), default=None)

    end_us = F.unix_micros("minute") + MINUTE * MICROS
    placed = logs.withColumn("minute", floor_ts("event_time", MINUTE))
    overdue = F.lit(False) if seen_us is None else end_us <= seen_us - delay_us - grace_us
    new = placed.where(~overdue).groupBy("source", "minute").agg(F.count(F.lit(1)).alias("new"))
    # Counts still open, and whether the batch before had published them.
    old = sinks.read_batch_output(spark, f"{out_root}/open", batch_id - 1, OPEN_SCHEMA)
    shown = F.lit(False) if seen_us is None else end_us <= seen_us - delay_us
    totals = (old.withColumn("new", F.lit(0).cast("long")).unionByName(new.withColumn("log_count", F.lit(0).cast("long")))
              .groupBy("source", "minute").agg((F.sum("log_count") + F.sum("new")).alias("log_count"), F.sum("new").alias("new")))
    totals = totals.persist()
    sinks.write_batch_output(placed.where(overdue).select(*ASIDE_SCHEMA.fieldNames()), f"{out_root}/aside", batch_id)
    if latest_us is None:  # no log so far
        latest_us = -END_US
    changed = totals.where((end_us <= latest_us - delay_us) & ((F.col("new") > 0) | ~shown))
    sinks.write_batch_output(changed.select("source", "minute", "log_count", F.lit(batch_id).cast("long").alias("revision")),
                             f"{out_root}/counts", batch_id)
    sinks.write_batch_output(totals.where(end_us > latest_us - delay_us - grace_us).select("source", "minute", "log_count"),
                             f"{out_root}/open", batch_id)
    progress = spark.range(1).select(F.lit(latest_us).cast("long").alias("latest_us"),
                                      F.lit(max((n for n in (newest, last_offset) if n is not None), default=None)).cast("long").alias("last_offset"))
    sinks.write_batch_output(progress, f"{out_root}/progress", batch_id)
    totals.unpersist()
    logs.unpersist()


def corrected_traffic_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, marks: str | None = None,
                             delay_seconds: int = 60, grace_seconds: int = 60, every: str | None = None,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Logs per source and minute: published, corrected while they are late, and set aside when overdue.

    Messages come in the order of their offsets, so an offset up to the last one taken is a redelivered copy.
    """
    logs = with_end_marks(landing_stream(spark, landing, T.StructType.fromDDL(LOG_SCHEMA), files_per_batch=files_per_batch), "recv_time", marks)

    def correct(batch: DataFrame, batch_id: int) -> None:
        _correct_counts(batch, batch_id, out_root, delay_seconds * MICROS, grace_seconds * MICROS)

    return start(logs.writeStream.foreachBatch(correct), checkpoint, every)


def read_traffic(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest count of every source and minute, beside the logs received and those set aside."""
    counts = (sinks.read_batch_outputs(spark, f"{out_root}/counts", COUNT_SCHEMA)
              .groupBy("source", "minute").agg(F.max_by("log_count", "revision").alias("log_count")))
    aside = (sinks.read_batch_outputs(spark, f"{out_root}/aside", ASIDE_SCHEMA)
             .groupBy("source", floor_ts("event_time", MINUTE).alias("minute")).agg(F.count(F.lit(1)).alias("set_aside")))
    none = F.lit(0).cast("long")
    both = counts.join(aside, ["source", "minute"], "full_outer").select(
        "source", "minute", F.coalesce("log_count", none).alias("log_count"), F.coalesce("set_aside", none).alias("set_aside"))
    return both.select("source", "minute", (F.col("log_count") + F.col("set_aside")).alias("received"), "log_count", "set_aside")


def error_runs_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, marks: str | None = None,
                      delay_seconds: int = 1800, fn: Callable = longest_error_run, schema: T.StructType = RUN_SCHEMA,
                      every: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """What ``fn`` makes of each source's requests of an hour, appended when the hour closes.

    Redelivered copies share their hour, so they are dropped there, and no offset needs a state entry of its own.
    """
    raw = landing_stream(spark, landing, T.StructType.fromDDL(LOG_SCHEMA), files_per_batch=files_per_batch)
    requests = watermarked(answered_requests(L.ok_logs(raw, dedupe=False)), "event_time", on_time(delay_seconds), marks)
    found = apply_per_window_stream(requests, ["source"], "event_time", 3600, fn, schema, unique=["msg_offset", "event_time"])
    return start(found.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint, every)
