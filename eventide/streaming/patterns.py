"""Event patterns as streams: failed-login pairs, alarm clear-or-timeout,
scan-then-callback.

Each pattern keeps per-key state through ``eventide.streaming.keyed``: rows
are buffered until the watermark passes them and then consumed in order, so
every decided result equals the batch job's, and a result is appended once,
when it can no longer change. Results go to Spark's file sink, whose commit
log makes them exactly once across a stop and restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import rules as R
from eventide.plans.alerts import CALLBACK_RULE, CLEAR, CRITICAL, SCAN_RULE, decode_netsec
from eventide.session import ship_python_code
from eventide.sources import logs as L
from eventide.streaming.common import landing_stream, on_time, run
from eventide.streaming.keyed import SequenceLogic, ordered_sequences

LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("recv_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
ALARM_SCHEMA = T.StructType([
    T.StructField("event_number", T.LongType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("probable_cause", T.IntegerType()),
    T.StructField("specific_problem", T.StringType()),
    T.StructField("event_time", T.LongType()),
])
NETSEC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

SECOND_US = 1_000_000


def _long(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


class FailedLoginPairs(SequenceLogic):
    """A failed login right after another failed one, less than ``within`` later."""

    rows = T.StructType([_long("t"), _long("msg_offset"), _text("ip"), _text("result")])
    memory = T.StructType([_long("t"), _long("msg_offset"), _text("result")])
    output = T.StructType([_text("user"), _long("msg_offset"), _text("ip"), _long("event_us"),
                           _long("first_msg_offset")])

    def __init__(self, within_us: int = SECOND_US):
        self.within_us = within_us

    def step(self, key, memory, rows):
        out = []
        for r in rows:
            if (memory is not None and memory["result"] == "fail" and r.result == "fail"
                    and r.t - memory["t"] < self.within_us):
                out.append((key[0], r.msg_offset, r.ip, r.t, memory["msg_offset"]))
            memory = {"t": r.t, "msg_offset": r.msg_offset, "result": r.result}
        return out, memory

    def expire(self, key, memory, watermark_us):
        # Every later row is at or past the watermark, so too far from this one.
        if memory is not None and watermark_us >= memory["t"] + self.within_us:
            return [], None
        return [], memory

    def deadline(self, memory):
        return None if memory is None else memory["t"] + self.within_us


class ClearOrTimeout(SequenceLogic):
    """A CRITICAL alarm judged by the resource's next alarm, or by none in time."""

    rows = T.StructType([_long("t"), _long("event_number"), _text("severity"), _long("event_time")])
    memory = T.StructType([_long("t"), _long("event_number"), _long("event_time")])
    output = T.StructType([_long("event_number"), _text("resource_id"), _long("event_time"),
                           _text("status"), _long("clear_event_number")])

    def __init__(self, within_us: int = 3 * SECOND_US):
        self.within_us = within_us

    def _result(self, key, critical, status, clear=None):
        return (critical["event_number"], key[0], critical["event_time"], status, clear)

    def step(self, key, memory, rows):
        out = []
        for r in rows:
            if memory is not None:
                if r.t - memory["t"] >= self.within_us:
                    out.append(self._result(key, memory, "timeout"))
                elif r.severity == CLEAR:
                    out.append(self._result(key, memory, "match", r.event_number))
            memory = ({"t": r.t, "event_number": r.event_number, "event_time": r.event_time}
                      if r.severity == CRITICAL else None)
        return out, memory

    def expire(self, key, memory, watermark_us):
        if memory is not None and watermark_us >= memory["t"] + self.within_us:
            return [self._result(key, memory, "timeout")], None
        return [], memory

    def deadline(self, memory):
        return None if memory is None else memory["t"] + self.within_us


SCAN_TYPE = T.StructType([_long("t"), _long("msg_offset"), _text("sip"), _text("dip")])


class ScanThenCallback(SequenceLogic):
    """Scans of a host collected until its next callback, if that comes in time."""

    rows = T.StructType([_long("t"), _long("msg_offset"), T.StructField("is_scan", T.BooleanType()),
                         _text("sip"), _text("dip")])
    memory = T.StructType([T.StructField("scans", T.ArrayType(SCAN_TYPE))])
    output = T.StructType([_text("host"), _long("start_us"), _long("end_us"), _text("scan_sip"),
                           _text("scan_dip"), _text("callback_dip"), _long("scans"),
                           _long("callback_offset")])

    def __init__(self, within_us: int = 1800 * SECOND_US):
        self.within_us = within_us

    def step(self, key, memory, rows):
        scans = [tuple(s) for s in memory["scans"]] if memory else []
        out = []
        for r in rows:
            if r.is_scan:
                scans.append((r.t, r.msg_offset, r.sip, r.dip))
                continue
            in_time = [s for s in scans if r.t - s[0] < self.within_us]
            if in_time:
                first = min(in_time, key=lambda s: (s[0], s[1]))
                out.append((key[0], first[0], r.t, first[2], first[3], r.dip, len(in_time),
                            r.msg_offset))
            scans = []
        return out, ({"scans": scans} if scans else None)

    def expire(self, key, memory, watermark_us):
        if memory is None:
            return [], None
        # A later callback is at or past the watermark: older scans cannot reach it.
        kept = [tuple(s) for s in memory["scans"] if watermark_us - s[0] < self.within_us]
        return [], ({"scans": kept} if kept else None)

    def deadline(self, memory):
        return None if memory is None else min(s[0] for s in memory["scans"]) + self.within_us


def _write(results: DataFrame, out_path: str, checkpoint: str) -> None:
    query = (results.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", out_path)
             .trigger(availableNow=True).start())
    run(query)


def login_fail_pairs_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                            delay_seconds: int = 10, files_per_batch: int | None = None) -> None:
    """Warn on two failed logins of a user in a row within one second, as they happen."""
    ship_python_code()
    raw = landing_stream(spark, landing, LOG_SCHEMA, files_per_batch=files_per_batch)
    logins = (L.ok_logs(raw, dedupe=False)
              .where((F.col("tag") == "login") & R.content_value("user").isNotNull())
              .select(R.content_value("user").alias("user"), "msg_offset", "event_time",
                      R.content_value("ip").alias("ip"), R.content_value("result").alias("result"),
                      F.unix_micros("event_time").alias("t"))
              .withWatermark("event_time", on_time(delay_seconds)))
    warnings = ordered_sequences(logins, ["user"], ["t", "msg_offset"], FailedLoginPairs())
    _write(warnings.select("user", "msg_offset", "ip",
                           F.timestamp_micros("event_us").alias("event_time"), "first_msg_offset"),
           out_path, checkpoint)


def alarm_clear_or_timeout_stream(spark: SparkSession, landing: str, out_path: str,
                                  checkpoint: str, delay_seconds: int = 5,
                                  files_per_batch: int | None = None) -> None:
    """Judge each CRITICAL alarm once its next alarm, or the timeout, is known."""
    ship_python_code()
    alarms = (landing_stream(spark, landing, ALARM_SCHEMA, files_per_batch=files_per_batch)
              .withColumn("event_ts", F.timestamp_millis("event_time"))
              .withColumn("t", F.col("event_time") * 1000)
              .withWatermark("event_ts", on_time(delay_seconds)))
    results = ordered_sequences(alarms, ["resource_id"], ["t", "event_number"], ClearOrTimeout())
    _write(results, out_path, checkpoint)


def scan_then_callback_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                              delay_seconds: int = 60, files_per_batch: int | None = None) -> None:
    """Report hosts scanned and then calling out within 30 minutes, once the callback is in order."""
    ship_python_code()
    alerts = decode_netsec(landing_stream(spark, landing, NETSEC_SCHEMA,
                                          files_per_batch=files_per_batch), dedupe=False)
    is_scan = F.col("rule_id") == SCAN_RULE
    events = (alerts.where(F.col("rule_id").isin(SCAN_RULE, CALLBACK_RULE) & F.col("sip").isNotNull()
                           & F.col("dip").isNotNull() & F.col("event_time").isNotNull())
              .select(F.when(is_scan, F.col("dip")).otherwise(F.col("sip")).alias("host"),
                      F.unix_micros("event_time").alias("t"), "msg_offset", is_scan.alias("is_scan"),
                      "sip", "dip", "event_time")
              .withWatermark("event_time", on_time(delay_seconds)))
    matches = ordered_sequences(events, ["host"], ["t", "msg_offset"], ScanThenCallback())
    _write(matches.select("host", F.timestamp_micros("start_us").alias("start_time"),
                          F.timestamp_micros("end_us").alias("end_time"), "scan_sip", "scan_dip",
                          "callback_dip", "scans", "callback_offset"),
           out_path, checkpoint)


LOGIN_WARNING_SCHEMA = T.StructType([
    _text("user"), _long("msg_offset"), _text("ip"), T.StructField("event_time", T.TimestampType()),
    _long("first_msg_offset")])
SCAN_MATCH_SCHEMA = T.StructType([
    _text("host"), T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()), _text("scan_sip"), _text("scan_dip"),
    _text("callback_dip"), _long("scans"), _long("callback_offset")])


def read_results(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """What a pattern stream has appended so far (its file sink's committed files)."""
    return spark.read.schema(schema).parquet(out_path).select(*schema.fieldNames())
