"""Network alarm and intrusion-sensor jobs: clear-or-timeout and scan-then-callback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_div, millis_remainder_stamp as stamp_of, millis_to_ts
from eventide.operators import ordered
from eventide.operators.patterns import followed_within, pair_or_timeout
from eventide.sources.json import whole_objects
from eventide.sources.tables import read_table

CRITICAL, CLEAR = "CRITICAL", "CLEAR"
SCAN_RULE, CALLBACK_RULE = 41472, 41533

NETSEC_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("ruleid", T.LongType()),
        T.StructField("sip", T.StringType()),
        T.StructField("dip", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ])),
])


def detect_clear_or_timeout(alarms: DataFrame, within_ms: int = 3000,
                            bucket_ms: int = 3_600_000) -> DataFrame:
    """For each CRITICAL alarm: 'match' when the resource's next alarm clears it
    in time, 'timeout' when nothing follows in time."""
    judged = pair_or_timeout(
        alarms, ["resource_id"], floor_div(F.col("event_time"), bucket_ms),
        ["event_time", "event_number"], "event_time",
        F.col("severity") == CRITICAL, F.col("severity") == CLEAR, within_ms, ["event_number"])
    return judged.select(
        "event_number", "resource_id", "event_time", "status",
        F.when(F.col("status") == "match", F.col("next.event_number")).alias("clear_event_number"))


def alarm_clear_or_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRITICAL alarms cleared within 3 seconds, or timed out."""
    return detect_clear_or_timeout(read_table(spark, data_dir, "alarm_events"))


def decode_netsec(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Sensor messages with an object ``payload``, once per offset, as typed rows.

    ``dedupe=False`` keeps redelivered copies, for streams that drop them in
    their own bounded state.
    """
    parsed = ((messages.dropDuplicates(["msg_offset"]) if dedupe else messages)
              .withColumn("_a", whole_objects("value", NETSEC_SCHEMA))
              .withColumn("_m", F.when(F.size("_a") == 1, F.get("_a", F.lit(0)))))
    return (parsed.where(F.col("_m.payload").isNotNull())
            .select("msg_offset", F.col("_m.sensor").alias("sensor"),
                    F.col("_m.payload.ruleid").alias("rule_id"),
                    F.col("_m.payload.sip").alias("sip"), F.col("_m.payload.dip").alias("dip"),
                    millis_to_ts(F.col("_m.payload.timestamp")).alias("event_time")))


def decode_netsec_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intrusion-sensor payloads as typed rows; malformed messages dropped."""
    return decode_netsec(read_table(spark, data_dir, "netsec_messages"))


def detect_scan_then_callback(alerts: DataFrame, within_seconds: int = 1800,
                              bucket_seconds: int = 3600) -> DataFrame:
    """Hosts scanned (one or more times) and then calling out within the bound."""
    usable = alerts.where(F.col("rule_id").isNotNull() & F.col("sip").isNotNull()
                          & F.col("dip").isNotNull() & F.col("event_time").isNotNull())
    is_scan = F.col("rule_id") == SCAN_RULE
    is_callback = F.col("rule_id") == CALLBACK_RULE
    events = (usable.where(is_scan | is_callback)
              .withColumn("host", F.when(is_scan, F.col("dip")).otherwise(F.col("sip")))
              .withColumn("_t", F.unix_micros("event_time")))
    matches = followed_within(
        events, ["host"], ordered.time_bucket("event_time", bucket_seconds),
        ["event_time", "msg_offset"], "_t", is_scan, is_callback, within_seconds * 1_000_000,
        ["event_time", "msg_offset", "sip", "dip"], ["event_time", "msg_offset", "dip"])
    return matches.select(
        "host", F.col("earliest.event_time").alias("start_time"), F.col("event_time").alias("end_time"),
        F.col("earliest.sip").alias("scan_sip"), F.col("earliest.dip").alias("scan_dip"),
        F.col("dip").alias("callback_dip"), F.col("firsts").alias("scans"),
        F.col("msg_offset").alias("callback_offset"))


def scan_then_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts scanned and then opening an outbound callback within 30 minutes."""
    return detect_scan_then_callback(decode_netsec_messages(spark, data_dir))


def millis_remainder_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alarm's event time reduced modulo 1000 ms, typed as a timestamp."""
    alarms = read_table(spark, data_dir, "alarm_events")
    return alarms.select("event_number", "event_time", stamp_of("event_time").alias("stamp"))
