"""Incidents of all detectors, gathered and delivered to a receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.delivery import ACCEPTED, FAILED, Receiver, accept_all, deliver
from eventide.functions.time import millis_to_ts
from eventide.plans.alerts import alarm_clear_or_timeout, scan_then_callback
from eventide.plans.logs import login_fail_pairs

KEY = ["kind", "source_id"]


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated login failures, scans answered by a callback, and alarms that nobody cleared, in one form."""
    found = [
        ("login", login_fail_pairs(spark, data_dir), "msg_offset", "user", F.col("event_time")),
        ("callback", scan_then_callback(spark, data_dir), "callback_offset", "host", F.col("end_time")),
        ("alarm", alarm_clear_or_timeout(spark, data_dir).where("status = 'timeout'"), "event_number", "resource_id",
         millis_to_ts("event_time")),
    ]
    first, *rest = [rows.select(F.lit(kind).alias("kind"), F.col(source).alias("source_id"), F.col(subject).alias("subject"),
                                time.cast("timestamp").alias("incident_time")) for kind, rows, source, subject, time in found]
    for rows in rest:
        first = first.unionByName(rows)
    return first


def incident_delivery(spark: SparkSession, data_dir: str, receiver: Receiver = accept_all, batch_size: int = 500) -> DataFrame:
    """Send every incident to ``receiver`` and return those it accepted, each once.

    Batches that keep failing end the job, with all receipts kept in the delivery log.
    """
    log = deliver(incidents(spark, data_dir), F.struct(*KEY, "subject", "incident_time"), receiver, batch_size)
    lost = log.where(F.col("outcome") == FAILED).count()
    if lost:
        raise RuntimeError(f"{lost} incidents could not be delivered")
    return log.where(F.col("outcome") == ACCEPTED).select(*KEY, "subject", "incident_time").dropDuplicates(KEY)
