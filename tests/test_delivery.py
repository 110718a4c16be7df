"""Delivery in batches: bounded, resent when it fails, and complete. The receivers are made up for the tests."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.delivery import deliver, delivery_report
from eventide.plans.incidents import incident_delivery

EVERY_INCIDENT = """
SELECT 'login' AS kind, msg_offset AS source_id, "user" AS subject, event_time AS incident_time FROM ({logins})
UNION ALL SELECT 'callback', callback_offset, host, end_time FROM ({scans})
UNION ALL SELECT 'alarm', event_number, resource_id, make_timestamptz(event_time * 1000) FROM ({alarms}) WHERE status = 'timeout'
"""


def _flaky(folder):
    """A receiver that fails each batch the first time it comes, after writing it down."""
    def receive(rows):
        name = os.path.join(folder, str(json.loads(rows[0])["id"]))
        first = not os.path.exists(name)
        with open(name, "a") as inbox:
            inbox.writelines(r + "\n" for r in rows)
        if first:
            raise TimeoutError("made up: no answer in time")
        return [i for i, r in enumerate(rows) if json.loads(r)["id"] % 10 == 3]

    return receive


def test_failed_batches_are_resent(spark):
    folder = tempfile.mkdtemp(prefix="receiver-")
    rows = spark.range(0, 103, 1, 2).withColumn("outcome", F.lit("clash"))
    log = deliver(rows, F.struct("id"), _flaky(folder), batch_size=10, pause_seconds=0)
    found = {r["id"]: (r["outcome"], r["attempts"]) for r in log.collect()}
    assert found == {i: ("refused" if i % 10 == 3 else "accepted", 2) for i in range(103)}
    report = delivery_report(log).collect()
    assert sorted(r["points"] for r in report) == [1, 2] + [10] * 10
    received = [json.loads(line)["id"] for name in os.listdir(folder) for line in open(os.path.join(folder, name))]
    assert sorted(received) == sorted([*range(103)] * 2)
    assert deliver(rows.limit(0), F.struct("id")).count() == 0


def test_a_batch_that_always_fails_is_in_the_log(spark):
    def down(rows):
        raise ConnectionError("made up: the receiver is down")

    log = deliver(spark.range(5), F.struct("id"), down, attempts=2, pause_seconds=0)
    assert [(r["outcome"], r["attempts"]) for r in log.collect()] == [("failed", 2)] * 5


def test_undelivered_incidents_end_the_job(spark, sf001):
    def down(rows):
        raise ConnectionError("made up: the receiver is down")

    with pytest.raises(RuntimeError, match="could not be delivered"):
        incident_delivery(spark, sf001, down, batch_size=10 ** 6)
