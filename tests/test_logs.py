"""Log jobs against their plain-SQL statements, plus hand-built edge cases."""

import datetime as dt

import pytest
from eventide.sources.logs import decode_messages, ok_logs


def _raw(spark, rows):
    return spark.createDataFrame(rows, "msg_offset long, recv_time timestamp, value string")


def test_decode_marks_malformed(spark):
    t = dt.datetime(2025, 9, 1)
    # Made-up log lines for the test, including deliberately broken ones.
    rows = [
        (1, t, '{"level":"INFO","dateTime":"2025-09-01T08:00:00.5+08:00","source":"s","tag":"access","content":{"path":"a"}}'),
        (1, t, '{"level":"INFO","dateTime":"2025-09-01T08:00:00.5+08:00","source":"s","tag":"access","content":{"path":"a"}}'),
        (2, t, '{"level":"INFO","dateTime":"2025-09-01T00:00:00","source":"s","tag":"t","content":{}}'),
        (3, t, '{"level":"INFO","dateTime":"2025-09-01T00:00:00Z","source":"s","tag":"t"}'),
        (4, t, 'GET /health 200 5ms'),
        (5, t, None),
        (6, t, '{"level":"INFO","dateTime":"2025-09-01T00:00:00Z","source":"s","tag":"t","content":{"a"'),
    ]
    out = {r.msg_offset: r for r in decode_messages(_raw(spark, rows)).collect()}
    assert len(out) == 6
    assert out[1].status == "ok" and out[1].event_time == dt.datetime(2025, 9, 1, 0, 0, 0, 500000)
    assert [out[i].status for i in (2, 3, 4, 5, 6)] == ["bad"] * 5
    assert out[4].raw == "GET /health 200 5ms" and out[4].level is None


def test_decode_requires_text_where_text_belongs(spark):
    t = dt.datetime(2025, 9, 1)
    head = '{"level":"INFO","dateTime":"2025-09-01T00:00:00Z","source":"s",'
    # Made-up log lines for the test: only the first carries text everywhere.
    rows = [
        (1, t, head + '"tag":"t","content":{"rt":"12","status":"200"}}'),
        (2, t, head + '"tag":"t","content":{"rt":12}}'),
        (3, t, head + '"tag":"t","content":{"rt":null}}'),
        (4, t, head + '"tag":"t","content":{"q":{"a":"b"}}}'),
        (5, t, head + '"tag":7,"content":{}}'),
        (6, t, '{"level":true,"dateTime":"2025-09-01T00:00:00Z","source":"s","tag":"t","content":{}}'),
        (7, t, head + '"tag":"t","content":["x"]}'),
    ]
    out = {r.msg_offset: r for r in decode_messages(_raw(spark, rows)).collect()}
    assert out[1].status == "ok" and out[1].content == {"rt": "12", "status": "200"}
    assert [out[i].status for i in range(2, 8)] == ["bad"] * 6


def test_a_message_time_is_read_once(spark):
    raw = spark.range(1).selectExpr("id AS msg_offset", "now() AS recv_time", "string(id) AS value")
    logs = ok_logs(raw, dedupe=False).where("tag = 'login'").select("source", "event_time", "content")
    plan = logs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
