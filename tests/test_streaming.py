"""Streams equal their batch forms, across a stop and restart, on disordered input.

All messages below are made up for the tests.
"""

import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from eventide import sinks
from eventide.plans.alerts import detect_clear_or_timeout
from eventide.sources.logs import ok_logs
from eventide.streaming import patterns
from tests.helpers import spark_rows


def _land(folder: str, name: str, frame: pd.DataFrame) -> None:
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(os.path.join(folder, name), index=False)


def _login(offset, second, user, result, millis=0):
    stamp = f"2025-09-01T00:00:{second:02d}.{millis:03d}Z"
    value = json.dumps({"level": "INFO", "dateTime": stamp, "source": "auth-service", "tag": "login",
                        "content": {"user": user, "ip": "10.0.0.1", "result": result}})
    return {"msg_offset": offset, "recv_time": pd.Timestamp("2025-09-01", tz="UTC"), "value": value}


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="stream-test-")


def _alarms(rows) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"probable_cause": "int32", "specific_problem": "string"})


def _alarm(number, millis, resource, severity):
    return {"event_number": number, "resource_id": resource, "severity": severity,
            "probable_cause": 1, "specific_problem": None, "event_time": 1_756_684_800_000 + millis}


def test_alarm_stream_equals_batch(spark, folder):
    first = [_alarm(1, 0, "r1", "CRITICAL"), _alarm(2, 2_999, "r1", "CLEAR"),
             _alarm(3, 1_000, "r2", "CRITICAL"), _alarm(4, 10_000, "r1", "CRITICAL")]
    second = [_alarm(5, 4_000, "r2", "MAJOR"), _alarm(6, 12_000, "r1", "clear"),
              _alarm(7, 20_000, "r3", "CRITICAL"), _alarm(8, 20_000, "r3", "CLEAR"),
              _alarm(9, 30_000, None, "CRITICAL")]
    closing = [_alarm(10, 10**12, "zz", "CLEAR")]
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"
    _land(land, "a.parquet", _alarms(first))
    patterns.alarm_clear_or_timeout_stream(spark, land, out, chk, files_per_batch=1)
    _land(land, "b.parquet", _alarms(second))
    _land(land, "c.parquet", _alarms(closing))
    patterns.alarm_clear_or_timeout_stream(spark, land, out, chk, files_per_batch=1)
    got = patterns.read_results(spark, out, patterns.ClearOrTimeout.output)
    schema = ("event_number long, resource_id string, severity string, probable_cause int, "
              "specific_problem string, event_time long")
    want = detect_clear_or_timeout(spark.createDataFrame(pd.DataFrame(first + second), schema))
    assert spark_rows(got) == spark_rows(want)
    statuses = {r["event_number"]: r["status"] for r in got.collect()}
    assert statuses == {1: "match", 3: "timeout", 7: "match", 9: "timeout"}


def test_window_accumulator_stream_equals_batch(spark, folder):
    from pyspark.sql import functions as F

    from eventide.operators.custom import accumulate
    from eventide.plans.extensions import SPAN
    from eventide.streaming.aggregates import accumulate_windows_stream
    from eventide.streaming.common import landing_stream, run

    def clicks(rows):
        return pd.DataFrame(rows, columns=["user_id", "item_id", "category_id", "behavior", "ts"]).astype(
            {"category_id": "int32"})

    base = 1_756_684_800
    first = [(1, 10, 1, "pv", base + 100), (2, 10, 1, "pv", base + 3_590), (1, 11, 2, None, base + 3_700),
             (3, 12, 2, "buy", base + 50)]
    # The row at 3_599 arrives after one at 3_700: out of order, but within the 200 s delay.
    second = [(1, 10, 1, "pv", base + 3_650), (2, 13, 1, "pv", base + 7_300), (4, 10, 1, "pv", base + 3_599)]
    closing = [(0, 0, 0, "pv", base + 10_000_000)]
    schema = "user_id long, item_id long, category_id int, behavior string, ts long"
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"

    def go():
        stream = (landing_stream(spark, land, spark.createDataFrame([], schema).schema, files_per_batch=1)
                  .withColumn("event_time", F.timestamp_seconds("ts"))
                  .withColumn("t", F.unix_micros("event_time")))
        spans = accumulate_windows_stream(stream, ["behavior"], "event_time", 3600, SPAN, ["t"],
                                          delay_seconds=200, out="span")
        run(spans.writeStream.format("parquet").option("path", out).option("checkpointLocation", chk)
            .trigger(availableNow=True).start())

    _land(land, "a.parquet", clicks(first))
    go()
    _land(land, "b.parquet", clicks(second))
    _land(land, "c.parquet", clicks(closing))
    go()
    got = spark.read.parquet(out).select("behavior", "window_start", "span")
    batch = (spark.createDataFrame(clicks(first + second), schema)
             .withColumn("event_time", F.timestamp_seconds("ts"))
             .withColumn("window_start", F.window("event_time", "3600 seconds")["start"])
             .withColumn("t", F.unix_micros("event_time")))
    want = accumulate(batch, ["behavior", "window_start"], SPAN, ["t"], "span")
    assert spark_rows(got) == spark_rows(want)


def test_session_stream_equals_batch(spark, folder):
    from eventide.streaming.clickstream import read_sessions, user_sessions_stream

    base = 1_756_684_800

    def clicks(rows):
        return pd.DataFrame(rows, columns=["user_id", "item_id", "category_id", "behavior", "ts"]).astype(
            {"category_id": "int32"})

    # Exactly 30 s apart shares a session; 31 s apart starts a new one.
    first = [(1, 10, 1, "pv", base), (1, 11, 1, "cart", base + 30), (2, 5, 2, None, base + 5)]
    second = [(1, 10, 1, "pv", base + 61), (1, 10, 1, "pv", base + 61), (2, 6, 2, "pv", base + 20)]
    closing = [(9, 9, 9, "pv", base + 10**6)]
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"
    _land(land, "a.parquet", clicks(first))
    user_sessions_stream(spark, land, out, chk, files_per_batch=1)
    _land(land, "b.parquet", clicks(second))
    _land(land, "c.parquet", clicks(closing))
    user_sessions_stream(spark, land, out, chk, files_per_batch=1)
    got = sorted((r.user_id, r.session_start.timestamp() - base, r.event_count, r.distinct_items)
                 for r in read_sessions(spark, out).collect())
    assert got == [(1, 0, 2, 2), (1, 61, 2, 1), (2, 5, 2, 2)]


def test_session_stream_keeps_many_users_in_few_state_entries(spark, folder):
    from eventide.streaming.clickstream import read_sessions, user_sessions_stream

    rng = np.random.default_rng(7)
    base = 1_756_684_800
    rows = pd.DataFrame({"user_id": pd.array(rng.integers(0, 400, 6000), "Int64"), "item_id": pd.array(rng.integers(0, 6, 6000), "Int64"),
                         "category_id": 1, "behavior": "pv", "ts": base + np.sort(rng.integers(0, 2000, 6000))}).astype({"category_id": "int32"})
    rows.loc[rows["user_id"] == 5, "user_id"] = None
    rows.loc[rows["item_id"] == 3, "item_id"] = None
    half = int(rows["ts"].searchsorted(base + 1000))
    closing = rows[:1].assign(user_id=-1, ts=base + 10**6)
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"
    _land(land, "0.parquet", rows[:half])
    user_sessions_stream(spark, land, out, chk, files_per_batch=1, groups=16)
    entries = spark.read.format("statestore").load(chk).count()
    assert 0 < entries <= 17  # one more for clicks of no known user
    for i, part in enumerate([rows[half:], closing], start=1):
        _land(land, f"{i}.parquet", part)
        user_sessions_stream(spark, land, out, chk, files_per_batch=1, groups=16)

    rows = rows.assign(user_id=rows["user_id"].fillna(-5)).sort_values(["user_id", "ts"])
    number = ((rows["ts"].diff() > 30) | (rows["user_id"].diff() != 0).fillna(True)).cumsum()
    want = rows.groupby(number).agg(user=("user_id", "first"), start=("ts", "min"), end=("ts", "max"), n=("ts", "size"), items=("item_id", "nunique"))
    got = sorted((-5 if r.user_id is None else r.user_id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.event_count,
                  r.distinct_items) for r in read_sessions(spark, out).collect())
    assert got == sorted(want.itertuples(index=False, name=None))


def test_word_stream_splits_each_text_once(spark, folder, monkeypatch):
    from eventide.streaming import documents

    read = spark.sparkContext.accumulator(0)
    split = documents.tokens

    def counted(docs):
        def note(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch

        return split(docs.mapInPandas(note, documents.DOC_SCHEMA))

    monkeypatch.setattr(documents, "tokens", counted)
    texts = ["a letter a", None, "", "letters " * 5000, "a letter"]
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"
    for i, some in enumerate([texts[:3], texts[3:]]):
        _land(land, f"{i}.parquet", pd.DataFrame({"doc_id": [1] * len(some), "text": some}))
        documents.word_count_side_output(spark, land, out, chk, files_per_batch=1)
    assert read.value == len(texts)
    want = [("kept", "a", 3), ("rejected", "rejected: letter", 2), ("rejected", "rejected: letters", 5000)]
    totals = documents.read_totals(spark, out)
    assert sorted((r.route, r.word, r["count"]) for r in totals.collect()) == want
    # Every occurrence is a record of the side output.
    rejected = sinks.read_batch_outputs(spark, f"{out}/rejected", documents.REJECTED_SCHEMA)
    assert sorted((r.word, r["count"]) for r in rejected.groupBy("word").count().collect()) == [w[1:] for w in want[1:]]
    kept = sinks.read_batch_outputs(spark, f"{out}/kept", documents.COUNT_SCHEMA)
    assert sorted((r.word, r["count"]) for r in kept.collect()) == [("a", 1), ("a", 2)]
    # Totals are whole, too, where a first micro-batch stored no counts.
    os.rename(f"{out}/counts/batch={0:012d}", f"{out}/no-counts")
    assert sorted((r.route, r.word, r["count"]) for r in documents.read_totals(spark, out).collect()) == want


def test_hot_items_stream_ranks_windows_over_groups_of_items(spark, folder):
    from eventide.streaming.clickstream import hot_items_stream, read_hot_items

    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"user_id": 1, "item_id": rng.integers(0, 300, 900) // rng.integers(1, 40, 900), "category_id": 1,
                         "behavior": rng.choice(["pv", "pv", "buy"], 900),
                         "ts": 1_756_684_800 + np.sort(rng.integers(0, 20000, 900))}).astype({"category_id": "int32"})
    closing = rows[:1].assign(item_id=-1, behavior="pv", ts=rows["ts"].max() + 10**6)
    for i, part in enumerate([rows[:300], rows[300:310], rows[310:], closing]):
        _land(f"{folder}/in", f"{i}.parquet", part)
        hot_items_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/chk", files_per_batch=1)
    views = rows[rows["behavior"] == "pv"]
    copies = pd.concat([views.assign(end=(views["ts"] // 300 + k) * 300) for k in range(1, 13)])
    counts = copies.groupby(["end", "item_id"]).size().reset_index(name="n").sort_values(["end", "n", "item_id"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("end").cumcount() + 1
    want = counts.loc[counts["rank"] <= 3, ["end", "rank", "item_id", "n"]]
    got = [(r.window_end.timestamp(), r["rank"], r.item_id, r.view_count) for r in read_hot_items(spark, f"{folder}/out").collect()]
    assert sorted(got) == sorted(want.itertuples(index=False, name=None))
    # One state entry per group of items, not one per item and window.
    entries = spark.read.format("statestore").load(f"{folder}/chk", batchId=0).count()
    assert 0 < entries <= 128


@pytest.mark.parametrize("seed", [21, 22])
def test_alarm_stream_on_random_disordered_input(spark, folder, seed):
    import random

    rnd = random.Random(seed)
    rows, millis = [], 0
    for number in range(1, 121):
        millis += rnd.choice([200, 700, 1500, 2900, 3000, 3100, 6000])
        rows.append(_alarm(number, millis, rnd.choice(["r1", "r1", "r2", "r3"]),
                           rnd.choice(["CRITICAL", "CRITICAL", "CLEAR", "MAJOR", "clear", None])))
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"
    # Times rise from file to file and the watermark moves only between
    # micro-batches, so shuffling inside a file puts no alarm behind it.
    files = [rows[k:k + 10] for k in range(0, 120, 10)]
    for k, chunk in enumerate(files):
        chunk = chunk[:]
        rnd.shuffle(chunk)
        _land(land, f"{k:02d}.parquet", _alarms(chunk))
        if k == 5:
            patterns.alarm_clear_or_timeout_stream(spark, land, out, chk, files_per_batch=1)
    _land(land, "99.parquet", _alarms([_alarm(999, 10**12, "zz", "CLEAR")]))
    patterns.alarm_clear_or_timeout_stream(spark, land, out, chk, files_per_batch=1)
    got = patterns.read_results(spark, out, patterns.ClearOrTimeout.output)
    schema = ("event_number long, resource_id string, severity string, probable_cause int, "
              "specific_problem string, event_time long")
    want = detect_clear_or_timeout(spark.createDataFrame(_alarms(rows), schema))
    assert spark_rows(got) == spark_rows(want) and len(spark_rows(want)) > 5


@pytest.mark.parametrize("seed", [31, 32])
def test_scan_stream_on_random_disordered_input(spark, folder, seed):
    import random

    from eventide.plans.alerts import decode_netsec, detect_scan_then_callback

    rnd = random.Random(seed)
    rows, millis = [], 1_756_684_800_000
    for offset in range(150):
        millis += rnd.choice([1_000, 60_000, 300_000, 900_000])
        host, other = rnd.choice(["v1", "v1", "v2"]), rnd.choice(["a", "b", "c"])
        rule = rnd.choice([41472, 41472, 41533, 1000])
        sip, dip = (other, host) if rule == 41472 else (host, other)
        payload = {"ruleid": rule, "sip": sip, "dip": dip, "timestamp": millis}
        rows.append({"msg_offset": offset, "value": json.dumps({"sensor": "s", "payload": payload})})
    rows.append({"msg_offset": 150, "value": '{"sensor": "s"}'})
    land, out, chk = f"{folder}/in", f"{folder}/out", f"{folder}/chk"
    files = [rows[k:k + 15] for k in range(0, len(rows), 15)]
    for k, chunk in enumerate(files):
        chunk = chunk[:]
        rnd.shuffle(chunk)
        if k > 0:
            chunk.append(rnd.choice(files[k - 1]))  # a redelivered copy of an earlier message
        _land(land, f"{k:02d}.parquet", pd.DataFrame(chunk))
        if k == 4:
            patterns.scan_then_callback_stream(spark, land, out, chk, files_per_batch=1)
    closing = {"msg_offset": 999, "value": json.dumps({"sensor": "s", "payload": {
        "ruleid": 41533, "sip": "zz", "dip": "zz", "timestamp": 4_102_444_800_000}})}
    _land(land, "99.parquet", pd.DataFrame([closing]))
    patterns.scan_then_callback_stream(spark, land, out, chk, files_per_batch=1)
    got = patterns.read_results(spark, out, patterns.SCAN_MATCH_SCHEMA)
    want = detect_scan_then_callback(decode_netsec(spark.createDataFrame(pd.DataFrame(rows),
                                                                         "msg_offset long, value string")))
    assert spark_rows(got) == spark_rows(want) and len(spark_rows(want)) > 3
