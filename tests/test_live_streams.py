"""Streams that close at the end of their input, against their result in one piece. All rows are made up for the tests."""

import collections
import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from eventide.sources.logs import ok_logs
from eventide.streaming import clickstream, documents, feeds, orders, telemetry, traffic
from eventide.streaming.common import end_input


def land(folder: str, name: str, frame: pd.DataFrame) -> None:
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(os.path.join(folder, name), index=False, coerce_timestamps="us")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="live-stream-")


def _stamp(second: float) -> pd.Timestamp:
    return pd.Timestamp("2025-09-01", tz="UTC") + pd.Timedelta(seconds=second)


def test_words_count_per_arrival_window(spark, folder):
    lines = [(1, 0, "a b  a "), (1, 0, "a b  a "), (2, 4.999999, "A\tb é"), (3, 5, "a"), (3, 5, "a"), (4, 5, ""), (5, 5, "   "),
             (6, 9, None), (7, 31, "end")]
    rows = pd.DataFrame({"record_id": [r for r, _, _ in lines], "arrival_time": [_stamp(t) for _, t, _ in lines],
                         "bus_key": "k", "line": [x for _, _, x in lines]})
    land_at, out, chk, marks = (f"{folder}/{n}" for n in ("in", "out", "chk", "marks"))

    def run():
        documents.arrival_window_word_count(spark, land_at, out, chk, marks, files_per_batch=1)

    for i, part in enumerate([rows[:4], rows[4:7], rows[7:]]):
        land(land_at, f"{i}.parquet", part)
        run()
    assert spark.read.parquet(out).where("word = 'end'").count() == 0
    end_input(spark, marks)
    run()
    found = {(r["window_start"].second, r["word"]): r["count"] for r in spark.read.parquet(out).collect()}
    assert found == {(0, "a"): 2, (0, "b"): 1, (0, ""): 1, (0, "A\tb"): 1, (0, "é"): 1, (5, "a"): 1, (5, ""): 1, (30, "end"): 1}


def test_a_running_stream_takes_new_files_until_it_is_stopped(spark, folder):
    rows = pd.DataFrame({"record_id": [1, 2], "arrival_time": [_stamp(0), _stamp(9)], "bus_key": None, "line": ["x", "y"]})
    land(f"{folder}/in", "0.parquet", rows[:1])
    query = documents.arrival_window_word_count(spark, f"{folder}/in", f"{folder}/out", f"{folder}/chk", f"{folder}/marks",
                                                every="200 milliseconds")
    try:
        query.processAllAvailable()
        land(f"{folder}/in", "1.parquet", rows[1:])
        query.processAllAvailable()
        end_input(spark, f"{folder}/marks")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(r["word"] for r in spark.read.parquet(f"{folder}/out").collect()) == ["x", "y"]


@pytest.mark.parametrize("cuts", [[], [37, 38, 200]])
def test_turbine_snapshots_do_not_depend_on_cuts(spark, folder, cuts):
    rng = np.random.default_rng(5)
    fans = rng.choice(["f1", "f1", "f1", "f2"], 330)
    lines = [f"{1000 - i},{fan},m, 1.5,{rng.integers(-5, 90)},{rng.random():.3f},{rng.random() * 100:.2f}" for i, fan in enumerate(fans)]
    lines[3], lines[50], lines[51] = "1,f1,m,1,NaN,3,4", "0,f1,m,1,2,3,4", "broken"
    rows = pd.DataFrame({"line_id": range(330), "line": lines})
    want, seen = [], collections.defaultdict(list)
    for line_id, line in zip(rows["line_id"], lines):
        cells = line.split(",")
        if len(cells) != 7 or cells[0] == "0" or "NaN" in cells:
            continue
        mine = seen[cells[1]]
        mine.append((float(cells[6]), float(cells[5]), float(cells[4])))
        if len(mine) % 10 == 0:
            power, wind, heat = map(list, zip(*mine[-100:]))
            want.append((cells[1], len(mine), line_id, len(power), round(sum(power), 6), round(sum(wind) / len(wind), 6), max(heat)))
    edges = [0, *cuts, 330]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        # Each part repeats the last line of the one before.
        land(f"{folder}/in", f"{i}.parquet", rows[max(a - 1, 0):b])
        telemetry.turbine_snapshots_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/chk")
    found = [(*r[:4], round(r[4], 6), round(r[5], 6), r[6]) for r in spark.read.parquet(f"{folder}/out").collect()]
    assert sorted(found) == sorted(want) and len(want) > 20


def test_early_view_counts(spark, folder):
    hour, day = 3600, 1_756_684_800
    clicks = [(1, 7, 1, "pv", day + i) for i in range(25)] + [(1, 8, 1, "pv", day + 5), (1, 7, 1, "buy", day + 6), (1, 7, 1, None, day + 7)]
    # The second part has a view exactly as late as allowed, and the third one that is too late.
    second = [(2, 9, 1, "pv", day + 2 * hour), (2, 7, 1, "pv", day + hour - 1), (2, 9, 1, "pv", day + 2 * hour - 1)]
    third = [(2, 9, 1, "pv", day + 9 * hour)]
    late = [(2, 7, 1, "pv", day)]
    parts = [clicks[:12], clicks[12:], second, third, late]
    names = ["user_id", "item_id", "category_id", "behavior", "ts"]

    def run():
        clickstream.hourly_item_views_early_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/chk", f"{folder}/marks",
                                                   delay_seconds=hour + 1, files_per_batch=1)

    for i, part in enumerate(parts):
        land(f"{folder}/in", f"{i}.parquet", pd.DataFrame(part, columns=names).astype({"category_id": "int32", "behavior": "string"}))
        run()
    end_input(spark, f"{folder}/marks")
    run()
    found = [(r["item_id"], int(r["window_start"].timestamp() - day) // hour if r["window_start"].tzinfo else r["window_start"].hour,
              r["view_count"], r["is_final"]) for r in spark.read.parquet(f"{folder}/out").collect()]
    assert sorted(found) == [(7, 0, 11, False), (7, 0, 22, False), (7, 0, 26, True), (8, 0, 1, True), (9, 1, 1, True), (9, 2, 1, True),
                             (9, 9, 1, True)]


def test_early_view_counts_of_an_hour_that_ends_before_its_last_views_arrive(spark, folder):
    hour, day = 3600, 1_756_684_800
    for i, (item, second) in enumerate([(7, 10), (8, 10 * hour), (7, 20), (9, 10 * hour)]):
        click = pd.DataFrame([(1, item, 1, "pv", day + second)], columns=["user_id", "item_id", "category_id", "behavior", "ts"])
        land(f"{folder}/in", f"{i}.parquet", click.astype({"category_id": "int32"}))
    paths = [f"{folder}/{n}" for n in ("in", "out", "chk", "marks")]
    clickstream.hourly_item_views_early_stream(spark, *paths, delay_seconds=60, files_per_batch=1)
    end_input(spark, paths[3])
    clickstream.hourly_item_views_early_stream(spark, *paths, delay_seconds=60, files_per_batch=1)
    found = sorted((r["item_id"], r["view_count"], r["is_final"]) for r in spark.read.parquet(paths[1]).collect())
    assert found == [(7, 2, True), (8, 1, True), (9, 1, True)]


def _log(offset: int, second: float, source: str = "api", status: str = "200") -> dict:
    stamp = _stamp(second).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    value = {"level": "INFO", "dateTime": stamp, "source": source, "tag": "access", "content": {"status": status}}
    return {"msg_offset": offset, "recv_time": _stamp(second), "value": json.dumps(value)}


def test_counts_are_corrected_until_the_grace_period_ends(spark, folder):
    parts = [
        [_log(1, 10), _log(2, 59.999), _log(3, 60), {"msg_offset": 4, "recv_time": None, "value": "{"}],
        [_log(3, 60), _log(5, 121)],      # the first minute closes
        [_log(6, 20), _log(7, 179.999)],  # a late log that still counts; the next is just inside the grace period
        [_log(8, 21), _log(9, 180)],      # counts too: the grace period ends with the later log
        [_log(10, 22), _log(11, 61, "db"), _log(12, 500)],
        [_log(13, 62), _log(14, 23, "db")],
    ]

    def run():
        traffic.corrected_traffic_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/chk", f"{folder}/marks", files_per_batch=1)

    seen = []
    for i, part in enumerate(parts):
        land(f"{folder}/in", f"{i}.parquet", pd.DataFrame(part))
        if i != 2:  # two files at once in between
            run()
        seen.append({(r["source"], r["minute"].minute): r["log_count"] for r in traffic.read_traffic(spark, f"{folder}/out").collect()})
    end_input(spark, f"{folder}/marks")
    run()
    assert ("api", 0) not in seen[0] and seen[1]["api", 0] == 2 and seen[3]["api", 0] == 4
    found = {(r["source"], r["minute"].minute): tuple(r)[2:] for r in traffic.read_traffic(spark, f"{folder}/out").collect()}
    assert found == {("api", 0): (5, 4, 1), ("api", 1): (2, 1, 1), ("api", 2): (2, 2, 0), ("api", 3): (1, 1, 0), ("api", 8): (1, 1, 0),
                     ("db", 0): (1, 0, 1), ("db", 1): (1, 1, 0)}


def test_window_functions_get_redelivered_and_late_logs_at_most_once(spark, folder):
    def offsets(frames):
        rows = pd.concat(list(frames))
        yield pd.DataFrame({"source": [rows["source"].iloc[0]], "offsets": [",".join(map(str, sorted(rows["msg_offset"])))]})

    def run():
        return traffic.error_runs_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/chk", f"{folder}/marks", fn=offsets,
                                         schema="source string, offsets string", files_per_batch=1)

    # Made-up logs: offsets 0 and 1 come again, and the last file is hours late.
    logs = [[_log(0, 10, "api", "200"), _log(1, 20, "api", "500"), _log(1, 20, "api", "500")],
            [_log(0, 10, "api", "200"), _log(2, 30, "api", "200")], [_log(3, 20000, "api", "200")], [_log(4, 20001, "api", "200")],
            [_log(1, 20, "api", "500"), _log(5, 40, "api", "200")]]
    for i, rows in enumerate(logs):
        land(f"{folder}/in", f"{i}.parquet", pd.DataFrame(rows))
        query = run()
    end_input(spark, f"{folder}/marks")
    run()
    assert sorted(r["offsets"] for r in spark.read.parquet(f"{folder}/out").collect()) == ["0,1,2", "3,4"]
    # Only the hours' rows are kept in state, not an entry for each offset.
    assert len(query.lastProgress["stateOperators"]) == 1


def test_sql_text_runs_on_a_feed(spark, folder):
    rows = pd.DataFrame({"record_id": [1, 2, 2, 3, 4], "arrival_time": [_stamp(t) for t in (0, 119, 119, 120, 500)],
                         "bus_key": ["r1", None, None, "r1", "r2"], "line": ["a", None, None, "", "b c"]})
    longest = "insert into target (room, pv) SELECT max(room), max(length(line)) FROM feed GROUP BY window(arrival_time, '1 hour')"
    for i, (a, b) in enumerate([(0, 3), (2, 5)]):
        land(f"{folder}/in", f"{i}.parquet", rows[a:b])
        feeds.sql_window_stream(spark, f"{folder}/in", f"{folder}/target", f"{folder}/chk", f"{folder}/marks")
    end_input(spark, f"{folder}/marks")
    feeds.sql_window_stream(spark, f"{folder}/in", f"{folder}/target", f"{folder}/chk", f"{folder}/marks")
    found = feeds.read_target(spark, f"{folder}/target").selectExpr("room", "minute(win_start)", "minute(win_end)", "pv")
    want = [(None, 0, 2, 0), ("r1", 0, 2, 1), ("r1", 2, 4, 1), ("r2", 8, 10, 1)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    # Another statement adds to the same table.
    feeds.sql_window_stream(spark, f"{folder}/in", f"{folder}/target", f"{folder}/chk2", f"{folder}/marks2", longest, job="longest")
    end_input(spark, f"{folder}/marks2")
    feeds.sql_window_stream(spark, f"{folder}/in", f"{folder}/target", f"{folder}/chk2", f"{folder}/marks2", longest, job="longest")
    found = feeds.read_target(spark, f"{folder}/target").collect()
    assert len(found) == 5 and ("r2", None, None, 3) in [tuple(r) for r in found]


def test_a_rate_that_arrives_after_its_order_counts(spark, folder):
    def order(second, amount, currency="EUR"):
        return {"order_id": f"o{second}", "product_name": None, "amount": amount, "currency": currency, "order_time": _stamp(second)}

    def rate(second, value, currency="EUR"):
        return {"currency": currency, "rate": value, "rate_time": _stamp(second)}

    def run():
        orders.hourly_turnover_stream(spark, f"{folder}/orders", f"{folder}/rates", f"{folder}/out", f"{folder}/chk", f"{folder}/marks")

    steps = [([order(10, 3), order(3599, 5), order(7300, 1), order(20, 7, None)], [rate(10, 2)]),
             ([order(7299, 2, "USD")], [rate(3599, 10), rate(3599, 9), rate(3600, 99)]),  # late for the streams, but in time
             ([order(9000, 2)], [rate(3610, 4), rate(3610, 4)])]
    closed = []
    for i, (placed, published) in enumerate(steps):
        land(f"{folder}/orders", f"{i}.parquet", pd.DataFrame(placed))
        land(f"{folder}/rates", f"{i}.parquet", pd.DataFrame(published))
        run()
        closed.append(orders.read_turnover(spark, f"{folder}/out").count())
    end_input(spark, f"{folder}/marks")
    run()
    found = {(r["hour_start"].hour, r["currency"]): tuple(r)[2:] for r in orders.read_turnover(spark, f"{folder}/out").collect()}
    assert closed == [0, 0, 2]
    assert found == {(0, "EUR"): (2, 0, 56), (0, None): (1, 1, 0), (2, "EUR"): (2, 0, 12), (2, "USD"): (1, 1, 0)}
