"""Trace jobs against their plain-SQL statements, plus hand-built pairing cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.iterate import spread
from eventide.operators.traces import assemble_trees, count_tree_shapes, pair_spans
from eventide.sources.rpc import SPAN_KEYS, parse_lines

EXACT = ["parse_rpc_logs", "rpc_span_pairs", "call_trees", "trace_topology", "service_call_edges_hourly",
         "endpoint_impact"]


def _line(i, req, rpc, metric, app, t="2025-03-09 08:15:30.5"):
    # Made up for the test; times are at UTC+8.
    return (i, f'CALLS,{t},7,{{"condition":{{"method":"get","service":"users","iface":"UserApi",'
               f'"appid":"{app}","rpcid":"{rpc}","reqid":"{req}"}},'
               f'"entityMata":{{"ipAddress":"192.0.2.1","metric":"{metric}"}}}}')


def test_identical_trees_are_counted_together(spark):
    rows = []
    i = 0
    for req in ["r1", "r2"]:
        for rpc in ["1.1", "1.1.1"]:
            rows.append(_line(i, req, rpc, "REQUEST_CLIENT", "gateway"))
            rows.append(_line(i + 1, req, rpc, "REQUEST_SERVER", "users"))
            i += 2
    rows.append(_line(i, "r3", "1.1", "REQUEST_CLIENT", "gateway"))
    rows.append(_line(i + 1, "r3", "1.1", "REQUEST_SERVER", "users"))
    for rpc in ["1.2", "1.2.1"]:
        rows.append(_line(i + 2, "r4", rpc, "REQUEST_CLIENT", "gateway"))
        rows.append(_line(i + 3, "r4", rpc, "REQUEST_SERVER", "users"))
        i += 2
    lines = spark.createDataFrame(rows, "line_id long, line string")
    spans = parse_lines(lines)
    first = spans.orderBy("line_id").first()
    assert first.log_time.timestamp() * 1000 == dt.datetime(2025, 3, 9, 0, 15, 30, 500_000, dt.timezone.utc).timestamp() * 1000
    shapes = count_tree_shapes(assemble_trees(pair_spans(spans))).collect()
    assert [(len(s.nodes), s.request_count) for s in shapes] == [(2, 2)]


def test_latest_client_wins(spark):
    rows = [_line(1, "r", "1.1", "REQUEST_CLIENT", "a", "2025-03-09 08:15:21"),
            _line(2, "r", "1.1", "REQUEST_CLIENT", "b", "2025-03-09 08:15:22"),
            _line(3, "r", "1.1", "REQUEST_SERVER", "s1", "2025-03-09 08:15:23"),
            _line(4, "r", "1.1", "REQUEST_SERVER", "s2", "2025-03-09 08:15:23"),
            _line(5, "r", "1.1", "REQUEST_SERVER", "s3", "2025-03-09 08:15:31")]
    nodes = pair_spans(parse_lines(spark.createDataFrame(rows, "line_id long, line string"))).collect()
    assert [(n.parent_app_id, n.app_id) for n in nodes] == [("b", "s2")]


def test_spread_ends_on_circles_and_keeps_the_shortest_way(spark):
    edges = [(i, i + 1) for i in range(12)] + [(5, 2), (0, 6), (6, 0), (3, 3)]
    calls = spark.createDataFrame(edges, "a int, b int")
    further = calls.selectExpr("a AS via", "b AS next")
    found = spread(calls.selectExpr("a", "b", "1 AS hops"),
                   lambda rows: rows.join(further, F.col("b") == F.col("via")).selectExpr("a", "next AS b", "hops + 1 AS hops"), ["a", "b"])
    want = {}
    for start in range(13):
        frontier, hops = {start}, 0
        while frontier:
            hops += 1
            frontier = {b for a, b in edges if a in frontier} - {b for a, b in want if a == start}
            want |= {(start, b): hops for b in frontier}
    assert {(r["a"], r["b"]): r["hops"] for r in found.collect()} == want


def test_a_line_is_searched_once_per_key(spark):
    spans = parse_lines(spark.range(1).selectExpr("id AS line_id", "string(id) AS line"), dedupe=False)
    calls = spans.where("status = 'ok' AND iface IS NOT NULL").groupBy("req_id", "iface").count()
    plan = calls._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == len(SPAN_KEYS)
