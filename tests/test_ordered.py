"""The bucketed ordered operators equal plain-Python models on random sequences.

Keys include one that holds most rows and spans many buckets, a null key,
and repeated times, so the cross-bucket carry is exercised.
"""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.operators.sequences import segment_by_marker

BUCKET = 10


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        rows.append((key, rnd.randint(0, 300), i, rnd.randint(-5, 9)))
    return rows


def _by_key(rows):
    ordered_rows = sorted(rows, key=lambda r: (str(r[0]), r[1], r[2]))
    return {k: list(g) for k, g in groupby(ordered_rows, key=lambda r: r[0])}


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, id long, v long")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_total_and_neighbour(spark, seed):
    rows = _rows(seed)
    df = _frame(spark, rows)
    bucket = F.floor(F.col("t") / BUCKET)
    got = ordered.running_total(df, ["k"], bucket, ["t", "id"], "v", "run", agg="max")
    got = ordered.neighbour(got, ["k"], bucket, ["t", "id"], ["id"], "prev")
    result = {r["id"]: (r["run"], r["prev"]["id"] if r["prev"] else None) for r in got.collect()}
    want = {}
    for seq in _by_key(rows).values():
        best, prev = None, None
        for r in seq:
            best = r[3] if best is None else max(best, r[3])
            want[r[2]] = (best, prev)
            prev = r[2]
    assert result == want


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_gap_sessions(spark, seed):
    rows = _rows(seed)
    df = _frame(spark, rows)
    got = ordered.gap_sessions(df, ["k"], F.floor(F.col("t") / BUCKET), "t", 7, "s")
    result = {r["id"]: r["s"] for r in got.collect()}
    want = {}
    for seq in _by_key(rows).values():
        session, last = 0, None
        for r in seq:
            if last is None or r[1] - last > 7:
                session += 1
            want[r[2]] = session
            last = r[1]
    assert result == want


@pytest.mark.parametrize("seed", [7, 8])
def test_segments(spark, seed):
    rows = _rows(seed)
    df = _frame(spark, rows)
    got = segment_by_marker(df, ["k"], F.floor(F.col("t") / BUCKET), ["t", "id"],
                            F.col("v") > 6, "seg")
    result = {r["id"]: r["seg"] for r in got.collect()}
    want = {}
    for seq in _by_key(rows).values():
        markers = 0
        for r in seq:
            want[r[2]] = markers
            markers += r[3] > 6
    assert result == want
