"""Keyed requests to a slow service: limits, failures, and rows that stay whole."""

import threading
import time

import pytest

from eventide.lookups import ask, look_up, publish_keyed
from eventide.streaming.orders import ORDER_DETAILS, payment_receipts_stream, read_receipts


class Slow:
    """A made-up service: it knows even numbers, fails on multiples of 5 and is too slow for multiples of 7."""

    def __init__(self):
        self.lock, self.open, self.most, self.asked = threading.Lock(), 0, 0, []

    def __call__(self, key):
        with self.lock:
            self.open += 1
            self.most = max(self.most, self.open)
            self.asked.append(key)
        time.sleep(0.3 if key % 7 == 0 else 0.002 * (key % 3))
        with self.lock:
            self.open -= 1
        if key % 5 == 0:
            raise ConnectionError("made-up failure")
        return {"value": key * 10} if key % 2 == 0 else None


def _expected(key):
    if key % 7 == 0 or key % 5 == 0:
        return "failed", None
    return ("found", {"value": key * 10}) if key % 2 == 0 else ("unknown", None)


def test_every_key_is_answered_within_the_limit_of_open_requests():
    service = Slow()
    got = {key: rest for key, *rest in ask(range(1, 200), service, open_requests=9, seconds=0.1, patience=5)}
    assert got == {key: list(_expected(key)) for key in range(1, 200)}
    assert service.most == 9
    assert sorted(service.asked) == list(range(1, 200))


def test_a_dead_service_fails_all_keys():
    never = threading.Event()
    got = list(ask(range(10), lambda key: never.wait(), open_requests=3, seconds=0.05, patience=0.1))
    assert sorted(got) == [(key, "failed", None) for key in range(10)]


def test_rows_stay_whole(spark):
    rows = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("bad", 4), ("none", 5)]

    def service(key):
        if key == "bad":
            raise ValueError("made-up failure")
        return None if key == "none" else {"n": ord(key), "not asked for": 1}

    # The input has columns named like the new ones and like the helper column.
    df = spark.createDataFrame(rows, "k string, id int").selectExpr("k", "id", "id AS n", "id AS asked")
    from pyspark.sql.types import LongType, StructField, StructType
    found = look_up(df, "k", service, StructType([StructField("n", LongType())]), open_requests=2)
    assert found.columns == ["k", "id", "asked", "n", "lookup"]
    assert sorted((r["id"], r["asked"], r["n"], r["lookup"]) for r in found.collect()) == [
        (1, 1, 97, "found"), (1, 1, 97, "found"), (2, 2, 98, "found"), (3, 3, None, "unknown"), (4, 4, None, "failed"), (5, 5, None, "unknown")]


@pytest.mark.parametrize("rows_per_part", [3, 1000])
def test_stored_rows_answer_by_key(spark, rows_per_part):
    df = spark.createDataFrame([(f"ä{i}", i) for i in range(20)] + [("ä3", 1), (None, 7)], "k string, v long")
    service = publish_keyed(df, "k", rows_per_part)
    assert [service(f"ä{i}") for i in (0, 3, 19, 20)] == [{"k": "ä0", "v": 0}, {"k": "ä3", "v": 1}, {"k": "ä19", "v": 19}, None]


def test_receipts_go_on_after_a_restart(spark, tmp_path):
    def service(key):
        if key == "o4":
            time.sleep(0.5)
        return {"product_name": f"p-{key}", "amount": len(key), "currency": "EUR"} if key != "o5" else None

    orders = ["o1", "o2", "o1", "o4", "o5", "o1"]
    for part in (orders[:3], orders[3:]):
        (spark.createDataFrame([(o, "card") for o in part], "order_id string, pay_type string")
         .selectExpr("*", "timestamp'2024-01-01' AS pay_time").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in"))
        for _ in range(2):
            payment_receipts_stream(spark, f"{tmp_path}/in", service, f"{tmp_path}/out", f"{tmp_path}/checkpoint", seconds=0.2)
    got = read_receipts(spark, f"{tmp_path}/out").select("order_id", *ORDER_DETAILS.fieldNames(), "lookup").collect()
    known = [(o, f"p-{o}", 2, "EUR", "found") for o in ("o1", "o1", "o1", "o2")]
    assert sorted(map(tuple, got)) == sorted([*known, ("o4", None, None, None, "failed"), ("o5", None, None, None, "unknown")])


def test_neighbouring_keys_are_answered_from_one_read(spark):
    names = [f"k{i:04d}" for i in range(500)]
    service = publish_keyed(spark.createDataFrame([(k, v) for k in names for v in (2, 1)], "name string, size long"), "name")
    assert service("k") is None and service("z") is None
    rows = service.read[0][1]
    assert [service(k)["size"] for k in names] == [1] * 500 and service("k0001x") is None
    assert service.read[0][1] is rows
