"""Small worked cases: each operator on a handful of rows with a known answer.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.udfs import register_scale_function
from eventide.operators import metrics
from eventide.operators.ranking import top_n
from eventide.operators.sequences import count_windows, segment_by_marker
from eventide.operators.timeseries import series_rate
from eventide.operators.windows import tumbling_window
from eventide.plans.alerts import detect_clear_or_timeout
from eventide.plans.orders import convert_orders, match_payments
from eventide.sources.files import read_delimited
from eventide.sources.json import decode_json
from eventide.sources.sensors import parse_readings


def _ms(value: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)


def test_interval_join_keeps_both_bounds(spark):
    hour = 3_600_000
    noon = 1_756_900_800_000
    orders = spark.createDataFrame([(f"o{i}", "lamp", _ms(noon)) for i in range(5)],
                                   "order_id string, product_name string, order_time timestamp")
    offsets = {"o0": hour, "o1": hour + 1, "o2": -hour, "o3": -hour - 1, "o4": 250}
    payments = spark.createDataFrame([(i, "voucher", _ms(noon + t)) for i, t in offsets.items()],
                                     "order_id string, pay_type string, pay_time timestamp")
    got = {r.order_id: r.delay_seconds for r in match_payments(orders, payments).collect()}
    assert got == {"o0": 3600.0, "o2": -3600.0, "o4": 0.25}


RATES = [("Krone", 13, 20), ("Peso", 6, 20), ("Krone", 17, 40)]


@pytest.mark.parametrize("at,expected", [(19, None), (20, (13, 65)), (39, (13, 65)), (40, (17, 85)), (900, (17, 85))])
def test_rate_in_force_at_order_time(spark, at, expected):
    rates = spark.createDataFrame([(c, v, _ms(t)) for c, v, t in RATES], "currency string, rate long, rate_time timestamp")
    orders = spark.createDataFrame([("o", 5, "Krone", _ms(at))],
                                   "order_id string, amount long, currency string, order_time timestamp")
    got = [(r.rate, r.base_amount) for r in convert_orders(orders, rates).collect() if r.rate is not None]
    assert got == ([expected] if expected else [])


def test_two_minute_page_views(spark):
    visits = [("north", 0), ("north", 119_999), ("north", 120_000), ("south", 119_999), ("south", 600_000)]
    df = spark.createDataFrame([(r, _ms(t)) for r, t in visits], "region string, seen_at timestamp")
    got = {(r.region, r.window_start.minute, r.window_end.minute, r.pv)
           for r in tumbling_window(df, ["region"], "seen_at", 120, {"pv": F.count(F.lit(1))}).collect()}
    assert got == {("north", 0, 2, 2), ("north", 2, 4, 1), ("south", 0, 2, 1), ("south", 10, 12, 1)}


def test_two_second_windows(spark):
    df = spark.createDataFrame([(_ms(t), "k") for t in (4000, 5999, 6000, 6001)], "t timestamp, name string")
    got = sorted((r.window_start.second, r.n) for r in
                 tumbling_window(df, ["name"], "t", 2, {"n": F.count(F.lit(1))}).collect())
    assert got == [(4, 2), (6, 2)]


def test_hash_delimited_file(spark, tmp_path):
    (tmp_path / "stock.csv").write_text("item#shelf#kg$bolt#3#0.5$% counted twice$nut#12#1.25$%$washer#7#0.75")
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("shelf", T.IntegerType()),
                           T.StructField("kg", T.DoubleType())])
    rows = sorted(tuple(r) for r in read_delimited(spark, str(tmp_path), schema).collect())
    assert rows == [("bolt", 3, 0.5), ("nut", 12, 1.25), ("washer", 7, 0.75)]


def test_top_two_sums(spark):
    df = spark.createDataFrame([("pear", 5), ("fig", 8), ("pear", 6), ("plum", 11), ("fig", 1)], "key string, value int")
    sums = df.groupBy("key").agg(F.sum("value").alias("total"))
    got = [(r.key, r.total) for r in top_n(sums, [F.col("total").desc(), F.col("key").asc()], 2)
           .orderBy("rank").collect()]
    assert got == [("pear", 11), ("plum", 11)]


def test_integer_mean_of_every_three(spark):
    pairs = [(8, 20), (4, 1), (8, 21), (4, 2), (8, 24), (8, 90), (8, 95)]
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(pairs)], "key long, value long, seq long")
    runs = count_windows(df, ["key"], F.lit(0), ["seq"], 3, "run")
    means = (runs.groupBy("key", "run").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"))
             .where("n = 3").select("key", F.expr("s div 3").alias("mean")))
    assert [tuple(r) for r in means.collect()] == [(8, 21)]


def test_runs_between_markers(spark):
    values = [0, 42, 17, 0, 0, 33, 0, 28]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "k int, seq long, value long")
    marker = F.col("value") == 0
    seg = segment_by_marker(df, ["k"], F.lit(0), ["seq"], marker, "seg")
    closed = seg.where(marker).select("k", "seg")
    runs = (seg.where(~marker).join(closed, ["k", "seg"], "left_semi").groupBy("seg")
            .agg(F.sort_array(F.collect_list(F.struct("seq", "value"))).alias("r")))
    got = [[x.value for x in r.r] for r in runs.orderBy("seg").collect()]
    assert got == [[42, 17], [33]]


def test_critical_alarm_outcomes(spark):
    rows = [(1, "r", "CRITICAL", 0), (2, "r", "CLEAR", 2000), (3, "r", "CRITICAL", 10000),
            (4, "r", "MAJOR", 11000), (5, "r", "CRITICAL", 20000), (6, "r", "CLEAR", 23000)]
    alarms = spark.createDataFrame([(n, r, s, 1, None, t) for n, r, s, t in rows],
                                   "event_number long, resource_id string, severity string, "
                                   "probable_cause int, specific_problem string, event_time long")
    got = sorted((r.event_number, r.status, r.clear_event_number)
                 for r in detect_clear_or_timeout(alarms).collect())
    assert got == [(1, "match", 2), (5, "timeout", None)]


def test_rule_periods_roll_up_minutes(spark):
    minute = dt.datetime(2025, 9, 1)
    matches = spark.createDataFrame(
        [(1, ["list"], minute, 30.0, 1, [60, 120]),
         (1, ["list"], minute, 70.0, 0, [60, 120]),
         (1, ["list"], minute + dt.timedelta(minutes=1), 0.0, 1, [60, 120])],
        "rule_id int, dims array<string>, minute timestamp, rt double, success int, periods array<long>")
    rolled = metrics.period_rollup(metrics.minute_totals(matches))
    got = sorted((r.window_end.minute, r.period, r.rt, r["count"], r.success_count) for r in rolled.collect())
    assert got == [(1, 60, 100.0, 2, 1), (1, 120, 100.0, 2, 1), (2, 60, 0.0, 1, 1), (2, 120, 100.0, 3, 2),
                   (3, 120, 0.0, 1, 1)]


def test_reading_validation_and_rate(spark):
    lines = spark.createDataFrame(
        [(1, "1756900800,f1,m1,11.5,30.25,6.5,820"), (2, "0,f1,m1,11.5,30.25,6.5,820"),
         (3, "1756900800,,m1,11.5,30.25,6.5,820")], "line_id long, line string")
    errors = {(r.line_id, r.error) for r in parse_readings(lines).collect()}
    assert {e for i, e in errors if i == 1} == {None}
    assert {e for i, e in errors if i == 2} == {"timestamp"}
    assert {e for i, e in errors if i == 3} == {"tags"}
    points = spark.createDataFrame([("power", "f1", "m1", 100, 1, 10.0), ("power", "f1", "m1", 110, 2, 40.0)],
                                   "metric string, fan_number string, model string, timestamp long, "
                                   "line_id long, value double")
    assert [r.rate for r in series_rate(points).collect()] == [3.0]


def test_scaling_function_and_strict_table(spark):
    name = register_scale_function(spark, 3)
    assert spark.sql(f"SELECT {name}(7) AS v").first().v == 21.0
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    messages = spark.createDataFrame([('{"id": 5, "name": "ada", "age": 4}',)], "value string")
    table = decode_json(messages, schema, fail_on_missing=True)
    assert table.select(F.call_function(name, F.col("age")).alias("v")).first().v == 12.0
    broken = spark.createDataFrame([('{"id": 5, "name": "ada"}',)], "value string")
    with pytest.raises(Exception, match="age"):
        decode_json(broken, schema, fail_on_missing=True).collect()


def test_change_and_details_per_window(spark):
    from eventide.operators.windows import window_details

    t0 = dt.datetime(2025, 9, 1)
    edits = spark.createDataFrame([("uma", t0, 1, 12), ("uma", t0 + dt.timedelta(seconds=4), 2, -3),
                                   ("uma", t0 + dt.timedelta(seconds=5), 3, 6)],
                                  "user string, ts timestamp, seq long, byte_diff int")
    out = window_details(edits, ["user"], "ts", 5, ["ts", "seq"], "byte_diff",
                         sums={"total": F.sum("byte_diff")})
    got = sorted((r.window_start.second, r.event_count, r.total, r.details) for r in out.collect())
    assert got == [(0, 2, 9, "Details : 12 -3"), (5, 1, 6, "Details : 6")]


def test_iterate_until_not_positive(spark):
    from eventide.operators.iterate import iterate_until

    values = spark.createDataFrame([(7,), (3,), (-2,)], "id long").withColumnRenamed("id", "value")
    out = iterate_until(values, lambda df: df.withColumn("value", F.col("value") - 2), F.col("value") > 0)
    got = sorted(r.value for r in out.collect())
    assert got == [-4, -1, -1]


def test_delimited_export_format_and_round_trip(spark, tmp_path):
    import glob

    from eventide.sources.files import write_delimited

    schema = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("amount", T.LongType()),
                           T.StructField("order_time", T.TimestampType())])
    rows = [(f"o{i}", i, dt.datetime(2025, 9, 1, 0, 0, i, 123456)) for i in range(40)] + [("o-null", None, None)]
    df = spark.createDataFrame(rows, schema)
    target = str(tmp_path / "export")
    write_delimited(df, target)
    records = []
    for path in sorted(glob.glob(f"{target}/part-*")):
        text = open(path, encoding="utf-8").read()
        parts = [p for p in text.split("$") if p != ""]
        if not parts:
            continue
        assert parts[0] == "order_id#amount#order_time"
        records.append(parts[1:])
    comments = [(i, len(body)) for body in records for i, r in enumerate(body) if r.startswith("%")]
    assert len(comments) == 1
    position, size = comments[0]
    assert 0 < position < size - 1
    flat = [r for body in records for r in body if not r.startswith("%")]
    assert "o-null##" in flat and "o1#1#2025-09-01T00:00:01.123456Z" in flat
    back = read_delimited(spark, target, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
