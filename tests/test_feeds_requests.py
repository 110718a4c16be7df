"""Strict feeds, SQL jobs, value loops, reconciliation and metric requests. Rows given here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.iterate import iterate_values
from eventide.operators.timeseries import Subquery, answer_request
from eventide.plans import feeds, orders, telemetry, traces

EXACT = {"payment_reconciliation": orders.payment_reconciliation, "iterate_until": orders.amounts_counted_down,
         "unanswered_calls_hourly": traces.unanswered_calls_hourly, "metric_request": telemetry.metric_request,
         "strict_json_table": feeds.strict_json_table, "sql_insert_job": feeds.sql_insert_job}
GOOD = '{"id": 1004, "name": " Ann ", "age": 2, "logTime": "2025-09-01T08:00:00+08:00", "more": 1}'


def _feed(spark, folder, *values):
    rows = [(i, value) for i, value in enumerate(values)]
    messages = spark.createDataFrame(rows, "record_id long, value string").withColumn("arrival_time", F.current_timestamp())
    messages.write.parquet(f"{folder}/profile_messages.parquet")
    return str(folder)


@pytest.mark.parametrize("fault, message", [
    ('{"id": 1, "name": "a", "age": 2}', "lacks declared fields: logTime"), ("[1]", "not a JSON object"),
    (GOOD + " x", "not a JSON object"), (None, "not a JSON object")])
def test_a_faulty_message_stops_table_and_job(spark, tmp_path, fault, message):
    data_dir = _feed(spark, tmp_path, GOOD, fault)
    with pytest.raises(Exception, match=message):
        feeds.strict_json_table(spark, data_dir)
    target = f"{tmp_path}/target"
    with pytest.raises(Exception, match=message):
        feeds.sql_insert_job(spark, data_dir, target_folder=target)
    assert spark.read.schema("id long").parquet(target).count() == 0
    assert feeds.decode_profiles(spark.read.parquet(f"{data_dir}/profile_messages.parquet"), strict=False).count() == 2


def test_sql_job_appends_to_its_target(spark, tmp_path):
    data_dir, target = _feed(spark, tmp_path, GOOD, GOOD.replace("2,", "null,")), f"{tmp_path}/target"
    feeds.sql_insert_job(spark, data_dir, target_folder=target)
    found = feeds.sql_insert_job(spark, data_dir, "INSERT INTO target SELECT 7, upper(name), NULL FROM source",
                                 target_folder=target).collect()
    assert sorted(map(tuple, found), key=repr) == [(1004, " Ann ", 62.0), (1004, " Ann ", None), (7, " ANN ", None), (7, " ANN ", None)]


def test_values_loop_by_any_step(spark):
    values = spark.createDataFrame([(7,), (7,), (0,), (None,)], "v long")
    out = values.select("v", iterate_values(F.col("v"), lambda v: v - 3, lambda v: v > 0).alias("l")).select("v", "l.*")
    assert sorted(map(tuple, out.collect()), key=repr) == [(0, -3, 1), (7, -2, 3), (7, -2, 3), (None, None, 0)]


def test_requests_take_any_tag_and_need_a_start(spark):
    rows = [("m", t, v, {"site": s}) for t, v, s in [(0, 1.0, "a.1"), (5, 3.0, "a.1"), (5, 4.0, "ab1"), (60, 9.0, "a.1")]]
    points = spark.createDataFrame(rows, "metric string, timestamp long, value double, tags map<string,string>")
    points = points.withColumn("event_time", F.timestamp_seconds("timestamp"))
    asked = [Subquery("m", 60, "avg", "sum"), Subquery("m", 60, "max", "max", {"site": "a.*"}, ["site"]),
             Subquery("m", 60, "count", "sum", {"site": "regexp(a.)"})]
    found = answer_request(points, asked, 0, 59).select("subquery", "group_values", "value", "series_count").collect()
    assert sorted(map(tuple, found)) == [(0, [], 6.0, 2), (1, ["a.1"], 3.0, 1)]
    for bad in ([], 0), (asked, None):
        with pytest.raises(ValueError):
            answer_request(points, *bad)
