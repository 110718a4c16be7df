"""Alarm, intrusion, order and document jobs against their plain-SQL statements."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import alerts, documents, extensions, orders
from eventide.sources.logs import ok_logs

EXACT = [(alerts, "alarm_clear_or_timeout"), (alerts, "decode_netsec_messages"),
         (alerts, "scan_then_callback"), (alerts, "millis_remainder_stamp"),
         (orders, "order_payment_matches"), (orders, "payment_delay_stats"),
         (orders, "orders_in_base_currency"), (orders, "order_amount_scaled"),
         (orders, "hash_delimited_roundtrip"), (documents, "word_count"), (documents, "rare_words"),
         (documents, "split_words_with_length")]


def test_scaling_function_is_callable_from_sql(spark, sf001):
    orders.order_amount_scaled(spark, sf001, factor=31)
    spark.read.parquet(f"{sf001}/shop_orders.parquet").createOrReplaceTempView("orders_for_sql")
    via_sql = spark.sql("SELECT order_id, amount, scale_amount(amount) AS scaled_amount FROM orders_for_sql")
    via_df = orders.order_amount_scaled(spark, sf001, factor=31)
    assert sorted(via_sql.collect()) == sorted(via_df.collect())


def test_clear_or_timeout_cases(spark):
    rows = [(1, "r", "CRITICAL", 0), (2, "r", "CLEAR", 2000), (3, "r", "CRITICAL", 10000),
            (4, "r", "MAJOR", 11000), (5, "r", "CRITICAL", 20000), (6, "r", "CLEAR", 23000)]
    alarms = spark.createDataFrame(rows, "event_number long, resource_id string, severity string, event_time long")
    out = {r.event_number: (r.status, r.clear_event_number)
           for r in alerts.detect_clear_or_timeout(alarms).collect()}
    assert out == {1: ("match", 2), 5: ("timeout", None)}


def test_scan_then_callback_case(spark):
    import datetime as dt
    t = [dt.datetime(2025, 9, 1, 0, 0, s) for s in range(5)]
    rows = [(1, 41472, "A", "V", t[1]), (2, 41472, "B", "V", t[2]), (3, 41533, "V", "C", t[3]),
            (4, 41533, "V", "C", t[4])]
    msgs = spark.createDataFrame(rows, "msg_offset long, rule_id long, sip string, dip string, event_time timestamp")
    out = alerts.detect_scan_then_callback(msgs).collect()
    assert [(r.host, r.start_time, r.end_time, r.scan_sip, r.callback_dip, r.scans) for r in out] == [
        ("V", t[1], t[3], "A", "C", 2)]


def test_custom_aggregations_match_builtins(spark, sf001):
    out = extensions.custom_window_function(spark, sf001)
    clicks = spark.read.parquet(f"{sf001}/user_behavior.parquet")
    expect = (clicks.groupBy(F.coalesce("behavior", F.lit("")).alias("group"),
                             F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("events"), F.timestamp_seconds(F.min("ts")).alias("first_time"),
                   F.timestamp_seconds(F.max("ts")).alias("last_time")))
    got = out.where("input = 'user_behavior'").drop("input")
    assert sorted(got.collect()) == sorted(expect.select(*got.columns).collect())
    logs = ok_logs(spark.read.parquet(f"{sf001}/log_messages.parquet"))
    expect_logs = (logs.groupBy(F.col("source").alias("group"),
                                F.window("event_time", "1 hour")["start"].alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_time"),
                        F.max("event_time").alias("last_time")))
    got_logs = out.where("input = 'log_messages'").drop("input")
    assert sorted(got_logs.collect()) == sorted(expect_logs.select(*got_logs.columns).collect())


def test_row_and_frame_accumulators_agree(spark, odd):
    import dataclasses

    from eventide.operators.custom import accumulate

    clicks = spark.read.parquet(f"{odd}/user_behavior.parquet").select(
        F.col("behavior").alias("group"), (F.col("ts") * 1_000_000).alias("t"))
    by_frame = accumulate(clicks, ["group"], extensions.SPAN, ["t"], out="span")
    by_row = accumulate(clicks, ["group"], dataclasses.replace(extensions.SPAN, add_frame=None),
                        ["t"], out="span")
    assert sorted(by_frame.collect(), key=str) == sorted(by_row.collect(), key=str)
    assert by_frame.where(F.col("group").isNull()).count() == 1
