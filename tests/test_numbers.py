"""Numbers in text, and logs that carry no more than a metric needs. Rows are made up for the tests."""

import datetime as dt

import pytest

from eventide.functions.numbers import to_number
from eventide.sources.logs import ok_logs


@pytest.mark.parametrize("text,expected", [("7", 7.0), (" -2.5e1\t", -25.0), (".5", 0.5), ("7d", None), ("NaN", None),
                                           ("Infinity", None), ("1e999", None), ("", None), (None, None)])
def test_only_finite_decimals_are_numbers(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_number(df.t)).first()[0] == expected


def test_metrics_need_only_content_and_time(spark):
    value = '{"dateTime": "2025-09-01T00:00:00.000Z", "content": {"rt": "5"}}'
    raw = spark.createDataFrame([(1, dt.datetime(2025, 9, 1), value)], "msg_offset long, recv_time timestamp, value string")
    assert ok_logs(raw).count() == 0
    assert ok_logs(raw, labelled=False).count() == 1
