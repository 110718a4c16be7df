"""Clickstream jobs against their plain-SQL statements and hand-built cases."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream, reference_sql
from eventide.operators.windows import sliding_window
from tests.helpers import assert_same, duck

EXACT = ["hot_items", "hot_categories_hourly", "top_items_per_category",
         "top_two_categories_by_buys", "item_funnel_counts", "user_sessions",
         "hourly_item_views_early"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    df = getattr(clickstream, name)(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql(name))


def test_unique_viewers_within_error(spark, sf01):
    got = {r.item_id: r.viewers for r in
           clickstream.item_unique_viewers_approx(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT item_id, count(DISTINCT user_id) FROM user_behavior "
        "WHERE behavior = 'pv' GROUP BY item_id").fetchall())
    assert got.keys() == exact.keys()
    for item, n in exact.items():
        assert abs(got[item] - n) <= max(0.05 * n, 2), (item, got[item], n)


def test_sliding_window_edges(spark):
    # One view at the very start of a 5-minute slot lies in 12 windows;
    # the window ending exactly at its time does not hold it.
    df = spark.createDataFrame([(1, 3600)], "k int, ts long").withColumn(
        "t", F.timestamp_seconds("ts"))
    out = sliding_window(df, ["k"], "t", 3600, 300, {"n": ("count", None)})
    ends = sorted(r.window_end.timestamp() for r in out.collect())
    assert ends == [3600 + 300 * j for j in range(1, 13)]


def test_session_gap_boundary(spark, tmp_path):
    rows = [(1, 10, 1, "pv", 0), (1, 11, 1, "pv", 30), (1, 10, 1, "pv", 61),
            (2, 10, 1, None, 5)]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long") \
        .write.parquet(str(tmp_path / "user_behavior.parquet"))
    out = clickstream.user_sessions(spark, str(tmp_path)).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.event_count, r.distinct_items) for r in out] == [(1, 2, 2), (1, 1, 1), (2, 1, 1)]
    assert out[0].session_end.timestamp() == 30


def test_windows_are_spread_over_more_tasks_than_slots(spark):
    df = spark.createDataFrame([(1, 0)], "k long, s long").withColumn("t", F.timestamp_seconds("s"))
    counts = sliding_window(df, ["k"], "t", 3600, 300, {"n": ("count", None)})
    tasks = 12 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {tasks})" in counts._jdf.queryExecution().executedPlan().toString()
