"""Clickstream jobs over ``user_behavior``: hot items, funnels, sessions.

The clickstream is heavily skewed (one item can hold a large share of all
rows), so every job here aggregates before it shuffles: counts are partial
aggregates, sliding windows are built from per-slot totals, and rankings keep
only their top rows per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import sinks
from eventide.functions.time import floor_ts, seconds_to_ts
from eventide.operators import ordered
from eventide.operators.ranking import top_n, top_n_per_group
from eventide.operators.windows import sliding_window
from eventide.sources.tables import read_clickstream

VIEW, CART, FAV, BUY = "pv", "cart", "fav", "buy"


def views(clicks: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly 'pv', with ``event_time``."""
    return (clicks.where(F.col("behavior") == VIEW)
                  .withColumn("event_time", seconds_to_ts("ts")))


def window_top_n(clicks: DataFrame, key: str, n: int = 3, size_seconds: int = 3600,
                 slide_seconds: int = 300) -> DataFrame:
    """The ``n`` most viewed ``key`` values of every sliding window."""
    counts = sliding_window(views(clicks), [key], "event_time", size_seconds,
                            slide_seconds, {"view_count": ("count", None)})
    ranked = top_n_per_group(counts, ["window_end"],
                             [F.col("view_count").desc(), F.col(key).asc()], n)
    return ranked.select("window_end", "rank", key, "view_count")


def compute_hot_items(clicks: DataFrame, n: int = 3, size_seconds: int = 3600,
                      slide_seconds: int = 300) -> DataFrame:
    """Top ``n`` items by views per 60-minute window sliding by 5 minutes."""
    return window_top_n(clicks, "item_id", n, size_seconds, slide_seconds)


def hot_items(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Hot items over the whole clickstream, published as table ``hot_items``."""
    ranking = compute_hot_items(read_clickstream(spark, data_dir))
    return sinks.publish_and_read(ranking, spark, "hot_items", out_root)


def hot_categories_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 categories by views per 60-minute window sliding by 5 minutes."""
    return window_top_n(read_clickstream(spark, data_dir), "category_id")


def top_items_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every category."""
    counts = (read_clickstream(spark, data_dir).where(F.col("behavior") == VIEW)
              .groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("view_count")))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("category_id", "rank", "item_id", "view_count")


def top_two_categories_by_buys(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` categories with the most purchases."""
    counts = (read_clickstream(spark, data_dir).where(F.col("behavior") == BUY)
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("buy_count")))
    ranked = top_n(counts, [F.col("buy_count").desc(), F.col("category_id").asc()], n)
    return ranked.select("rank", "category_id", "buy_count")


def item_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, favourites, buys, distinct buyers and buy rate per item."""
    b = F.col("behavior")
    per_item = (read_clickstream(spark, data_dir).groupBy("item_id").agg(
        F.count_if(b == VIEW).alias("views"),
        F.count_if(b == CART).alias("carts"),
        F.count_if(b == FAV).alias("favs"),
        F.count_if(b == BUY).alias("buys"),
        F.count_distinct(F.when(b == BUY, F.col("user_id"))).alias("distinct_buyers")))
    return per_item.withColumn(
        "buy_rate", F.when(F.col("views") > 0, F.col("buys") / F.col("views")))


def item_unique_viewers_approx(spark: SparkSession, data_dir: str,
                               relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per item.

    Sketches merge map-side, so a hot item costs one small sketch per task
    rather than a shuffle of its viewers.
    """
    return (read_clickstream(spark, data_dir).where(F.col("behavior") == VIEW)
            .groupBy("item_id")
            .agg(F.approx_count_distinct("user_id", relative_error).alias("viewers")))


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 30,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per user: a new session starts after more than ``gap_seconds``
    without events, so events exactly ``gap_seconds`` apart share one.

    Sessions are numbered over a user's distinct event seconds with the
    bucketed gap-session operator, which splits each user by hour, so a user
    holding a large share of the clickstream still spreads over many tasks
    and no bucket holds more than an hour of seconds. Rows are then joined
    to their session on (user, second) and summed with partial aggregation.
    """
    clicks = read_clickstream(spark, data_dir)
    hour = F.floor(F.col("ts") / F.lit(bucket_seconds))
    instants = clicks.select("user_id", "ts").distinct()
    numbered = ordered.gap_sessions(instants, ["user_id"], hour, "ts", gap_seconds, "session_no")
    sessions = clicks.join(numbered, on=["user_id", "ts"])
    return (sessions.groupBy("user_id", "session_no")
            .agg(seconds_to_ts(F.min("ts")).alias("session_start"),
                 seconds_to_ts(F.max("ts")).alias("session_end"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("item_id").alias("distinct_items"))
            .drop("session_no"))


def hourly_item_views_early(spark: SparkSession, data_dir: str, every: int = 11,
                            window_seconds: int = 3600) -> DataFrame:
    """Running view counts per item and hour, fired every ``every`` views and at the end.

    The running count at each firing is a multiple of ``every``, so the
    firings follow from the window total alone: no row order is needed. The
    firings of a window are generated in chunks of at most ``chunk`` values,
    so even a window with a very large total never builds one huge array.
    """
    chunk = 4096
    totals = (views(read_clickstream(spark, data_dir))
              .groupBy("item_id", floor_ts("event_time", window_seconds).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("total")))
    fires = F.col("total") / F.lit(every)
    early = (totals.where(F.col("total") >= every)
             .withColumn("_n", F.floor(fires).cast("long"))
             .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"),
                                                    F.floor((F.col("_n") - 1) / chunk).cast("long"))))
             .withColumn("_k", F.explode(F.sequence(
                 F.col("_c") * chunk + 1,
                 F.least(F.col("_n"), (F.col("_c") + 1) * chunk))))
             .select("item_id", "window_start",
                     (F.col("_k") * F.lit(every)).alias("view_count"),
                     F.lit(False).alias("is_final")))
    final = totals.select("item_id", "window_start", F.col("total").alias("view_count"),
                          F.lit(True).alias("is_final"))
    return early.unionByName(final)


__all__ = [
    "compute_hot_items", "hot_items", "hot_categories_hourly", "top_items_per_category",
    "top_two_categories_by_buys", "item_funnel_counts", "item_unique_viewers_approx",
    "user_sessions", "hourly_item_views_early",
]
