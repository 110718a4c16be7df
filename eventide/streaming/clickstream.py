"""Clickstream streams: hot items per sliding window, user sessions, and early view counts.

Each window's top items, and each session, are emitted once, when the
watermark has passed them. View counts of an hour also appear while it is open.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide import sinks
from eventide.functions.time import MICROS, floor_ts, seconds_to_ts
from eventide.operators.ranking import top_n_per_group
from eventide.session import ship_python_code
from eventide.sources.tables import CLICKSTREAM_SCHEMA
from eventide.streaming.common import landing_stream, on_time, run, start, watermarked

RANKING_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("view_count", T.LongType()),
])


def _counted_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Views per item and window of one partition, with the latest view's time."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["item_id", "start_us"]).aggregate([("latest", "count"), ("latest", "max")])
        yield from counts.select(["item_id", "start_us", "latest_count", "latest_max"]).rename_columns(
            ["item_id", "start_us", "views", "latest"]).combine_chunks().to_batches()


def _window_leaders(n: int, size_us: int, slide_us: int) -> Callable:
    """Keeps a group of items' views per slot, and passes on their first ``n`` of each window that the watermark has passed."""
    def run_group(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        watermark_us = state.getCurrentWatermarkMs() * 1000
        until_us, parts = -1, []
        if state.exists:
            until_us, stored = pickle.loads(state.get[0])
            parts.append(stored)
        if not state.hasTimedOut:
            # Views of no known item are a group of their own.
            parts.extend(frame[["start_us", "item_id", "views"]].fillna({"item_id": 0}).astype("int64") for frame in frames)
        slots = pd.concat(parts).groupby(["start_us", "item_id"], as_index=False)["views"].sum()
        starts, views = slots["start_us"].to_numpy(), slots["views"].to_numpy()
        items, item = np.unique(slots["item_id"].to_numpy(), return_inverse=True)
        ends = np.unique(np.unique(starts)[:, None] + np.arange(slide_us, size_us + 1, slide_us))

        # Slots enter and leave the totals as the window slides over them.
        totals, entered, left, leaders = np.zeros(len(items), "int64"), 0, 0, []
        for end in ends[(ends > until_us) & (ends <= watermark_us)]:
            enter, leave = np.searchsorted(starts, [end, end - size_us])
            np.add.at(totals, item[entered:enter], views[entered:enter])
            np.subtract.at(totals, item[left:leave], views[left:leave])
            entered, left = enter, leave
            least = np.partition(totals, -n)[-n] if len(totals) > n else 1
            seen = np.flatnonzero(totals >= max(least, 1))
            first = seen[np.argsort(-totals[seen], kind="stable")[:n]]
            leaders.append((np.full(len(first), end), items[first], totals[first]))

        waiting = slots[starts + size_us > watermark_us]
        if len(waiting):
            state.update((pickle.dumps((watermark_us, waiting)),))
            state.setTimeoutTimestamp(int(ends[ends > watermark_us][0]) // 1000 - 1)
        elif state.exists:
            state.remove()
        if leaders:
            found = pd.DataFrame(dict(zip(("end_us", "item_id", "view_count"), map(np.concatenate, zip(*leaders)))))
            yield found if key[0] is not None else found.assign(item_id=None)

    return run_group


def closed_window_leaders(clicks: DataFrame, n: int, delay_seconds: int = 0, size_seconds: int = 3600,
                          slide_seconds: int = 300, groups: int = 128) -> DataFrame:
    """The most viewed items of each sliding window, emitted once the watermark passes the window.

    Items are hashed into ``groups``; each emits its own first ``n``, among which are those of
    the window. Views are first counted per item and slide-sized slot, and a group keeps
    the counts of its items in one state entry, so no count is copied into the windows around it.
    """
    ship_python_code()
    views = (clicks.where(F.col("behavior") == "pv").withColumn("latest", seconds_to_ts("ts")).where(F.col("latest").isNotNull())
             .select("item_id", F.unix_micros(floor_ts("latest", slide_seconds)).alias("start_us"), "latest"))
    # Windows end where slots do, so the watermark can follow the slots' ends.
    slots = (views.mapInArrow(_counted_in_part, "item_id long, start_us long, views long, latest timestamp")
             .select("item_id", "start_us", "views", F.timestamp_micros(F.col("start_us") + slide_seconds * MICROS).alias("slot_end"))
             .withWatermark("slot_end", f"{delay_seconds + slide_seconds} seconds"))
    leaders = (slots.withColumn("items", F.when(F.col("item_id").isNotNull(), F.pmod(F.xxhash64("item_id"), F.lit(groups))))
               .groupBy("items")
               .applyInPandasWithState(_window_leaders(n, size_seconds * MICROS, slide_seconds * MICROS),
                                       "end_us long, item_id long, view_count long", "slots binary",
                                       "append", GroupStateTimeout.EventTimeTimeout))
    return leaders.select(F.timestamp_micros("end_us").alias("window_end"), "item_id", "view_count")


def hot_items_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                     delay_seconds: int = 0, n: int = 3, files_per_batch: int | None = None) -> None:
    """Run the hot-items stream over the files in ``landing`` until it has read them all.

    Closed windows are ranked per micro-batch (all groups of items close a
    window in the same batch) and appended under ``out_root``; rerunning with the same
    ``checkpoint`` resumes where the last run stopped.
    """
    clicks = landing_stream(spark, landing, CLICKSTREAM_SCHEMA, files_per_batch=files_per_batch)
    leaders = closed_window_leaders(clicks, n, delay_seconds)

    def rank_closed(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(batch, ["window_end"],
                                 [F.col("view_count").desc(), F.col("item_id").asc()], n)
        sinks.write_batch_output(ranked.select(*RANKING_SCHEMA.fieldNames()), out_root, batch_id)

    query = (leaders.writeStream.outputMode("append").foreachBatch(rank_closed)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run(query)


def read_hot_items(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batch_outputs(spark, out_root, RANKING_SCHEMA)


SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("distinct_items", T.LongType()),
])


def _joined(users: np.ndarray, starts: np.ndarray, ends: np.ndarray, clicks: np.ndarray, owners: np.ndarray, items: np.ndarray,
            gap: int) -> tuple[np.ndarray, ...]:
    """Join each user's spans of activity that overlap or lie at most ``gap`` seconds apart.

    ``items`` are the items clicked, and ``owners`` the spans they belong to. The result has the
    same form, by user and time, with each item once per span.
    """
    order = np.lexsort((starts, users))
    users, starts, ends, clicks = users[order], starts[order], ends[order], clicks[order]
    latest = pd.Series(ends).groupby(users, sort=False).cummax().to_numpy()
    opens = np.ones(len(users), bool)
    opens[1:] = (users[1:] != users[:-1]) | (starts[1:] - latest[:-1] > gap)
    first = np.flatnonzero(opens)
    joined = np.empty(len(users), "int64")
    joined[order] = np.cumsum(opens) - 1

    owners = joined[owners]
    order = np.lexsort((items, owners))
    owners, items = owners[order], items[order]
    new = np.ones(len(items), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (items[1:] != items[:-1])
    if len(first):
        ends, clicks = np.maximum.reduceat(ends, first), np.add.reduceat(clicks, first)
    return users[first], starts[first], ends, clicks, owners[new], items[new]


def _packed(owners: np.ndarray, items: np.ndarray, spans: int) -> pa.Array:
    """The items of each span as one binary value."""
    offsets = np.searchsorted(owners, np.arange(spans + 1)) * items.itemsize
    return pa.Array.from_buffers(pa.binary(), spans, [None, pa.py_buffer(offsets.astype("int32")), pa.py_buffer(items)])


SPAN_SCHEMA = "user_id long, start long, end long, clicks long, items binary"


def _spans_in_part(gap: int, rows: int = 1_000_000) -> Callable:
    """Joins the clicks of one partition into spans of activity, at most ``rows`` clicks at a time."""
    def spans(clicks: pa.Table) -> Iterator[pa.RecordBatch]:
        for known in (True, False):
            part = clicks.filter(clicks["user_id"].is_valid() if known else clicks["user_id"].is_null())
            if not part.num_rows:
                continue
            user, ts = part["user_id"].fill_null(0).to_numpy(), part["ts"].to_numpy()
            clicked = np.flatnonzero(part["item_id"].is_valid().to_numpy())
            users, starts, ends, counts, owners, items = _joined(
                user, ts, ts, np.ones(len(ts), "int64"), clicked, part["item_id"].drop_null().to_numpy(), gap)
            yield pa.record_batch({"user_id": pa.array(users, mask=np.full(len(users), not known)), "start": starts, "end": ends,
                                   "clicks": counts, "items": _packed(owners, items, len(users))})

    def run_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from spans(pa.Table.from_batches(waiting))
                waiting, n = [], 0
        if n:
            yield from spans(pa.Table.from_batches(waiting))

    return run_part


def _closed_sessions(gap: int) -> Callable:
    """Keeps the open sessions of a group of users, and passes on those that the watermark has passed."""
    def run_group(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        watermark_ms = state.getCurrentWatermarkMs()
        parts = [pickle.loads(state.get[0])] if state.exists else []
        if not state.hasTimedOut:
            for frame in frames:
                items = np.frombuffer(b"".join(frame["items"]), "int64")
                owners = np.repeat(np.arange(len(frame)), frame["items"].str.len() // items.itemsize)
                # Clicks of no known user are a group of their own.
                parts.append((*(frame[c].fillna(0).to_numpy("int64") for c in ("user_id", "start", "end", "clicks")), owners, items))
        before = np.cumsum([0, *(len(part[0]) for part in parts)])
        parts = [(*part[:4], part[4] + n, part[5]) for part, n in zip(parts, before)]
        users, starts, ends, clicks, owners, items = _joined(*map(np.concatenate, zip(*parts)), gap)

        closes_ms = (ends + gap) * 1000
        closed = closes_ms <= watermark_ms
        if closed.all():
            if state.exists:
                state.remove()
        else:
            still = ~closed[owners]
            place = np.cumsum(~closed) - 1
            state.update((pickle.dumps((*(a[~closed] for a in (users, starts, ends, clicks)), place[owners[still]], items[still])),))
            state.setTimeoutTimestamp(int(closes_ms[~closed].min()) - 1)
        if closed.any():
            found = pd.DataFrame({"user_id": users, "start": starts, "end": ends, "event_count": clicks,
                                  "distinct_items": np.bincount(owners, minlength=len(users))})[closed]
            yield found.assign(user_id=None) if pd.isna(key[0]) else found

    return run_group


def user_sessions_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                         gap_seconds: int = 30, delay_seconds: int = 0,
                         files_per_batch: int | None = None, groups: int = 128) -> None:
    """Append each user's sessions (closed by more than ``gap_seconds`` without
    events) once the watermark passes the session's last event plus the gap.

    Events exactly ``gap_seconds`` apart share a session, as in the batch job.
    Each partition of a micro-batch joins its clicks into spans first, so a very active
    user's rows do not all travel to one task. Users are hashed into ``groups``, each with
    one state entry for the open sessions of all its users.
    """
    ship_python_code()
    clicks = (landing_stream(spark, landing, CLICKSTREAM_SCHEMA, files_per_batch=files_per_batch)
              .where(seconds_to_ts("ts").isNotNull()).select("user_id", "item_id", "ts"))
    # Spans end a gap after their last click, so the watermark can follow their ends.
    spans = (clicks.mapInArrow(_spans_in_part(gap_seconds), SPAN_SCHEMA)
             .withColumn("closes", seconds_to_ts(F.col("end") + gap_seconds))
             .withWatermark("closes", f"{delay_seconds + gap_seconds} seconds")
             .withColumn("users", F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(groups)))))
    sessions = spans.groupBy("users").applyInPandasWithState(
        _closed_sessions(gap_seconds), "user_id long, start long, end long, event_count long, distinct_items long", "sessions binary",
        "append", GroupStateTimeout.EventTimeTimeout)
    query = (sessions.select("user_id", seconds_to_ts("start").alias("session_start"), seconds_to_ts("end").alias("session_end"),
                             "event_count", "distinct_items").writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", checkpoint).option("path", out_path)
             .trigger(availableNow=True).start())
    run(query)


def read_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(SESSION_SCHEMA).parquet(out_path).select(*SESSION_SCHEMA.fieldNames())


EARLY_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("view_count", T.LongType()), T.StructField("is_final", T.BooleanType()),
])


def _early_counts(every_views: int, window_seconds: int) -> Callable:
    """Passes on each item's count at each multiple of ``every_views``, and once more when its hour ends."""
    def run_hour(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        def items_of(index: pd.Index) -> pd.Index | None:
            return None if key[0] is None else index

        counted = pd.Series(dtype="int64")
        if state.exists:
            items, counts = (np.frombuffer(stored, "int64") for stored in state.get)
            counted = pd.Series(counts, items)
        ended = state.hasTimedOut
        if not ended:
            # Views of no known item are a group of their own.
            new = pd.concat([frame.groupby(frame["item_id"].fillna(0).astype("int64"))["views"].sum() for frame in frames]).groupby(level=0).sum()
            before = counted.reindex(new.index, fill_value=0)
            passed = new.add(before) // every_views - before // every_views
            nth = np.arange(passed.sum()) - np.repeat(passed.cumsum() - passed, passed).to_numpy() + 1
            reached = (np.repeat(before // every_views, passed).to_numpy() + nth) * every_views
            if len(reached):
                yield pd.DataFrame({"item_id": items_of(np.repeat(new.index, passed)), "start_us": key[1], "view_count": reached, "is_final": False})
            counted = counted.add(new, fill_value=0).astype("int64")
            end_ms = int(key[1]) // 1000 + window_seconds * 1000
            # Clicks that were on time for the micro-batch before can belong to an hour that ends with this one.
            ended = end_ms <= state.getCurrentWatermarkMs()
        if ended:
            if state.exists:
                state.remove()
            yield pd.DataFrame({"item_id": items_of(counted.index), "start_us": key[1], "view_count": counted.to_numpy(), "is_final": True})
        else:
            state.update((counted.index.to_numpy("int64").tobytes(), counted.to_numpy().tobytes()))
            state.setTimeoutTimestamp(end_ms)

    return run_hour


def hourly_item_views_early_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, marks: str | None = None,
                                   every_views: int = 11, window_seconds: int = 3600, delay_seconds: int = 3 * 3600,
                                   every: str | None = None, files_per_batch: int | None = None, groups: int = 32) -> StreamingQuery:
    """Running view counts per item and hour, appended at every ``every_views``-th view and when the hour ends.

    An hour ends once the watermark, ``delay_seconds`` behind the latest click, passes it. Each
    partition of a micro-batch counts its views first, so a much viewed item sends few rows to its state.
    An hour's items are hashed into ``groups``, each counted in one piece.
    """
    ship_python_code()
    clicks = landing_stream(spark, landing, CLICKSTREAM_SCHEMA, files_per_batch=files_per_batch)
    views = (clicks.where(F.col("behavior") == "pv").withColumn("latest", seconds_to_ts("ts"))
             .select("item_id", F.unix_micros(floor_ts("latest", window_seconds)).alias("start_us"), "latest"))
    parts = views.mapInArrow(_counted_in_part, "item_id long, start_us long, views long, latest timestamp")
    counts = (watermarked(parts, "latest", on_time(delay_seconds), marks)
              .withColumn("items", F.when(F.col("item_id").isNotNull(), F.pmod(F.xxhash64("item_id"), F.lit(groups))))
              .groupBy("items", "start_us")
              .applyInPandasWithState(_early_counts(every_views, window_seconds),
                                      "item_id long, start_us long, view_count long, is_final boolean", "items binary, counts binary",
                                      "append", GroupStateTimeout.EventTimeTimeout))
    rows = counts.select("item_id", F.timestamp_micros("start_us").alias("window_start"), "view_count", "is_final")
    return start(rows.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint, every)
