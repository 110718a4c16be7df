"""User accumulators and window functions over tumbling windows of a stream.

Each micro-batch folds its rows into one partial state per input partition,
key and window (the map-side half of ``eventide.operators.custom.accumulate``),
so a busy key sends a few small states, not its rows, through the shuffle.
Keyed state then merges those partial states per key and window and emits
the finished value once, when the watermark passes the window's end.

A window function sees all rows of its window. They wait in a list state, to which each
micro-batch only appends, and go to the function when the window closes.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.operators.custom import Accumulator, dump_state, partial_states
from eventide.session import ship_python_code


def accumulate_windows_stream(df: DataFrame, keys: Sequence[str], ts: str, window_seconds: int,
                              acc: Accumulator, value_cols: Sequence[str], delay_seconds: int = 0,
                              out: str = "value") -> DataFrame:
    """Per key and tumbling window of ``ts``: the accumulator's finished value.

    Returns ``keys``, ``window_start``, ``window_end`` and ``out``, appended
    once per window. The watermark is kept on the window starts the stream
    has seen, ``delay_seconds`` plus one window behind the newest: a row that
    is on time for ``delay_seconds`` on ``ts`` lies in a window starting at
    or after it, and a window closes no earlier than a watermark on the event
    times would close it. Partial states for a window the watermark has
    already closed are late and dropped.
    """
    ship_python_code()
    keys = list(keys)
    window = F.window(ts, f"{window_seconds} seconds")
    framed = df.select(*keys, F.unix_micros(window["start"]).alias("_start_us"), *value_cols)
    partial = (partial_states(framed, [*keys, "_start_us"], acc, value_cols)
               .withColumn("_start", F.timestamp_micros("_start_us"))
               .withWatermark("_start", f"{delay_seconds + window_seconds} seconds"))
    key_fields = [df.schema[k] for k in keys]
    output = T.StructType([*key_fields, T.StructField("_start_us", T.LongType()),
                           T.StructField(out, acc.result_type)])
    state_schema = T.StructType([T.StructField("state", T.StringType())])
    names = output.fieldNames()
    window_ms = window_seconds * 1000

    def merge(key, frames, state):
        watermark_ms = state.getCurrentWatermarkMs()
        end_ms = int(key[-1]) // 1000 + window_ms
        if state.hasTimedOut:
            (stored,) = state.get
            state.remove()
            yield pd.DataFrame([[*key, acc.finish(json.loads(stored))]], columns=names)
            return
        if not state.exists and end_ms <= watermark_ms:
            return
        current = json.loads(state.get[0]) if state.exists else acc.zero()
        for frame in frames:
            for text in frame["_state"]:
                current = acc.merge(current, json.loads(text))
        if end_ms <= watermark_ms:
            state.remove()
            yield pd.DataFrame([[*key, acc.finish(current)]], columns=names)
            return
        state.update((dump_state(current),))
        # The window is final once the watermark reaches its end.
        state.setTimeoutTimestamp(max(end_ms - 1, watermark_ms + 1))

    merged = partial.groupBy(*keys, "_start_us").applyInPandasWithState(
        merge, output, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
    return merged.select(
        *keys, F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + window_seconds * 1_000_000).alias("window_end"), out)


#: The list state needs this store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _WaitingRows(StatefulProcessor):
    """Keeps a window's rows until it ends, then hands them to the caller's function."""

    def __init__(self, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], unique: Sequence[str] = ()) -> None:
        self.fn = fn
        self.unique = list(unique)

    def init(self, handle) -> None:
        self.handle = handle
        self.frames = handle.getListState("frames", "frame binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new, end = [], None
        for frame in rows:
            if len(frame):
                new.append((pickle.dumps(frame),))
                end = frame["window_end"].iloc[0]
        if new:
            self.frames.appendList(new)
            self.handle.registerTimer(int(end.timestamp() * 1000))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.fn(self._once() if self.unique else self._waiting())
        self.frames.clear()

    def _waiting(self) -> Iterator[pd.DataFrame]:
        return (pickle.loads(frame) for (frame,) in self.frames.get())

    def _once(self) -> Iterator[pd.DataFrame]:
        """The waiting rows without copies: a first pass finds them by their keys alone."""
        copies = pd.concat([frame[self.unique] for frame in self._waiting()]).duplicated().to_numpy()
        start = 0
        for frame in self._waiting():
            kept = frame[~copies[start:start + len(frame)]]
            start += len(frame)
            if len(kept):
                yield kept

    def close(self) -> None:
        pass


def apply_per_window_stream(df: DataFrame, keys: Sequence[str], ts: str, window_seconds: int,
                            fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: T.StructType,
                            unique: Sequence[str] = ()) -> DataFrame:
    """``eventide.operators.custom.apply_per_window`` over a stream with a watermark on ``ts``.

    ``fn`` gets a window's rows, once, when the watermark has passed its end. Rows of a
    window that are equal in the columns ``unique`` are copies, of which it gets the first.
    """
    ship_python_code()
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    w = F.window(ts, f"{window_seconds} seconds")
    framed = df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])
    return framed.groupBy(*keys, "window_start").transformWithStateInPandas(
        statefulProcessor=_WaitingRows(fn, unique), outputStructType=schema, outputMode="Append", timeMode="EventTime")
