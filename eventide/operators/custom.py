"""User-defined aggregation in grouped and windowed queries.

Two forms:

``Accumulator``
    ``zero``, ``add``, ``merge`` and ``finish`` functions over a state that
    is a JSON-serialisable value. ``accumulate`` runs it in two phases: each
    input partition folds its rows into one partial state per group (Arrow
    batches through ``mapInPandas``), then Spark shuffles only those partial
    states and merges them per group. A group with very many rows therefore
    never has to fit in one task; the merge sees one state per partition.

``apply_per_window``
    A function that sees a whole group (for example one key's rows in one
    window) and returns any number of rows, through ``applyInPandas``. The
    group arrives as a stream of Arrow batches, so memory stays bounded, but
    every row of a group goes to one task: very large groups belong in an
    ``Accumulator``, which merges partial states.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_python_code


@dataclass(frozen=True)
class Accumulator:
    """A user aggregation: ``add`` folds one row (a dict of the value columns)
    into the state; ``add_frame``, when given, folds a whole pandas frame of
    one group's rows at once and is used instead of ``add``."""

    zero: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: T.DataType
    add_frame: Callable[[Any, pd.DataFrame], Any] | None = None


def dump_state(state: Any) -> str:
    """A state as JSON; numpy scalars (as pandas code tends to produce) become numbers."""
    return json.dumps(state, default=lambda v: v.item() if hasattr(v, "item") else str(v))


def _plain_key(k, width: int) -> tuple:
    parts = k if isinstance(k, tuple) else (k,)
    out = []
    for v in parts[:width]:
        if hasattr(v, "item"):
            v = v.item()
        out.append(None if v is None or (isinstance(v, float) and v != v) else v)
    return tuple(out)


def partial_states(df: DataFrame, keys: Sequence[str], acc: Accumulator,
                   value_cols: Sequence[str]) -> DataFrame:
    """Fold each input partition's rows into one JSON state per group.

    Returns ``keys`` and ``_state``; this is the map-side half of
    ``accumulate``, and what a stream merges into its window state.
    """
    ship_python_code()
    keys = list(keys)
    value_cols = list(value_cols)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_state", T.StringType())])

    def fold(batches):
        states: dict[tuple, Any] = {}
        for pdf in batches:
            if acc.add_frame is not None:
                for k, group in pdf.groupby(keys, dropna=False, sort=False):
                    k = _plain_key(k, len(keys))
                    states[k] = acc.add_frame(states.get(k, acc.zero()), group[value_cols])
                continue
            columns = [[None if pd.isna(v) else v for v in pdf[c].tolist()] for c in keys + value_cols]
            for row in zip(*columns):
                k = row[:len(keys)]
                values = dict(zip(value_cols, row[len(keys):]))
                states[k] = acc.add(states.get(k, acc.zero()), values)
        if states:
            yield pd.DataFrame([(*k, dump_state(s)) for k, s in states.items()],
                               columns=[*keys, "_state"])

    return df.select(*keys, *value_cols).mapInPandas(fold, partial_schema)


def accumulate(df: DataFrame, keys: Sequence[str], acc: Accumulator, value_cols: Sequence[str],
               out: str = "value") -> DataFrame:
    """Aggregate ``value_cols`` per ``keys`` with a user accumulator.

    Partial states are hash-partitioned by key, so all states of a key meet
    in one partition, and each partition's states are merged in one Python
    call rather than one call per group.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial = partial_states(df, keys, acc, value_cols)
    result_schema = T.StructType([*key_fields, T.StructField(out, acc.result_type)])

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for pdf in batches:
            key_values = [[None if pd.isna(v) else v for v in pdf[c].tolist()] for c in keys]
            for *k, text in zip(*key_values, pdf["_state"].tolist()):
                k = tuple(k)
                states[k] = acc.merge(states[k], json.loads(text)) if k in states else json.loads(text)
        if states:
            yield pd.DataFrame([(*k, acc.finish(s)) for k, s in states.items()], columns=[*keys, out])

    return partial.repartition(*keys).mapInPandas(merge_partition, result_schema)


def apply_per_window(df: DataFrame, keys: Sequence[str], ts: str, window_seconds: int,
                     fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                     schema: T.StructType) -> DataFrame:
    """Run ``fn`` on each key's rows of each tumbling window.

    ``fn`` receives the group's rows as an iterator of pandas frames (Arrow
    batches, with ``window_start`` and ``window_end`` columns added) and
    yields rows of ``schema``; a window therefore streams through the
    function instead of being loaded whole.
    """
    ship_python_code()
    w = F.window(ts, f"{window_seconds} seconds")
    framed = df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(batches)

    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(run, schema)
