"""Delivering rows to a receiver outside Spark, in batches that are resent until they arrive.

The executors send, each its own partitions' rows. A batch whose sending fails goes out again
after a pause that doubles each time; a task that is lost starts its partition anew. So a batch
may arrive more than once, and the receiver tells copies by the keys in the rows. What became of
every row is written to a log in the shared work folder before anything else is done with it,
so reading the log sends nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import new_run_folder, ship_python_code

#: Takes a batch's rows as JSON texts and returns the positions of those it refuses; raises if the batch fails.
Receiver = Callable[[list[str]], Collection[int]]
ACCEPTED, REFUSED, FAILED = "accepted", "refused", "failed"
RECEIPT = [T.StructField("batch_id", T.StringType()), T.StructField("outcome", T.StringType()), T.StructField("attempts", T.IntegerType())]


def accept_all(rows: list[str]) -> Collection[int]:
    """A receiver that takes everything."""
    return ()


def in_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """All rows in tables of ``size``, the last one smaller, however they came."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - count)
            waiting.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == size:
                yield pa.Table.from_batches(waiting)
                waiting, count = [], 0
    if count:
        yield pa.Table.from_batches(waiting)


def _send(rows: list[str], receiver: Receiver, attempts: int, pause_seconds: float) -> tuple[list[str], int]:
    for attempt in range(1, attempts + 1):
        try:
            refused = set(receiver(rows))
        except Exception:  # whatever went wrong, the batch did not surely arrive
            if attempt < attempts:
                time.sleep(pause_seconds * 2 ** (attempt - 1))
        else:
            return [REFUSED if i in refused else ACCEPTED for i in range(len(rows))], attempt
    return [FAILED] * len(rows), attempts


def deliver(df: DataFrame, payload: Column, receiver: Receiver = accept_all, batch_size: int = 500, attempts: int = 5,
            pause_seconds: float = 0.5) -> DataFrame:
    """Send ``payload`` of every row, as JSON, and return the log: the rows with ``batch_id``, ``outcome`` and ``attempts``.

    The outcome is 'accepted', 'refused' or, if a batch failed each time, 'failed'; those rows
    can be sent again from the log. Input columns named like the new ones give way.
    """
    ship_python_code()
    kept = [f for f in df.schema.fields if f.name not in {r.name for r in RECEIPT}]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, rows in enumerate(in_batches(batches, batch_size)):
            outcomes, tries = _send(rows.column(len(names)).to_pylist(), receiver, attempts, pause_seconds)
            n = rows.num_rows
            log = pa.table([*rows.columns[:-1], pa.repeat(f"{part}-{number}", n), pa.array(outcomes), pa.repeat(pa.scalar(tries, pa.int32()), n)],
                           names=names + [r.name for r in RECEIPT])
            yield from log.combine_chunks().to_batches()

    folder = new_run_folder(df.sparkSession, "deliveries")
    schema = T.StructType([*kept, *RECEIPT])
    df.select(*names, F.to_json(payload)).mapInArrow(run, schema).write.parquet(folder)
    return df.sparkSession.read.schema(schema).parquet(folder)


def delivery_report(log: DataFrame) -> DataFrame:
    """Per batch: its ``points``, and how many of them had ``success`` and ``failed`` (refused ones included)."""
    return log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("points"), F.count_if(F.col("outcome") == ACCEPTED).alias("success"),
                                       F.count_if(F.col("outcome") != ACCEPTED).alias("failed"), F.max("attempts").alias("attempts"))
