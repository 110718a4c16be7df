"""Completing rows with what a slow outside service knows about their keys.

The executors ask, many requests at a time. Every distinct key is asked for once, however many
rows have it, and the answers are written to the shared work folder before they are joined to
the rows, so a task that has to run again later asks for nothing twice. (Keys of a task that is
lost while it asks are asked for again.)

``publish_keyed`` and ``StoredRows`` make such a service out of a table.
"""

from __future__ import annotations

import bisect
import queue
import threading
import time
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventide.session import local_path, new_run_folder, ship_python_code

#: Takes a key and returns the values by name, or None if the service doesn't know the key.
Service = Callable[[Any], dict | None]
FOUND, UNKNOWN, FAILED = "found", "unknown", "failed"
ROWS_TOGETHER = 1000


def ask(keys: Iterator, service: Service, open_requests: int, seconds: float, patience: float) -> Iterator[tuple[Any, str, dict | None]]:
    """``(key, outcome, values)`` for each of ``keys``, in the order in which answers come.

    A request without an answer after ``seconds`` has failed, but counts as open until the
    service returns. When every open request is of that sort and none returns for ``patience``
    seconds, the service is taken for dead, and the keys that are left have failed too.
    """
    answers: queue.SimpleQueue = queue.SimpleQueue()

    def request(key: Any) -> None:
        try:
            values = service(key)
            outcome = UNKNOWN if values is None else FOUND
        except Exception:  # whatever the service raised, there is no answer
            values, outcome = None, FAILED
        answers.put((key, outcome, values, time.monotonic()))

    keys = iter(keys)
    waiting: dict[Any, float] = {}  # when each open request runs out of time
    given_up: set = set()
    more = True
    while True:
        while more and len(waiting) + len(given_up) < open_requests:
            try:
                key = next(keys)
            except StopIteration:
                more = False
            else:
                waiting[key] = time.monotonic() + seconds
                threading.Thread(target=request, args=(key,), daemon=True).start()
        if not waiting and not more:
            return
        try:
            pause = max(min(waiting.values()) - time.monotonic(), 0) if waiting else patience
            key, outcome, values, at = answers.get(timeout=pause)
        except queue.Empty:
            if not waiting:
                yield from ((key, FAILED, None) for key in keys)
                return
            now = time.monotonic()
            for key in [k for k, end in waiting.items() if end <= now]:
                del waiting[key]
                given_up.add(key)
                yield key, FAILED, None
        else:
            if key in given_up:
                given_up.remove(key)
            elif at > waiting.pop(key):
                yield key, FAILED, None
            else:
                yield key, outcome, values


def look_up(df: DataFrame, key: str, service: Service, fields: T.StructType, outcome: str = "lookup", open_requests: int = 100,
            seconds: float = 1.0, patience: float = 60.0) -> DataFrame:
    """``df`` with ``fields`` as ``service`` gives them for the column ``key``, and the ``outcome`` of asking.

    That is 'found', 'unknown' or 'failed'; unless it is 'found', the fields are null. A null key is
    unknown without asking. At most ``open_requests`` are open at once over all tasks. Input columns
    named like the new ones give way.
    """
    ship_python_code()
    spark = df.sparkSession
    tasks = max(1, min(open_requests, spark.sparkContext.defaultParallelism))
    share = open_requests // tasks
    schema = T.StructType([T.StructField("asked", df.schema[key].dataType), *fields, T.StructField(outcome, T.StringType())])
    kinds = [to_arrow_type(f.dataType) for f in schema]
    names = fields.fieldNames()

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [[k for k, _, _ in rows], *([(v or {}).get(n) for _, _, v in rows] for n in names), [o for _, o, _ in rows]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in ask((k for b in batches for k in b.column(0).to_pylist()), service, share, seconds, patience):
            rows.append(row)
            if len(rows) == ROWS_TOGETHER:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    # In their order, so that a service can answer neighbours from what it has just read.
    folder = new_run_folder(spark, "lookups")
    keys = df.where(F.col(key).isNotNull()).select(key).distinct().repartition(tasks, key).sortWithinPartitions(key)
    keys.mapInArrow(run, schema).write.parquet(folder)
    answers = spark.read.schema(schema).parquet(folder)
    kept = [c for c in df.columns if c not in {*names, outcome}]
    return (df.join(answers, df[key] == answers["asked"], "left")
            .select(*(df[c] for c in kept), *(answers[n] for n in names), F.coalesce(answers[outcome], F.lit(UNKNOWN)).alias(outcome)))


class StoredRows:
    """A service that answers from what ``publish_keyed`` wrote, reading only the rows near a key."""

    def __init__(self, folder: str, key: str, parts: int):
        self.folder, self.key, self.parts = folder, key, parts
        self.opened: dict[int, tuple[list[str], list]] = {}  # of each part: its row groups and their last keys
        self.read: dict[int, tuple[int, pa.Table]] = {}  # of each part: the row group read last

    def _open(self, part: int) -> tuple[list[str], list]:
        path = f"{self.folder}/part={part}"
        local = local_path(path)
        files, path = (fs.LocalFileSystem(), local) if local else fs.FileSystem.from_uri(path)
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return [], []
        found = []
        for fragment in ds.dataset(path, filesystem=files, format="parquet").get_fragments():
            for group in fragment.split_by_row_group():
                known = group.row_groups[0].statistics or {}
                last = known[self.key]["max"] if self.key in known else group.to_table(columns=[self.key], use_threads=False)[0][-1].as_py()
                found.append((last, group))
        found.sort(key=lambda entry: entry[0])
        return [last for last, _ in found], [group for _, group in found]

    def __call__(self, value: str) -> dict | None:
        part = zlib.crc32(value.encode()) % self.parts
        if part not in self.opened:
            self.opened[part] = self._open(part)
        lasts, groups = self.opened[part]
        at = bisect.bisect_left(lasts, value)
        if at == len(groups):
            return None
        number, rows = self.read.get(part, (None, None))
        if number != at:
            rows = groups[at].to_table(use_threads=False).combine_chunks()
            self.read[part] = (at, rows)
        keys = rows[self.key]
        place = bisect.bisect_left(keys, value, key=lambda k: k.as_py())
        return rows.slice(place, 1).to_pylist()[0] if place < len(keys) and keys[place].as_py() == value else None


def publish_keyed(df: DataFrame, key: str, rows_per_part: int = 5_000_000) -> StoredRows:
    """Write ``df`` so that single rows can be found by the text in ``key``, and return the service that finds them.

    Of several rows with one key, the one that sorts first answers.
    """
    spark = df.sparkSession
    parts = df.count() // rows_per_part + 1
    folder = new_run_folder(spark, "keyed")
    others = [c for c in df.columns if c != key]
    (df.where(F.col(key).isNotNull()).withColumn("part", (F.crc32(F.col(key)) % parts).cast("int"))
     .repartition(parts, "part").sortWithinPartitions("part", key, *others)
     .write.option("parquet.block.size", 1 << 20).partitionBy("part").parquet(folder))
    return StoredRows(folder, key, parts)
