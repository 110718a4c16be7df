"""Stream sources, the end of an input, and query running.

A stream closes its windows as later rows arrive, so the last ones would stay open when no
more come. A stream may therefore watch a second folder, of end marks. A mark holds nothing
but a time far ahead: it moves the watermark past every row, which closes all that is open,
and goes no further. Write it with ``end_input`` once the stream has read its last rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sinks import make_folder

#: The time of an end mark; rows are earlier.
END = "9999-01-01"
END_US = int(dt.datetime.fromisoformat(f"{END}T00:00:00+00:00").timestamp()) * 1_000_000


def landing_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Files arriving in ``path`` as a stream, oldest first.

    ``files_per_batch`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def on_time(seconds: int) -> str:
    """A watermark delay under which a row exactly ``seconds`` behind the newest is on time.

    Stateful operators drop rows at the watermark itself, so it trails by a millisecond more.
    """
    return f"{1000 * seconds + 1} milliseconds"


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` to finish, raising its error."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def end_input(spark: SparkSession, marks: str) -> None:
    """Tell the streams that watch the folder ``marks`` that their input has ended."""
    spark.range(1).select(F.lit(END).cast("timestamp").alias("until")).write.mode("append").parquet(marks)


def with_end_marks(df: DataFrame, time: str, marks: str | None) -> DataFrame:
    """``df`` and the marks of that folder, as rows that hold only ``time``."""
    if marks is None:
        return df
    make_folder(df.sparkSession, marks)
    ends = df.sparkSession.readStream.schema("until timestamp").parquet(marks)
    return df.unionByName(ends.select(F.col("until").alias(time)), allowMissingColumns=True)


def watermarked(df: DataFrame, time: str, delay: str, marks: str | None = None) -> DataFrame:
    """``df`` with a watermark ``delay`` behind its largest ``time``, which a mark moves past every row.

    Rows without a time are left out.
    """
    return with_end_marks(df, time, marks).withWatermark(time, delay).where(F.col(time) < F.lit(END).cast("timestamp"))


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that looks for new files ``every`` so often until it is stopped.

    Without that, it ends when it has read what is there. Either way it goes on from ``checkpoint``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    run(query)
    return query
