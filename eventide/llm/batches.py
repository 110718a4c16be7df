"""Shared pieces of the text operators: tables, words and Arrow-batch columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventide.session import new_run_folder, ship_python_code

#: One word, as every text operator counts them: a run free of ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
TOGETHER = 2_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps
    neither compute it again nor depend on the executors that made it."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_name(doc_id: str, text: str) -> Column:
    """A name for a row that also holds where ids are missing or shared by several texts.

    Only rows equal in both id and text have the same name.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def texts(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def together(values: list[bytes | None], most: int = TOGETHER) -> Iterator[list[bytes]]:
    """The texts, null ones empty, in groups of about ``most`` bytes, to bound memory."""
    group, size = [], 0
    for value in values:
        group.append(value or b"")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def append_columns(df: DataFrame, column: str, fields: list[StructField],
                   compute: Callable[[list[bytes | None]], list], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fields``, computed from the texts of ``column`` one Arrow batch at a time.

    ``compute`` returns one list or array per field. As with ``withColumn``, an input
    column of the same name gives way to the new one; columns in ``drop`` are left out.
    """
    ship_python_code()
    gone = {f.name.lower() for f in fields} | {name.lower() for name in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(texts(batch.column(column)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(x) for x in made],
                names=names + [f.name for f in fields])

    return df.mapInArrow(run, StructType(kept + fields))
