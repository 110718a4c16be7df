"""Text and delimited files: reading with declared schemas, writing readable exports."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_python_code

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (column ``line``) per line of a text file or folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def delimited_options(sep: str = "#", row_sep: str = "$", header: bool = True,
                      comment: str = "%") -> dict[str, str]:
    """Options for delimited text: ``sep`` between fields, ``row_sep`` after rows.

    Empty fields are null and quoted empty ones are empty text; white space counts.
    Timestamps are ISO-8601 UTC with microseconds. Quoted values may contain
    either separator.
    """
    return {"sep": sep, "lineSep": row_sep, "header": str(header).lower(), "comment": comment,
            "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": ISO_MICROS, "multiLine": "true",
            "mode": "FAILFAST"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "#",
                   row_sep: str = "$", header: bool = True, comment: str = "%") -> DataFrame:
    """Read delimited text with a declared schema, skipping header and comment lines."""
    # The reader puts this mark in place of unquoted empty fields only, then reads it as null.
    return (spark.read.schema(schema).options(**delimited_options(sep, row_sep, header, comment))
            .option("nullValue", "\0").csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "#", row_sep: str = "$",
                    header: bool = True, comment: str | None = "%",
                    comment_text: str = " exported rows follow the header") -> None:
    """Write ``df`` as delimited text to a new folder ``path``.

    With ``comment`` set, one comment line stands behind the first partition's first row; readers
    given the same comment character skip it. Values that start with that character are quoted.
    """
    ship_python_code()
    options = {k: v for k, v in delimited_options(sep, row_sep, header, comment or "").items()
               if v and k not in ("multiLine", "mode", "header")}
    names = sep.join(df.columns)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, behind = [names] if header else [], [comment + comment_text] if comment and TaskContext.get().partitionId() == 0 else []
        for batch in batches:
            if batch.num_rows:
                lines = batch.column(0)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(before, lines.type), lines[:1], pa.array(behind, lines.type),
                                                                    lines[1:]])], names=["value"])
                before, behind = [], []

    rows = df.select(F.to_csv(F.struct(*df.columns), options).alias("value"))
    rows.mapInArrow(with_header, "value string").write.option("lineSep", row_sep).text(path)
