"""Reading tables from a folder that holds one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The clickstream as the shop exports it: a headerless CSV typed by position
# (user, item, category, behavior, epoch seconds).
CLICKSTREAM_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_positional(spark: SparkSession, path: str, schema: T.StructType,
                    fmt: str = "parquet") -> DataFrame:
    """Read a table whose columns are defined by position, not by name.

    Headerless CSV is read with the schema directly. Self-describing formats
    are renamed and cast column by column, so a producer's column names never
    leak into the job.
    """
    if fmt == "csv":
        return spark.read.schema(schema).option("header", "false").csv(path)
    raw = spark.read.format(fmt).load(path)
    if len(raw.columns) < len(schema.fields):
        raise ValueError(f"{path} has {len(raw.columns)} columns, "
                         f"the schema needs {len(schema.fields)}")
    return raw.select([F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                       for src, field in zip(raw.columns, schema.fields)])


def read_clickstream(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The ``user_behavior`` clickstream with its declared positional schema."""
    return read_positional(spark, table_path(data_dir, "user_behavior"),
                           CLICKSTREAM_SCHEMA, fmt)
