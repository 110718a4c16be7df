"""Message feeds as strict tables, and jobs given as SQL text over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import sinks
from eventide.functions.udfs import register_scale_function
from eventide.session import new_run_folder
from eventide.sources.json import decode_json
from eventide.sources.tables import read_table

PROFILE_FIELDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("logTime", T.StringType()),
])
SCALED_AGES = "INSERT INTO target SELECT id, name, scale(age) FROM source WHERE id = 1004"
SCALED_AGES_TARGET = "id BIGINT, name STRING, age DOUBLE"


def decode_profiles(messages: DataFrame, strict: bool = True) -> DataFrame:
    """One row per ``record_id``. A strict table fails on a message that is no JSON object or lacks a field;
    otherwise what is missing reads as null."""
    messages = messages.withColumn("value", F.coalesce("value", F.lit("")))
    found = decode_json(messages, PROFILE_FIELDS, fail_on_missing=strict, keep=["record_id", "arrival_time"])
    if strict:
        fault = F.raise_error(F.concat(F.lit("message is not a JSON object: record "), F.col("record_id")))
        found = found.withColumn("id", F.when(F.col("_raw").isNull(), F.col("id")).otherwise(fault))
    return (found.select("record_id", "arrival_time", "id", "name", "age",
                         F.col("logTime").try_cast("timestamp").alias("log_time"))
            .dropDuplicates(["record_id"]))


def strict_json_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The profile feed as a strict table.

    It is written in full first, so a faulty message fails the run whatever rows and columns are used later.
    """
    return sinks.publish_and_read(decode_profiles(read_table(spark, data_dir, "profile_messages")), spark,
                                  "profiles", out_root)


def run_insert(source: DataFrame, statement: str, target_columns: str, target_folder: str,
               factor: int = 31) -> DataFrame:
    """Run ``statement``, which reads ``source`` and appends to ``target``; return all of the target's rows.

    The target's rows are Parquet files in ``target_folder`` and stay there between runs. ``scale(x)``
    multiplies by ``factor``. The names hold in a session of the job's own.
    """
    spark = source.sparkSession
    job = spark.newSession()
    job.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    spark.createDataFrame([], target_columns).write.mode("append").parquet(target_folder)
    staged = new_run_folder(spark, "sql_job_source")
    source.write.parquet(staged)
    job.read.parquet(staged).createTempView("source")
    folder = target_folder.replace("\\", "\\\\").replace("'", "\\'")
    job.sql(f"CREATE TEMPORARY VIEW target ({target_columns}) USING parquet OPTIONS (path '{folder}')")
    register_scale_function(job, factor, "scale")
    job.sql(statement)
    return spark.read.schema(target_columns).parquet(target_folder)


def sql_insert_job(spark: SparkSession, data_dir: str, statement: str = SCALED_AGES,
                   target_columns: str = SCALED_AGES_TARGET, target_folder: str | None = None) -> DataFrame:
    """A job given as SQL text over the strict profile table; a new, empty target unless a folder is given."""
    profiles = decode_profiles(read_table(spark, data_dir, "profile_messages"))
    return run_insert(profiles.select("id", "name", "age", "log_time"), statement, target_columns,
                      target_folder or f"{new_run_folder(spark, 'sql_job_target')}/rows")
