"""Outputs that survive reruns: versioned tables and per-micro-batch writes."""

import os

from pyspark.sql import types as T

from eventide import sinks

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_replayed_batch_writes_nothing_and_crashed_attempts_are_ignored(spark, tmp_path):
    root = str(tmp_path / "out")
    first = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    sinks.write_batch_output(first, root, 0)
    # A replay of batch 0 after a restart carries the same rows again.
    sinks.write_batch_output(first, root, 0)
    sinks.write_batch_output(spark.createDataFrame([("c", 3)], SCHEMA), root, 1)
    # An attempt that died before committing leaves a folder without a marker.
    crashed = os.path.join(root, f"batch={2:012d}", "attempt-crashed")
    os.makedirs(crashed)
    spark.createDataFrame([("x", 9)], SCHEMA).toPandas().to_parquet(os.path.join(crashed, "part.parquet"))
    rows = sorted(tuple(r) for r in sinks.read_batch_outputs(spark, root, SCHEMA).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 3)]


def test_newest_published_version_is_read(spark, tmp_path):
    root = str(tmp_path / "tables")
    sinks.publish(spark.createDataFrame([("a", 1)], SCHEMA), spark, "t", root)
    newest = sinks.publish(spark.createDataFrame([("b", 2)], SCHEMA), spark, "t", root)
    assert sinks.latest_version(spark, "t", root).endswith(os.path.basename(newest))
    assert [tuple(r) for r in sinks.read_latest(spark, "t", root).collect()] == [("b", 2)]


def test_keyed_json_records(spark):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    (record,) = sinks.keyed_json(df, ["k", "v"]).collect()
    assert record.key == "a|1" and record.value == '{"k":"a","v":1}'
