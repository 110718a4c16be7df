"""Trace topology as a stream: each 10-second window's tree counts emitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import sinks
from eventide.operators.traces import NODE_FIELDS, SIGNATURE, assemble_trees, count_tree_shapes
from eventide.sources.rpc import CLIENT, SERVER, parse_lines
from eventide.streaming.common import landing_stream, run

LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])
NODE_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in NODE_FIELDS])
SHAPE_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("nodes", T.ArrayType(NODE_TYPE)),
    T.StructField("request_count", T.LongType()),
])


def latest_calls(spans: DataFrame, delay_seconds: int = 30, window_seconds: int = 10) -> DataFrame:
    """Per request, window and call signature: the latest client and server span.

    A window's rows are emitted once the watermark passes its end. A
    redelivered line cannot change a latest span, so no de-duplication
    state is needed.
    """
    calls = (spans.where((F.col("status") == "ok") & F.col("metric").isin(CLIENT, SERVER)
                         & F.col("iface").isNotNull() & F.col("service").isNotNull()
                         & F.col("method").isNotNull())
             .withWatermark("log_time", f"{delay_seconds} seconds"))
    order = F.struct("log_time", "line_id")
    is_client = F.col("metric") == CLIENT
    is_server = F.col("metric") == SERVER
    latest = (calls.groupBy(F.window("log_time", f"{window_seconds} seconds").alias("w"),
                            "req_id", *SIGNATURE)
              .agg(F.max_by(F.when(is_client, F.struct("log_time", "line_id", "app_id", "ip_address")),
                            F.when(is_client, order)).alias("c"),
                   F.max_by(F.when(is_server, F.struct("log_time", "line_id", "app_id")),
                            F.when(is_server, order)).alias("s")))
    return latest.select(F.col("w.end").alias("window_end"), "req_id", *SIGNATURE, "c", "s")


def nodes_from_latest(latest: DataFrame) -> DataFrame:
    """The winning node per request, window and rpc id (latest client, then server)."""
    paired = latest.where(F.col("c").isNotNull() & F.col("s").isNotNull())
    node = F.struct(
        F.col("rpc_id"), F.col("c.app_id").alias("parent_app_id"), F.col("s.app_id").alias("app_id"),
        F.col("iface"), F.col("service"), F.col("method"), F.col("c.ip_address").alias("ip_address"))
    rank = F.struct(F.col("c.log_time"), F.col("c.line_id"), F.col("s.log_time"), F.col("s.line_id"))
    best = paired.groupBy("window_end", "req_id", "rpc_id").agg(F.max_by(node, rank).alias("n"))
    return best.select("window_end", "req_id", *[F.col(f"n.{f}").alias(f) for f in NODE_FIELDS])


def trace_topology_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                          delay_seconds: int = 30, files_per_batch: int | None = None) -> None:
    """Run the trace-topology stream over ``landing`` until all files are read.

    Tree counts are appended under ``out_root``; lines that cannot be used
    are set aside in ``out_root/quarantine`` by a second query, whose
    checkpoint sits beside ``checkpoint``.
    """
    spans = parse_lines(landing_stream(spark, landing, LINE_SCHEMA, files_per_batch=files_per_batch),
                        dedupe=False)
    bad = (spans.where(F.col("status") == "bad").writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", f"{checkpoint.rstrip('/')}-quarantine")
           .option("path", f"{out_root.rstrip('/')}/quarantine")
           .trigger(availableNow=True).start())
    run(bad)
    latest = latest_calls(spans, delay_seconds)

    def count_closed(batch: DataFrame, batch_id: int) -> None:
        shapes = count_tree_shapes(assemble_trees(nodes_from_latest(batch)))
        sinks.write_batch_output(shapes, out_root, batch_id)

    query = (latest.writeStream.outputMode("append").foreachBatch(count_closed)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run(query)


def read_trace_topology(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batch_outputs(spark, out_root, SHAPE_SCHEMA)
