"""Service call trace jobs: span parsing, call trees, tree shapes, service edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import sinks
from eventide.functions.time import floor_ts
from eventide.operators import traces as T
from eventide.operators.iterate import spread
from eventide.sources.rpc import SPAN_COLUMNS, parse_lines
from eventide.sources.tables import read_table


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "rpc_log_lines"))


def _publish_spans(spark: SparkSession, data_dir: str, out_root: str | None) -> DataFrame:
    """Parse the lines once and publish them partitioned by status, so the
    ``status=bad`` partition is the quarantine of unusable lines."""
    path = sinks.publish(_spans(spark, data_dir), spark, "rpc_spans", out_root,
                         partition_by=["status"])
    return spark.read.parquet(path).select(*SPAN_COLUMNS)


def parse_rpc_logs(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed span rows, one per line, published with bad lines set aside."""
    return _publish_spans(spark, data_dir, out_root)


def rpc_span_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-tree nodes per request and 10-second window.

    A pair takes the latest span of each side, so redelivered lines can stay.
    """
    return T.pair_spans(parse_lines(read_table(spark, data_dir, "rpc_log_lines"), dedupe=False))


def call_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's call tree per window, rooted at 1.1 with at least two nodes."""
    return T.assemble_trees(rpc_span_pairs(spark, data_dir))


def compute_trace_topology(lines: DataFrame) -> DataFrame:
    return T.count_tree_shapes(T.assemble_trees(T.pair_spans(parse_lines(lines))))


def trace_topology(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """How many requests share each call tree per 10-second window (published).

    The parsed lines are published first, bad ones set aside, and the trees
    are built from the published rows.
    """
    spans = _publish_spans(spark, data_dir, out_root)
    shapes = T.count_tree_shapes(T.assemble_trees(T.pair_spans(spans)))
    return sinks.publish_and_read(shapes, spark, "trace_topology", out_root)


def unanswered_calls_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per hour, calling application and service, and those that no server logged."""
    spans = parse_lines(read_table(spark, data_dir, "rpc_log_lines"), dedupe=False).where("status = 'ok'")
    call = ["req_id", "rpc_id", "iface", "service", "method"]
    clients = (spans.where("metric = 'REQUEST_CLIENT'").select("line_id", "log_time", "app_id", *call)
               .dropDuplicates(["line_id"]))
    answers = spans.where("metric = 'REQUEST_SERVER'").select(*call).distinct().withColumn("_answered", F.lit(True))
    return (clients.join(answers, call, "left")
            .groupBy(floor_ts("log_time", 3600).alias("hour_start"), "app_id", "service")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("_answered").isNull()).alias("unanswered")))


def service_call_edges_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and distinct requests per calling and serving application, per hour."""
    nodes = rpc_span_pairs(spark, data_dir)
    start = F.col("window_end") - F.expr("INTERVAL 10 SECONDS")
    return (nodes.groupBy(floor_ts(start, 3600).alias("hour_start"), "parent_app_id", "app_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("req_id").alias("requests")))


ENDPOINT = ["service", "method"]
AFFECTED = ["affected_service", "affected_method"]


def endpoint_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every endpoint, the others that fail with it as they call it, directly or through others, and how far away they are."""
    nodes = rpc_span_pairs(spark, data_dir).select("window_end", "req_id", "rpc_id", *ENDPOINT)
    callers = nodes.select("window_end", "req_id", F.col("rpc_id").alias("caller_id"),
                           *[F.col(c).alias(a) for c, a in zip(ENDPOINT, AFFECTED)])
    called = nodes.where(F.contains("rpc_id", F.lit("."))).withColumn("caller_id", F.regexp_replace("rpc_id", r"\.[^.]*\z", ""))
    calls = sinks.publish_and_read(called.join(callers, ["window_end", "req_id", "caller_id"]).select(*ENDPOINT, *AFFECTED).distinct(),
                                   spark, "endpoint_calls")
    further = calls.select(*[F.col(c).alias(f"via_{c}") for c in ENDPOINT], *[F.col(a).alias(f"next_{a}") for a in AFFECTED])

    def callers_of_callers(found: DataFrame) -> DataFrame:
        joined = found.join(further, [F.col(a) == F.col(f"via_{c}") for c, a in zip(ENDPOINT, AFFECTED)])
        return joined.select(*ENDPOINT, *[F.col(f"next_{a}").alias(a) for a in AFFECTED], (F.col("hops") + 1).alias("hops"))

    reached = spread(calls.withColumn("hops", F.lit(1)), callers_of_callers, [*ENDPOINT, *AFFECTED])
    return reached.where(~((F.col("service") == F.col("affected_service")) & (F.col("method") == F.col("affected_method"))))
