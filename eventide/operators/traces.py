"""Call-tree assembly from client and server spans.

Within a request and time window, a client span and a server span describe
one call (a node) when their ``rpc_id``, ``iface``, ``service`` and
``method`` agree. When an ``rpc_id`` has several such pairs, the pair with
the latest client span wins, then the latest server span. Since a client
span belongs to exactly one call signature, that winner is found without
listing pairs: take the latest client and the latest server of each
signature, join them one to one, and keep per ``rpc_id`` the signature
whose client is latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.rpc import CLIENT, SERVER

NODE_FIELDS = ["rpc_id", "parent_app_id", "app_id", "iface", "service", "method", "ip_address"]
SIGNATURE = ["rpc_id", "iface", "service", "method"]


def pair_spans(spans: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Nodes per request and window: ``window_end``, ``req_id`` and the node fields."""
    calls = (spans.where((F.col("status") == "ok") & F.col("metric").isin(CLIENT, SERVER))
             .where(F.col("iface").isNotNull() & F.col("service").isNotNull()
                    & F.col("method").isNotNull())
             .withColumn("window_end",
                         F.window("log_time", f"{window_seconds} seconds")["end"]))
    group = ["window_end", "req_id", *SIGNATURE]
    order = F.struct("log_time", "line_id")

    def last(metric: str, *fields: str):
        of_side = F.col("metric") == metric
        return F.max_by(F.when(of_side, F.struct("log_time", "line_id", *fields)), F.when(of_side, order))

    candidates = (calls.groupBy(*group).agg(last(CLIENT, "app_id", "ip_address").alias("c"), last(SERVER, "app_id").alias("s"))
                  .where(F.col("c").isNotNull() & F.col("s").isNotNull()))
    node = F.struct(
        F.col("rpc_id"), F.col("c.app_id").alias("parent_app_id"), F.col("s.app_id").alias("app_id"),
        F.col("iface"), F.col("service"), F.col("method"), F.col("c.ip_address").alias("ip_address"))
    rank = F.struct(F.col("c.log_time"), F.col("c.line_id"), F.col("s.log_time"), F.col("s.line_id"))
    best = (candidates.groupBy("window_end", "req_id", "rpc_id")
            .agg(F.max_by(node, rank).alias("n")))
    return best.select("window_end", "req_id", *[F.col(f"n.{f}").alias(f) for f in NODE_FIELDS])


def assemble_trees(nodes: DataFrame, root: str = "1.1", min_nodes: int = 2) -> DataFrame:
    """One tree per request and window: nodes sorted by ``rpc_id`` as text.

    Trees without node ``root`` or with fewer than ``min_nodes`` are dropped.
    """
    trees = (nodes.groupBy("window_end", "req_id")
             .agg(F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in NODE_FIELDS])))
                  .alias("nodes")))
    kept = trees.where(F.exists("nodes", lambda n: n["rpc_id"] == root)
                       & (F.size("nodes") >= min_nodes))
    depth = F.array_max(F.transform("nodes", lambda n: F.size(F.split(n["rpc_id"], r"\.")))) - 1
    return kept.select("window_end", "req_id", F.size("nodes").alias("node_count"),
                       depth.cast("int").alias("depth"), "nodes")


def count_tree_shapes(trees: DataFrame) -> DataFrame:
    """Requests per window and identical tree (all node fields compared)."""
    return (trees.groupBy("window_end", "nodes")
            .agg(F.count(F.lit(1)).alias("request_count"))
            .select("window_end", "nodes", "request_count"))
