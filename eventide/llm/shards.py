"""Documents packed into shards of equal size, equal texts together.

Groups of equal texts, largest first, each enter the open shard with the least room that
still holds them; the capacity is given, or the smallest at which the wanted number of shards does.
Only groups that matter to the balance are packed singly. The many small ones are bundled
by hash first, so the packing handles a bounded list at any input size.

A group larger than a shard's fair share can't stay whole if shards are to be equal. It is
cut into pieces by document id. With a given capacity, only a larger group is cut.

Defined results: a null text counts as empty; repeated rows each get a slot; an empty table
gives no rows.
"""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored, table

#: Groups above this part of a shard are packed singly.
SINGLE_PART = 1 / 64
BUNDLES = 8192
#: How far above its fair share a single group may take a shard before it is cut.
TOLERANCE = 0.02


class RoomTree:
    """Open shards by remaining room, as a search tree balanced by random priorities."""

    def __init__(self) -> None:
        self.root, self.priority = None, random.Random(0).random

    def _split(self, node, key):
        if node is None:
            return None, None
        own, priority, left, right = node
        if own < key:
            below, above = self._split(right, key)
            return (own, priority, left, below), above
        below, above = self._split(left, key)
        return below, (own, priority, above, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return (*low[:3], self._merge(low[3], high))
        return (*high[:2], self._merge(low, high[2]), high[3])

    def add(self, room: int, shard: int) -> None:
        below, above = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(below, ((room, shard), self.priority(), None, None)), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        below, above = self._split(self.root, (size, -1))
        node = above
        while node and node[2]:
            node = node[2]
        if node:
            _, above = self._split(above, (node[0][0], node[0][1] + 1))
        self.root = self._merge(below, above)
        return node and node[0]


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The shard of every group, given in falling order of size; shards open as needed."""
    tree, shards, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        shards.append(found[1])
        tree.add(found[0] - size, found[1])
    return shards


def pack(sizes: list[int], shards: int) -> list[int]:
    """``best_fit`` at the smallest capacity that needs at most ``shards``, for falling sizes."""
    alone = 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= sum(sizes[alone:]):
        alone += 1  # fills a shard by itself
    rest, left = sizes[alone:], shards - alone
    low = -(-sum(rest) // left)
    high = low + max(rest, default=0)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(rest, middle), default=0) < left:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + s for s in best_fit(rest, high))]


def shard_documents(docs: DataFrame, shards: int | None = None, doc_id: str = "doc_id", text: str = "text",
                    capacity: int | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: so many ``shards`` of nearly equal ``size``,
    or as many as it takes when none may pass ``capacity``.

    ``size`` is the text's UTF-8 length plus 8; slots count from 0 in every shard. A document
    that is larger than the capacity has a shard to itself.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either a number of shards or a capacity")
    spark, content = docs.sparkSession, F.coalesce(F.col(text), F.lit(""))
    docs = stored(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + F.lit(8)).cast("long").alias("size"),
                              F.crc32(content).alias("text_crc32"), F.unhex(F.md5(content)).alias("name")), "text-groups")
    total = docs.agg(F.sum("size")).first()[0] or 0
    fair = capacity or total / shards
    most = capacity or fair * (1 + TOLERANCE)
    bundles = max(BUNDLES, math.ceil(total / fair / SINGLE_PART)) if total else BUNDLES
    groups = docs.groupBy("name").agg(F.sum("size").alias("group_size"))
    large = groups.where(F.col("group_size") > fair * SINGLE_PART)  # at most shards / SINGLE_PART rows
    pieces = F.when(F.col("group_size") > most, F.ceil(F.col("group_size") / fair * 8)).otherwise(1)
    large = F.broadcast(large.select("name", pieces.alias("pieces")))
    item = F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("name"), F.lit(bundles)).cast("string")).otherwise(
        F.concat_ws("-", F.hex("name"), F.when((F.col("pieces") > 1) & (F.col("size") > fair * SINGLE_PART), F.xxhash64("doc_id"))
                    .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("pieces")))))
    placed = docs.join(large, "name", "left").withColumn("item", item).drop("name", "pieces")

    items = placed.groupBy("item").agg(F.sum("size").alias("size"), F.count("*").alias("rows")) \
        .orderBy(F.desc("size"), "item").collect()  # bounded: bundles, and large groups' pieces
    sizes = [i["size"] for i in items]
    rows, filled = [], Counter()
    for found, shard in zip(items, best_fit(sizes, capacity) if capacity else pack(sizes, shards)):
        rows.append((found["item"], shard, filled[shard]))
        filled[shard] += found["rows"]
    where = F.broadcast(spark.createDataFrame(rows, "item string, shard int, first_slot long"))
    inside = F.row_number().over(Window.partitionBy("item").orderBy("doc_id")) - 1
    return (placed.withColumn("inside", inside).join(where, "item")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("inside")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(table(spark, data_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
