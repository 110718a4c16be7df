"""Nearest vectors by inner product, through an inverted multi-index.

Vectors are cut into two halves, each with centroids of its own; a pair of centroids names a
cell. A query visits cells in order of the summed distances of their halves, drawn from a
heap, until they hold the wanted share of all entries. Those entries are ranked by their
exact inner products. The share sets the recall: vectors without any cluster structure
need about half of all entries for nine in ten neighbours, clustered ones far less.

Centroids are fitted on a bounded sample; every vector is indexed. Entries and queries meet
in blocks of bounded size, so no task holds a large cell or all queries.

Defined results: vectors that are null, zero, of another length than most, or that hold a
null or non-finite component take no part; equal scores go to the smaller id; with fewer
candidates than asked for, all are returned.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored, table
from eventide.session import ship_python_code

BLOCK = 4096


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """k-means centroids of one half; fewer when there are fewer distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:count]
    for _ in range(rounds):
        own = nearest_centroid(vectors, centroids)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, vectors)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids ** 2).sum(1) / 2).argmax(1)


class MultiIndex:
    def __init__(self, sample: np.ndarray, centroids: int):
        self.cut = sample.shape[1] // 2
        self.halves = [fit_centroids(part, centroids) for part in (sample[:, :self.cut], sample[:, self.cut:])]
        self.counts = np.zeros(len(self.halves[0]) * len(self.halves[1]), np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.halves
        return nearest_centroid(vectors[:, :self.cut], first) * len(second) + nearest_centroid(vectors[:, self.cut:], second)

    def visit(self, query: np.ndarray, wanted: float) -> np.ndarray:
        """Flags of the nearest cells that together hold at least ``wanted`` entries."""
        far = [-(c @ part) for c, part in zip(self.halves, (query[:self.cut], query[self.cut:]))]
        order = [np.argsort(f, kind="stable") for f in far]
        rows, columns = far[0][order[0]].tolist(), far[1][order[1]].tolist()
        cell = (order[0][:, None] * len(columns) + order[1]).tolist()
        held, found, visited = self.counts.tolist(), 0, []
        heap = [(rows[0] + columns[0], 0, 0)]
        while heap and found < wanted:
            _, i, j = heappop(heap)
            visited.append(cell[i][j])
            found += held[visited[-1]]
            if j + 1 < len(columns):
                heappush(heap, (rows[i] + columns[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):  # each row of cells enters once
                heappush(heap, (rows[i + 1] + columns[0], i + 1, 0))
        flags = np.zeros(len(held), bool)
        flags[visited] = True
        return flags


def rank_block(queries: np.ndarray, query_ids: np.ndarray, flags: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
               cells: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's best ``k`` of the block's entries in its cells."""
    out = []
    for query, own, near in zip(queries, query_ids, flags):
        at = np.flatnonzero(near[cells] & (ids != own))
        if not len(at):
            continue
        rough = vectors[at] @ query
        if len(at) > k:  # fast products may differ in the last bits, so ties stay in until summed alike
            least = np.partition(rough, len(at) - k)[len(at) - k]
            at = at[rough >= least - 1e-9 * max(1.0, abs(least))]
        exact = (vectors[at] * query).sum(1)
        best = np.lexsort((ids[at], -exact))[:k]
        out += [(int(own), int(i), float(s)) for i, s in zip(ids[at][best], exact[best])]
    return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
                    share: float = 0.5, least: int = 2000, centroids: int = 64, sample: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest other vectors.

    Cells are visited until they hold ``share`` of all entries, and at least ``least``.
    """
    ship_python_code()
    spark = vectors.sparkSession
    numbers = F.col(embedding).cast("array<double>")
    usable = (F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), numbers.alias("v"), is_query.alias("is_query"))
    length = rows.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    result = "query_id long, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == length)
    index = MultiIndex(_matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").toArrow()["v"]), centroids)

    def assign(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(_matrix(batch.column("v"))))],
                                             names=["vec_id", "v", "is_query", "cell"])

    entries = stored(rows.mapInArrow(assign, "vec_id long, v array<double>, is_query boolean, cell long"), "vector-cells")
    for r in entries.groupBy("cell").count().collect():  # a row for each pair of centroids at most
        index.counts[r["cell"]] = r["count"]
    total = int(index.counts.sum())
    blocks, chunks = -(-total // BLOCK), -(-total // (20 * BLOCK))

    def visit(batches):
        for batch in batches:
            flags = [np.packbits(index.visit(q, max(least, share * total))).tobytes() for q in _matrix(batch.column("v"))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(flags, pa.binary())],
                                             names=["vec_id", "v", "flags"])

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    # The queries are few columns of few rows; spread first, so that the visits run in parallel.
    asked = entries.where("is_query").select("vec_id", "v").repartition(F.col("vec_id")) \
        .mapInArrow(visit, "vec_id long, v array<double>, flags binary")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            flags = np.unpackbits(np.frombuffer(b"".join(right["flags"].to_pylist()), np.uint8).reshape(len(right), -1), axis=1)
            found = rank_block(_matrix(right["v"]), right["vec_id"].to_numpy(), flags.astype(bool), _matrix(left["v"]),
                               left["vec_id"].to_numpy(), left["cell"].to_numpy(), k)
        queries, near, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    met = (spread(entries.select("vec_id", "v", "cell"), "block", blocks, "chunk", chunks).groupBy("block", "chunk")
           .cogroup(spread(asked, "chunk", chunks, "block", blocks).groupBy("block", "chunk")).applyInArrow(rank, result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
