"""Documents joined by the Jaccard similarity of their word n-grams.

The join filters by prefixes: with a document's shingles ordered rare first, two sets as
similar as asked must share one of the first ``n - ceil(t * n) + 1``, and ``k`` of them
when both prefixes are ``k - 1`` longer. Three steps use that:

1. One pass counts shingles in a table of fixed size (which gives the order), each
   document's set size, and a 128-bit name of its set, so exact copies count as one.
2. A second pass lists prefix shingles. Documents of similar size sharing one gather at the
   smallest of them, so a family of copies brings a row per document, not per pair.
3. Each gathering is joined with prefixes of adaptive length: every document takes the
   length whose estimated cost of candidates is least, and a pair is verified on its whole
   sets once it shares as many prefix shingles as the shorter extension asks for.
   Large gatherings are cut into blocks that meet pairwise.

Defined results: no text or no words gives an empty set, linked with nothing; with fewer
words than a shingle takes, the whole sequence is the only shingle; whole texts count,
however long; repeated rows come back repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored, table, texts
from eventide.llm.components import connected_components
from eventide.session import ship_python_code

#: The counting table has 2**SLOT_BITS entries at every input size.
SLOT_BITS = 22
CHUNKS = 16
#: A gathering with more shingles than this is cut into blocks of about this many.
BLOCK_SHINGLES = 400_000
#: Prefixes are lengthened by at most this many shingles.
MAX_EXTENSION = 8


def shingle_set(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, A-Z lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_each, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def prefix_length(size: int, percent: int) -> int:
    """How many of ``size`` ordered shingles hold one that any similar set shares."""
    return size - -(-percent * size // 100) + 1


def _describe(docs: DataFrame, words_each: int) -> DataFrame:
    """Per document its id, set size and set name; per task the shingle counts in chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            sets = [shingle_set(t, words_each) for t in texts(batch.column("text"))]
            if sets:
                slots = (np.concatenate(sets) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                counts += np.bincount(slots, minlength=len(counts))
            n = len(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "n_shingles", "set_name", "chunk", "counts"])
        yield pa.RecordBatch.from_arrays([
            pa.nulls(CHUNKS, pa.int64()), pa.nulls(CHUNKS, pa.int64()), pa.nulls(CHUNKS, pa.binary()),
            pa.array(range(CHUNKS), pa.int32()),
            pa.array([zlib.compress(c.tobytes(), 1) for c in np.split(counts, CHUNKS)], pa.binary())],
            names=["doc_id", "n_shingles", "set_name", "chunk", "counts"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_name binary, chunk int, counts binary")


def _total_counts(described: DataFrame) -> np.ndarray:
    """Shingle counts of the whole corpus, by slot; a table of fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[chunk] = totals.get(chunk, np.int64(0)) + np.frombuffer(zlib.decompress(counts), np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            names=["chunk", "counts"])

    parts = described.where("chunk is not null").select("chunk", "counts").repartition(CHUNKS, "chunk")
    totals = np.zeros((CHUNKS, (1 << SLOT_BITS) // CHUNKS), np.int64)
    for chunk, counts in parts.mapInArrow(add, "chunk int, counts binary").collect():
        totals[chunk] = np.frombuffer(counts, np.int64)
    return totals.ravel()


def _prefix_keys(docs: DataFrame, counts: np.ndarray, words_each: int, percent: int) -> DataFrame:
    """A row for each document and shingle of its prefix; a key orders and names a shingle."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 23) - 1).astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners: dict[bytes, tuple[int, int, np.ndarray]] = {}
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                s = shingle_set(text, words_each)
                if doc is None or not len(s):
                    continue
                name = xxhash.xxh3_128_digest(s.tobytes())
                if name in owners:  # exact copies list their set once
                    owners[name] = (min(doc, owners[name][0]), *owners[name][1:])
                    continue
                often = shared.value[s >> np.uint64(64 - SLOT_BITS)].astype(np.int64)
                keys = (often << 40) | (s & np.uint64((1 << 40) - 1)).astype(np.int64)
                length = prefix_length(len(s), percent)
                owners[name] = (doc, len(s), np.partition(keys, length - 1)[:length])
            if owners:
                ids, sizes, keys = zip(*owners.values())
                lengths = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                    pa.array(np.repeat(np.array(sizes, np.int64), lengths))], names=["key", "doc_id", "size"])

    return docs.mapInArrow(run, "key long, doc_id long, size long")


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that join the sets into the same groups as all similar pairs do."""
    sizes = np.array([len(s) for s in sets])
    _, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    often = np.sort(often)
    ends = np.cumsum(sizes)
    ordered = [np.sort(rank[token[end - size:end]]) for size, end in zip(sizes, ends)]

    # The extension whose matches, and pairs that so many matches can make, cost least.
    extension = np.ones(len(sets), np.int64)
    prefixes = []
    for i, ranks in enumerate(ordered):
        first = prefix_length(len(ranks), percent)
        steps = np.arange(1, min(MAX_EXTENSION, len(ranks) - first + 1) + 1)
        matches = np.cumsum(often[ranks[:first + len(steps) - 1]] - 1)[first - 1:]
        extension[i] = steps[np.argmin(matches * (1 + len(ranks) / steps))]
        prefixes.append(ranks[:first + extension[i] - 1])
    lengths = [len(p) for p in prefixes]
    listed, owner = np.concatenate(prefixes), np.repeat(np.arange(len(sets)), lengths)
    by_rank = np.argsort(listed, kind="stable")
    owner = owner[by_rank]
    start = np.searchsorted(listed[by_rank], np.arange(len(often) + 1))

    links, group = [], np.arange(len(sets))
    holds = np.zeros(len(often), bool)
    for i, ranks in enumerate(ordered):
        found = [owner[start[r]:start[r + 1]] for r in prefixes[i] if start[r + 1] - start[r] > 1]
        if not found:
            continue
        shared = np.bincount(np.concatenate(found), minlength=len(sets))
        smaller, larger = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        others = np.flatnonzero((shared >= np.minimum(extension, extension[i])) & (group != group[i])
                                & (100 * smaller >= percent * larger))
        if not len(others):
            continue
        holds[ranks] = True
        both = np.add.reduceat(holds[np.concatenate([ordered[j] for j in others])].astype(np.int64),
                               np.r_[0, np.cumsum(sizes[others])[:-1]])
        holds[ranks] = False
        for j in others[100 * both >= percent * (sizes[others] + sizes[i] - both)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _gatherings(keys: DataFrame, described: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """``(unit, doc_id)``: who meets where. Every similar pair of different sets meets in a unit."""
    by_size = Window.partitionBy("key").orderBy("size", "doc_id")
    near_below = F.coalesce(100 * F.lag("size").over(by_size) >= percent * F.col("size"), F.lit(False))
    near_above = F.coalesce(100 * F.col("size") >= percent * F.lead("size").over(by_size), F.lit(False))
    runs = (keys.select("*", near_below.alias("near_below"), near_above.alias("near_above"))
            .where("near_below or near_above")
            .withColumn("run", F.sum(F.when(F.col("near_below"), 0).otherwise(1)).over(by_size)))
    met = (runs.withColumn("leader", F.min("doc_id").over(Window.partitionBy("key", "run"))).where("doc_id <> leader")
           .select("leader", "doc_id").distinct().join(copies.select("doc_id"), "doc_id", "left_anti"))
    met = stored(met.unionByName(met.select("leader", F.col("leader").alias("doc_id")).distinct()), "gatherings")
    sized = met.join(described.select("doc_id", "n_shingles").distinct(), "doc_id")
    blocks = sized.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (met.join(blocks, "leader").withColumn("own", own).select("*", other.alias("other"))
            .select("doc_id", F.struct("leader", F.least("own", "other").alias("i"),
                                       F.greatest("own", "other").alias("j")).alias("unit")))


def _links_in_units(visits: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []

        def close() -> pa.RecordBatch:
            found = similar_links(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                               pa.array([ids[j] for _, j in found], pa.int64())], names=["a", "b"])

        for batch in batches:
            where = zip(*(batch.column(c).to_pylist() for c in ("leader", "i", "j")))
            for at, doc, text in zip(where, batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                if at != unit:
                    yield close()
                    unit, ids, sets = at, [], []
                ids.append(doc)
                sets.append(shingle_set(text, words_each))
        yield close()

    return (docs.join(visits, "doc_id").select("unit.leader", "unit.i", "unit.j", "doc_id", "text")
            .repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
            .mapInArrow(run, "a long, b long"))


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words_each: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets' intersection is at least ``percent`` of
    their union; ``component_id`` is the smallest id reachable by links.
    """
    ship_python_code()
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = stored(_describe(docs, words_each), "shingle-sets")
    counts = _total_counts(described)
    described = described.where("chunk is null").select("doc_id", "n_shingles", "set_name")
    first = described.where("set_name is not null").groupBy("set_name").agg(F.min("doc_id").alias("first"))
    named = stored(described.join(first, "set_name", "left")
                   .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "first-copies")
    visits = _gatherings(_prefix_keys(docs, counts, words_each, percent), named,
                         named.where("doc_id <> first"), percent)
    components = connected_components(_links_in_units(visits, docs, words_each, percent))
    return (named.join(components, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(table(spark, data_dir, "documents"))
