"""Phrases whose words stand together more often than by chance.

Phrases of all lengths are counted side by side in cyclic scans over a few shards of the
corpus. Words are counted from the first shard on. A longer phrase becomes active once both
phrases it contains that are one word shorter have been seen often enough, even if their own
counting still goes on; from then on it is counted through one full cycle, so through every
shard once. Scanning ends when the last active phrase has had its cycle.

Texts are split only once: the corpus is stored as blocks of word numbers, each with its list
of words, and a scan reads nothing else. Which phrases have been seen often enough is kept in
a table of fixed size, by hash. Phrases that share a slot only cause more counting: a phrase's
own count is exact, and decides.

Defined results: null texts count as empty, and a null language as ``und``; repeated rows count
each time; pieces without words are skipped; an empty table gives no rows. Only the two named
columns are read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import table, texts
from eventide.session import new_run_folder, ship_python_code

#: This byte is in no UTF-8 text; here it ends a piece of text.
BREAK = b"\xff"
PIECES = b".,;:!?\n\v\f\r"
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + PIECES,
                        string.ascii_lowercase.encode() + b" " + BREAK * len(PIECES))
BLOCK_BYTES = 4_000_000
#: Slots, per phrase length, of the table that says when a phrase had been seen often enough.
SLOT_BITS = 22
NEVER = 255

BLOCKS = "lang string, shard int, n_words long, ids binary, words binary"
#: ``name`` is a phrase behind its language and a tab; ``tag`` packs its length, slot and first step.
COUNTS = "name string, tag long, n long"


def _encoded(text: bytes) -> tuple[int, bytes, bytes]:
    """A block: its number of words, their numbers with -1 between pieces, and the list of words."""
    data = np.frombuffer(BREAK + text + BREAK, dtype=np.uint8)
    gap = (data == 32) | (data == 255)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    offsets = np.concatenate([[0], edges, [len(data)]]).astype(np.int64)
    # Gaps and words take turns, a gap first and last.
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int32)
    ids[::2] = -2
    ids[np.searchsorted(offsets, np.flatnonzero(data == 255), side="right") - 1] = -1
    return len(ids) // 2, ids[ids != -2].tobytes(), b"\n".join(coded.dictionary.to_pylist())


def _cut(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about a block, where pieces end."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        end = text.find(BREAK, at + BLOCK_BYTES)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def _blocks(docs: DataFrame, text: str, lang: str, shards: int) -> DataFrame:
    """The corpus as stored blocks of one language each, dealt to shards in turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        dealt = TaskContext.get().partitionId()

        def block(name: str) -> pa.RecordBatch:
            nonlocal dealt
            dealt += 1
            n, ids, words = _encoded(BREAK.join(waiting.pop(name)))
            sizes.pop(name)
            return pa.RecordBatch.from_pydict({"lang": [name], "shard": pa.array([dealt % shards], pa.int32()),
                                               "n_words": [n], "ids": [ids], "words": [words]})

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                for part in _cut((value or b"").translate(PLAIN)):
                    waiting.setdefault(name, []).append(part)
                    sizes[name] = sizes.get(name, 0) + len(part)
                    if sizes[name] >= BLOCK_BYTES:
                        yield block(name)
        for name in list(waiting):
            yield block(name)

    spark = docs.sparkSession
    folder = new_run_folder(spark, "phrase-blocks")
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    # Small row groups, as a reader holds a whole one.
    (rows.mapInArrow(run, BLOCKS).write.partitionBy("shard").option("parquet.block.size", 4 * BLOCK_BYTES).parquet(folder))
    return spark.read.schema(BLOCKS).parquet(folder)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def _distinct(ids: np.ndarray, at: np.ndarray, size: int, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """First position and number of every distinct phrase of ``size`` words among those that start ``at``."""
    code = ids[at].astype(np.int64)
    for k in range(1, size):
        if k > 1:
            code = np.unique(code, return_inverse=True)[1]
        code = code * n_ids + ids[at + k]
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    return at[first], counts


def _counted(lang: str, ids: np.ndarray, words: pa.Array, step: int, cycle: int, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the block's active phrases. ``seen`` has the step from which a slot's phrases count as frequent."""
    own = pd.util.hash_array(np.array([lang.encode(), *words.to_pylist()], dtype=object))
    single = _mixed(own[1:] + own[0])[ids]
    active, hashes = np.where(ids >= 0, 0, NEVER).astype(np.uint8), single
    for size in range(1, len(seen) + 2):
        if size > 1:
            # A phrase starts once both its parts count as frequent, and never before they do.
            slots = hashes >> np.uint64(64 - SLOT_BITS)
            reached = np.maximum(seen[size - 2][slots], active)
            active = np.maximum(reached[:-1], reached[1:])
            hashes = _mixed(hashes[:-1] + single[size - 1:] * np.uint64(2 * size + 1))
        at = np.flatnonzero((active != NEVER) & (active.astype(np.int16) + cycle > step))
        if not len(at):
            continue
        first, counts = _distinct(ids, at, size, len(words))
        parts = [words.take(pa.array(ids[first + k])) for k in range(size)]
        parts[0] = pc.binary_join_element_wise(pa.scalar(lang.encode()), parts[0], b"\t")
        tags = (size << SLOT_BITS | hashes[first] >> np.uint64(64 - SLOT_BITS)) << np.uint64(8) | active[first]
        yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(*parts, b" ").cast(pa.string()),
                                          pa.array(tags.astype(np.int64)), pa.array(counts.astype(np.int64))],
                                         names=["name", "tag", "n"])


def _scan(blocks: DataFrame, step: int, cycle: int, seen: np.ndarray) -> DataFrame:
    shared = blocks.sparkSession.sparkContext.broadcast(seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, ids, words = (batch.column(name)[i].as_py() for name in ("lang", "ids", "words"))
                yield from _counted(lang, np.frombuffer(ids, dtype=np.int32), pa.array(words.split(b"\n"), pa.binary()),
                                    step, cycle, shared.value)

    return blocks.where(F.col("shard") == step % cycle).select("lang", "ids", "words").mapInArrow(run, COUNTS)


def frequent_phrases(blocks: DataFrame, at_least: int, longest: int, cycle: int) -> DataFrame:
    """All phrases of up to ``longest`` words found ``at_least`` times: ``lang``, ``phrase``, ``size``, ``n``."""
    spark = blocks.sparkSession
    folder = new_run_folder(spark, "phrase-counts")
    seen = np.full((longest - 1, 1 << SLOT_BITS), NEVER, dtype=np.uint8)
    step, last = 0, cycle - 1
    size, slot, first_step = (F.expr(f"CAST({part} AS INT)") for part in (
        f"tag >> {SLOT_BITS + 8}", f"(tag >> 8) & {(1 << SLOT_BITS) - 1}", "tag & 255"))
    over, enough = first_step + cycle - 1, F.col("n") >= at_least
    while step <= last:
        counts = _scan(blocks, step, cycle, seen)
        if step:
            counts = counts.unionByName(spark.read.schema(COUNTS).parquet(f"{folder}/step={step - 1}").where(over >= step))
        # Phrases that had their cycle without being frequent are done with.
        (counts.groupBy("name", "tag").agg(F.sum("n").alias("n")).where(enough | (over > step))
         .write.parquet(f"{folder}/step={step}"))
        found = (spark.read.schema(COUNTS).parquet(f"{folder}/step={step}").where(enough & (size < longest))
                 .select(size.alias("size"), slot.alias("slot")).distinct().toArrow())
        rows, slots = found["size"].to_numpy() - 1, found["slot"].to_numpy()
        new = seen[rows, slots] == NEVER
        step += 1
        if new.any():
            seen[rows[new], slots[new]] = step
            last = step + cycle - 1
    counted = spark.read.schema(f"{COUNTS}, step int").parquet(folder).where(enough & (over == F.col("step")))
    phrase = F.substring_index("name", "\t", -1)
    return counted.select(F.expr("left(name, length(name) - length(substring_index(name, '\t', -1)) - 1)").alias("lang"),
                          phrase.alias("phrase"), size.alias("size"), "n")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", at_least: int = 30, longest: int = 4,
                 covered_percent: int = 80, best: int = 2000, cycle: int = 2) -> DataFrame:
    """Each language's ``best`` phrases by how seldom their parts stand apart.

    A phrase's score is ``2,000,000 * a / (l + r)``, rounded down: ``a`` counts the phrase, ``l``
    and ``r`` its two parts where it is cut so that this is least. A phrase goes if a longer one
    holds it in ``covered_percent`` of its places. ``n`` counts the language's words.
    """
    ship_python_code()
    blocks = _blocks(docs, text, lang, cycle)
    known = frequent_phrases(blocks, at_least, longest, cycle)
    words = F.split("phrase", " ")
    candidates = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    def joined(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    inner = F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: joined(start, length)))
    covered = (candidates.where("size > 2").select("lang", F.explode(F.flatten(inner)).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(covered, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered_percent,
                              F.lit(True))))
    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": joined(F.lit(1), F.col("k")), "right": joined(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language in the ``documents`` table."""
    return collocations(table(spark, data_dir, "documents"))
