"""Token ids of a corpus in compressed files.

Ids are written with canonical Huffman codes of limited length, made from their counts in
the whole corpus. A file row is a block that decodes without the others: the documents'
ids and lengths, the packed codes, and the bit offset of every ``LANE``-th id. Those
checkpoints let a table look-up decode all lanes of a block side by side.

Words repeat, so each distinct one is tokenized once per Python worker and then looked up.

Defined results: a null text counts as empty and holds the end id alone; repeated rows are
written each; documents stand in ascending order of id; an empty table gives no blocks.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from eventide.llm.batches import TOGETHER, stored, table, texts, together
from eventide.session import ship_python_code

#: No code is longer; the decoding table has 2**LONGEST entries.
LONGEST = 18
BLOCK_IDS = 1 << 20
LANE = 256
#: The worker's word cache is emptied at this size; results don't depend on it.
CACHED_WORDS = 500_000
#: Such a word, perhaps with closing ASCII marks, needs no normalizer or pre-tokenizer: these part just the two.
LATIN_WORD = re.compile(r"[a-zß-öø-ÿ]+")
#: Byte-level vocabularies write white space, control bytes and the soft hyphen as characters from 256 on.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

#: This byte is in no UTF-8 text; here it stands between texts.
BREAK = b"\xff"
GAPS = np.isin(np.arange(256), [*b" \t\n\r\v\f", 255])

#: Every block also holds the code's lengths, so that it can be decoded on its own.
BLOCK_SCHEMA = ("part int, ids_before long, n_ids long, doc_ids binary, lengths binary, "
                "checkpoints binary, codes binary, code_lengths binary")


class WordTokenizer:
    """Encodes texts as the tokenizer file says, one distinct word at a time.

    For byte-level files that mark word ends with ``</w>`` and whose normalizer and
    pre-tokenizer never look across ASCII white space.
    """

    def __init__(self, definition: str, kind: str = "<u4"):
        self.whole = Tokenizer.from_str(definition)
        self.added = [t.content.encode() for t in self.whole.get_added_tokens_decoder().values()]
        self.id_bytes = [i.tobytes() for i in np.arange(self.whole.get_vocab_size(), dtype=kind)]
        self.known: dict[bytes, bytes] = {}
        # Pieces hold no white space, so many go through the merges in one call; each one's last id closes it.
        self.kind, self.pieces = kind, Tokenizer(self.whole.model)
        self.pieces.pre_tokenizer = WhitespaceSplit()
        self.closes = np.zeros(len(self.id_bytes), bool)
        self.closes[[i for piece, i in self.whole.get_vocab(False).items() if piece.endswith("</w>")]] = True

    def _learn(self, words: list[bytes]) -> None:
        joined, id_bytes = b"\x00".join(words), self.id_bytes
        if joined.count(b"\x00") >= len(words) or any(a in joined for a in self.added):
            # A word with an added token or the joining character goes through the tokenizer alone.
            odd = [w for w in words if b"\x00" in w or any(a in w for a in self.added)]
            for word, found in zip(odd, self.whole.encode_batch([w.decode() for w in odd], add_special_tokens=False)):
                self.known[word] = b"".join([id_bytes[i] for i in found.ids])
            words = [w for w in words if w not in self.known]
            joined = b"\x00".join(words)
        if not words:
            return
        split, normalize = self.whole.pre_tokenizer.pre_tokenize_str, self.whole.normalizer.normalize_str
        forms = joined.decode().lower().split("\x00")
        stems = [form.rstrip(string.punctuation) for form in forms]
        marks = [form[len(stem):] for form, stem in zip(forms, stems, strict=True)]
        odd = {}
        for at, stem in enumerate(stems):
            if not (stem.isascii() and stem.isalpha()):
                if LATIN_WORD.fullmatch(stem):
                    stems[at] = stem.encode().decode("latin-1").translate(HIDDEN_BYTES)
                else:
                    odd[words[at]] = [piece for piece, _ in split(normalize(words[at].decode()))]
                    stems[at] = marks[at] = ""
        ids_of = self._merge({*stems, *marks, *(piece for parts in odd.values() for piece in parts)} - {""})
        self.known.update(zip(words, map(add, map(ids_of.__getitem__, stems), map(ids_of.__getitem__, marks))))
        for word, parts in odd.items():
            self.known[word] = b"".join([ids_of[piece] for piece in parts])

    def _merge(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of every piece; none for the empty one."""
        ids = np.array(self.pieces.encode_batch_fast([" ".join(pieces)])[0].ids, self.kind)
        stops = ((np.flatnonzero(self.closes[ids]) + 1) * ids.itemsize).tolist()
        packed = ids.tobytes()
        spans = zip(pieces, [0, *stops][:-1], stops, strict=True)
        return {"": b""} | {piece: packed[start:stop] for piece, start, stop in spans}

    def encode(self, values: list[bytes], end_id: int) -> list[bytes]:
        """The ids of every text as little-endian numbers, closed by ``end_id``."""
        data = np.frombuffer(BREAK + BREAK.join(values) + BREAK, np.uint8)
        gap = GAPS[data]
        offsets = np.concatenate([[0], np.flatnonzero(gap[1:] != gap[:-1]) + 1, [len(data)]]).astype(np.int64)
        # Gaps and words take turns, a gap first and last.
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        words, place = np.unique(coded.indices.to_numpy()[1::2], return_inverse=True)
        _, cuts, letters = coded.dictionary.take(pa.array(words)).buffers()
        cuts, letters = np.frombuffer(cuts, np.int64)[:len(words) + 1].tolist(), letters.to_pybytes() if letters else b""
        words = [letters[start:stop] for start, stop in zip(cuts, cuts[1:])]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        packed = list(map(self.known.get, words))
        new = [i for i, found in enumerate(packed) if found is None]
        self._learn([words[i] for i in new])
        for i in new:
            packed[i] = self.known[words[i]]
        ids, sizes = np.frombuffer(b"".join(packed), self.kind), np.fromiter(map(len, packed), np.int64, len(packed))
        sizes //= ids.itemsize
        firsts, n = (np.cumsum(sizes) - sizes)[place], sizes[place]
        stops = np.concatenate([[0], np.cumsum(n)])
        ids = ids[np.repeat(firsts - stops[:-1], n) + np.arange(stops[-1])].tobytes()
        # A text ends where the words before its closing break do.
        ends = (stops[np.searchsorted(offsets[1:-1:2], np.flatnonzero(data == 255))] * np.dtype(self.kind).itemsize).tolist()
        return [ids[start:stop] + self.id_bytes[end_id] for start, stop in zip(ends, ends[1:])]


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (0 for ids that never occur).

    The coin collector's method: level by level, pairs of the cheapest entries so far
    compete with the single ids; going back, each level lengthens the ids it took.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    entries, taken = single, []
    for _ in range(longest - 1):
        pairs = entries[:len(entries) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        taken.append(rank < len(single))
        entries = both[rank]
    wanted = 2 * len(used) - 2
    for is_single in reversed(taken):
        singles = int(is_single[:wanted].sum())
        lengths[order[:singles]] += 1
        wanted = 2 * (wanted - singles)
    lengths[order[:wanted]] += 1
    return lengths


class HuffmanCode:
    """A canonical code: lengths alone define it."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        sizes = 1 << (LONGEST - lengths[order])
        starts = np.cumsum(sizes) - sizes
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (LONGEST - lengths[order])
        self.ids = np.zeros(1 << LONGEST, np.uint32)
        self.ids[:sizes.sum()] = np.repeat(order, sizes)

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes in 64-bit words, first bit highest, and the bit offset of every lane."""
        length = self.lengths[ids]
        offset = np.cumsum(length) - length
        word, free = offset >> 6, 64 - (offset & 63) - length
        code = self.codes[ids]
        packed = np.zeros(int(offset[-1] + length[-1] >> 6) + 2, np.uint64)
        inside = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64),
                          code >> np.maximum(-free, 0).astype(np.uint64))
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        packed[word[first]] = np.bitwise_or.reduceat(inside, first)
        over = free < 0
        packed[word[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
        return packed, offset[::LANE]

    def unpack(self, packed: np.ndarray, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        lanes = np.empty((LANE, len(checkpoints)), np.uint32)
        at, last = checkpoints.copy(), 64 * (len(packed) - 1) - 1
        for row in lanes:
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            # Two shifts, as shifting by all 64 bits is undefined.
            bits = packed[word] << shift | packed[word + 1] >> np.uint64(1) >> np.uint64(63) - shift
            row[:] = self.ids[bits >> np.uint64(64 - LONGEST)]
            at = np.minimum(at + self.lengths[row], last)
        return lanes.T.ravel()[:n_ids]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """``(doc_id, ids)`` with ids as little-endian unsigned integers, ``<u2`` where the vocabulary allows."""
    ship_python_code()
    with open(tokenizer_file, encoding="utf-8") as file:
        # The broadcast value stays with a worker between tasks, and so does its word cache.
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = WordTokenizer(shared.value["definition"], kind)
        for batch in batches:
            groups = together(texts(batch.column("text")), 2 * TOGETHER)
            ids = [x for group in groups for x in shared.value["tokenizer"].encode(group, end_id)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def count_ids(encoded: DataFrame, kind: str = "<u4") -> np.ndarray:
    """How often every id occurs in the corpus; as long as the largest id asks for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def pack_blocks(encoded: DataFrame, lengths: np.ndarray, kind: str = "<u4") -> DataFrame:
    """Blocks of ``(doc_id, ids)`` in ascending order of ``doc_id``; one file part per range of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = HuffmanCode(lengths), TaskContext.get().partitionId(), 0
        docs, held, size, width = [], [], 0, np.dtype(kind).itemsize
        shared_lengths = zlib.compress(lengths.astype(np.uint8).tobytes())

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), kind)
            packed, checkpoints = code.pack(ids)
            made = [part, before, len(ids), np.array(docs, "<i8").tobytes(),
                    np.array([len(h) // width for h in held], "<i8").tobytes(), checkpoints.astype("<i8").tobytes(),
                    packed.astype("<u8").tobytes(), shared_lengths]
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array([m], k) for m, k in zip(made, kinds)],
                                              names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc)
                held.append(ids)
                size += len(ids) // width
                if size >= BLOCK_IDS:
                    yield block()
                    before += size
                    docs, held, size = [], [], 0
        if held:
            yield block()

    return encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCK_SCHEMA)


def read_documents(blocks: DataFrame, digests_only: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from blocks; ``start`` counts all ids before the document.

    ``digests_only`` gives ``ids_crc32`` in place of the ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, known = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["code_lengths"] != known:
                    known = row["code_lengths"]
                    code = HuffmanCode(np.frombuffer(zlib.decompress(known), np.uint8).astype(np.int64))
                ids = code.unpack(np.frombuffer(row["codes"], "<u8"), np.frombuffer(row["checkpoints"], "<i8"),
                                  row["n_ids"]).astype("<u4").tobytes()
                sizes = np.frombuffer(row["lengths"], "<i8")
                stops = np.cumsum(sizes)
                each = [ids[4 * a:4 * b] for a, b in zip((stops - sizes).tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(np.full(len(sizes), row["part"], np.int32)),
                    pa.array(row["ids_before"] + stops - sizes), pa.array(sizes),
                    pa.array([zlib.crc32(e) for e in each], pa.int64()) if digests_only else pa.array(each, pa.binary())],
                    names=["doc_id", "part", "start", "n_tokens", last])

    last = "ids_crc32" if digests_only else "ids"
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each file part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = F.broadcast(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    found = blocks.mapInArrow(run, f"doc_id long, part int, start long, n_tokens long, {last} "
                                   + ("long" if digests_only else "binary"))
    return found.join(parts, "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", last)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids, read the files back, and give each document's place and digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = stored(encode_documents(table(spark, data_dir, "documents"),
                                      os.path.join(folder, "word_bpe_49k.json"), end_id=1, kind="<u2"), "token-ids")
    lengths = code_lengths(count_ids(encoded, "<u2"))
    return read_documents(stored(pack_blocks(encoded, lengths, "<u2"), "token-files"), digests_only=True)
