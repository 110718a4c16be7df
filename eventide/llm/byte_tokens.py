"""Byte-level BPE: texts to token ids and back.

Texts are split by a small automaton instead of a regular expression. Every code point
becomes a symbol (its class, with what follows taken into account), every symbol is a
function from state to state, and such functions compose associatively. So blocks of code
points are composed side by side, the compositions are scanned, and each block is replayed
from its true first state to find where pieces start. Each distinct piece is merged once
and then looked up; token offsets are kept to decode by one gather from the vocabulary.

Defined results: a null text counts as empty; an empty text has no tokens; texts of any
length are encoded whole; special tokens have no meaning, so their strings are plain text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from eventide.llm.batches import append_columns, table, together

# Symbols. A white-space character that a text character follows stands apart from its run.
END, LETTER, NUMBER, OTHER, LAST_BLANK, LAST_SPACE, SPACE, SUFFIX_1, SUFFIX_2 = range(9)
# States: what the previous character leaves behind.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_SPACE, ONE_MORE, TWO_MORE = range(8)
STATES = 8
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

BLOCK = 64
#: The piece cache is emptied at this size; results don't depend on it.
CACHED_PIECES = 400_000


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[first == ord("L")] = LETTER
    classes[first == ord("N")] = NUMBER
    classes[WHITE_SPACE] = SPACE
    return classes


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here", by symbol and state."""
    step = np.zeros((9, STATES), np.uint8)
    starts = np.ones((9, STATES), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        step[symbol] = state
        starts[symbol, [state, AFTER_BLANK]] = False
    step[LETTER, ONE_MORE], step[LETTER, TWO_MORE] = FREE, ONE_MORE
    starts[LETTER, [ONE_MORE, TWO_MORE]] = False
    step[LAST_BLANK], step[LAST_SPACE], step[SPACE] = AFTER_BLANK, FREE, IN_SPACE
    starts[SPACE, IN_SPACE] = False
    for symbol, state in ((SUFFIX_1, ONE_MORE), (SUFFIX_2, TWO_MORE)):
        step[symbol] = state
        step[symbol, [IN_OTHERS, AFTER_BLANK]] = IN_OTHERS
        starts[symbol, [IN_OTHERS, AFTER_BLANK]] = False
    return step, starts


STEP, STARTS = _automaton()


def symbols(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The symbol of every code point; ``ends`` are the positions between texts."""
    out = classes[points]
    out[ends] = END
    after = np.append(out[1:], np.uint8(END))
    last = (out == SPACE) & (after != SPACE) & (after != END)
    quotes = np.flatnonzero((points == ord("'")) & (after == LETTER))
    out[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)
    padded = np.append(points, [0, 0]).astype(np.uint32)
    one, two = padded[quotes + 1], padded[quotes + 2]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SUFFIX_1
    pairs = [(ord(a) << 21) | ord(b) for a, b in ("re", "ve", "ll")]
    out[quotes[np.isin((one.astype(np.int64) << 21) | two, pairs)]] = SUFFIX_2
    return out


def piece_starts(symbol: np.ndarray) -> np.ndarray:
    """Where pieces begin (and where texts end), by a scan over composed transitions."""
    n = len(symbol)
    blocks = np.ascontiguousarray(np.append(symbol, np.full(-n % BLOCK, END, np.uint8)).reshape(-1, BLOCK).T)
    step = STEP.ravel()
    through = np.tile(np.arange(STATES, dtype=np.uint8), (blocks.shape[1], 1))
    for row in blocks:
        through = step[row[:, None].astype(np.intp) * STATES + through]
    width = 1
    while width < len(through):  # through[i] becomes the composition of blocks 0 to i
        through[width:] = np.take_along_axis(through[width:], through[:-width].astype(np.intp), 1)
        width *= 2
    state = np.append(np.uint8(FREE), through[:-1, FREE])
    begins = np.empty(blocks.shape, bool)
    starts = STARTS.ravel()
    for k, row in enumerate(blocks):
        at = row.astype(np.intp) * STATES + state
        begins[k] = starts[at]
        state = step[at]
    return np.flatnonzero(begins.T.ravel()[:n])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always join the neighbours of lowest rank, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    waiting = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(waiting)

    def offer(i: int, stop: int) -> None:
        rank = ranks.get(piece[i:stop])
        if rank is not None:
            heappush(waiting, (rank, i, stop))

    while waiting:
        _, i, stop = heappop(waiting)
        middle = end[i]
        if not 0 < middle < n or end[middle] != stop:
            continue  # one of the two has been joined with another part
        end[i], end[middle], before[stop] = stop, 0, i
        if stop < n:
            offer(i, end[stop])
        if i:
            offer(before[i], stop)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


def read_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file's tokens: lines of a base64 token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids and decodes them."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.ranks, self.classes = ranks, classes
        self.pieces: dict[bytes, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all_tokens = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        joined = b"\x00".join(texts) + b"\x00"
        points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        offsets = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        text_ends = np.searchsorted(offsets, np.cumsum([len(t) + 1 for t in texts]))
        begins = piece_starts(symbols(points, text_ends, self.classes))
        at = np.append(0, offsets)[begins].tolist()
        known, out, first = self.pieces, [], 0
        for last in np.searchsorted(begins, text_ends).tolist():
            ids = []
            for a, b in zip(at[first:last], at[first + 1:last + 1]):
                piece = joined[a:b]
                found = known.get(piece)
                if found is None:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    found = known[piece] = np.array(merge_pairs(piece, self.ranks), "<u4").tobytes()
                ids.append(found)
            out.append(b"".join(ids))
            first = last + 1
        return out

    def offsets(self, ids: bytes) -> np.ndarray:
        """Byte offset of every token, and at last the length of the text."""
        return np.append(0, np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]))

    def decode(self, ids: bytes, offsets: np.ndarray | None = None) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        offsets = self.offsets(ids) if offsets is None else offsets
        shift = np.repeat(self.starts[tokens] - offsets[:-1], np.diff(offsets))
        return self.all_tokens[shift + np.arange(len(shift))].tobytes()


def tokenize(docs: DataFrame, rank_file: str, text: str = "text", digests_only: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit) and ``decoded``, the
    bytes that the ids decode to. ``digests_only`` gives the SHA-256 of both instead, as
    ``ids_sha256`` and ``decoded_sha256``, and leaves the text out.
    """
    with open(rank_file, "rb") as file:
        # The broadcast value stays with a worker between tasks, and so does its piece cache.
        shared = docs.sparkSession.sparkContext.broadcast({"ranks": file.read(), "classes": character_classes()})

    def compute(values: list[bytes | None]) -> list:
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = ByteTokenizer(read_ranks(shared.value["ranks"]), shared.value["classes"])
        tokenizer = shared.value["tokenizer"]
        counts, ids, decoded = [], [], []
        for group in together(values):
            for encoded in tokenizer.encode(group):
                back = tokenizer.decode(encoded)
                counts.append(len(encoded) // 4)
                ids.append(hashlib.sha256(encoded).hexdigest() if digests_only else encoded)
                decoded.append(hashlib.sha256(back).hexdigest() if digests_only else back)
        kind = pa.string() if digests_only else pa.binary()
        return [pa.array(counts, pa.int64()), pa.array(ids, kind), pa.array(decoded, kind)]

    names, kind = (("ids_sha256", "decoded_sha256"), StringType()) if digests_only else \
        (("token_ids", "decoded"), BinaryType())
    return append_columns(docs, text, [StructField("n_tokens", LongType()), *(StructField(n, kind) for n in names)],
                          compute, drop=(text,) if digests_only else ())


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), digests_only=True)
