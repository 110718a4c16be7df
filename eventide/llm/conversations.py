"""Repairing the turns of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Turns are kept, deleted, given another role, or added empty, at the least total cost.
The costs of finishing from each state are computed from the last turn backwards, but stored
only at about the square root of the turns; walking forward, each block between two of these
checkpoints is computed again, and the alphabetically least of the cheapest edits is taken.

A conversation streams through one task twice: first its turns without texts, which decide
the edits, then the texts, which are written or hashed one by one and never held together. A
task keeps some 20 bytes a turn of the conversation at hand.

Defined results: null roles and texts count as one space; turns go by number, null ones first,
equal ones by role and then by a digest of the text; equal rows are turns of their own. A
conversation without an id is one like any other. Columns beyond the four are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_python_code

#: What the conversation waits for: its first turn, the first user turn after the system's,
#: an assistant turn, or the next user turn. It may end in the first and in the last state.
START, OPENED, ASKED, ANSWERED = range(4)
NEVER = 1 << 60
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The state that an added or renamed turn leads to.
AFTER_ADDED = (ASKED, ASKED, ANSWERED, ASKED)
ADDED_ROLE = ("user", "user", "assistant", "user")
AFTER_KEPT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
LEGAL = {"su", "ua", "au"}
GONE, CUT, SOUND = "x", "t", "."

REPORT = T.StructType([T.StructField("gaps", T.LongType()), T.StructField("blank", T.LongType()),
                       T.StructField("duplicate", T.LongType()), T.StructField("truncated", T.LongType()),
                       T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()),
                       T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
TURN = T.StructType([T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()),
                     T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """``costs`` of going on from each state, where turns may be added first."""
    return tuple(min(costs[q], INSERT + costs[AFTER_ADDED[q]], 2 * INSERT + costs[AFTER_ADDED[AFTER_ADDED[q]]])
                 for q in range(4))


FINISH = [0, NEVER, NEVER, 0]


def _choices(initial: str, fault: str, after: tuple[int, ...]) -> list[tuple[int, int, int]]:
    """Per state: the cost of deleting, keeping and renaming this turn, given the costs ``after`` it."""
    extra = TRUNCATED if fault == CUT else 0
    found = []
    for q in range(4):
        kept = AFTER_KEPT.get((q, initial)) if fault != GONE else None
        found.append((DELETE + after[q],
                      NEVER if kept is None else extra + after[kept],
                      NEVER if fault == GONE else REROLE + extra + after[AFTER_ADDED[q]]))
    return found


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The least cost, and the edits' letters: Delete, Insert, Keep or Rerole.

    ``faults`` has a letter for each turn: one that must go, one that was cut off, or a sound one.
    """
    n, step = len(initials), math.isqrt(len(initials)) + 1
    costs = _with_inserts(FINISH)
    checkpoints = {n: costs}
    for i in reversed(range(n)):
        costs = _with_inserts([min(c) for c in _choices(initials[i], faults[i], costs)])
        if i % step == 0:
            checkpoints[i] = costs
    total, state, edits = costs[START], START, []
    for begin in range(0, n, step):
        end = min(begin + step, n)
        block = [checkpoints[end]]
        for i in reversed(range(begin, end)):
            block.append(_with_inserts([min(c) for c in _choices(initials[i], faults[i], block[-1])]))
        block.reverse()
        for i in range(begin, end):
            while True:
                least, (deleted, kept, _) = block[i - begin][state], _choices(initials[i], faults[i], block[i - begin + 1])[state]
                if deleted == least:
                    edits.append("D")
                elif INSERT + block[i - begin][AFTER_ADDED[state]] == least:
                    edits.append("I")
                    state = AFTER_ADDED[state]
                    continue
                elif kept == least:
                    edits.append("K")
                    state = AFTER_KEPT[state, initials[i]]
                else:
                    edits.append("R")
                    state = AFTER_ADDED[state]
                break
    while FINISH[state]:
        edits.append("I")
        state = AFTER_ADDED[state]
    return total, "".join(edits)


class _Conversation:
    """One conversation: its turns first, then its texts."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.turns: list = []
        self.digests: list[bytes] = []
        self.initials, self.marks = bytearray(), bytearray()
        self.numbers: tuple[int, int, int] | None = None
        self.edits: Iterator[str] | None = None
        self.state, self.place, self.hash = START, 0, hashlib.sha256()

    def add(self, turn: int | None, initial: str, mark: str, digest: bytes) -> None:
        if turn is not None:
            low, high, seen = self.numbers or (turn, turn - 1, 0)
            self.numbers = (low, turn, seen + (turn > high))
        self.initials += (initial if initial in ("s", "u", "a") else "?").encode()
        self.marks += mark.encode()
        self.digests.append(digest)

    def decide(self) -> None:
        first = np.zeros(len(self.digests), dtype=bool)
        first[np.unique(np.array(self.digests, dtype="S16"), return_index=True)[1]] = True
        self.digests = []
        initials = self.initials.decode()
        # A blank turn stays blank when it is also a copy.
        marks = "".join(m if m == "b" else "d" if not new else m for m, new in zip(self.marks.decode(), first.tolist()))
        low, high, seen = self.numbers or (0, -1, 0)
        cost, self.audit = cheapest_edits(initials, marks.replace("b", GONE).replace("d", GONE))
        self.counts = [high - low + 1 - seen, marks.count("b"), marks.count("d"), marks.count(CUT),
                       sum(initials[i:i + 2] not in LEGAL for i in range(len(initials) - 1)), cost]
        self.edits = iter(self.audit)

    def _emit(self, edit: str, role: str, text: str) -> tuple:
        self.hash.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
        self.place += 1
        return self.conv_id, self.place, edit, role, text

    def repair(self, role: str, text: str) -> Iterator[tuple]:
        """The turns that come out for the next one that went in."""
        if self.edits is None:
            self.decide()
        for edit in self.edits:
            if edit == "D":
                return
            if edit == "K":
                self.state = AFTER_KEPT[self.state, role[:1]]
                yield self._emit(edit, role, text)
                return
            added = ADDED_ROLE[self.state]
            self.state = AFTER_ADDED[self.state]
            yield self._emit(edit, added, "" if edit == "I" else text)
            if edit == "R":
                return

    def finish(self) -> Iterator[tuple]:
        if self.edits is None:
            self.decide()
        for edit in self.edits:
            role, self.state = ADDED_ROLE[self.state], AFTER_ADDED[self.state]
            yield self._emit(edit, role, "")

    def report(self) -> tuple:
        return self.conv_id, *self.counts, self.audit, self.hash.hexdigest()


def _streamed(batches: Iterator[pa.RecordBatch], reports: bool) -> Iterator[tuple]:
    now = None
    for batch in batches:
        for conv_id, kind, turn, role, digest, mark, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield from _closed(now, reports)
                now = _Conversation(conv_id)
            if kind == 1:
                now.add(turn, role[:1], mark, digest)
            elif kind == 2:
                for made in now.repair(role, text):
                    if not reports:
                        yield made
    if now is not None:
        yield from _closed(now, reports)


def _closed(now: _Conversation, reports: bool) -> Iterator[tuple]:
    rest = list(now.finish())
    if reports:
        yield now.report()
    else:
        yield from rest


def _repaired(turns: DataFrame, reports: bool, known: DataFrame | None = None) -> DataFrame:
    ship_python_code()
    id_field = turns.schema["conv_id"]
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    last = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    mark = F.when(last == "", "b").when(last.isin(".", "!", "?"), SOUND).otherwise(CUT)
    digest = F.unhex(F.md5(F.concat_ws("\0", role, text)))
    nothing = F.lit(None).cast("string")
    # Each turn goes out twice: without its text, to decide the edits, and with it.
    both = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"),
                        mark.alias("mark"), text.alias("text"))
    rows = both.select("conv_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("kind"), "turn", "role", "digest", "mark", "text")
    rows = rows.withColumn("text", F.when(F.col("kind") == 2, F.col("text")))
    if known is not None:
        empty = [F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), nothing.alias("role"),
                 F.lit(None).cast("binary").alias("digest"), nothing.alias("mark"), nothing.alias("text")]
        rows = rows.unionByName(known.select("conv_id").distinct().select("conv_id", *empty))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    schema = T.StructType([id_field, *(REPORT if reports else TURN).fields])
    arrow = [(f.name, a) for f, a in zip(schema.fields, _arrow_types(schema))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in _streamed(batches, reports):
            held.append(row)
            size += 100 + len(row[-1]) + len(row[-2])
            if size > 8_000_000:
                yield _batch(held, arrow)
                held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return ordered.mapInArrow(run, schema)


def _arrow_types(schema: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema.fields]


def _batch(rows: list[tuple], arrow: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), arrow)],
                                      names=[name for name, _ in arrow])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns ``(conv_id, turn, role, text)`` after repair: ``conv_id``, ``place`` (from 1), ``edit``, ``role``, ``text``."""
    return _repaired(turns, reports=False)


def repair_reports(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost and letters of the edits, digest of the result.

    ``known`` names conversations (``conv_id``) that get a row even if ``turns`` has none of theirs.
    Of a turn's faults the first counts: blank, a copy of an earlier turn, cut off.
    """
    return _repaired(turns, reports=True, known=known)
