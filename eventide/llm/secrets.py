"""Secrets in documents: known forms, and strings too random to be words.

Known forms are found by pattern. Unknown ones by a window sliding over every long string
of hexadecimal or base-64 characters: the window keeps a count for each character, and one
step changes two counts and with them the window's Shannon entropy. Windows above their
class's limit make a span, unless the string is of a form on the allow list.

Everything is a column expression. Defined results: a null text counts as empty and has no
spans; texts of any length are scanned whole; spans count code points, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import table


@dataclass(frozen=True)
class Known:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


KNOWN = (
    Known("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Known("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Shorter runs can't hold a match, so the length stands in the pattern.
    Known("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """A string class and the entropy, in bits per character, that marks a window as random."""

    kind: str
    pattern: str
    window: int
    limit: float


#: Strings must mix digits and letters; a lookbehind starts each search at a string's first character.
CLASSES = (
    CharacterClass("random_hex", r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])", 24, 3.0),
    CharacterClass("random_base64", r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[0-9A-Za-z+/_-]{24,}", 24, 3.9),
)

#: Long strings that are no secrets: UUIDs, alphabets and digit rows, placeholders, paths and slugs of words.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|0123456789|(?i:abcdefgh|example|placeholder)"
           r"|^([A-Za-z]*[/_-])+[A-Za-z]*[0-9]{0,4}$|^([A-Za-z]+|[0-9]+)([/_-]([A-Za-z]+|[0-9]+))+$")

SPAN = "struct<start:bigint,rank:int,stop:bigint,kind:string>"
MATCH = "struct<start:bigint,match:string,part:string>"
BLOCK = 256


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """The array ``items``, which is not empty, in consecutive arrays of ``BLOCK``.

    A fold that collects results copies them at every step. Folding blocks, and then what they
    gave, keeps the time in proportion to the number of items.
    """
    return _with(items, lambda all_items: F.transform(F.sequence(F.lit(1), F.size(all_items), F.lit(BLOCK)),
                                                      lambda first: F.slice(all_items, first, F.lit(BLOCK))))


def _located(text: Column, pattern: str, group: int) -> Column:
    """All matches as an array of ``(start, match, part)``, in order.

    What lies between matches is what splitting gives, and lengths add up to positions.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    none = F.array().cast(f"array<{MATCH}>")

    def begin(found: Column) -> Column:
        return F.struct(F.lit(0).cast("long").alias("at"), found.alias("found"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        match = F.struct(start.alias("start"), x["match"].alias("match"), x["part"].alias("part"))
        return F.when(x["match"].isNull(), done).otherwise(F.struct(
            (start + F.length(x["match"])).alias("at"), F.concat(done["found"], F.array(match)).alias("found")))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda m: F.struct(
            (done["at"] + m["start"]).alias("start"), m["match"].alias("match"), m["part"].alias("part")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(moved)).alias("found"))

    pieces = F.arrays_zip(between.alias("gap"), matches.alias("match"), parts.alias("part"))
    located = F.transform(_blocks(pieces), lambda block: F.aggregate(block, begin(none), add))
    found = F.aggregate(located, begin(F.array().cast(f"array<array<{MATCH}>>")), join, lambda done: F.flatten(done["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _span(start: Column, stop: Column, kind: str, rank: int) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"))


def known_spans(text: Column, known: Known, rank: int) -> Column:
    long_enough = F.filter(_located(text, known.pattern, known.group),
                           lambda m: F.length(m["part"]) >= known.shortest)
    return F.transform(long_enough, lambda m: _span(m["start"], m["start"] + F.length(m["match"]), known.kind, rank))


def _weight(count: Column) -> Column:
    """``count * log2(count)``, which a window's entropy sums up; 0 for no character."""
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def random_part(string: Column, window: int, limit: float) -> Column:
    """``(first, last)`` start of the string's windows whose entropy exceeds ``limit``; null if none."""
    def step(state: Column, at: Column) -> Column:
        entering = F.ascii(F.substring(string, at, F.lit(1)))
        leaving = F.when(at > window, F.ascii(F.substring(string, at - window, F.lit(1)))).otherwise(F.lit(-1))
        more = F.element_at(state["counts"], entering + 1)
        fewer = F.when(leaving >= 0, F.element_at(state["counts"], leaving + 1)).otherwise(F.lit(0))
        same = entering == leaving
        weight = state["weight"] + F.when(same, 0.0).otherwise(
            _weight(more + 1) - _weight(more) + F.when(leaving >= 0, _weight(fewer - 1) - _weight(fewer)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, code: n + (code == entering).cast("int")
                             - (code == leaving).cast("int"))
        hot = (at >= window) & (math.log2(window) - weight / window > limit)
        here = at - window
        return F.struct(counts.alias("counts"), weight.alias("weight"),
                        F.when(hot & state["first"].isNull(), here).otherwise(state["first"]).alias("first"),
                        F.when(hot, here).otherwise(state["last"]).alias("last"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("weight"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step,
                       lambda done: F.struct(done["first"].alias("first"), done["last"].alias("last")))


def random_spans(text: Column, strings: CharacterClass, rank: int, allowed: str) -> Column:
    candidates = F.filter(_located(text, strings.pattern, 0), lambda m: ~m["match"].rlike(allowed))
    judged = F.transform(candidates, lambda m: F.struct(
        m["start"].alias("start"), random_part(m["match"], strings.window, strings.limit).alias("hot")))
    return F.transform(F.filter(judged, lambda c: c["hot"]["first"].isNotNull()), lambda c: _span(
        c["start"] + c["hot"]["first"], c["start"] + c["hot"]["last"] + strings.window, strings.kind, rank))


def find_secrets(docs: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``known_spans`` and ``random_spans``: arrays of ``(start, rank, stop, kind)`` in order."""
    content = F.coalesce(F.col(text), F.lit(""))
    known = [known_spans(content, k, i) for i, k in enumerate(KNOWN)]
    found = [random_spans(content, c, len(KNOWN) + i, allowed) for i, c in enumerate(CLASSES)]
    return docs.withColumns({
        "known_spans": F.array_sort(F.concat(*known)).cast(f"array<{SPAN}>"),
        "random_spans": F.array_sort(F.concat(*found)).cast(f"array<{SPAN}>")})


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every stretch that ``spans``, in order of their starts, cover replaced by ``mark``."""
    def state(at: Column, out: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), out.alias("out"))

    def between(content: Column, start: Column, stop: Column) -> Column:
        return F.substring(content, (start + 1).cast("int"), (stop - start).cast("int"))

    def cut(done: Column, block: Column) -> Column:
        first = done["at"]
        last = F.greatest(first, F.array_max(F.transform(block, lambda s: s["stop"])))
        kept = _with(between(text, first, last), lambda stretch: F.aggregate(
            block, state(first, F.array().cast("array<string>")),
            lambda inner, s: state(F.greatest(inner["at"], s["stop"]), F.when(s["start"] < inner["at"], inner["out"]).otherwise(
                F.concat(inner["out"], F.array(between(stretch, inner["at"] - first, s["start"] - first), F.lit(mark)))))))
        return _with(kept, lambda k: state(k["at"], F.concat(done["out"], F.array(k["out"]))))

    done = F.aggregate(
        _blocks(spans), state(F.lit(0), F.array().cast("array<array<string>>")), cut,
        lambda all_cut: F.concat(F.array_join(F.flatten(all_cut["out"]), ""), between(text, all_cut["at"], F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(_count(k.kind).alias(f"n_{k.kind}") for k in KNOWN),
                        F.sha2(listed(F.col("known_spans")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known_spans", "random_spans"))).alias("spans"))
