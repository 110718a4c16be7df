"""License notices in documents, by ordered signatures.

A text becomes its lower-case words with one space between them. The words that signatures
name as keywords decide which of the patterns are tried at all. A detection gives way to one
of an earlier signature whose words contain all of its own: "GNU General Public License
version 3 or later" is one license, not three.

Everything is a column expression. Defined results: a null text counts as empty, and a text
without words has no licenses; texts of any length are read whole; words count from 0; input
columns named like the new ones give way to them. The work on a text grows with its length
and with its number of detections.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import table
from eventide.llm.license_rules import PHRASES, Signature, signatures

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Control characters, which no word holds, mark where matches start and stop.
FIRST, LAST = "\x01", "\x02"
PLACE = "struct<start:int,back:int,rank:int,label:string,weight:double>"
SUMMARY = "struct<label:string,places:bigint,first_word:bigint,last_word:bigint,weight:double>"
OPEN = "struct<stop:int,rank:int>"


def _rules(found: list[Signature]) -> Column:
    rows = [{"rank": rank, "keywords": s.keywords, "pattern": f"(?<= )(?:{s.pattern})(?= )", "label": s.label, "weight": s.weight}
            for rank, s in enumerate(found)]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<rank:int,keywords:array<string>,pattern:string,label:string,weight:double>>")


def _marked(words: Column, mark: Column, at_start: bool) -> Column:
    """Numbers of the words that carry ``mark`` at their start or end."""
    has = F.startswith if at_start else F.endswith
    return F.array_compact(F.transform(words, lambda word, i: F.when(has(word, mark), i)))


def _places(text: Column, rule: Column) -> Column:
    """All places where the rule's pattern matches, in order; ``back`` is the last word's number, negated."""
    marked = F.regexp_replace(text, rule["pattern"], F.lit(f"{FIRST}$0{LAST}"))
    # The text starts with a space, so its first word is the second piece.
    words = F.split(marked, " ")
    return F.transform(
        F.arrays_zip(_marked(words, F.lit(FIRST), True).alias("start"), _marked(words, F.lit(LAST), False).alias("stop")),
        lambda m: F.struct((m["start"] - 1).alias("start"), (1 - m["stop"]).alias("back"), rule["rank"].alias("rank"),
                           rule["label"].alias("label"), rule["weight"].alias("weight")))


def _detections(text: Column, words: Column, rules: Column, keywords: list[str]) -> Column:
    """Places of all signatures; of those that start together, the longest come first."""
    def tried(here: Column) -> Column:
        return F.filter(rules, lambda r: F.arrays_overlap(r["keywords"], here) & F.regexp_like(text, r["pattern"]))

    here = F.array_intersect(words, F.array(*map(F.lit, keywords)))
    found = F.transform(F.array(here), lambda known: F.when(F.size(known) > 0, F.array_sort(F.flatten(
        F.transform(tried(known), lambda r: _places(text, r))))))[0]
    return F.coalesce(found, F.array()).cast(f"array<{PLACE}>")


def _merged(summaries: Column, place: Column) -> Column:
    """``summaries``, one per label, with ``place`` counted in."""
    start = place["start"].cast("long")
    new = F.struct(place["label"].alias("label"), F.lit(1).cast("long").alias("places"), start.alias("first_word"),
                   start.alias("last_word"), place["weight"].alias("weight"))
    grown = F.transform(summaries, lambda s: F.when(s["label"] != place["label"], s).otherwise(F.struct(
        s["label"].alias("label"), (s["places"] + 1).alias("places"), s["first_word"].alias("first_word"),
        start.alias("last_word"), F.greatest(s["weight"], place["weight"]).alias("weight"))))
    return F.when(F.exists(summaries, lambda s: s["label"] == place["label"]), grown).otherwise(F.concat(summaries, F.array(new)))


def _summaries(places: Column) -> Column:
    """One summary per label of the places that no earlier signature's place contains."""
    def step(state: Column, place: Column) -> Column:
        stop = -place["back"]
        # Places come by their start, so only those that are still open can contain this one.
        still = F.filter(state["open"], lambda o: o["stop"] >= place["start"])
        outranked = F.exists(still, lambda o: (o["stop"] >= stop) & (o["rank"] < place["rank"]))
        return F.struct(
            F.concat(still, F.array(F.struct(stop.alias("stop"), place["rank"].alias("rank")))).alias("open"),
            F.when(outranked, state["found"]).otherwise(_merged(state["found"], place)).alias("found"))

    none = F.struct(F.array().cast(f"array<{OPEN}>").alias("open"), F.array().cast(f"array<{SUMMARY}>").alias("found"))
    return F.aggregate(places, none, step, lambda state: F.array_sort(state["found"]))


def find_licenses(docs: DataFrame, text: str = "text", more: tuple[Signature, ...] = ()) -> DataFrame:
    """Add ``n_words``, ``license_phrases`` and ``licenses``.

    The latter two have one element per label: its number of places, the first words of its
    first and last place, and the weight of its surest signature. ``license_phrases`` counts
    the plain phrases alone. ``more`` signatures rank behind the library's own.
    """
    known = [*signatures(), *more]
    rules, keywords = _rules(known), sorted({k for s in known for k in s.keywords})
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    plain = F.trim(F.regexp_replace(lower, NO_WORD, " "))

    def scan(words_text: Column) -> Column:
        words = F.when(words_text == "", F.array().cast("array<string>")).otherwise(F.split(words_text, " "))
        places = _detections(F.concat(F.lit(" "), words_text, F.lit(" ")), words, rules, keywords)
        return F.transform(F.array(places), lambda found: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _summaries(F.filter(found, lambda p: p["rank"] < len(PHRASES))).alias("license_phrases"),
            _summaries(found).alias("licenses")))[0]

    scanned = docs.withColumn("_scan", F.transform(F.array(plain), scan)[0])
    return scanned.withColumns({c: F.col("_scan")[c] for c in ("n_words", "license_phrases", "licenses")}).drop("_scan")


def _labels(summaries: str) -> Column:
    return F.array_join(F.transform(summaries, lambda s: s["label"]), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names, and the places of the plain phrases.

    ``score`` is the weight of the surest signature found, 0 without one.
    """
    found = find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.col("license_phrases")
    return found.select(
        "doc_id", "n_words",
        F.aggregate(phrases, F.lit(0).cast("long"), lambda n, s: n + s["places"]).alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["last_word"])).alias("last_word"),
        _labels("license_phrases").alias("base_labels"), _labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["weight"])), F.lit(0.0)).alias("score"))
