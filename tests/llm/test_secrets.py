"""Spans of secrets and their removal against a plain loop over each text."""

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm.secrets import ALLOWED, CLASSES, find_secrets, redact

# All credentials here are made up for the test.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _known(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def _random(text):
    found = []
    for rank, strings in enumerate(CLASSES, 3):
        for m in re.finditer(strings.pattern, text):
            if re.search(ALLOWED, m[0]):
                continue
            windows = [Counter(m[0][i:i + strings.window]) for i in range(len(m[0]) - strings.window + 1)]
            hot = [i for i, w in enumerate(windows)
                   if -sum(n / strings.window * math.log2(n / strings.window) for n in w.values()) > strings.limit]
            if hot:
                found.append((m.start() + hot[0], rank, m.start() + hot[-1] + strings.window, strings.kind))
    return sorted(found)


def _redacted(text, spans):
    out, at = "", 0
    for start, _, stop, _ in spans:
        if start >= at:
            out += text[at:start] + "[REDACTED]"
        at = max(at, stop)
    return out + text[at:]


def _texts():
    rng = random.Random(3)
    hexes, letters = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

    def part():
        return rng.choice([
            lambda: "plain words 😀 über all", lambda: "\n", lambda: "pass", lambda: "a" * 40, lambda: "0123456789abcdef" * 2,
            lambda: rng.choice(["token", "API_KEY", "secret"]) + rng.choice(["=", ": '", '" : "']) + "x1y2z3w4"[:rng.randint(6, 8)],
            lambda: "AKIA" + "".join(rng.choices(letters[:26], k=rng.randint(10, 14))),
            lambda: "".join(rng.choices(hexes, k=rng.randint(20, 50))),
            lambda: "".join(rng.choices(letters, k=rng.randint(20, 60)))])()

    texts = [rng.choice(["", " "]).join(part() for _ in range(rng.randint(0, 30))) for _ in range(60)]
    return [None, "", *texts, " ".join(part() for _ in range(1500))]  # the last has more matches than one block


def test_spans_and_redacted_texts_equal_a_plain_loop(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(docs).withColumn("clean", redact(F.col("text"), F.array_sort(F.concat("known_spans", "random_spans"))))
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        assert [tuple(s) for s in row["known_spans"]] == _known(text)
        assert [tuple(s) for s in row["random_spans"]] == _random(text)
        assert row["clean"] == (None if texts[row["doc_id"]] is None else _redacted(text, sorted(_known(text) + _random(text))))


def test_time_grows_with_the_matches(spark):
    def seconds(matches):
        docs = spark.createDataFrame([(1, "token=abcd1234 " * matches)], "doc_id long, text string")
        begun = time.monotonic()
        row = find_secrets(docs).select(F.size("known_spans").alias("n"), redact(F.col("text"), F.col("known_spans")).alias("clean")).first()
        assert row["n"] == matches and row["clean"] == "[REDACTED] " * matches
        return time.monotonic() - begun

    seconds(1000)
    assert seconds(32000) < 8 * seconds(8000) + 2
