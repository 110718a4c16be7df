"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import phrases
from eventide.llm.phrases import collocations


def _brute_force(rows, at_least, best):
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        longer = {}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer.get(p[i:i + k], 0), a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("cycle", [1, 3])
def test_collocations_equal_brute_force(spark, monkeypatch, cycle):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 700)
    rng = np.random.default_rng(11)
    words = ["New", "york", "CITY", "of", "the", "é", "É", "a\x00b", "x", " "] + [f"w{i}" for i in range(12)]
    weight = 1 / np.arange(1, len(words) + 1)
    rows = [("en", None), (None, ""), ("de", " \t .,"), ("en", "new york city " * 40), ("en", "new york city " * 40)]
    for i in range(300):
        text = "".join(w + rng.choice([" ", "  ", "\t", ". ", ",", "\n"], p=[.7, .1, .05, .05, .05, .05])
                       for w in rng.choice(words, rng.integers(0, 40), p=weight / weight.sum()))
        rows.append((["en", "en", "de", None][i % 4], text))
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'x' AS phrase").repartition(5)
    found = collocations(docs, at_least=6, best=60, cycle=cycle)
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(rows, 6, 60)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
