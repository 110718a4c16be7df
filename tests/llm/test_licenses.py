"""License notices against a plain search in Python. All texts are made up for the tests."""

import re

import numpy as np

from eventide.llm.license_rules import PHRASES, Signature, signatures
from eventide.llm.licenses import document_licenses, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def _searched(text: str | None, known: list[Signature]) -> tuple[int, list, list]:
    """Words, places of the phrases, and labels: every place compared with every other."""
    words = WORD.findall(_lower(text or ""))
    joined = f" {' '.join(words)} "
    places = []
    for rank, s in enumerate(known):
        for m in re.finditer(f"(?<= )(?:{s.pattern})(?= )", joined):
            start = joined[:m.start()].count(" ") - 1
            places.append((start, start + m.group().count(" "), rank))
    kept = {known[r].label for a, b, r in places if not any(c <= a and b <= d and q < r for c, d, q in places)}
    return len(words), sorted((a, r) for a, _, r in places if r < len(PHRASES)), sorted(kept)


def test_every_signature_has_a_keyword_in_its_match():
    known = signatures()
    assert len(known) > 200 and len({s.pattern for s in known}) == len(known)
    texts = {"SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0-or-later", "License: LGPLv3": "lgpl-3.0",
             "see http://www.apache.org/licenses/LICENSE-2.0": "apache-2", "CC BY-NC-SA 4.0, licensed under": "cc-by-nc",
             "the GNU General Public License, version 3, or any later version": "gpl-3.0-or-later", "an MIT License": "mit"}
    for text, label in texts.items():
        words = set(WORD.findall(_lower(text)))
        assert label in _searched(text, [s for s in known if words & set(s.keywords)])[2], text


def test_licenses_equal_brute_force(spark):
    known = signatures()
    rng = np.random.default_rng(13)
    parts = ["under the MIT license", "Apache License, Version 2.0", "CC BY-NC 4.0", "CC-BY-NC-SA", "GNU General Public License v3 or later",
             "gnu lesser general public license 2.1", "under", "the", "mit", "licensed", "Éa", "…", "\n", "K", "license: gpl-2.0",
             "http://creativecommons.org/licenses/by/4.0/", "all rights reserved", "Copyright 2020 Somebody"]
    texts = [None, "", " .\x01\x02 ", "under the mit license " * 3000]
    texts += [" ".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, Licenses string, n_words int")
    found = {r["doc_id"]: r for r in find_licenses(docs).collect()}
    assert found[3]["licenses"][0]["places"] == 3000
    for i, text in enumerate(texts):
        if i == 3:
            continue
        n, phrases, labels = _searched(text, known)
        row = found[i]
        assert (row["n_words"], [s["label"] for s in row["licenses"]]) == (n, labels), text
        assert sum(s["places"] for s in row["license_phrases"]) == len(phrases)
        assert min((s["first_word"] for s in row["license_phrases"]), default=None) == min((a for a, _ in phrases), default=None)
        assert max((s["last_word"] for s in row["license_phrases"]), default=None) == max((a for a, _ in phrases), default=None)
    assert find_licenses(docs.limit(0)).count() == 0


def test_documents_get_labels(spark, sf001):
    rows = document_licenses(spark, sf001).collect()
    assert all(0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows)
    assert any(r["n_base"] for r in rows)
