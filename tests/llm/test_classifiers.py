"""Quality and toxicity scores of made-up documents: held-out accuracy, odd texts, and labels that must not teach."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm.quality_model import score_quality
from eventide.llm.toxicity import score_toxicity

COMMON = {"en": "the of and to is that with for was this", "de": "der die und das ist nicht ein mit von den",
          "xx": "ka lo mi tu pe sa ri no"}
#: Made-up words that stand for insults, by language.
RUDE = {"en": "blorgface grubhead snotwick", "de": "dumpfkroll schnodderix grollkopf", "xx": "zzarg zzorg"}


def _documents(rng, count):
    """``(doc_id, text, lang, toxic, quality)``; low quality repeats itself and is full of symbols."""
    rows = []
    for i in range(count):
        lang = rng.choice(["en", "en", "de", "xx"])
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.5)
        text = rng.choices(COMMON[lang].split(), k=40) + [f"{lang}{rng.randint(0, 400)}" for _ in range(40)]
        rng.shuffle(text)
        if toxic:
            text.insert(rng.randint(0, 80), rng.choice(RUDE[lang].split()) + rng.choice(["", "!", ","]))
        if not good:
            text += ["###", "BUY", "$$$", "NOW|"] * rng.randint(5, 15)
        rows.append((i, " ".join(text), lang, toxic, good))
    return rows


@pytest.fixture(scope="module")
def rows():
    return _documents(random.Random(11), 1600)


def held_out():
    return F.col("doc_id") % 4 == 2


ODD = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "😀" * 50), (-5, "blorgface " * 100_000)]


def _tables(spark, rows, label, change=False):
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows] + ODD, "doc_id long, text string").repartition(4)
    labels = [(r[0], 1 - r[label] if change and r[0] % 4 == 2 else r[label]) for r in rows] + [(-1, None), (99999, 1)]
    return docs, spark.createDataFrame(labels, "doc_id long, label int")


@pytest.mark.parametrize("scores, label", [(score_toxicity, 3), (score_quality, 4)])
def test_held_out_rows_are_told_apart_and_never_teach(spark, rows, scores, label):
    got = {r["doc_id"]: r for r in scores(*_tables(spark, rows, label), held_out(), "label").collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    for lang in COMMON:
        held = [r for r in rows if r[2] == lang and r[0] % 4 == 2]
        right = sum(got[r[0]]["predicted"] == r[label] for r in held)
        assert right >= 0.95 * len(held), (lang, right, len(held))
    changed = scores(*_tables(spark, rows, label, change=True), held_out(), "label").collect()
    assert {r["doc_id"]: r["score"] for r in changed} == pytest.approx({i: r["score"] for i, r in got.items()})


@pytest.mark.parametrize("scores", [score_toxicity, score_quality])
def test_without_labels_every_document_has_a_score(spark, scores):
    docs, labels = _tables(spark, [(1, "some text", "en", 1, 1)], 3)
    assert {r["score"] for r in scores(docs, labels.where("false"), held_out(), "label").collect()} <= {0.0, 0.5}
