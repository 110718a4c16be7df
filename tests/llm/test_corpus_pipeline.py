"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from eventide.llm.source_mix import mix_sources

COLUMNS = "doc_id long, text string, source string, n_chars long"


def words(name: str, count: int) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in rows], COLUMNS).repartition(3)


def test_one_row_of_every_group_of_near_copies_stays(spark):
    a, b, c, d, e = (words(name, 60) for name in "abcde")
    docs = table(spark, [(7, a, "x"), (7, a, "x"), (9, a + " more", "x"), (None, a, "x"),  # copies of one text
                         (None, b, "x"), (None, b, "x"), (None, c, "x"),                   # no ids
                         (3, d, "x"), (3, e, "x"), (4, None, "x")])                        # one id, two texts
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    want = [(7, a), (None, b), (None, c), (3, d), (3, e), (4, None)]
    assert sorted(((r["doc_id"], r["text"]) for r in found), key=str) == sorted(want, key=str)


def test_the_mix_takes_effect_where_one_document_holds_most_of_a_source(spark):
    rows = [(1, words("long", 20_000) + " \n", "a"), *((i, words(f"a{i}x", 20), "a") for i in range(2, 30)),
            *((i, words(f"b{i}x", 50), "b") for i in range(100, 300)), (400, "  ", "b"), (401, None, "b"),
            (None, words("c", 3000), "c"), (None, words("d", 2000), "c"), (5, words("e", 40), "c"), (5, words("f", 70), "c"),
            (6, words("g", 30), "c"), (6, words("g", 30), "c")]
    docs = table(spark, rows)
    taken, spans = Counter(), Counter()
    for r in mix_sources(docs).collect():
        taken[r["source"]] += r["taken"]
        spans[r["source"]] += sum(s["stop"] - s["start"] for s in r["spans"])
    found = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    given = Counter()
    for r in found:
        given[r["source"]] += len(r["text"].split())
        assert r["n_chars"] == len(r["text"]) and any(r["text"] in (t or "") for i, t, _ in rows if i == r["doc_id"])
    assert given == taken == spans and 0 < given["a"] < 20_000


#: Names that the operators of the stages use for columns of their own.
TAKEN = ["row", "row_name", "kept", "lost_share", "base_failed", "n_words", "known_spans", "random_spans", "component_id", "size", "span",
         "mix_size", "spans", "taken", "token_ids", "decoded"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_columns_of_any_name_pass_through(spark, name, stage):
    clean = "\n".join(f"The {a} report of the town says that {words(a, 12)} were seen near the river." for a in "abcdefgh")
    secret = clean + "\nThe note says password: hunter2hunter2 and nothing else was written on it."
    rows = [(1, clean, "x"), (None, secret, "x"), (3, None, None), (4, "", None), (None, None, None)]
    docs = table(spark, rows).selectExpr("*", *(f"concat('{c}', coalesce(doc_id, 0)) AS {c}" for c in TAKEN))
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    got = found.collect()
    assert {1, None} <= {r["doc_id"] for r in got}
    assert all(r[c] == f"{c}{r['doc_id'] or 0}" for r in got for c in TAKEN)
    assert all(r["n_chars"] == len(r["text"]) for r in got if r["text"] is not None)
    if name == "secrets":
        assert sorted((r["text"] or "").count("[REDACTED]") for r in got) == [0, 0, 0, 0, 1]
    assert stage(spark, docs.where("false"), "").count() == 0


def test_texts_decode_to_themselves(spark):
    docs = table(spark, [(1, "Some words, 2 numbers.\n", "x"), (None, "über 😀", None), (3, None, "x"), (4, "", "x")])
    docs = docs.selectExpr("*", "'en' AS lang", "'clash' AS n_tokens", "'clash' AS decoded")
    got = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(got) == 4 and all(r["exact"] for r in got)
    assert sorted(r["n_tokens"] for r in got)[:2] == [0, 0]
