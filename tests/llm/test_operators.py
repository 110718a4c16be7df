"""The text and vector operators against brute force. All rows, credentials included, are made up for the tests."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.line_rules import clean_lines, failed_rule, repeated_words
from eventide.llm.near_copies import near_copy_groups
from eventide.llm.secrets import find_secrets, listed, redact
from eventide.llm.shards import best_fit, pack, shard_documents
from eventide.llm.source_mix import mix_sources
from eventide.llm.vector_search import nearest_vectors

PROSE = " ".join(f"word{i} and" for i in range(60)) + "."


def test_line_rules(spark):
    assert failed_rule(b"Home | About us | Contact |") == "navigation"
    assert failed_rule(b"BUY!! NOW!! cheap$$$") == "punctuation"
    assert failed_rule(b"Read more") == "boilerplate" and failed_rule(b"A plain sentence.") is None
    for line in ("The design includes three rooms.", "Our catalog includes maps.", "They share only one view.",
                 "Il désign in Paris.", "We sign intérim papers."):
        assert failed_rule(line.encode()) is None
    for line in ("Sign in", "Please log in.", "Login", "»Read more…", "Share on: mail", "Terms of Services"):
        assert failed_rule(line.encode()) == "boilerplate"
    assert repeated_words(b"a a a a".split()) == 4 and repeated_words(b"a b c d a b c".split()) == 6
    rows = [(1, None, "k"), (2, "", "k"), (3, PROSE + "\nRead more", "k"), (4, "x!! " * 80, None), (3, PROSE + "\nRead more", "k")]
    found = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, Kept string")).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["kept"]) for r in found] == [(1, False), (2, False), (3, True), (3, True), (4, False)]
    assert found[2]["text"] == PROSE


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", "two words", "TWO words", "one two three"]
    for _ in range(12):
        base = rng.integers(0, 500, rng.integers(6, 120)).astype(str).tolist()
        for _ in range(6):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = "new" + str(rng.integers(1000))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_secrets_are_found_and_redacted(spark):
    text = 'é password: "hunter2hunter2" id 123e4567-e89b-12d3-a456-426614174000 key Zx9Qw3Lm7Tp2Rk8Vb4Nc6Hd1Jf5Gs0 end'
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "token=short secret = 'longenough'")], "doc_id long, text string")
    spans = F.array_sort(F.concat("known_spans", "random_spans"))
    found = find_secrets(docs).select(listed(spans).alias("s"), redact(F.col("text"), spans).alias("t")).collect()
    kinds = [re.sub(r":\d+:\d+", "", r["s"]) for r in found]
    assert kinds == ["assign,random_base64", "", "", "assign"]
    assert found[0]["s"].startswith("assign:2:27") and "hunter2" not in found[0]["t"] and "123e4567" in found[0]["t"]
    assert found[1]["t"] is None


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 37), s) for i, s in enumerate(["a"] * 900 + ["b"] * 20 + [None] * 300)] + [(5000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    assert abs(sum(targets.values()) - sum(r["size"] for r in found)) < 1e-6 * sum(targets.values())
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 0.02 * target
    assert mix_sources(docs.limit(0)).count() == 0


def test_every_shard_of_the_mix_has_its_share_of_every_source(spark):
    rows = [(i, "w " * (i % 37), s) for i, s in enumerate(["a"] * 900 + ["b"] * 20 + ["c"] * 300)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=4).collect()
    words, targets = Counter(), {r["source"]: r["target"] for r in found}
    for r in found:
        assert sum(s["stop"] - s["start"] for s in r["shard_spans"] or []) == r["taken"]
        for s in r["shard_spans"] or []:
            words[r["source"], s["shard"]] += s["stop"] - s["start"]
    for source, target in targets.items():
        assert all(abs(words[source, shard] - target / 4) <= 0.05 * target for shard in range(1, 5))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    assert best_fit([7, 5, 3, 2, 1], 9) == [0, 1, 1, 0, 1]
    assert len(set(pack([50, 4, 4, 3, 3, 2], 3))) == 3
    docs = spark.createDataFrame([(i, f"text {i // 3} " * (i % 9 // 3 + 1)) for i in range(900)] + [(901, None), (902, "")],
                                 "doc_id long, text string")
    found = shard_documents(docs, 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 902 and sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_shards_keep_to_a_given_capacity(spark):
    rows = [(i, f"text {i} " * 5) for i in range(600)] + [(i, "same " * 60) for i in range(600, 640)] + [(700, "x" * 5000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=4000).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sorted(sizes)[-1] == 5008 and sorted(sizes)[-2] <= 4000
    assert len(sizes) <= 1.1 * found["size"].sum() / 4000 + 1


def test_vector_search_equals_brute_force_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(120, 8)).round(2)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 120, 20):
        scores = (vectors * vectors[q]).sum(1)
        want += [(q, int(i)) for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
    assert [(r["query_id"], r["vec_id"]) for r in found] == want
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_vector_search_finds_nine_in_ten_neighbours_when_cells_are_left_out(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(df, F.col("vec_id") % 50 == 0, k=3000, least=100).toPandas()
    assert found.groupby("query_id").size().max() < 2000  # of 2,999 others
    near = set(found[found["rank"] <= 10][["query_id", "vec_id"]].itertuples(index=False, name=None))
    want = {(q, i) for q in range(0, 3000, 50) for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:10]}
    assert len(near & want) >= 0.9 * len(want)
