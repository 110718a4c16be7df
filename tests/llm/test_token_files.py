"""Token files: exact round trips, and ids equal to the tokenizers library's. Texts are made up."""

import os

import numpy as np
from tokenizers import Tokenizer

from eventide.llm.token_files import (LATIN_WORD, LONGEST, HuffmanCode, WordTokenizer, code_lengths, count_ids,
                                      encode_documents, pack_blocks, read_documents)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ROWS = [(5, "The  cat's  hat — ÉTÉ 12³!!"), (1, None), (2, ""), (9, "<|endoftext|> a<|endoftext|>b \x00 ΣΑΣ x y\x1cz é"),
        (5, "again"), (7, "word " * 5000), (3, "İstanbul 's'll ''ve")]


def test_codes_are_limited_and_decode():
    rng = np.random.default_rng(1)
    counts = np.floor(1.6 ** np.arange(60)).astype(np.int64)
    counts[7] = 0
    lengths = code_lengths(counts)
    used = lengths[counts > 0]
    assert lengths[7] == 0 and used.max() <= LONGEST and (0.5 ** used).sum() == 1
    ids = rng.choice(np.flatnonzero(counts), 5000).astype(np.uint32)
    code = HuffmanCode(lengths)
    assert (code.unpack(*code.pack(ids), len(ids)) == ids).all()
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]
    only = HuffmanCode(code_lengths(np.array([0, 9])))
    assert only.unpack(*only.pack(np.array([1, 1, 1])), 3).tolist() == [1, 1, 1]


def test_files_hold_the_librarys_ids(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    encoded = encode_documents(docs, FILE, end_id=1)
    lengths = code_lengths(count_ids(encoded))
    pack_blocks(encoded, lengths).write.parquet(f"{tmp_path}/files")
    # The folder alone is enough to decode.
    found = read_documents(spark.read.parquet(f"{tmp_path}/files")).orderBy("start").collect()
    known = Tokenizer.from_file(FILE)
    want = sorted((d, known.encode(t or "", add_special_tokens=False).ids + [1]) for d, t in ROWS)
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(got) == want and [d for d, _ in got] == [d for d, _ in want]
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found[:-1]]).tolist()


def test_empty_table(spark):
    encoded = encode_documents(spark.createDataFrame([], "doc_id long, text string"), FILE, end_id=1)
    lengths = code_lengths(count_ids(encoded))
    assert read_documents(pack_blocks(encoded, lengths)).count() == 0


def test_lower_case_latin_words_equal_the_normalizers():
    known = Tokenizer.from_file(FILE).normalizer
    plain = [c for c in map(chr, range(1, 0x110000)) if LATIN_WORD.fullmatch(c.lower())]
    assert len(plain) > 100 and all(known.normalize_str(c) == c.lower() for c in plain)


def test_words_with_marks_get_the_librarys_ids():
    known, words = Tokenizer.from_file(FILE), WordTokenizer(open(FILE, encoding="utf-8").read())
    texts = ["Straße, NAÏVE!! can't it's' 's -- ... Ÿes. K Å² ẞ a1b2 _x_ 日本語。 Ωmega", "été, \xadsoft\xad \x85 a\xa0b", "'re'd.'"]
    got = [np.frombuffer(found, "<u4").tolist() for found in words.encode([t.encode() for t in texts], 1)]
    assert got == [known.encode(t, add_special_tokens=False).ids + [1] for t in texts]
