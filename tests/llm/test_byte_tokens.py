"""Byte-level BPE against the tiktoken library, on made-up texts, and exact round trips."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.byte_tokens import ByteTokenizer, character_classes, read_ranks, tokenize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", " ", "it's we'll they'd've 'tis ''s 's't x'RE", "a  b\n\n c\t'd \n's  ", "x" * 3000, "1²½ ٣ 中文字 naïve  é",
         "<|endoftext|> \x00\x1c a\x00's", "don'll'save'v e", "　'm 'm  'm", "🙂🙂 !?'s!'s", "ends in space   ", "\n"]


@pytest.fixture(scope="module")
def both():
    with open(RANK_FILE, "rb") as file:
        ranks = read_ranks(file.read())
    own = ByteTokenizer(ranks, character_classes())
    return own, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(both, texts):
    own, known = both
    encoded = own.encode([t.encode() for t in texts])
    for text, ids in zip(texts, encoded, strict=True):
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == known.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_equals_the_library(both):
    check(both, TEXTS)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("'stremvld  \n\t a1!é中\x00"), max_size=150), max_size=4))
def test_equals_the_library_on_random_texts(both, texts):
    check(both, texts)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "Some text's here", "y"), (3, "Some text's here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS string")
    found = tokenize(docs, RANK_FILE).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [0, 0, 4, 4]
    assert [bytes(r["decoded"]).decode() for r in found] == ["", "", "Some text's here", "Some text's here"]
    assert tokenize(docs.limit(0), RANK_FILE).count() == 0
