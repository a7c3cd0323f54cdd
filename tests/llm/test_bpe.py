"""The automaton's tokens against the tokenizers library, on real and random texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from branchmart.llm.bpe import VOCABULARY, WordTokenizer, encode_texts, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
PIECES = ["aaaa", "a", "b", "the", "ing", " ", "\n", "'s", "'re", "é", "ß", "Σ", "İ", "\x1c", "\x85", "　", "你好", "😀", "1",
          "½", "!!", "<|endoftext|>", "<|", "é", "\x00", "hahaha", "_", "​"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_texts(library):
    own, pick = WordTokenizer(PATH), random.Random(5)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(pick.choices("abehintosr", k=pick.randint(1, 30))) for _ in range(5000)]
    texts += [c * n for c in "abcx" for n in range(1, 60)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_document(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r.ids for r in encode_texts(docs, PATH).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_missing_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, None, 7), (1, "", 8), (None, "x" * 100_000, 9)], "doc_id long, text string, ids int")
    assert [r.n_tokens for r in token_digests(docs, PATH).collect()][:2] == [0, 0]
    assert token_digests(docs.limit(0), PATH).count() == 0
