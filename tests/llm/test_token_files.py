"""Token ids written to files and read back, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from branchmart.llm.token_files import (VOCABULARY, TokenFile, WordIds, read_token_files, write_token_file,
                                        write_token_files)
from branchmart.session import fresh_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
PIECES = ["aaaa", "a", "the", " ", "  ", "\n", "\t", "'s", "é", "\x1c", "\x85", "　", "\xa0", "你好", "😀", "1", "!!", "<|endoftext|>",
          "<|", ".", ",%", "Z", "\x00", "​", "\r\n", "ing"]
DOCUMENTS = [(5, "one two  three\n four"), (2, None), (9, ""), (-3, "x" * 60_000), (7, "again"), (7, "again"),
             (7, "other"), (None, "no id"), (2 ** 40, "<|endoftext|> end")]


def test_words_have_the_ids_of_whole_texts():
    library, own, pick = Tokenizer.from_file(PATH), WordIds(PATH), random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choices(PIECES, k=pick.randint(0, 10)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_any_token_and_any_run_is_read_alone():
    pick = np.random.default_rng(1)
    for ids in (np.zeros(0, "<u4"), np.arange(700, dtype="<u4"), (2.0 ** pick.uniform(0, 32, 5000)).astype("<u4")):
        out = pa.BufferOutputStream()
        write_token_file(out, pa.array([4, None]), [len(ids) // 2, len(ids) - len(ids) // 2], ids)
        file = TokenFile(pa.BufferReader(out.getvalue()))
        assert len(file) == len(ids) and [file[i] for i in range(0, len(ids), 7)] == ids[::7].tolist()
        for start in range(0, len(ids), 511):
            for stop in (start, start + 1, start + 513, len(ids)):
                assert file.tokens(start, min(stop, len(ids))).tolist() == ids[start:stop].tolist()
        assert file.documents()["doc_id"].to_pylist() == [4, None]


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in DOCUMENTS], "doc_id long, text string, tie int, path string")
    folder = fresh_folder(spark, "token-test")
    got = read_token_files(write_token_files(docs.repartition(3), PATH, folder, file_tokens=10), folder).collect()
    library, start, expected = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in DOCUMENTS:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, len(ids), zlib.crc32(ids)))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got if r.doc_id is not None) == sorted(
        e for e in expected if e[0] is not None)
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_no_documents(spark):
    docs, folder = spark.createDataFrame([], "doc_id long, text string"), fresh_folder(spark, "token-test")
    assert read_token_files(write_token_files(docs, PATH, folder), folder).count() == 0
