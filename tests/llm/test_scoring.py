"""Word statistics against a plain count, and the model against single-word scores on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np

from branchmart.llm import scoring
from branchmart.llm.scoring import class_shares, score_texts, train_classes, train_words


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def check_base(rows, got):
    counts = Counter(t for i, text in rows if zlib.crc32(str("" if i is None else i).encode()) % 7 != 2 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    expected = sorted((repr(i), len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), total,
                       sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens(x))) for i, x in rows)
    found = sorted((repr(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [e[:4] for e in expected] == [f[:4] for f in found]
    assert np.allclose([e[4] for e in expected], [f[4] for f in found])


def test_scores_of_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr(scoring, "SENT_WORDS", 500)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = score_texts(docs).collect()
    check_base([(r.doc_id, r.text) for r in docs.collect()], got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_texts(spark):
    rows = [(1, None), (1, ""), (None, "One two"), (2, "one " * 30_000), (3, "ONE\x0btwo three"), (4, "é É")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int")
    check_base(rows, score_texts(docs).collect())
    assert score_texts(docs.limit(0)).count() == 0


def test_classes_are_normalised_and_learn_transitions():
    counts = np.array([[0, 90, 10], [90, 0, 10], [50, 50, 0]])
    logs = train_classes(counts, width=4)
    assert np.allclose((10**logs).sum(1), 1)
    assert 10**logs[0, 1] > 0.75 and 10**logs[1, 0] > 0.75


def test_words_learn_what_follows_them_and_rare_ones_stay_near_their_class():
    target, share = np.eye(3), np.full(3, 1 / 3)
    counts = np.array([[900, 50, 50], [0, 0, 0], [50, 50, 900]])
    start = np.full((3, 3), 0.1)
    found = train_words(counts, start, target, np.log(share), share)
    assert found[0].argmax() == 0 and found[2].argmax() == 2
    assert np.allclose(found[1], start[1])
    assert np.isclose(class_shares(np.ones((3, 3))).sum(), 1)


def test_scores_do_not_depend_on_which_words_are_sent(spark, odd, monkeypatch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    everything = {r.doc_id: r.score for r in score_texts(docs).collect()}
    monkeypatch.setattr(scoring, "SENT_WORDS", 500)
    few = {r.doc_id: r.score for r in score_texts(docs).collect()}
    assert everything.keys() == few.keys()
    assert np.allclose([everything[i] for i in few], list(few.values()), rtol=1e-4)
