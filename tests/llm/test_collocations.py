"""Phrases found through the graph, against counting every phrase in every text."""

import random
import re
from collections import Counter

import numpy as np

from branchmart.llm import collocations as module
from branchmart.llm.collocations import collocations, distinct_rows


def counted(docs, least, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        absorbed = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in absorbed:
                score, _, left, right = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_random_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "BYTES_AT_ONCE", 500)
    pick = random.Random(4)
    words = ["The", "the", "a", "new", "York", "é", "ÉA", "x\xa0y", "of", "São", "zz", "😀", "rare"]
    docs = [("".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"])
                     for _ in range(pick.randint(0, 60))), pick.choice(["en", "en", "de", None])) for _ in range(400)]
    docs += [("to be or not to be or not to be", "en")] * 30 + [(None, "en"), ("", "xx"), ("ha " * 9000, "fr"), ("A.", "it")]
    frame = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, n int, phrase string")
    for least, top in ((3, 50), (20, 2000)):
        got = sorted(map(tuple, collocations(frame.repartition(3), least, top).collect()))
        assert got == counted(docs, least, top)
    assert collocations(frame.limit(0)).count() == 0


def test_a_task_passes_each_edge_on_once(spark, monkeypatch):
    passed, grouped = [], type(spark.range(1)).groupBy
    monkeypatch.setattr(type(spark.range(1)), "groupBy", lambda frame, *names: passed.append(frame) or grouped(frame, *names))
    docs = spark.createDataFrame([("one two three four five six. " * 40_000, "en")] * 6, "text string, lang string").coalesce(1)
    module.phrase_counts(docs, 100)
    edges = [(r.lang, r.phrase) for r in passed[0].collect()]
    assert len(edges) == len(set(edges)) == 7 and ("en", "two three four five six") in edges


def test_counts_of_equal_rows():
    rows = np.random.default_rng(2).integers(0, 3, (500, 5)) * 1_500_000
    places, counts = distinct_rows(list(rows.T), 3_000_001)
    assert {tuple(rows[p]): n for p, n in zip(places, counts)} == Counter(map(tuple, rows))
    again, weights = distinct_rows(list(rows.T), 3_000_001, np.full(500, 3))
    assert again.tolist() == places.tolist() and weights.tolist() == (3 * counts).tolist()


def test_scores_past_64_bits(spark):
    row = spark.sql("select 4000000000000 a, 9000000000000001 n, 4000000000001 l, 4000000000003 r")
    got = row.select(module.score()).first()[0]
    assert got == 1000 * 4000000000000 * 9000000000000001 // (4000000000001 * 4000000000003)


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, collocations(docs, 10, 100).collect())) == counted(texts, 10, 100)
