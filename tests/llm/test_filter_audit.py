"""The effect of filters in every order, against counting document by document."""

import re
from collections import Counter
from itertools import permutations

from branchmart.llm import filter_audit
from branchmart.llm.filter_audit import document_filter_orders, filter_orders


def counted(docs, labels):
    """What ``filter_orders`` returns, by applying each order to every document."""
    docs = [(i if i is not None else -2 ** 63, t or "", s or "") for i, t, s in docs]
    first = {}
    for i, text, _ in docs:
        first[text] = min(i, first.get(text, i))
    fails = {}
    for i, text, part in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": i > first[text]}
        fails.setdefault(part, {}).setdefault(i, set()).update(f for f in failed if failed[f])
    rows = []
    for part, documents in fails.items():
        here, removed_in_all = [], Counter()
        for order in permutations("ABCDE"):
            left = dict(documents)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in left[i]]
                for i in gone:
                    del left[i]
                removed_in_all[letter] += len(gone)
                failing = [f for f in documents.values() if letter in f]
                here.append(("".join(order), step, len(left), len(gone), len(failing) - len(gone),
                             sum(len(f) == 1 for f in failing), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                             sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
        rows += [(part, *row, removed_in_all[row[0][row[1] - 1]]) for row in here]
    return sorted(rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "IDS_PER_RANGE", 4)
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, long, "a"), (2, long, "b"), (3, long, "a"), (9, "Few Words", "a"), (9, "Few Words", "a"), (9, long, "a"),
            (4, None, "a"), (5, "", None), (-7, "same " * 300, "b"), (None, long, "b"), (2 ** 40, long + " #", None),
            (12, "é" * 60 + "A", "a"), (13, "X\x0b" * 400 + "\xa0", "a"), (14, "long" * 100_000, "b")]
    labels = {1: (1, 0), 3: (0, 1), 4: (1, 1), 9: (1, 1), 99: (1, 1), 12: (None, 1)}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "doc_id long, text string, source string, every int, failed string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_orders(frame, marks).collect())) == counted(docs, labels)
    assert filter_orders(frame.limit(0), marks).count() == 0


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = sorted(map(tuple, document_filter_orders(spark, sf001).collect()))
    assert got == counted(map(tuple, docs), labels)
