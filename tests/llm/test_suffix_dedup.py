"""The suffix array against sorting, and removed strings against a count of every string."""

import random
from collections import Counter

import pytest

from branchmart.llm.suffix_dedup import drop_repeated_strings, suffix_array


def test_suffix_array_equals_sorted_suffixes():
    pick = random.Random(2)
    for _ in range(3000):
        text = [pick.randint(1, pick.choice([1, 2, 3, 9])) for _ in range(pick.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:]), text


def brute_force(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    held = Counter(t[s:s + window] for _, t in texts for s in range(len(t) - window + 1))
    out = []
    for doc_id, text in texts:
        gone = set()
        for s in range(len(text) - window + 1):
            if held[text[s:s + window]] > 1:
                gone.update(range(s, s + window))
        out.append((doc_id, len(text), len(gone), sum(i - 1 not in gone for i in gone),
                    bytes(b for i, b in enumerate(text) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("window", [8, 40, 400])
def test_strings_equal_brute_force(spark, window):
    pick = random.Random(window)
    shared = ["".join(pick.choices("abcdé ", k=pick.randint(window // 2, 3 * window))) for _ in range(10)]
    rows = []
    for doc_id in range(80):
        text = ""
        for _ in range(pick.randint(0, 4)):
            text += "".join(pick.choices("vwxyz ", k=pick.randint(0, window)))
            text += pick.choice(shared)[pick.randint(0, window // 2):]
        rows.append((doc_id, text))
    rows += [(100, None), (101, ""), (102, "z" * 3000), (103, "one of a kind" * 2), (104, rows[5][1]), (104, rows[5][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int").repartition(5)
    got = sorted((*r[:4], bytes(r[4])) for r in drop_repeated_strings(docs, window).collect())
    assert got == brute_force(rows, window)


def test_strings_around_a_common_phrase(spark):
    pick = random.Random(3)
    phrase = "".join(pick.choices("abcdé ", k=60))
    rows = [(i, "".join(pick.choices("vwxyz ", k=90)) + phrase + "".join(pick.choices("vwxyz ", k=90))) for i in range(40)]
    rows += [(100 + i, "k" + rows[i][1][30:200]) for i in range(0, 40, 7)] + [(2, rows[2][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((*r[:4], bytes(r[4])) for r in drop_repeated_strings(docs, 80, crowded=5).collect())
    assert got == brute_force(rows, 80)


def test_no_documents(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
