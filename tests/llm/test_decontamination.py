"""Passages of test items against a search for every window at every place."""

import random
import re

import pytest
from pyspark.sql import functions as F

from branchmart.llm.decontamination import drop_contaminated, find_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_search_equals_brute_force(spark, block_bytes):
    pick = random.Random(3)

    def text(most):
        return "".join(pick.choice(["a", "B", "ü", "c3"]) + pick.choice([" ", ", ", "\n", "-"])
                       for _ in range(pick.randint(0, most)))

    items = [(i, text(9)) for i in range(12)] + [(3, "one two three"), (None, "Single"), (20, None), (21, "..."),
                                                 (22, "one two three")]
    docs = [(i, text(60), "x") for i in range(150)] + [(200, None, "x"), (200, "", "x"), (None, "ONE two,three", None),
                                                       (201, "a single word", "x"), (202, "z " * 30_000, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(frame, benchmark, window=5, block_bytes=block_bytes)
    got = [(r.f.n_words, sorted(r.f.hit), r.f["items"]) for r in frame.select(found.alias("f")).collect()]
    assert got == [brute_force(t, items, 5) for _, t, _ in docs]


def test_clean_documents_stay(spark):
    passage = "the quick brown fox jumps over a lazy dog again"
    docs = spark.createDataFrame([(1, f"so {passage} there"), (2, "quite clean"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and [r.doc_id for r in left.orderBy("doc_id").collect()] == [2, 3]
    assert drop_contaminated(docs, benchmark.where(F.lit(False))).count() == 3
