"""The similarity join against a comparison of all pairs."""

import random

import pytest

from branchmart.llm.components import components
from branchmart.llm.near_dedup import drop_near_copies, near_groups


def grams(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(rows, size, percent):
    sets = [(i, grams(t, size)) for i, t, *_ in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for x, (_, one) in enumerate(sets):
        for y, (_, two) in enumerate(sets[:x]):
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                root[find(x)] = find(y)
    least = {}
    for x, (i, _) in enumerate(sets):
        least[find(x)] = min(i, least.get(find(x), i))
    return sorted((i, len(s), least[find(x)]) for x, (i, s) in enumerate(sets))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    pick = random.Random(size)
    rows = []
    for _ in range(25):
        base = [f"w{pick.randint(0, 40)}" for _ in range(pick.choice([1, 2, 4, 12, 60, 150]))]
        for _ in range(pick.randint(1, 12)):
            words = list(base)
            for _ in range(pick.randint(0, max(1, len(words) // 25))):
                words[pick.randrange(len(words))] = f"W{pick.randint(0, 400)}"
            rows.append((len(rows), pick.choice([" ", "\n"]).join(words), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " \t", "x"), (903, "y " * 40_000, "x"), (904, "y " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    assert sorted(map(tuple, near_groups(docs, size, percent).collect())) == all_pairs(rows, size, percent)


def test_one_document_of_a_group_stays(spark):
    rows = [(5, "a b c d e f", None), (3, "a b c d e f", "x"), (4, "quite another text here", "x"), (6, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 6]
    assert near_groups(docs.limit(0)).count() == 0


def test_tasks_that_read_several_batches(spark):
    rows = [(i, f"one two three four five six {i // 2}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        assert sorted(map(tuple, near_groups(docs, 3, 90).collect())) == all_pairs(rows, 3, 90)
    finally:
        spark.conf.set(key, before)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
