"""Exact deduplication against a plain loop, with and without hash collisions."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from branchmart.llm.exact_dedup import drop_exact_copies, exact_groups, hash128

TEXTS = "doc_id long, text string, body string, hash string"
ROWS = [(3, "a  b", "x", "p"), (1, "a\tb", "x", "p"), (2, "a b", None, "q"), (2, "a b", None, "r"), (7, None, "x", "p"),
        (5, "", "x", "p"), (None, "c", "x", "p"), (None, "c", "x", "p"), (4, "c", "x", "p"), (9, "ac", "x", "p"),
        (8, " ", "x", "p"), (6, "y" * 50_000, None, None), (10, "a b ", None, None)]


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    out = []
    for body, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep, left = min(known, default=None), 1
        for i in ids:
            out.append((i, keep, len(ids), i == keep and left > 0, hashlib.sha256(body.encode()).hexdigest()))
            left -= i == keep
    return sorted(out, key=repr)


@pytest.mark.parametrize("digest", [hash128, lambda c: F.unhex(F.md5(F.length(c).cast("string")))])
def test_groups_equal_a_plain_loop(spark, digest):
    docs = spark.createDataFrame(ROWS, TEXTS)
    assert sorted(map(tuple, exact_groups(docs, digest).collect()), key=repr) == expected(ROWS)


def test_dropping_copies_keeps_one_whole_row_each(spark):
    docs = spark.createDataFrame(ROWS, TEXTS)
    left = drop_exact_copies(docs)
    assert left.schema == docs.schema
    kept = sorted((r[0] for r in expected(ROWS) if r[3]), key=repr)
    assert sorted((r.doc_id for r in left.collect()), key=repr) == kept


def test_no_documents(spark):
    docs = spark.createDataFrame([], TEXTS)
    assert exact_groups(docs).count() == 0 and drop_exact_copies(docs).count() == 0
