"""How text filters overlap: what every order of them removes, step by step.

Each part of the corpus keeps, for every filter, the sorted list of the ids
of documents that fail it. What a filter removes after others is its list
without the union of theirs, so all orders follow from the sizes of a few
unions and differences. Lists are cut at fixed ranges of ids and merged range
by range, so no task holds the list of a whole part, and the sizes add up.

The filters, by their letters:

* A: fewer than 200 words
* B: less than half of the words are distinct
* C: more than 2 % of the characters are capitals A-Z
* D: holds one of ``#$%&*|``
* E: another document of a smaller id has the same text
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.session import checkpoint_root

FILTERS = "ABCDE"
LEAST_WORDS = 200
LISTS = [*FILTERS, "every", "good", "toxic"]
IDS_PER_RANGE = 1 << 12
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"


def text_failures(text: str | None) -> tuple[str, bytes]:
    """The letters of the filters that a text fails by itself, and its digest. NULL is the empty text."""
    data = (text or "").encode()
    words = data.split()
    failed = [len(words) < LEAST_WORDS, 100 * len(set(words)) < 50 * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > 2 * len(text or ""),
              len(data.translate(None, MARKS)) < len(data)]
    return "".join(letter for letter, fails in zip(FILTERS, failed) if fails), hashlib.sha256(data).digest()


@F.arrow_udf(T.StructType([T.StructField("failed", T.StringType()), T.StructField("digest", T.BinaryType())]))
def failures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows = [text_failures(text.as_py()) for text in batch]
        yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                          pa.array([r[1] for r in rows], pa.binary())], names=["failed", "digest"])


def posting_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, range, and a sorted list of ids for each of ``LISTS``) of ``docs`` (doc_id, text, source, ...).

    ``every`` lists all documents, ``good`` and ``toxic`` those labelled so. A
    NULL source is the empty part. Rows of one part that repeat an id are one
    document, which fails what any of them fails; a NULL id counts as the
    smallest number.
    """
    checkpoint_root(docs.sparkSession)
    least = F.lit(-2 ** 63)
    checked = (docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"),
                           F.coalesce("source", F.lit("")).alias("part"), failures("text").alias("text"))
               .select("doc_id", "part", "text.*").checkpoint())
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    marks = (labels.groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("harmful")))
    rows = (checked.join(first.where("copies > 1"), "digest", "left").join(marks, "doc_id", "left")
            .withColumn("failed", F.concat("failed", F.when(F.col("doc_id") > F.col("first"), "E").otherwise(""))))
    member = {letter: F.contains("failed", F.lit(letter)) for letter in FILTERS}
    member |= {"every": F.lit(True), "good": F.col("good") == 1, "toxic": F.col("harmful") == 1}
    return (rows.groupBy("part", F.floor(F.col("doc_id") / IDS_PER_RANGE).alias("range"))
            .agg(*[F.array_sort(F.collect_set(F.when(member[name], F.col("doc_id")))).alias(name) for name in LISTS]))


def absent(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that the sorted ``others`` don't hold; each is sought by leaps, not by reading on."""
    if not len(others):
        return ids
    return ids[others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] != ids]


def union(lists: list[np.ndarray]) -> np.ndarray:
    """All ids of some sorted lists: the shorter ones are merged into the longest."""
    merged, *rest = sorted(lists, key=len, reverse=True)
    for ids in rest:
        more = absent(ids, merged)
        merged = np.insert(merged, np.searchsorted(merged, more), more)
    return merged


COUNTS = ["removed", "good_lost", "toxic_lost", "kept"]


def range_sizes(lists: dict[str, np.ndarray]) -> list[tuple]:
    """For every filter and every set of others before it: (filter, before, *COUNTS)."""
    none = np.zeros(0, np.int64)
    gone = {"": none} | {"".join(some): union([lists[f] for f in some])
                         for size in range(1, len(FILTERS) + 1) for some in combinations(FILTERS, size)}
    sizes = []
    for letter in FILTERS:
        for before, earlier in gone.items():
            if letter not in before:
                removed = absent(lists[letter], earlier)
                marked = [len(removed) - len(absent(removed, lists[name])) for name in ("good", "toxic")]
                after = gone["".join(sorted(before + letter))]
                sizes.append((letter, before, len(removed), *marked, len(lists["every"]) - len(after)))
    return sizes


def overlap_sizes(lists: DataFrame) -> DataFrame:
    """(part, filter, before, *COUNTS): what a filter does after those whose letters stand in ``before``."""

    schema = pa.schema([(name, pa.string()) for name in ("part", "filter", "before")] + [(c, pa.int64()) for c in COUNTS])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, part in enumerate(batch["part"].to_pylist()):
                lists = {name: batch[name][i].values.to_numpy() for name in LISTS}
                rows += [dict(zip(schema.names, (part, *sizes))) for sizes in range_sizes(lists)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = lists.select("part", *LISTS).mapInArrow(
        merge, "part string, filter string, before string, " + ", ".join(f"{c} long" for c in COUNTS))
    return ranges.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS])


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for every part, order of the filters and step. No documents give no rows.

    ``kept`` documents are left after the step, ``removed`` go at it,
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are those of the removed
    that are labelled so. ``shapley`` sums what the filter removes in all orders.
    """
    last = len(FILTERS) - 1
    weight = F.element_at(F.array(*[F.lit(factorial(n) * factorial(last - n)) for n in range(last + 1)]),
                          F.length("before") + 1)
    sizes = overlap_sizes(posting_lists(docs, labels))
    whole = sizes.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == "", F.col("removed"))).alias("fails"),
        F.sum(F.when(F.length("before") == last, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * weight).alias("shapley"))
    steps = docs.sparkSession.createDataFrame(
        [("".join(order), step, order[step - 1], "".join(sorted(order[:step - 1])))
         for order in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)],
        "filter_order string, step int, filter string, before string")
    return (sizes.join(whole, ["part", "filter"]).join(F.broadcast(steps), ["filter", "before"])
            .select("part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' effects on all documents, in every order, for each source."""
    return filter_orders(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
