"""Near duplicates: an exact Jaccard join of documents on their word n-grams.

Every document is the set of its n-grams, in one order for all documents: rare
ones first. Two sets that are similar enough share an n-gram in a short prefix
of that order, so only prefixes are joined. A pair must also pass

* the length filter (sizes too different),
* the positional filter (too few n-grams left behind the shared one),
* the suffix filter (the parities of the sets in 256 hash ranges differ in
  more places than the sets may differ in n-grams; for long texts, whose
  parities tell nothing, the counts in these ranges differ by more),

and is then verified once on the full sets.

Documents with equal sets are one node. Big groups of near copies don't grow
into all their pairs: first every node is compared with one leader for each
n-gram of its prefix, and then only nodes of different components are
compared. No link between components is lost that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm.components import components
from branchmart.session import checkpoint_root, release_files

# Frequencies are counted in so many hash ranges: they only order the n-grams, and their size never grows.
RANGES = 1 << 18
BROADCAST_ROWS = 500_000
KEPT_WORDS = 300_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words; emptied when it holds ``KEPT_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * FACTOR
    return values ^ (values >> np.uint64(29))


def ngrams(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of all runs of ``size`` words (a shorter text is one run), A-Z lower-cased, repeats included."""
    words = (text or b"").translate(LOWER).split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(min(len(own), 1), len(own) - size + 1)
    runs = np.zeros(count, np.uint64)
    for start in range(min(size, len(own))):
        runs = mixed(runs + own[start:start + count])
    return runs


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (text.as_py() for text in column.cast(pa.binary()))


def range_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all documents fall into each hash range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(RANGES, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                runs = [ngrams(text, size, hashes) for text in _texts(batch["text"][start:start + 500])]
                total += np.bincount((np.concatenate(runs) % np.uint64(RANGES)).astype(np.int64), minlength=RANGES)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total], pa.list_(pa.int64()))})

    rows = (docs.select("text").mapInArrow(count, "counts array<long>").select(F.posexplode("counts"))
            .where("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).toArrow())
    counts = np.zeros(RANGES, np.int64)
    counts[rows["pos"].to_numpy()] = rows["n"].to_numpy()
    return counts


def document_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, digest, n, prefix, parity, counts): each document's set as its digest, size and rare-first prefix.

    The parities and, for long texts, the counts of its n-grams in 256 hash ranges serve the suffix filter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(range_counts(docs, size))

    @F.arrow_udf("digest binary, n int, prefix array<long>, parity array<long>, counts array<short>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, hashes = shared.value, WordHashes()
        for batch in texts:
            rows = []
            for text in _texts(batch):
                grams = np.unique(ngrams(text, size, hashes))
                n = len(grams)
                order = np.lexsort((grams, counts[(grams % np.uint64(RANGES)).astype(np.int64)]))
                prefix = grams[order[:n - (percent * n + 99) // 100 + 1]]
                held = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256)
                # Sets without a common n-gram differ in about half of the parities.
                long = 2 * n * (100 - percent) > 128 * (100 + percent)
                rows.append((hashlib.md5(grams.tobytes()).digest(), n, prefix.view(np.int64),
                             np.packbits((held & 1).astype(np.uint8)).view(np.int64),
                             np.minimum(held, 32767).astype(np.int16) if long else None))
            digest, n, prefix, parity, counts_of_text = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(digest, pa.binary()), pa.array(n, pa.int32()), pa.array(prefix, pa.list_(pa.int64())),
                 pa.array(parity, pa.list_(pa.int64())), pa.array(counts_of_text, pa.list_(pa.int16()))],
                names=["digest", "n", "prefix", "parity", "counts"])

    return docs.select("doc_id", describe(docs["text"]).alias("s")).select("doc_id", "s.*")


def _may_be_similar(percent: int) -> Column:
    """Length, positional and suffix filters on (n, pos, parity) and (n2, pos2, parity2)."""
    both = F.col("n") + F.col("n2")
    left = F.least(F.col("n") - F.col("pos"), F.col("n2") - F.col("pos2"))
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity2")[i])) for i in range(4))
    return ((100 * F.least("n", "n2") >= percent * F.greatest("n", "n2"))
            & ((100 + percent) * left >= percent * both)
            & ((100 + percent) * differing <= (100 - percent) * both))


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar on their full sets."""
    first, second = [nodes.where("counts is not null").select(
        F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("counts").alias(f"counts_{c}")) for c in ("a", "b")]
    differing = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.abs(x.cast("int") - y.cast("int"))),
                            F.lit(0), lambda total, x: total + x)
    similar = (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    pairs = (pairs.distinct().join(first, "a", "left").join(second, "b", "left")
             .where(F.coalesce(similar, F.lit(True))).select("a", "b").checkpoint())
    wanted = (pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
              .join(nodes.select("node", "digest", "first"), "node").checkpoint())
    release_files(docs.sparkSession)
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    # Rows may share an id and differ in text, so the set's digest decides. It is compared inside the function: as
    # a filter it would become a key of the join, and the sets of all documents would be made for it.
    @F.arrow_udf("array<long>")
    def full_set(texts: pa.Array, digests: pa.Array) -> pa.Array:
        hashes, sets = WordHashes(), []
        for text, digest in zip(_texts(texts), digests):
            grams = np.unique(ngrams(text, size, hashes))
            sets.append(grams.view(np.int64) if hashlib.md5(grams.tobytes()).digest() == digest.as_py() else None)
        return pa.array(sets, pa.list_(pa.int64()))

    sets = (docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first")))
            .select("node", full_set("text", "digest").alias("grams")).where("grams is not null")
            .dropDuplicates(["node"]).checkpoint())
    release_files(docs.sparkSession)
    shared = F.size(F.array_intersect("grams", "grams2"))
    return (pairs.join(sets.withColumnRenamed("node", "a"), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("grams2")), "b")
            .where((100 + percent) * shared >= percent * (F.size("grams") + F.size("grams2")))
            .select("a", "b").checkpoint())


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text, ...).

    Two documents are linked when their sets of ``size``-word n-grams have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest id that links reach. A text shorter than ``size`` words is one
    n-gram. Texts without words, and NULL, are linked with nothing.
    """
    checkpoint_root(docs.sparkSession)
    described = document_sets(docs, size, percent).checkpoint()
    # Numbers stand for the digests from here on: rows with them take half the space in a shuffle.
    nodes = (described.where("n > 0").groupBy("digest")
             .agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
                  F.first("parity").alias("parity"), F.first("counts").alias("counts"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    grams = nodes.select("node", "n", F.posexplode("prefix").alias("pos", "gram"))
    leaders = (grams.groupBy("gram").agg(F.min(F.struct("pos", "node")).alias("leader"), F.count(F.lit(1)).alias("held"))
               .where("held > 1").select("gram", F.col("leader.node").alias("leader"), F.col("leader.pos").alias("pos2")))
    held = grams.join(leaders, "gram").checkpoint()

    about = nodes.select("node", "parity")
    leading = nodes.select(F.col("node").alias("leader"), F.col("n").alias("n2"), F.col("parity").alias("parity2"))
    stars = (held.where("node <> leader").join(about, "node").join(leading, "leader").where(_may_be_similar(percent))
             .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")))
    links = _links(stars, nodes, docs, size, percent)
    roots = components(links).checkpoint()

    placed = (held.select("gram", "node", "n", "pos").join(about, "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    apart = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = placed.join(apart.select("gram"), "gram", "left_semi").checkpoint()
    other = placed.select("gram", *[F.col(c).alias(f"{c}2") for c in ("node", "n", "pos", "parity", "root")])
    across = (placed.join(other, (placed["gram"] == other["gram"]) & (F.col("node") > F.col("node2"))
                          & (F.col("root") != F.col("root2")) & _may_be_similar(percent))
              .select(F.col("node").alias("a"), F.col("node2").alias("b")))
    links = links.union(_links(across, nodes, docs, size, percent))
    roots = components(links).checkpoint()

    grouped = nodes.select("node", "digest", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "root").select("digest", "component_id")
    return described.join(classes, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id stands for a group, with all their columns; rows without id stay."""
    others = (near_groups(docs, size, percent).where("doc_id is not null").groupBy(F.col("doc_id").alias("copy_id"))
              .agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy"))
    return docs.join(others, docs["doc_id"] == others["copy_id"], "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to nine tenths."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
