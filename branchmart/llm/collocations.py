"""Phrases whose words stand together more often than chance, per language.

The corpus is counted as a weighted de Bruijn graph. A node is a run of four
words, and each run of five is an edge from its first four to its last four.
Only edges are counted in the texts, and each task adds up its own before it
passes them on; where a piece of text ends, its last words are counted as
shorter ends. The weight of a shorter phrase is the flow through it: all edges
that begin with it and all ends that do. A path without branches is compacted
to its longest phrase: a phrase is left out when one more word before or after
it takes its whole flow.

Most edges are too rare to matter. A phrase can't be frequent when a word, pair
or triple in it isn't, so an edge also ends before the first of these, which
leaves the counts of all frequent phrases as they are. Which of them are
frequent is found first, by counting them in a table of a fixed size; where
several share a place, some rare edges are counted too, and dropped later.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.session import checkpoint_root

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
ONE_END = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))
SLOTS = 1 << 26
BLOCK = 1 << 16
COUNTED_FIRST = 3
FACTORS = (40503, 611953, 917519, 734471)  # different, so that the order of words counts
BYTES_AT_ONCE = 2 << 20
ROWS_AT_ONCE = 20_000
KEPT_WORDS = 150_000
KEPT_EDGES = 1_000_000


class WordCodes(dict):
    """The words of one language to numbers, in the order of their first sight; the end of a piece is 0."""

    def __init__(self):
        self[b"."] = 0
        self.words: list[bytes | None] = [None]
        self.hashes = array("q", [0])

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(zlib.crc32(word))
        return code

    def read(self, texts: Iterator[str]) -> Iterator[np.ndarray]:
        """The codes of all words, some texts at a time. Each text is a piece of its own at least."""
        held, size = [b""], 0
        for text in chain(texts, [None]):
            if text is None or size > BYTES_AT_ONCE:
                words = b".".join([*held, b""]).lower().translate(ONE_END).replace(b".", b" . ").split()
                yield np.fromiter(map(self.__getitem__, words), np.int64, len(words))
                held, size = [b""], 0
            if text is not None:
                held.append(text.encode())
                size += len(held[-1])


def distinct_rows(columns: list[np.ndarray], codes: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each group of equal rows, and how many there are or their weight; all values are below ``codes``."""
    key, span = columns[0], codes
    for column in columns[1:]:
        if span * codes >= 1 << 63:
            key, span = np.unique(key, return_inverse=True)[1], len(key)
        key, span = key * codes + column, span * codes
    if weights is None:
        return np.unique(key, return_index=True, return_counts=True)[1:]
    _, places, groups = np.unique(key, return_index=True, return_inverse=True)
    return places, np.bincount(groups, weights, len(places)).astype(np.int64)


def has_bit(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7)) & 1 == 1


def phrase_slots(word: np.ndarray, lang: str, codes: WordCodes, frequent: list[np.ndarray]) -> Iterator[tuple]:
    """(slots in the table of counts, whether they may be frequent) of the phrases of 1, 2, ... words from every word on.

    ``frequent`` holds the bits of the sizes already known. The last item is
    for one word more, where only shorter phrases tell what may be frequent.
    """
    hashes = np.array(codes.hashes)[word]
    slots, kept = zlib.crc32(lang.encode()) * FACTORS[0] + hashes * FACTORS[1], word > 0
    for size, bits in enumerate(frequent, 1):
        kept = kept & has_bit(bits, slots % SLOTS)
        yield slots % SLOTS, kept
        if size < COUNTED_FIRST:
            slots, kept = slots[:-1] + hashes[size:] * FACTORS[size + 1], kept[:-1] & kept[1:]
    yield slots % SLOTS, kept


def edges(word: np.ndarray, lang: str, codes: WordCodes, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(codes by place in the phrase, weights) of the longest phrases from every word on, and of the empty one for all words.

    ``frequent`` holds the bits of frequent words, pairs and triples.
    """
    kept = [np.append(k, np.zeros(len(word) - len(k), bool)) for _, k in phrase_slots(word, lang, codes, frequent)]
    starts = np.flatnonzero(kept[0])
    columns, goes_on = [word[starts]], np.ones(len(starts), bool)
    for ahead in range(1, LONGEST):
        at = np.minimum(starts + ahead, len(word) - 1)
        size = min(ahead + 1, COUNTED_FIRST)
        goes_on = goes_on & kept[size - 1][at - size + 1] & (starts + ahead == at)
        columns.append(np.where(goes_on, word[at], 0))
    places, counts = distinct_rows(columns, len(codes.words))
    phrases = np.zeros((LONGEST, len(places) + 1), np.int32)
    phrases[:, 1:] = [column[places] for column in columns]
    return phrases, np.append(np.count_nonzero(word), counts)


class EdgeCounts:
    """The edges of one language that a task has met, each once."""

    def __init__(self, lang: str, codes: WordCodes):
        self.lang, self.codes = lang, codes
        self.phrases, self.weights = np.zeros((LONGEST, 0), np.int32), np.zeros(0, np.int64)

    def add(self, phrases: np.ndarray, weights: np.ndarray) -> None:
        phrases, weights = np.hstack([self.phrases, phrases]), np.append(self.weights, weights)
        places, self.weights = distinct_rows(list(phrases.astype(np.int64)), len(self.codes.words), weights)
        self.phrases = phrases[:, places]

    def spelled(self) -> Iterator[pa.RecordBatch]:
        """(lang, phrase, weight), some rows at a time."""
        words = pa.array(self.codes.words, pa.binary()).cast(pa.string())
        for start in range(0, len(self.weights), ROWS_AT_ONCE):
            weights = self.weights[start:start + ROWS_AT_ONCE]
            first, *others = [words.take(pa.array(column[start:start + ROWS_AT_ONCE])) for column in self.phrases]
            # joining skips nulls, but would leave out a row of nothing else
            phrases = pc.binary_join_element_wise(first.fill_null(""), *others, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(self.lang), len(weights)), phrases, pa.array(weights)],
                                             ["lang", "phrase", "weight"])


def coded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, str, WordCodes]]:
    """(codes of words, their language, its table of codes) of some texts at a time."""
    by_lang: dict[str, WordCodes] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            codes = by_lang.setdefault(lang, WordCodes())
            texts = (t.as_py() for t in batch["text"].filter(pc.equal(batch["lang"], lang)))
            for word in codes.read(texts):
                yield word, lang, codes
        if sum(len(codes) for codes in by_lang.values()) > KEPT_WORDS:
            by_lang.clear()


def frequent_bits(docs: DataFrame, least: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A bit for every slot whose phrases occur at least ``least`` times; they have one word more than ``shorter`` ones.

    Every task counts in a table of its own, up to 255, and the tables are
    added block by block.
    """
    known, most = docs.sparkSession.sparkContext.broadcast(shorter), min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.uint8)
        for word, lang, codes in coded_texts(batches):
            *_, (slots, kept) = phrase_slots(word, lang, codes, known.value)
            places, counts = np.unique(slots[kept], return_counts=True)
            table[places] = np.minimum(table[places] + counts, 255)
        for block, counts in enumerate(table.reshape(-1, BLOCK)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"block": [block], "counts": [pa.compress(counts, "zstd", asbytes=True)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((block.as_py(), counts.as_py()) for batch in batches for block, counts in zip(*batch.columns))
        for block, tables in groupby(rows, itemgetter(0)):
            total = np.zeros(BLOCK, np.uint8)
            for _, counts in tables:
                more = np.frombuffer(pa.decompress(counts, BLOCK, "zstd"), np.uint8)
                total += np.minimum(more, 255 - total)
            yield pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(total >= most, bitorder="little").tobytes()]})

    blocks = (docs.mapInArrow(count, "block long, counts binary").repartition("block").sortWithinPartitions("block")
              .mapInArrow(add, "block long, bits binary"))
    bits = np.zeros((SLOTS // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks.collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, weight) of phrases of up to ``LONGEST`` words; the empty one counts all words."""
    bits: list[np.ndarray] = []
    for _ in range(COUNTED_FIRST):
        bits.append(frequent_bits(docs, least, bits))
    frequent = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, EdgeCounts] = {}
        for word, lang, codes in coded_texts(batches):
            if lang in held and held[lang].codes is not codes:
                yield from held.pop(lang).spelled()
            held.setdefault(lang, EdgeCounts(lang, codes)).add(*edges(word, lang, codes, frequent.value))
            if sum(len(counts.weights) for counts in held.values()) > KEPT_EDGES:
                for counts in held.values():
                    yield from counts.spelled()
                held.clear()
        for counts in held.values():
            yield from counts.spelled()

    graph = (docs.mapInArrow(count, "lang string, phrase string, weight long")
             .groupBy("lang", "phrase").agg(F.sum("weight").alias("weight")))
    prefixes = F.array_distinct(F.array(*[F.substring_index("phrase", " ", size) for size in range(1, LONGEST + 1)]))
    flow = (graph.select("lang", "weight", F.explode(prefixes).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.sum("weight").alias("weight")).where(F.col("weight") >= least))
    size = F.when(F.col("phrase") == "", 0).otherwise(
        F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1)
    return flow.withColumn("size", size).checkpoint()


def score() -> Column:
    """1000 * a * n / (l * r) without its fraction; the products may pass 64 bits."""
    return F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the best ``top`` phrases of every language in ``docs`` (text, lang, ...).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that
    scores lowest, ``n`` all words of the language. A NULL text has no words, a
    NULL language is ``und``, and rows that repeat count each. No documents,
    or no phrase that occurs ``least`` times, give no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    counts = phrase_counts(texts, least)
    totals = counts.where("size = 0").select("lang", F.col("weight").alias("n"))
    phrases = counts.where("size > 1").withColumnRenamed("weight", "a")
    shorter = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    absorbed = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").distinct()
    cuts = phrases.join(absorbed, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", F.expr(
        "inline(transform(sequence(1, size - 1), k -> struct(k as cut, substring_index(phrase, ' ', k) as head, "
        "substring_index(phrase, ' ', k - size) as tail)))"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("weight").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("weight").alias("r"))
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score().alias("score"), "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents, per language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
