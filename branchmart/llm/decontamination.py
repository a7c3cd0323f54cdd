"""Benchmark decontamination: find the passages of test items in documents.

Every run of ten words of a test item is a test string. The strings of one
length share a table after Wu and Manber: the last two words under the search
position say how far no string can end, and where one may end, the same two
words and the string's first two select the few strings that are compared
word by word.

Documents stay where they are; only the test strings travel. They are sent in
blocks of bounded size, and all blocks are searched in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_BYTES = 1 << 20

# Lower-cases A-Z and blanks every other ASCII byte that is no digit or letter; bytes of longer characters stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and not 123 <= b <= 127 else 32
                   for b in range(256))

FOUND = "n_words int, hit array<int>, items array<string>"


def words_of(text: str | bytes | None) -> list[bytes]:
    """The lower-cased words of a text: runs of letters, digits and non-ASCII characters."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(WORD_BYTES).split()


class PhraseTable:
    """Wu-Manber tables of strings of ``length`` words, given as (item, its words, start)."""

    def __init__(self, length: int, strings: Iterator[tuple[str, list[bytes], int]]):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.bucket: dict[tuple, dict[tuple, list]] = {}
        for item, words, start in strings:
            for end in range(start + self.block, start + length + 1):
                key, left = tuple(words[end - self.block:end]), start + length - end
                self.shift[key] = min(left, self.shift.get(key, length))
            first = tuple(words[start:start + self.block])
            self.bucket.setdefault(key, {}).setdefault(first, []).append((item, words, start))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """(start, item) of every occurrence."""
        length, block, skip = self.length, self.block, self.length - self.block + 1
        shift, end, last = self.shift.get, self.length, len(words)
        while end <= last:
            key = tuple(words[end - block:end])
            step = shift(key, skip)
            if step:
                end += step
                continue
            start = end - length
            for item, own, at in self.bucket[key].get(tuple(words[start:start + block]), ()):
                if own[at:at + length] == words[start:end]:
                    yield start, item
            end += 1


def phrase_tables(items: list[tuple[str, bytes]], window: int = WINDOW) -> list[PhraseTable]:
    """One table for the full windows and one for each length of shorter items."""
    by_length: dict[int, list] = {}
    for item, text in items:
        words = words_of(text)
        if words:
            length = min(window, len(words))
            by_length.setdefault(length, []).extend((item, words, s) for s in range(len(words) - length + 1))
    return [PhraseTable(length, iter(strings)) for length, strings in by_length.items()]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                            F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    block, held = [], 0
    for row in rows.toLocalIterator():
        block.append((row["item"], bytes(row["text"])))
        held += len(row["text"])
        if held >= block_bytes:
            yield block
            block, held = [], 0
    yield block


def _searcher(shared, window: int):
    """A column function that finds the strings of one broadcast block."""

    @F.arrow_udf(FOUND)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = phrase_tables(shared.value, window)
        kind = pa.struct([("n_words", pa.int32()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        for batch in texts:
            found = []
            for text in batch.cast(pa.binary()):
                words, hit, items = words_of(text.as_py()), set(), set()
                for table in tables:
                    for start, item in table.search(words):
                        hit.update(range(start, start + table.length))
                        items.add(item)
                found.append({"n_words": len(words), "hit": sorted(hit), "items": sorted(items)})
            yield pa.array(found, kind)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> Column:
    """A column over ``docs.text``: struct(n_words, hit: positions of words in test strings, items: ids found).

    ``benchmark`` has (item_id, text). NULL and empty texts have no words and
    match nothing; an item without id is named by the empty string. Several
    items may share an id or a text; all of them are reported.
    """
    context = docs.sparkSession.sparkContext
    found = [_searcher(context.broadcast(block), window)(docs["text"]) for block in _blocks(benchmark, block_bytes)]
    return F.struct(found[0]["n_words"].alias("n_words"),
                    F.array_distinct(F.concat(*[f["hit"] for f in found])).alias("hit"),
                    F.array_sort(F.array_distinct(F.concat(*[f["items"] for f in found]))).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test string, with all their columns."""
    return docs.where(F.size(find_passages(docs, benchmark)["items"]) == 0)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"),
        F.size("found.hit").cast("long").alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hit") > 0).alias("contaminated"))
