"""Token ids in files that give any token without decoding its neighbours.

An id is cut into chunks of eight bits. The first level of a file holds the
lowest chunk of every id, and one bit for each that says whether the id goes
on; the next level holds the next chunks of only those that do, and so on. A
directory of the set bits before every block leads from a place on one level
to its place on the next, so a token, or a run of tokens, is read with a few
short reads from each level. Frequent small ids take one byte.

Documents stand in ascending order of their ids. Every file also lists its
documents and where their tokens begin.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.llm.warc import open_store
from branchmart.session import checkpoint_root

VOCABULARY = "byte_bpe_50k.json"
END = 2
MAGIC = b"tokdac01"
BLOCK_BITS = 512
MARKS = '.,;:!?#$%&*")'
FILE_TOKENS = 4_000_000
READ_TOKENS = 1_000_000
KEPT_WORDS = 1_000_000
KEPT_LETTERS = 40
MANIFEST = "path string, part int, number int, documents long, tokens long"
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
DOUBLE_SPACE = re.compile(f"[{SPACES}] ")
WORD_BREAK = re.compile(f"(?<=[^{SPACES}]) ")


class WordIds(dict):
    """Words to the bytes of their token ids, with the space before them, as the tokenizers library gives them.

    Byte-level BPE never joins a word with the space that follows, so a text
    has the ids of its words one after another. A word here is what stands
    between two such spaces; further white space belongs to it. Words are
    encoded at first sight; when it holds ``KEPT_WORDS``, the table is emptied.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = lru_cache(10_000)(self.direct)

    def direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem != word and "A" <= stem[-1:] <= "z" and stem[-1].isalpha():
            # marks after a letter are a part of their own
            ids = self[stem] + self.marks(word[len(stem):])
        else:
            ids = self.direct(" " + word)
        if len(word) <= KEPT_LETTERS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = WORD_BREAK.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
        return self.direct(first) + b"".join(map(self.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    """One table for all tasks that a worker runs one after another."""
    return WordIds(path)


def levels(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(chunks, whether the id goes on) of every level."""
    while True:
        rest = ids >> 8
        more = rest > 0
        yield (ids & 255).astype(np.uint8), more
        if not more.any():
            return
        ids = rest[more]


def write_token_file(out, doc_ids: pa.Array, counts: list[int], ids: np.ndarray) -> None:
    """Writes the token ids of consecutive documents, of which each has ``counts`` tokens."""
    footer, place = {"levels": []}, len(MAGIC)
    out.write(MAGIC)

    def put(data: bytes) -> int:
        nonlocal place
        out.write(data)
        place += len(data)
        return place - len(data)

    for chunks, more in levels(ids):
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint32) if len(more) else more
        before = np.concatenate([[0], np.cumsum(blocks)]).astype("<u8")
        footer["levels"].append({"size": len(chunks), "chunks": put(chunks.tobytes()), "bits": put(bits.tobytes()),
                                 "ranks": put(before.tobytes())})
    index = pa.record_batch({"doc_id": doc_ids, "tokens": pa.array(counts, pa.int64())})
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, index.schema) as stream:
        stream.write_batch(index)
    footer["index"] = put(buffer.getvalue().to_pybytes())
    tail = json.dumps(footer).encode()
    out.write(tail + struct.pack("<Q", len(tail)))


class TokenFile:
    """Random access to a file of ``write_token_file``; ``file`` is a seekable ``pyarrow`` file."""

    def __init__(self, file):
        self.file = file
        end = file.size() - 8
        if end < 0 or file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a file of token ids")
        size = struct.unpack("<Q", file.read_at(8, end))[0]
        footer = json.loads(file.read_at(size, end - size))
        self.levels, self.index_place, self.index_end = footer["levels"], footer["index"], end - size

    def __len__(self) -> int:
        return self.levels[0]["size"]

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.tokens(place, place + 1)[0])

    def _bits(self, level: dict, start: int, stop: int) -> np.ndarray:
        data = self.file.read_at((stop + 7) // 8 - start // 8, level["bits"] + start // 8)
        return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[start % 8:][:stop - start].view(bool)

    def _rank(self, level: dict, place: int) -> int:
        """How many ids before ``place`` go on to the next level."""
        block = place // BLOCK_BITS
        before = struct.unpack("<Q", self.file.read_at(8, level["ranks"] + 8 * block))[0]
        return before + int(np.count_nonzero(self._bits(level, block * BLOCK_BITS, place)))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; their chunks stand together on every level."""
        ids = np.zeros(max(0, stop - start), "<u4")
        places = np.arange(len(ids))
        for number, level in enumerate(self.levels):
            if not len(places):
                break
            chunks = np.frombuffer(self.file.read_at(stop - start, level["chunks"] + start), np.uint8)
            ids[places] |= chunks.astype("<u4") << np.uint32(8 * number)
            more = self._bits(level, start, stop)
            places = places[more]
            if len(places):
                start = self._rank(level, start)
                stop = start + len(places)
        return ids

    def documents(self) -> pa.RecordBatch:
        """(doc_id, tokens) of every document, in the order of their tokens."""
        data = self.file.read_at(self.index_end - self.index_place, self.index_place)
        return pa.ipc.open_stream(data).read_next_batch()


def write_token_files(docs: DataFrame, path: str, folder: str, end: int = END,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encodes ``docs`` (doc_id, text, ...) into files under ``folder``; returns their manifest.

    ``path`` is the tokenizer's file. ``end`` follows the tokens of every
    document; a NULL text has no other. NULL ids come first, and rows that
    repeat an id stand next to each other. No documents give no files. A file
    is closed once it holds ``file_tokens``, so that a task's memory doesn't
    grow with its share of the documents.
    """
    checkpoint_root(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = word_ids(path), struct.pack("<I", end)
        store, root = open_store(folder)
        store.create_dir(root)
        doc_ids, parts, held, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{root}/tokens-{uuid.uuid4().hex}.dac"
            counts = [len(p) // 4 for p in parts]
            with store.open_output_stream(name, compression=None) as out:
                write_token_file(out, pa.array(doc_ids, pa.int64()), counts, np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "path": name, "part": TaskContext.get().partitionId(), "number": number, "documents": len(parts),
                "tokens": sum(counts)}], pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                                                    ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                parts.append(encoder.encode(text.as_py() or "") + last)
                doc_ids.append(doc_id.as_py())
                held += len(parts[-1]) // 4
                if held >= file_tokens:
                    yield close()
                    doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield close()

    order = ["doc_id", "tie"]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    return ordered.mapInArrow(write, MANIFEST).checkpoint()


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files that ``manifest`` lists.

    ``start`` counts the ids of all documents before it. The checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    placed = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(path) as file:
                    yield _digests(TokenFile(file), first)

    return placed.repartition(max(1, manifest.count()), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _digests(file: TokenFile, first: int) -> pa.RecordBatch:
    index = file.documents()
    counts = index["tokens"].to_numpy()
    ends = np.cumsum(counts)
    sums, ids, held = [], np.zeros(0, "<u4"), 0
    for count, stop in zip(counts.tolist(), ends.tolist()):
        start = stop - count
        if stop > held + len(ids):
            ids, held = file.tokens(start, min(len(file), max(stop, start + READ_TOKENS))), start
        sums.append(zlib.crc32(ids[start - held:stop - held]))
    return pa.RecordBatch.from_arrays([index["doc_id"], pa.array(first + ends - counts), index["tokens"],
                                       pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokens of all documents to the shared folder of ``spark.checkpoint.dir`` and reads the files back."""
    store = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_token_files(write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, store), store)
