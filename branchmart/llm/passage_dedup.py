"""Removes passages of many words that stood earlier in the corpus.

The reference text is all that came before: documents with smaller ids, and
what stands earlier in the same one. It is cut into shards by the anchors of
its passages (see ``repeats``), and each shard is a suffix automaton that the
later pieces with the same anchor are streamed through. The automaton gives,
for every word, how long a run that ends there is known; runs as long as the
threshold are removed, and what a piece adds becomes part of the reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm.near_dedup import WordHashes, mixed
from branchmart.llm.repeats import CROWDED, Piece, cut_pieces, merged, repeated_spans, without_spans

WINDOW = 20
ANCHOR_WORDS = 6


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.last, self.texts = 0, 0

    def _extend(self, word) -> None:
        following, link, length = self.next, self.link, self.length
        new, state = len(following), self.last
        following.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            known = following[state][word]
            if length[known] != length[state] + 1:
                copy = len(following)
                following.append(dict(following[known]))
                length.append(length[state] + 1)
                link.append(link[known])
                link[known] = copy
                while state >= 0 and following[state].get(word) == known:
                    following[state][word] = copy
                    state = link[state]
                known = copy
            link[new] = known
        self.last = new

    def add(self, words: list[bytes]) -> None:
        self.texts += 1
        self._extend(self.texts)  # a number is no word, so no run reaches across texts
        for word in words:
            self._extend(word)

    def known_spans(self, words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
        """(start, end) of the longest known run that ends at each word, if it has ``least`` words."""
        following, link, lengths = self.next, self.link, self.length
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            if word in following[state]:
                state = following[state][word]
                length += 1
            if length >= least:
                yield end - length, end


def earlier_passages(pieces: Iterator[Piece], least: int = WINDOW) -> Iterator[tuple]:
    """The parts of one anchor's pieces that stood in an earlier piece."""
    reference, waiting, seen, before = SuffixAutomaton(), [], set(), None
    for place, text, _ in pieces:
        if place == before:
            continue
        before = place
        doc_id, tag, start, end = place
        if text in seen:
            yield place
            continue
        words = text.split()
        if seen:
            for earlier in waiting:
                reference.add(earlier)
            waiting = []
            for low, high in merged(list(reference.known_spans(words, least))):
                yield doc_id, tag, start + low, start + high
        seen.add(text)
        waiting.append(words)


def word_cutter(window: int):
    """Cuts texts into pieces of words for ``repeated_spans``."""
    hashes, size = WordHashes(), min(ANCHOR_WORDS, window)

    def cut(text: bytes) -> tuple:
        words = text.split()
        own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        grams = np.zeros(max(0, len(own) - size + 1), np.uint64)
        for place in range(size if len(grams) else 0):
            grams = mixed(grams + own[place:place + len(grams)])
        anchors, at, first, last = cut_pieces(grams, window - size + 1)
        return anchors, at, first, last + window, lambda start, end: b" ".join(words[start:end])

    return cut


def drop_earlier_passages(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept: text) of every row of ``docs`` (doc_id, text, ...).

    Words are runs of anything but white space. Every run of ``window`` words
    that starts anywhere earlier is removed. Rows with equal id and text count
    as one document; NULL has no words; a missing id counts as the smallest.
    """

    @F.arrow_udf("n_words long, n_removed long, kept binary")
    def strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(texts, spans):
            words = (text.as_py() or b"").split()
            kept, at = [], 0
            for span in removed.as_py() or ():
                kept += words[at:span["start"]]
                at = span["end"]
            kept += words[at:]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))

    repeated, small = repeated_spans(docs, word_cutter(window), lambda pieces: earlier_passages(pieces, window), window,
                                     first_too=False, crowded=crowded)
    return (without_spans(docs, repeated, small).select("doc_id", strip("text", "spans").alias("s"))
            .select("doc_id", "s.n_words", "s.n_removed", F.col("s.kept").cast("string").alias("kept")))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stood earlier in the corpus, and a digest of the others."""
    return (drop_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
