"""Removes every long string of bytes that stands anywhere else in the corpus too.

Pieces of text that may hold such strings are brought together by anchors
(see ``repeats``). Equal pieces repeat each other whole. The others are cut
into blocks, counted from the anchor, and a suffix array over the blocks of
all pieces of an anchor finds those that share enough blocks in a row; the
bytes at both ends then settle where a repeated string begins.

The suffix array is built in linear time by grouping suffixes by their Lyndon
prefix: groups are taken in descending order, each lengthens the prefixes of
the suffixes that its members point back to, and one pass over the finished
groups emits the order. Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm.near_dedup import mixed
from branchmart.llm.repeats import CROWDED, Piece, cut_pieces, merged, repeated_spans, without_spans

WINDOW = 400
ANCHOR_BYTES = 32
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in their order; the last symbol must be smaller than all others."""
    size = len(text)
    members = defaultdict(list)
    for place, symbol in enumerate(text):
        members[symbol].append(place)
    # A group is known by its first place in the suffix array; opens[end] is that place for the group before ``end``.
    group, opens, filled, places = [0] * size, {}, 0, {}
    for symbol in sorted(members):
        places[filled] = members[symbol]
        for place in members[symbol]:
            group[place] = filled
        opens[filled + len(members[symbol])] = filled
        filled += len(members[symbol])

    back, length, end = [-1] * size, [1] * size, size
    ends = {start: stop for stop, start in opens.items()}
    while end:
        current = opens[end]
        pointed: dict[int, int] = {}
        for place in sorted(p for p in places[current] if group[p] == current):
            smaller = place - 1
            while smaller >= 0 and group[smaller] >= current:
                smaller = back[smaller]
            back[place] = smaller
            if smaller >= 0:
                length[smaller] += length[place]
                pointed[smaller] = pointed.get(smaller, 0) + 1
        level, layer = 1, list(pointed)
        while layer:
            by_group = defaultdict(list)
            for place in layer:
                by_group[group[place]].append(place)
            for start, moved in by_group.items():
                stop = ends[start]
                split = stop - len(moved)
                if split > start:
                    ends[start], ends[split] = split, stop
                    opens[split], opens[stop] = start, split
                    places[split] = moved
                    for place in moved:
                        group[place] = split
            level += 1
            layer = [place for place in layer if pointed[place] >= level]
        end = current

    followed = defaultdict(list)
    for place in range(size - 1):
        followed[place + length[place]].append(place)
    order, free = [size - 1] * size, {}
    for rank in range(size):
        for place in followed.get(order[rank], ()):
            start = group[place]
            free[start] = free.get(start, start) + 1
            order[free[start] - 1] = place
    return order


def shared_starts(pieces: list[tuple[bytes, int]], window: int) -> list[set[int]]:
    """For each of different pieces (text, anchor) of one anchor: where strings start that another piece has too."""
    block = max(1, window // 8)
    least = (window - block + 1) // block
    names: dict[tuple[int, bytes], int] = {}
    text, owner = [], []
    for number, (piece, anchor) in enumerate(pieces):
        for start in range(anchor % block, len(piece) - block + 1, block):
            text.append(names.setdefault(((start - anchor) // block, piece[start:start + block]), len(names)))
            owner.append((number, start))
        text.append(-1 - number)
        owner.append((number, -1))
    low = len(pieces) + 1
    text = [symbol + low for symbol in text] + [0]

    found: list[set[int]] = [set() for _ in pieces]

    def compare(run: list[int]) -> None:
        """Looks for equal strings among the pieces that share the blocks from these places on."""
        for back in range(block):
            held: dict[bytes, int] = {}
            for place in run:
                number, start = owner[place]
                start -= back
                string = pieces[number][0][start:start + window] if start >= 0 else b""
                if len(string) == window:
                    other = held.setdefault(string, place)
                    if other != place:
                        found[number].add(start)
                        found[owner[other][0]].add(owner[other][1] - back)

    run: list[int] = []
    for place in suffix_array(text):
        blocks = text[place:place + least]
        if run and blocks == text[run[-1]:run[-1] + least]:
            run.append(place)
            continue
        if len(run) > 1:
            compare(run)
        run = [place] if len(blocks) == least and min(blocks) >= low else []
    if len(run) > 1:
        compare(run)
    return found


def repeated_strings(pieces: Iterator[Piece], window: int = WINDOW) -> Iterator[tuple]:
    """The parts of one anchor's pieces that stand in another piece too."""
    single: dict[bytes, tuple | None] = {}
    anchors = {}
    for place, text, anchor in pieces:
        if text in single:
            if single[text]:
                yield single[text]
                single[text] = None
            yield place
        else:
            single[text], anchors[text] = place, anchor
    if len(single) > 1 and any(single.values()):
        for place, starts in zip(single.values(), shared_starts(list(anchors.items()), window)):
            if place:
                doc_id, tag, begin, _ = place
                for low, high in merged([(s, s + window) for s in sorted(starts)]):
                    yield doc_id, tag, begin + low, begin + high


def byte_cutter(window: int):
    """Cuts texts into pieces of bytes for ``repeated_spans``."""
    size = min(ANCHOR_BYTES, 1 << (window // 4).bit_length() - 1)

    def cut(text: bytes) -> tuple:
        grams, reach = BYTE_HASHES[np.frombuffer(text, np.uint8)], 1
        while reach < size:
            grams = mixed(grams[:-reach] * np.uint64(2 * reach + 1) + grams[reach:]) if len(grams) > reach else grams[:0]
            reach *= 2
        anchors, at, first, last = cut_pieces(grams, window - size + 1)
        return anchors, at, first, last + window, lambda start, end: text[start:end]

    return cut


def drop_repeated_strings(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept: binary) of every row of ``docs`` (doc_id, text, ...).

    A byte goes if a string of ``window`` bytes around it starts at any other
    place, in the same text or another, also in a row with the same id. NULL
    is the empty text. Characters may be cut, so what is left is bytes.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(texts, spans):
            text, kept, at = text.as_py() or b"", [], 0
            removed = removed.as_py() or ()
            for span in removed:
                kept.append(text[at:span["start"]])
                at = span["end"]
            left = b"".join([*kept, text[at:]])
            rows.append({"n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": len(removed), "kept": left})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept", pa.binary())]))

    repeated, small = repeated_spans(docs, byte_cutter(window), lambda pieces: repeated_strings(pieces, window), window,
                                     first_too=True, crowded=crowded)
    return (without_spans(docs, repeated, small).select("doc_id", strip("text", "spans").alias("s"))
            .select("doc_id", "s.*"))


def strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document stand elsewhere in the corpus too, and a digest of the others."""
    return (drop_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
