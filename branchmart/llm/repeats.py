"""Finds the pieces of documents that may hold repeated passages, and brings equal ones together.

A window is a run of a fixed number of units (words or bytes). Inside each
window the short run of units with the smallest hash is its anchor, so equal
windows have equal anchors wherever they stand. Neighbouring windows with the
same anchor form one piece. Only pieces whose anchor occurs more than once can
repeat anything; they are shuffled by anchor, in order of their place in the
corpus, and a resolver that sees one anchor's pieces at a time decides.

A passage that very many documents hold would send all its pieces to one task.
Equal pieces are therefore combined before the shuffle: of ``COMBINED_ROWS``
documents only the first sends the text, and the others are settled there.

An anchor in more than ``CROWDED`` pieces is a common phrase, mostly between
different texts, which would all wait in one task's memory. Its pieces are cut
into their single windows, and each window is dealt out by its own digest:
equal windows still meet, and different ones no longer do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchmart.session import checkpoint_root

PLACE_BITS = 28
COMBINED_ROWS = 1000
CROWDED = 10_000
BROADCAST_KEYS = 12_000_000
BROADCAST_SPANS = 2_000_000

# (document, tag, start, end) of a piece, its text, and the anchor's distance from the start
Piece = tuple[tuple, bytes, int]
Resolver = Callable[[Iterator[Piece]], Iterator[tuple]]


def cut_pieces(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, its place, first window, last window) of each piece, given the hash at each place.

    ``window`` is the number of hashes inside one window.
    """
    count = len(grams) - window + 1
    if count < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    # The place in the low bits makes the first of equal hashes the smallest.
    low = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:count], low[window - reach:window - reach + count])
    anchors = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return grams[anchors[first]].view(np.int64), anchors[first], first, np.append(first[1:], count) - 1


def row_tag(text: Column) -> Column:
    """Tells rows apart that share an id; rows with equal id and text count as one document."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _places(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", row_tag(docs["text"]).alias("tag"), docs["text"].cast("binary").alias("text"))


def with_details(rows: DataFrame, details: DataFrame, how: str, small: bool) -> DataFrame:
    """Joins ``details`` to documents by (doc_id, tag); a side that was counted to be small is sent to them."""
    other = details.select(F.col("doc_id").alias("other_id"), F.col("tag").alias("other_tag"),
                           *[c for c in details.columns if c not in ("doc_id", "tag")])
    return rows.join(F.broadcast(other) if small else other,
                     (F.col("tag") == F.col("other_tag")) & F.col("doc_id").eqNullSafe(F.col("other_id")), how)


def repeated_spans(docs: DataFrame, cut: Callable[[bytes], tuple], resolve: Resolver, window: int,
                   first_too: bool, crowded: int = CROWDED) -> tuple[DataFrame, bool]:
    """(doc_id, tag, spans: array of (start, end)) of every document with repeats, and whether that is small.

    The spans of a document are sorted and neither touch nor overlap.

    ``cut`` gives a text's anchors, their places, the starts and ends of their
    pieces in units, and a function for the text between two units. ``resolve`` gets all
    pieces of one anchor, ordered by document and place, and yields the
    repeated (document, tag, start, end). Of equal pieces all but the first are
    repeated, and with ``first_too`` that one as well, even if the other one is
    the same place of a repeated row. Of an anchor in more than ``crowded``
    pieces it gets windows of ``window`` units instead, with a digest as text.
    """
    checkpoint_root(docs.sparkSession)

    @F.arrow_udf("array<long>")
    def anchors(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([cut(t.as_py() or b"")[0] for t in batch], pa.list_(pa.int64()))

    places = _places(docs)
    held = (places.select("doc_id", "tag", anchors("text").alias("anchors")).checkpoint()
            .select("doc_id", "tag", F.explode("anchors").alias("anchor")))
    # Written down, so that the join below may split an anchor that very many documents hold.
    shared = held.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    wanted = (held.join(shared, "anchor").groupBy("doc_id", "tag")
              .agg(F.collect_set("anchor").alias("anchors"),
                   F.collect_set(F.when(F.col("n") > crowded, F.col("anchor"))).alias("crowded")).checkpoint())
    small = (wanted.agg(F.sum(F.size("anchors"))).first()[0] or 0) <= BROADCAST_KEYS

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch[at:at + COMBINED_ROWS] for batch in batches for at in range(0, batch.num_rows, COMBINED_ROWS))
        for batch in parts:
            columns: list[list] = [[] for _ in names]

            def put(*row) -> None:
                for column, value in zip(columns, row):
                    column.append(value)

            def settle(doc_id, tag, start, end) -> None:
                """Puts a repeated place without text; it lengthens the one before if they touch."""
                anchor, ids, tags, starts, ends = columns[:5]
                if (anchor and anchor[-1] is None and (ids[-1], tags[-1]) == (doc_id, tag)
                        and starts[-1] <= start <= ends[-1]):
                    ends[-1] = max(ends[-1], end)
                else:
                    put(None, doc_id, tag, start, end, None, None)

            known: dict[bytes, tuple | None] = {}

            def is_new(piece: bytes, place: tuple) -> bool:
                """Whether no equal piece came before; settles it otherwise."""
                if piece not in known:
                    known[piece] = place
                    return True
                if first_too:
                    if known[piece]:
                        settle(*known[piece])
                        known[piece] = None
                    settle(*place)
                elif place != known[piece]:
                    settle(*place)
                return False

            rows = zip(batch["doc_id"].to_pylist(), batch["tag"].to_pylist(), batch["text"], batch["anchors"],
                       batch["crowded"].to_pylist())
            for doc_id, tag, text, chosen, common in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])):
                found, at, starts, ends, between = cut(text.as_py() or b"")
                common = set(common)
                for i in np.flatnonzero(np.isin(found, chosen.values.to_numpy())).tolist():
                    start, end, anchor = int(starts[i]), int(ends[i]), int(found[i])
                    place, piece = (doc_id, tag, start, end), between(start, end)
                    if not is_new(piece, place):
                        continue
                    if anchor not in common:
                        put(anchor, *place, piece, int(at[i]) - start)
                        continue
                    for first in range(start, end - window + 1):
                        place = (doc_id, tag, first, first + window)
                        digest = xxhash.xxh3_128_digest(between(first, first + window))
                        if is_new(digest, place):
                            put(int.from_bytes(digest[:8], "big", signed=True), *place, digest, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "piece" else pa.int64()) for c, n in zip(columns, names)], names=names)

    names = ["anchor", "doc_id", "tag", "start", "end", "piece", "at"]
    rows = (with_details(places, wanted, "inner", small).select("doc_id", "tag", "text", "anchors", "crowded")
            .mapInArrow(pieces, "anchor long, doc_id long, tag long, start long, end long, piece binary, at long"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in names]))
        out: list[tuple] = []
        for anchor, group in groupby(every, itemgetter(0)):
            settled = anchor is None
            for place in (row[1:5] for row in group) if settled else resolve((row[1:5], row[5], row[6]) for row in group):
                out.append(place)
                if len(out) > 50_000:
                    yield spans(out)
                    out = []
        yield spans(out)

    def spans(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names[1:5])

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def joined(lists: pa.Array) -> pa.Array:
        rows = [merged(sorted((s["start"], s["end"]) for s in found)) for found in lists.to_pylist()]
        return pa.array([[{"start": start, "end": end} for start, end in row] for row in rows], lists.type)

    # Settled pieces have no anchor and are dealt out by their document.
    repeated = (rows.repartition(F.coalesce("anchor", F.xxhash64("doc_id", "tag")))
                .sortWithinPartitions("anchor", "doc_id", "tag", "start")
                .mapInArrow(decide, "doc_id long, tag long, start long, end long")
                .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
                .select("doc_id", "tag", joined("spans").alias("spans")).checkpoint())
    return repeated, (repeated.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS


def without_spans(docs: DataFrame, repeated: DataFrame, small: bool) -> DataFrame:
    """(doc_id, text: binary, spans) for every row of ``docs``; spans are NULL where nothing repeats."""
    return with_details(_places(docs), repeated, "left", small).select("doc_id", "text", "spans")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those joined that touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
