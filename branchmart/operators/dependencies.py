"""Which columns determine others: a search over all sets of one or two columns.

Two lines that agree in the determining columns and differ in another refute
a statement. Nearly all false ones fall that way in the first pass, where each
task sorts some lines at a time by every column and compares neighbours, less
and less often while that refutes nothing new. What is left is tested on all
lines by one aggregate, first single columns, then the pairs that no single
column makes needless.

Values are compared by 64-bit hashes: numbers and dates have one of their own,
different texts share one with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.columns import quoted

LINES_AT_ONCE = 200_000
LARGEST = np.int64((1 << 63) - 1)
STATEMENTS = "determinant_a string, determinant_b string, dependent string, lines bigint"


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of up to 63 flags as integers, the first flag lowest."""
    wide = np.zeros((len(flags), 64), bool)
    wide[:, :flags.shape[1]] = flags
    return np.packbits(wide, axis=1, bitorder="little").view("<i8").ravel()


def _gather(total: np.ndarray, holders: np.ndarray, found: np.ndarray) -> None:
    """Adds to ``total[a, b]`` the bits of ``found`` in all rows whose ``holders`` have the bits a and b."""
    # Rows that share a key by chance lose evidence that the test on all lines makes up for; equal masks never do.
    _, first = np.unique(holders + found * np.int64(0x1E3779B97F4A7C16), return_index=True)
    holders, found = holders[first], found[first]
    every_bit = -(holders >> np.arange(len(total))[:, None] & 1)
    for a in range(len(total)):
        total[a, a:] |= np.bitwise_or.reduce(every_bit[a:] & (every_bit[a] & found), axis=1, initial=0)


def _compare_neighbours(values: np.ndarray, present: np.ndarray, refuted: np.ndarray) -> None:
    """Adds to ``refuted`` what lines refute that are neighbours in the order of some column."""
    for column in range(values.shape[1]):
        # Stable sorts on top of each other bring together lines that agree in several columns.
        order = np.argsort(values[:, column], kind="stable")
        values, present = values[order], present[order]
        both = present[1:] & present[:-1]
        same = values[1:] == values[:-1]
        _gather(refuted, _bits(both & same), _bits(both & ~same))


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The values of every column, and which of them are not NULL."""
    return (np.stack([c.fill_null(0).to_numpy() for c in batch.columns]),
            np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]))


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``LINES_AT_ONCE``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= LINES_AT_ONCE:
            yield pa.concat_batches(held)
            held, size = [], 0
    if size:
        yield pa.concat_batches(held)


def compared(batches: Iterator[pa.RecordBatch], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of columns, the bits of those that some lines refute, and of those that some line has with them."""
    refuted, judged = np.zeros((2, size, size), np.int64)
    pause, waited = 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values, present = (c.T for c in _columns(batch))
        _gather(judged, _bits(present), _bits(present))
        if waited < pause:
            waited += 1
            continue
        before = refuted.copy()
        _compare_neighbours(values, present, refuted)
        # Lines that refute nothing new are the rule soon, so comparing pauses about twice as long after each such batch.
        pause, waited = 0 if (refuted != before).any() else 2 * pause + 1, 0
    return refuted, judged


def open_statements(lines: DataFrame, columns: list[str]) -> np.ndarray:
    """Per pair of columns (a single one paired with itself), the bits of those it may determine.

    A statement is open when some line has all its columns and no compared
    lines refute it.
    """
    size = len(columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        refuted, judged = compared(batches, size)
        a, b = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "refuted": refuted[a, b], "judged": judged[a, b]})

    rows = (_hashes(lines, columns).mapInArrow(search, "a long, b long, refuted long, judged long")
            .groupBy("a", "b").agg(F.bit_or("refuted").alias("refuted"), F.bit_or("judged").alias("judged")).collect())
    found = np.zeros((size, size), np.int64)
    for r in rows:
        found[r["a"], r["b"]] = r["judged"] & ~r["refuted"] & ~(1 << r["a"] | 1 << r["b"])
    return found


def _hashes(lines: DataFrame, columns: list[str]) -> DataFrame:
    return lines.select(*[F.when(F.col(quoted(c)).isNotNull(), F.xxhash64(quoted(c))).alias(f"c{i}")
                          for i, c in enumerate(columns)])


def _that_hold(lines: DataFrame, columns: list[str], statements: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Those of the statements (a, b, dependent) that all lines keep, with the number of lines judged.

    Tasks sum up some lines at a time before they pass them on: what agrees in the determinants is one row.
    """
    if not statements:
        return []
    # Only the columns that the statements name are read.
    named = sorted({place for statement in statements for place in statement})
    by_determinants: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for number, statement in enumerate(statements):
        a, b, c = map(named.index, statement)
        by_determinants.setdefault((a, b), []).append((number, c))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _larger(batches):
            values, present = _columns(batch)
            for (a, b), dependents in by_determinants.items():
                rows = np.flatnonzero(present[a] & present[b])
                rows = rows[np.lexsort((values[b, rows], values[a, rows])) if a != b else np.argsort(values[a, rows])]
                if not len(rows):
                    continue
                key_a, key_b = values[a, rows], values[b, rows]
                starts = np.flatnonzero(np.append(True, (key_a[1:] != key_a[:-1]) | (key_b[1:] != key_b[:-1])))
                for number, c in dependents:
                    value, judged = values[c, rows], present[c, rows]
                    count = np.add.reduceat(judged.astype(np.int64), starts)
                    low = np.minimum.reduceat(np.where(judged, value, LARGEST), starts)
                    high = np.maximum.reduceat(np.where(judged, value, ~LARGEST), starts)
                    kept = count > 0
                    yield pa.RecordBatch.from_pydict({
                        "statement": np.full(np.count_nonzero(kept), number), "a": key_a[starts][kept], "b": key_b[starts][kept],
                        "low": low[kept], "high": high[kept], "lines": count[kept]})

    sums = _hashes(lines, [columns[i] for i in named]).mapInArrow(
        sum_up, "statement long, a long, b long, low long, high long, lines long")
    groups = (sums.groupBy("statement", "a", "b")
              .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("lines").alias("lines")))
    kept = (groups.groupBy("statement").agg(F.bool_and(F.col("low") == F.col("high")).alias("holds"), F.sum("lines").alias("lines"))
            .where("holds").collect())
    return [(*statements[r["statement"]], r["lines"]) for r in kept]


def column_dependencies(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Every column that one or two others determine: (determinant_a, determinant_b, dependent, lines).

    A statement holds when no two lines agree in its determinants and differ
    in the dependent, among the lines where none of them is NULL; there must
    be such a line, and ``lines`` counts them. ``determinant_b`` is NULL for a
    single column. A pair is left out where one of its columns is enough. An
    empty table has no dependencies. Up to 63 columns can be searched at once.
    """
    if len(columns) > 63:
        raise ValueError(f"{len(columns)} columns; at most 63 can be searched at once")
    columns = sorted(columns)
    found = open_statements(lines, columns)
    places = range(len(columns))
    single = _that_hold(lines, columns, [(a, a, c) for a in places for c in places if found[a, a] >> c & 1])
    enough = {(a, c) for a, _, c, _ in single}
    pairs = _that_hold(lines, columns, [(a, b, c) for a in places for b in places[a + 1:] for c in places
                                        if found[a, b] >> c & 1 and not {(a, c), (b, c)} & enough])
    return lines.sparkSession.createDataFrame(
        [(columns[a], columns[b] if b != a else None, columns[c], n) for a, b, c, n in single + pairs], STATEMENTS)


def breaking_lines(lines: DataFrame, determinants: list[str], dependent: str) -> DataFrame:
    """The lines that keep ``determinants`` from determining ``dependent``: those of every group with several values."""
    judged = lines.dropna(subset=[*determinants, dependent])
    mixed = judged.groupBy(*determinants).agg(F.min(dependent).alias("low"), F.max(dependent).alias("high")).where("low <> high")
    return judged.join(mixed.select(*determinants), determinants, "left_semi")
