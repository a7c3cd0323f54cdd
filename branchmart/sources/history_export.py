"""One sales export too big for one worker, read by many tasks.

The file is cut into ranges of bytes. Where a range begins, a line break may
end a record or belong to a quoted field; the number of quotes before it tells
which, since quotes inside a field are doubled. So the quotes of every range
are counted first. Then each task reads the records that begin in its range,
the last one to its end beyond it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from branchmart.columns import profile_columns, typed_name
from branchmart.sources.export_files import export_records, record_rows, type_records
from branchmart.storage import open_store

RANGE_BYTES = 64 << 20
READ_BYTES = 4 << 20


def quotes_between(file, start: int, stop: int) -> int:
    file.seek(start)
    count = 0
    while start < stop and (data := file.read(min(READ_BYTES, stop - start))):
        count += data.count(b'"')
        start += len(data)
    return count


def records_from(file, start: int, stop: int, quoted: bool) -> Iterator[tuple[int, bytes]]:
    """(place, text) of the records that begin from ``start`` up to ``stop``, some at a time.

    ``quoted`` says whether the byte at ``start`` lies in a quoted field.
    """
    file.seek(max(0, start - 1))
    begins = not quoted and (start == 0 or file.read(1) == b"\n")
    file.seek(start)
    lines, place, taken, size, first = io.BufferedReader(file, READ_BYTES), start, [], 0, start
    for line in lines:
        if begins:
            if place >= stop:
                break
            if size >= READ_BYTES:
                yield first, b"".join(taken)
                taken, size = [], 0
            if not taken:
                first = place
        if begins or taken:
            taken.append(line)
            size += len(line)
        place += len(line)
        quoted ^= line.count(b'"') % 2 == 1
        begins = not quoted
    if taken:
        yield first, b"".join(taken)


def read_history_export(spark: SparkSession, path: str, profile: str = "58", extra: dict[str, str] | None = None,
                        range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed invoice lines of one large export, and its ``extra`` columns (name to Spark type).

    Columns are found by heading, spelled as the ERP does or as the typed
    column. A file without records gives no rows. A missing column, a record
    of another length and an unparseable value fail, naming the file.
    """
    extra = extra or {}
    store, place = open_store(path)
    size = store.get_file_info(place).size
    if size is None:
        raise FileNotFoundError(path)
    names = [typed_name(h) for h in profile_columns(profile)] + list(extra)
    with store.open_input_file(place) as file:
        header = next((next(export_records(text)) for _, text in records_from(file, 0, 1, False)), [])
    columns = [typed_name(h) for h in header]
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(f"export {path}: missing columns {missing}")
    take, count = [columns.index(name) for name in names], max(1, -(-size // range_bytes))
    ranges = spark.range(0, count, 1, count)

    def count_quotes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, at = open_store(path)
        for batch in batches:
            with own.open_input_file(at) as file:
                yield pd.DataFrame({"id": batch["id"], "quotes": [
                    quotes_between(file, i * range_bytes, min(size, (i + 1) * range_bytes)) for i in batch["id"]]})

    quotes = [r["quotes"] for r in ranges.mapInPandas(count_quotes, "id long, quotes long").orderBy("id").collect()]
    quoted = bytes(total % 2 for total in accumulate(quotes, initial=0))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, at = open_store(path)
        for batch in batches:
            for i in batch["id"].tolist():
                with own.open_input_file(at) as file:
                    for begin, text in records_from(file, i * range_bytes, (i + 1) * range_bytes, bool(quoted[i])):
                        records = export_records(text)
                        if begin == 0:
                            next(records)
                        yield from record_rows(path, records, len(header), take, names, begin)

    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in names])
    typed = type_records(ranges.mapInPandas(read, schema), profile, extra, "the records from byte")
    return typed.select(*extra, *names[:len(names) - len(extra)])
