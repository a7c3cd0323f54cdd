"""Raw ERP export downloads: choose, validate, tokenize and type them.

A download is ISO-8859-1, tab-separated text whose first record is the
header.  Fields may be double-quoted, holding tabs, line breaks and doubled
quotes; records end with CRLF or LF.  Columns bind by header name, so files
with headers in any order land the same way.

Only the tokenizing runs in Python (the C ``csv`` reader inside
``mapInPandas``, one download per task, streamed out in bounded chunks);
choosing downloads, null tokens, casts, validation of values and failure
messages are Spark expressions.  A download is a single unsplittable file,
so its records are read by one task, as any multi-line CSV reader must.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.columns import (EXPORT_COLUMNS, MISSING_TOKENS, OPTIONAL_EXPORT_COLUMN, export_type,
                                profile_columns, typed_name)
from branchmart.functions.ordering import ident_of, latest_key

CHUNK_ROWS = 20_000


def usable_downloads(files: DataFrame) -> DataFrame:
    """Rows whose download succeeded: status 200 and content present."""
    return files.where((F.col("http_status") == 200) & F.col("content").isNotNull())


def latest_downloads(files: DataFrame) -> DataFrame:
    """Per file name, the usable download with the latest ``requested_at`` (ties: larger id).

    The winners are found on the small key columns and semi-joined back, so
    file contents never pass through the aggregate.
    """
    good = usable_downloads(files)
    winners = (good.groupBy("file_name")
               .agg(F.max(latest_key(F.col("requested_at"), F.col("file_id"))).alias("w"))
               .select(ident_of(F.col("w")).alias("file_id")))
    return good.join(winners, "file_id", "left_semi")


LONE_RETURN = re.compile("\r(?!\n)")
HIDDEN_RETURN = "\ue000"


def export_records(content: bytes) -> Iterator[list[str]]:
    """Records of one download, blank lines skipped.

    Only CRLF and LF end a record. A carriage return alone belongs to its
    field, so it is hidden from the reader as a character that the encoding
    does not have.
    """
    csv.field_size_limit((1 << 31) - 1)
    text = LONE_RETURN.sub(HIDDEN_RETURN, content.decode("iso-8859-1"))
    for record in csv.reader(io.StringIO(text, newline=""), delimiter="\t", quotechar='"', doublequote=True):
        if record:
            yield [field.replace(HIDDEN_RETURN, "\r") for field in record]


def _tokenizer(kept_headers: list[str], names: list[str], optional: tuple[str, ...] = ()):
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content, renamed in zip(batch["file_name"], batch["content"], batch["renamed"]):
                records = export_records(bytes(content))
                header = next(records, None)
                if header is None:
                    continue
                names_of = dict(renamed or {})
                position = {names_of.get(h, h): i for i, h in enumerate(header)}
                missing = [h for h in kept_headers if h not in position]
                if missing:
                    raise ValueError(f"export {file_name}: missing columns {missing}")
                take = [position[h] for h in kept_headers] + [position.get(h, -1) for h in optional]
                yield from record_rows(file_name, records, len(header), take, names)
    return tokenize


def record_rows(file_name: str, records: Iterator[list[str]], width: int, take: list[int], names: list[str],
                place: int | None = None) -> Iterator[pd.DataFrame]:
    """The wanted fields of each record, numbered from 1, or all with one ``place``; -1 takes none."""
    rows, numbers = [], []
    for number, record in enumerate(records, start=1):
        if len(record) != width:
            raise ValueError(f"export {file_name}: record {number}{f' from byte {place}' if place is not None else ''} "
                             f"has {len(record)} fields, header has {width}")
        rows.append([record[i] if i >= 0 else None for i in take])
        numbers.append(number if place is None else place)
        if len(rows) >= CHUNK_ROWS:
            yield _chunk(file_name, numbers, rows, names)
            rows, numbers = [], []
    if rows:
        yield _chunk(file_name, numbers, rows, names)


def _chunk(file_name: str, numbers: list[int], rows: list[list[str]], names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=names, dtype=object)
    out.insert(0, "record_no", pd.Series(numbers, dtype="int64"))
    out.insert(0, "file_name", file_name)
    return out


def tokenize_exports(downloads: DataFrame, profile: str = "58", optional: tuple[str, ...] = ()) -> DataFrame:
    """One row of text fields per data record, bound to the profile's columns by header name.

    ``optional`` names further header columns to keep when a file has them
    (NULL where it does not), such as the company and document type codes.
    A column ``renamed`` of the downloads maps headings to the listed columns
    that they stand for.
    """
    if "renamed" not in downloads.columns:
        downloads = downloads.withColumn("renamed", F.lit(None).cast("map<string,string>"))
    headers = profile_columns(profile)
    names = [typed_name(h) for h in headers] + [typed_name(h) for h in optional]
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in names])
    return downloads.select("file_name", "content", "renamed").mapInPandas(_tokenizer(headers, names, tuple(optional)), schema)


def _null_tokens(text: Column) -> Column:
    return F.when(text.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)


def _typed(name: str, header: str, place: str) -> Column:
    text = _null_tokens(F.col(name))
    kind = export_type(header)
    if isinstance(kind, T.StringType):
        return text.alias(name)
    if isinstance(kind, T.DateType):
        value = F.try_to_date(text, "dd/MM/yyyy")
    elif isinstance(kind, T.LongType):
        # ids by way of decimals: "10.0" is 10, while "10.5" stays unparseable
        number = text.try_cast("decimal(38,4)")
        value = F.when(number == F.floor(number), number.try_cast(kind))
    else:
        value = text.try_cast(kind)
    failure = F.raise_error(F.concat(F.lit(f"export "), F.col("file_name"), F.lit(f": unparseable {header} "),
                                     F.lit(f"in {place} "), F.col("record_no").cast("string"), F.lit(": "), text))
    return F.when(text.isNotNull() & value.isNull(), failure.cast(kind)).otherwise(value).alias(name)


def type_records(tokens: DataFrame, profile: str = "58", optional: dict[str, str] | None = None,
                 place: str = "record") -> DataFrame:
    """Null the missing-value tokens and cast to the declared types; an unparseable value fails the job.

    ``optional`` maps kept extra columns to their Spark type names. ``place``
    says what ``record_no`` counts, for the failure's message.
    """
    headers = profile_columns(profile)
    extras = []
    for name, kind in (optional or {}).items():
        text = _null_tokens(F.col(name))
        value = text.try_cast(kind)
        failure = F.raise_error(F.concat(F.lit("export "), F.col("file_name"), F.lit(f": unparseable {name} "),
                                         F.lit(f"in {place} "), F.col("record_no").cast("string"), F.lit(": "), text))
        extras.append(F.when(text.isNotNull() & value.isNull(), failure.cast(kind)).otherwise(value).alias(name))
    return tokens.select("file_name", "record_no", *[_typed(typed_name(h), h, place) for h in headers], *extras)


def parse_exports(files: DataFrame, profile: str = "58") -> DataFrame:
    """Typed invoice lines of the latest usable download of every export file."""
    return type_records(tokenize_exports(latest_downloads(files), profile), profile)


def _header_reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        headers, counts = [], []
        for content in batch["content"]:
            records = export_records(bytes(content))
            header = next(records, None)
            headers.append(header or [])
            counts.append(sum(1 for _ in records))
        yield pd.DataFrame({"file_id": batch["file_id"], "header": headers,
                            "data_records": pd.Series(counts, dtype="int64")})


def validate_exports(files: DataFrame) -> DataFrame:
    """One row per download: usable or not, header profile, missing and extra columns, records.

    Headers compare exactly with the ERP spelling of the 59 listed columns.
    """
    usable = (F.col("http_status") == 200) & F.col("content").isNotNull()
    read = (files.where(usable).select("file_id", "content")
            .mapInPandas(_header_reader, "file_id long, header array<string>, data_records long"))
    listed = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    missing = F.array_sort(F.array_except(listed, F.col("header")))
    extra = F.array_sort(F.array_except(F.col("header"), listed))
    base = files.select("file_id", "file_name", usable.alias("usable"))
    joined = base.join(read, "file_id", "left")
    profile = (F.when(F.size(F.col("missing")) == 0, F.lit("59"))
               .when((F.size(F.col("missing")) == 1) & (F.col("missing")[0] == OPTIONAL_EXPORT_COLUMN), F.lit("58"))
               .otherwise(F.lit("invalid")))
    return (joined.withColumn("missing", F.when(F.col("usable"), missing))
            .withColumn("extra", F.when(F.col("usable"), extra))
            .select("file_id", "file_name", "usable",
                    F.when(F.col("usable"), profile).alias("profile"), "missing", "extra",
                    F.when(F.col("usable"), F.col("data_records")).alias("data_records")))
