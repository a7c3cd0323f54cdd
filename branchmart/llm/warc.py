"""Web pages in dictionary-compressed WARC archives.

Every archive is written by one task as a ``.warc.zst`` file: a leading
skippable frame holds a Zstandard dictionary built from the archive's first
records, and each record is a frame of its own that can be read alone. A page
whose payload was archived before is written as a revisit of that page.

Archives go through ``pyarrow.fs``, so the folder may lie in any store that
tasks share. A task that is repeated writes a new file, and only the files
listed in the written manifest are archives.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.session import checkpoint_root

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, revisit: bool, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length, and not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": page_name(page_id),
              "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
              "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": page_name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def record_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of the samples; too few to train one serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archive(out, records: Iterator[bytes]) -> int:
    """Writes the dictionary frame and one frame for each record; returns the number of records."""
    samples, held = [], 0
    for record in records:
        samples.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    dictionary = record_dictionary(samples)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    count = 0
    for group in (samples, records):
        for record in group:
            out.write(compressor.compress(record))
            count += 1
    return count


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of an archive."""
    frame, size = struct.unpack("<II", file.read(8))
    if frame != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size))).stream_reader(
        file, read_across_frames=True)
    rest = b""

    def need(enough) -> bool:
        nonlocal rest
        while not enough():
            more = reader.read(1 << 20)
            if not more:
                return False
            rest += more
        return True

    while need(lambda: b"\r\n\r\n" in rest):
        head, rest = rest.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        if not need(lambda: len(rest) >= size + 4):
            raise ValueError("the archive ends within a record")
        yield fields, rest[:size]
        rest = rest[size + 4:]


def first_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, payload, revisit, refers_to).

    Of equal payloads (NULL is the empty one) the page with the smallest id is
    archived in full; of rows that repeat its id too, one is. A NULL id comes
    after all others.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select("page_id", "url", F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    ids = rows.groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first"))
    copy = F.lit(1)
    if not ids.where("rows > 1").isEmpty():
        copy = F.expr("row_number() over (partition by page_id, digest order by url)")
    revisit = ~F.col("page_id").eqNullSafe(F.col("first")) | (F.col("copy") > 1)
    return rows.withColumn("copy", copy).join(firsts, "digest").select(
        "page_id", "url", "payload", revisit.alias("revisit"), F.when(revisit, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archives ``pages`` under ``folder``; returns the manifest (path, records)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for row in zip(*batch.columns):
                    page_id, url, payload, revisit, refers_to = (v.as_py() for v in row)
                    yield page_record(page_id, url, payload, revisit, refers_to)

        every = records()
        first = next(every, None)
        if first is None:
            return
        store, root = open_store(folder)
        store.create_dir(root)
        path = f"{root}/pages-{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(path, compression=None) as out:
            count = write_archive(out, _with_first(first, every))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return first_pages(pages).mapInArrow(write, "path string, records long").checkpoint()


def _with_first(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def _page_id(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row for every record of the archives that ``manifest`` lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with store.open_input_stream(path.as_py(), compression=None) as file:
                    for fields, block in read_archive(file):
                        header, payload = block.split(b"\r\n\r\n", 1)
                        revisit = fields["WARC-Type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and payload_digest(payload) != digest:
                            raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append({"page_id": _page_id(fields["WARC-Record-ID"]),
                                     "payload_bytes": int(header.rsplit(b"Content-Length: ", 1)[1]),
                                     "payload_digest": digest, "record_type": fields["WARC-Type"],
                                     "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return manifest.select("path").repartition(max(1, manifest.count()), "path").mapInArrow(read, PAGE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder of ``spark.checkpoint.dir`` and reads the archives back."""
    archive = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive), archive)
