"""Pages written to archives and read back."""

import base64
import hashlib
import io

from branchmart.llm.warc import page_record, read_archive, read_archives, write_archive, write_archives
from branchmart.session import fresh_folder

PAGES = [(1, "http://a/ü b", "<p>one</p>", "x"), (2, None, "<p>one</p>", "x"), (0, "http://c", "zwei é", None),
         (5, "http://d", None, "x"), (4, "http://e", "", "x"), (7, "http://f", "<p>one</p>\r\n\r\nmore", "x"),
         (7, "http://g", "twice", "x"), (7, "http://h", "twice", "x"), (None, "http://i", "twice", "x"),
         (None, None, "alone", "x"), (9, "http://j\nInjected: 1", "long " * 50_000, "x")]


def archived(spark, rows):
    folder = fresh_folder(spark, "warc-test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    return read_archives(write_archives(pages, folder), folder)


def test_round_trip(spark):
    firsts = {}
    for page_id, _, html, _ in PAGES:
        if page_id is not None:
            firsts[html or ""] = min(page_id, firsts.get(html or "", page_id))
    expected, full = [], set()
    for page_id, _, html, _ in PAGES:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        first = firsts.get(html or "")
        revisit = page_id != first or html in full
        if not revisit:
            full.add(html)
        expected.append((page_id, len(body), digest, "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(tuple, archived(spark, PAGES).collect()), key=repr) == sorted(expected, key=repr)


def test_no_pages(spark):
    assert archived(spark, []).count() == 0


def test_records_share_a_dictionary_and_keep_their_bytes():
    records = [page_record(i, f"http://site/{i}", f"<html><body>page {i}</body></html>".encode() * 9, False, None)
               for i in range(3000)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 3000
    assert len(out.getvalue()) < sum(map(len, records)) / 3
    out.seek(0)
    blocks = [block for _, block in read_archive(out)]
    assert all(record.endswith(block + b"\r\n\r\n") for record, block in zip(records, blocks)) and len(blocks) == 3000
