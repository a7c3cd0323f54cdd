"""A large export cut at every place gives the records of the whole file."""

import random

import pyarrow as pa
import pytest

from branchmart.columns import EXPORT_COLUMNS
from branchmart.sources.export_files import export_records
from branchmart.sources.history_export import quotes_between, read_history_export, records_from
from test_exports import export_text, text_value


def random_text(pick):
    def field():
        text = "".join(pick.choices(["a", "\"", "\n", "\r\n", "\t", "é", " "], k=pick.randint(0, 5)))
        return '"' + text.replace('"', '""') + '"' if set(text) & set('"\n\r\t') else text

    end = pick.choice(["\n", "\r\n"])
    text = end.join("\t".join(field() for _ in range(3)) for _ in range(pick.randint(0, 12)))
    return (text + pick.choice(["", end])).encode("iso-8859-1")


def test_every_cut():
    pick = random.Random(6)
    for _ in range(300):
        data, size = random_text(pick), pick.randint(1, 20)
        file = pa.BufferReader(data)
        got, quotes = [], 0
        for start in range(0, max(1, len(data)), size):
            got += [r for _, text in records_from(pa.BufferReader(data), start, start + size, quotes % 2 == 1)
                    for r in export_records(text)]
            quotes += quotes_between(file, start, min(len(data), start + size))
        assert got == list(export_records(data)), data


def test_typed_lines(spark, tmp_path):
    header = ["Observaciones", *EXPORT_COLUMNS[::-1], "line_id"]
    records = [["x\ny", *[text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)][::-1], str(n)] for n in range(40)]
    path = tmp_path / "history.xls"
    path.write_bytes(export_text(header, records))
    lines = read_history_export(spark, str(path), extra={"line_id": "bigint"}, range_bytes=1000)
    assert sorted((r["line_id"], r["Numero"]) for r in lines.collect()) == [(n, 104) for n in range(40)]
    assert len(lines.columns) == 59

    path.write_bytes(export_text(header, [[*records[0][:-1], "not a number"]]))
    with pytest.raises(Exception, match="history.xls: unparseable line_id in the records from byte"):
        read_history_export(spark, str(path), extra={"line_id": "bigint"}).collect()
    path.write_bytes(export_text(header[:5], []))
    with pytest.raises(ValueError, match="history.xls: missing columns"):
        read_history_export(spark, str(path))
    path.write_bytes(export_text(header, []))
    assert read_history_export(spark, str(path), extra={"line_id": "bigint"}).count() == 0
