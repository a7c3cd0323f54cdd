"""Raw export downloads: a round trip through the text format, and the failures it must raise."""

import datetime

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from branchmart.columns import EXPORT_COLUMNS, OPTIONAL_EXPORT_COLUMN, export_type, typed_name
from branchmart.plans import exports
from branchmart.sources.export_files import parse_exports, validate_exports
from builders import ts, write_tables
from pyspark.sql import types as T


def text_value(header, i):
    kind = export_type(header)
    if isinstance(kind, T.LongType):
        return str(100 + i)
    if isinstance(kind, T.DateType):
        return f"{(i % 28) + 1:02d}/05/2025"
    if isinstance(kind, T.DecimalType):
        return f"{i}.25"
    return f"texto {i} Ñandú"


def export_text(headers, records, line_end="\r\n"):
    def field(v):
        if any(c in v for c in '\t\n\r"'):
            return '"' + v.replace('"', '""') + '"'
        return v
    rows = ["\t".join(field(h) for h in headers)] + ["\t".join(field(v) for v in r) for r in records]
    return (line_end.join(rows) + line_end).encode("iso-8859-1")


def download(file_id, name, content, status=200, at="2025-05-30 20:00:00"):
    return (file_id, name, "ventas", 1, datetime.date(2025, 5, 1), datetime.date(2025, 5, 30), ts(at), status, content)


def test_round_trip_binds_by_header_name(spark, tmp_path):
    headers = list(reversed(EXPORT_COLUMNS)) + ["Observaciones"]
    record = {h: text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)}
    # made-up free text with a tab, a quoted word, a line break and trailing spaces
    record["Domicilio"] = 'Calle "Mitre"\t12\nPiso 3  '
    record["Razon Social"] = "  Almacén  "
    second = dict(record, **{"Bultos Total": "NA", "Cliente": "", "Fecha pedido": "NULL", "Proveedor": "nan"})
    rows = [[record[h] for h in EXPORT_COLUMNS[::-1]] + ["nota"], [second[h] for h in EXPORT_COLUMNS[::-1]] + [""]]
    base = str(tmp_path / "files")
    write_tables(spark, base, {"export_files": [
        download(1, "ventas-1-2025-05-30.xls", None, status=500, at="2025-05-30 19:00:00"),
        download(2, "ventas-1-2025-05-30.xls", export_text(headers, rows, "\n")),
        download(3, "ventas-2-2025-05-30.xls", export_text(EXPORT_COLUMNS, [], "\r\n")),   # header only
    ]})
    got = exports.sales_export_ingest(spark, base).orderBy("record_no").collect()
    assert [r["record_no"] for r in got] == [1, 2]
    first, again = got
    assert first["Domicilio"] == 'Calle "Mitre"\t12\nPiso 3  '
    assert first["Razon_Social"] == "  Almacén  "
    assert first["Fecha_Comprobante"] == datetime.date(2025, 5, 9)
    assert str(first["Bultos_Total"]) == f"{EXPORT_COLUMNS.index('Bultos Total')}.2500"
    assert again["Bultos_Total"] is None and again["Cliente"] is None and again["Fecha_pedido"] is None
    assert again["Proveedor"] is None
    assert typed_name(OPTIONAL_EXPORT_COLUMN) not in exports.sales_export_ingest(spark, base).columns
    assert typed_name(OPTIONAL_EXPORT_COLUMN) in exports.sales_export_ingest(spark, base, profile="59").columns


def test_validation_profiles(spark, tmp_path):
    base = str(tmp_path / "validation")
    without_optional = [h for h in EXPORT_COLUMNS if h != OPTIONAL_EXPORT_COLUMN] + ["Usuario"]
    # made-up record whose quoted field holds a line break: still one record
    broken = export_text(EXPORT_COLUMNS[:3], [['a', 'b\nc', 'd'], ['e', 'f', 'g']])
    write_tables(spark, base, {"export_files": [
        download(1, "a-1-2025-05-30.xls", export_text(EXPORT_COLUMNS, [])),
        download(2, "b-1-2025-05-30.xls", export_text(without_optional, [])),
        download(3, "c-1-2025-05-30.xls", broken),
        download(4, "d-1-2025-05-30.xls", None, status=404),
    ]})
    got = {r["file_id"]: r for r in exports.sales_export_validation(spark, base).collect()}
    assert (got[1]["usable"], got[1]["profile"], got[1]["missing"], got[1]["extra"]) == (True, "59", [], [])
    assert (got[2]["profile"], got[2]["missing"], got[2]["extra"]) == ("58", [OPTIONAL_EXPORT_COLUMN], ["Usuario"])
    assert got[3]["profile"] == "invalid" and got[3]["data_records"] == 2
    assert got[4]["usable"] is False and got[4]["profile"] is None and got[4]["data_records"] is None


def test_missing_column_fails_naming_the_file(spark, tmp_path):
    base = str(tmp_path / "missing")
    headers = [h for h in EXPORT_COLUMNS if h != "Bultos Total"]
    write_tables(spark, base, {"export_files": [download(1, "roto-1-2025-05-30.xls", export_text(headers, []))]})
    with pytest.raises(PythonException, match="roto-1-2025-05-30.xls"):
        parse_exports(spark.read.parquet(f"{base}/export_files.parquet")).collect()


def test_unparseable_value_fails_naming_the_file(spark, tmp_path):
    base = str(tmp_path / "bad")
    record = [text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)]
    record[EXPORT_COLUMNS.index("Bultos Total")] = "1,5"
    write_tables(spark, base, {"export_files": [download(1, "coma-1-2025-05-30.xls",
                                                         export_text(EXPORT_COLUMNS, [record]))]})
    with pytest.raises(SparkRuntimeException, match="coma-1-2025-05-30.xls"):
        exports.sales_export_ingest(spark, base).collect()


def test_validation_needs_no_parse(spark, tmp_path):
    base = str(tmp_path / "headers")
    write_tables(spark, base, {"export_files": [download(1, "x-1-2025-05-30.xls", export_text(["a"], [["1"]]))]})
    row = validate_exports(spark.read.parquet(f"{base}/export_files.parquet")).collect()[0]
    assert row["profile"] == "invalid" and len(row["missing"]) == len(EXPORT_COLUMNS) and row["extra"] == ["a"]


def test_summary_from_downloads_equals_summary_of_landed_lines(spark, tmp_path):
    from decimal import Decimal

    from branchmart.operators.sales import cases_by_branch_article, sales_detail
    from builders import sales_line

    header = ["Empresa", "Comprobante"] + EXPORT_COLUMNS
    plan = [  # (file, date_to, Empresa, Comprobante, Sucursal, article, day, cases)
        ("v-1-2025-05-15.xls", "2025-05-15", 1, "FCVTA", 1, 10, "02/05/2025", "5"),
        ("v-1-2025-05-30.xls", "2025-05-30", 1, "FCVTA", 1, 10, "02/05/2025", "5"),
        ("v-1-2025-05-30.xls", "2025-05-30", 1, "DVVTA", 1, 10, "20/05/2025", "-1.5"),
        ("v-1-2025-05-30.xls", "2025-05-30", 2, "FCVTA", 1, 10, "21/05/2025", "9"),
        ("v-1-2025-05-30.xls", "2025-05-30", 1, "FCVTA", 1, 11, "30/04/2025", "4"),
        ("v-2-2025-05-30.xls", "2025-05-30", 1, "FCVTA", 2, 11, "03/05/2025", "NA"),
    ]
    files, landed = {}, []
    for i, (name, day_to, company, doc, branch, article, day, cases) in enumerate(plan):
        record = {h: "" for h in header}
        record.update({"Empresa": str(company), "Comprobante": doc, "Sucursal": str(branch),
                       "Codigo de Articulo": str(article), "Fecha Comprobante": day, "Bultos Total": cases})
        files.setdefault((name, day_to), []).append([record[h] for h in header])
        d, m, y = day.split("/")
        landed.append(sales_line(i, name, "2025-05-01", day_to, Empresa=company, Comprobante=doc, Sucursal=branch,
                                 Codigo_de_Articulo=article,
                                 Fecha_Comprobante=datetime.date(int(y), int(m), int(d)),
                                 Bultos_Total=None if cases == "NA" else Decimal(cases)))
    downloads = []
    for n, ((name, day_to), rows) in enumerate(files.items()):
        # the second branch's file lists its columns in another order
        order = header if n % 2 == 0 else header[::-1]
        body = [[dict(zip(header, r))[h] for h in order] for r in rows]
        downloads.append((n, name, "v", 1, datetime.date(2025, 5, 1), datetime.date.fromisoformat(day_to),
                          ts("2025-05-30 20:00:00"), 200, export_text(order, body)))
    base = str(tmp_path / "archive")
    write_tables(spark, base, {"export_files": downloads, "sales_lines": landed})
    got = exports.downloaded_sales_summary(spark, base).collect()
    expected = cases_by_branch_article(sales_detail(spark.read.parquet(f"{base}/sales_lines.parquet"))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert sorted(map(tuple, got)) == [(1, 10, Decimal("3.5000")), (2, 11, Decimal("0.0000"))]


def test_integer_ids_read_by_way_of_decimals(spark, tmp_path):
    base = str(tmp_path / "ids")
    record = [text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)]
    record[EXPORT_COLUMNS.index("Cliente")] = "10.0"
    bad = list(record)
    bad[EXPORT_COLUMNS.index("Cliente")] = "10.5"
    write_tables(spark, base, {"export_files": [download(1, "ok-1-2025-05-30.xls", export_text(EXPORT_COLUMNS, [record])),
                                                download(2, "mal-1-2025-05-30.xls", export_text(EXPORT_COLUMNS, [bad]))]})
    lines = exports.sales_export_ingest(spark, base)
    assert [r["Cliente"] for r in lines.where("file_name = 'ok-1-2025-05-30.xls'").collect()] == [10]
    with pytest.raises(SparkRuntimeException, match="mal-1-2025-05-30.xls"):
        lines.collect()


def test_ingest_job_validates_before_parsing_and_reruns_cleanly(spark, tmp_path):
    from branchmart.plans.reports import run_sales_export_ingest

    base = str(tmp_path / "files")
    record = [text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)]
    good = download(1, "ventas-1-2025-05-30.xls", export_text(EXPORT_COLUMNS, [record]))
    write_tables(spark, base, {"export_files": [good]})
    out = str(tmp_path / "landing")
    run_sales_export_ingest(spark, base, out)
    run_sales_export_ingest(spark, base, out)
    raw = spark.read.parquet(f"{out}/raw")
    assert raw.count() == 1 and spark.read.parquet(f"{out}/lines").count() == 1

    broken_base = str(tmp_path / "broken")
    headers = [h for h in EXPORT_COLUMNS if h != "Numero"]
    write_tables(spark, broken_base, {"export_files": [good, download(2, "ventas-2-2025-05-30.xls",
                                                                      export_text(headers, []))]})
    broken_out = str(tmp_path / "broken-landing")
    with pytest.raises(Exception, match="ventas-2-2025-05-30.xls"):
        run_sales_export_ingest(spark, broken_base, broken_out)
    checked = {r["file_id"]: r["profile"] for r in spark.read.parquet(f"{broken_out}/validation").collect()}
    assert checked == {1: "59", 2: "invalid"}
