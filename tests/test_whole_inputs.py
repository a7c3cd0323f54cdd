"""No input is cut or dropped: long and odd fields, old sales, exports in parts, groups with similar names."""

import datetime

import pytest
from test_exports import export_text, text_value

from branchmart.columns import EXPORT_COLUMNS
from branchmart.operators.forecast import weekly_forecast
from branchmart.sinks.workbook import write_workbooks
from branchmart.sources.export_files import tokenize_exports, validate_exports
from branchmart.sources.files import read_dimension_csv
from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.sales_detail import SalesDetailTable


def test_long_fields_and_lone_returns_stay_in_their_record(spark):
    record = [text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)]
    at = EXPORT_COLUMNS.index("Domicilio")
    record[at] = "one\rtwo" + "x" * 200_000
    content = export_text(EXPORT_COLUMNS, [record])
    files = spark.createDataFrame([(1, "a.xls", 200, bytearray(content))],
                                  "file_id long, file_name string, http_status int, content binary")
    rows = tokenize_exports(files, "59").collect()
    assert len(rows) == 1 and rows[0]["Domicilio"] == record[at]
    assert validate_exports(files).first()["data_records"] == 1


def test_old_sales_keep_their_series(spark):
    df = spark.createDataFrame([(1, 10, datetime.date(2025, 1, 3), 8.0)],
                               "Sucursal long, Codigo_de_Articulo long, Fecha_Comprobante date, Bultos_Total double")
    assert weekly_forecast(df, "2025-05-30").first()["forecast_bultos"] == pytest.approx(8 * 0.5**22)


def test_dimension_keys_and_missing_values(spark, tmp_path):
    path = tmp_path / "articles.csv"
    path.write_text("Codigo,MARCA\n10.0,NA\nNA,ACME\n")
    rows = read_dimension_csv(spark, str(path), "S", {"Codigo": "CODIGO"}).collect()
    assert [(r.CODIGO, r.MARCA) for r in rows] == [(10, None), (None, "ACME")]
    path.write_text("Codigo,MARCA\n10.5,ACME\n")
    with pytest.raises(Exception, match="Codigo is no whole number"):
        read_dimension_csv(spark, str(path), "S", {"Codigo": "CODIGO"}).collect()


def test_an_export_in_parts_keeps_all_lines(spark, tmp_path):
    fields = SCHEMAS["sales_lines"].fields

    def lines(*ids):
        known = {"export_file": "ventas-1-2025-05-30.xls", "date_to": datetime.date(2025, 5, 30)}
        return spark.createDataFrame([[i if f.name == "line_id" else known.get(f.name) for f in fields] for i in ids],
                                     SCHEMAS["sales_lines"])

    table = SalesDetailTable(spark, str(tmp_path))
    for part in ((1, 2), (3,), (3,), (2,)):
        table.apply(lines(*part))
    assert sorted(r.line_id for r in table.read().collect()) == [1, 2, 3]


def test_groups_with_similar_names_get_their_own_workbooks(spark, tmp_path):
    df = spark.createDataFrame([("a b", 1), ("a/b", 2)], "label string, n int")
    written = write_workbooks(df, f"file://{tmp_path}/books", "report", "label", ["n"]).collect()
    assert len({r.path for r in written}) == 2 == len(list((tmp_path / "books").iterdir()))
    with pytest.raises(ValueError, match="31 characters"):
        write_workbooks(df, str(tmp_path), "r" * 32, "label", ["n"])
