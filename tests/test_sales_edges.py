"""Sales rules on hand-built lines: newest cut, windows, returns, nulls, dates compared as dates."""

import pytest

from branchmart.plans import sales
from builders import d, q, sales_line, write_tables
from helpers import assert_same_rows

MTD = "ventas_hasta_hoy-{b}-{day}.xls"


@pytest.fixture(scope="module")
def lines_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("edge-sales"))
    old = MTD.format(b=1, day="2025-05-15")
    new = MTD.format(b=1, day="2025-05-30")
    lines = [
        sales_line(1, old, "2025-05-01", "2025-05-15", Sucursal=1, Codigo_de_Articulo=10,
                   Fecha_Comprobante=d("2025-05-02"), Bultos_Total=q(100)),       # superseded cut
        sales_line(2, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                   Fecha_Comprobante=d("2025-04-30"), Bultos_Total=q(5)),         # before the window
        sales_line(3, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                   Fecha_Comprobante=d("2025-05-02"), Bultos_Total=q(5)),
        sales_line(4, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                   Fecha_Comprobante=d("2025-05-02"), Bultos_Total=q(5)),         # repeated line counts
        sales_line(5, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10, Comprobante="DVVTA",
                   Fecha_Comprobante=d("2025-05-03"), Bultos_Total=q(-1.5)),      # return, added as given
        sales_line(6, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=11,
                   Fecha_Comprobante=d("2025-05-03"), Bultos_Total=None),         # only NULL: 0
        sales_line(7, new, "2025-05-01", "2025-05-30", Sucursal=None, Codigo_de_Articulo=12,
                   Fecha_Comprobante=d("2025-05-29"), Bultos_Total=q(8)),         # no branch: detail only
        sales_line(8, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10, Empresa=2,
                   Fecha_Comprobante=d("2025-05-05"), Bultos_Total=q(50)),        # other company
        sales_line(9, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10, Comprobante="PRESU",
                   Fecha_Comprobante=d("2025-05-05"), Bultos_Total=q(50)),        # other document type
        sales_line(10, MTD.format(b=2, day="2025-05-30"), "2025-05-01", "2025-05-30", Sucursal=2,
                   Codigo_de_Articulo=10, Fecha_Comprobante=d("2025-05-30"), Bultos_Total=q(1)),  # unlisted branch
        sales_line(11, MTD.format(b=3, day="2025-05-22"), "2025-05-01", "2025-05-22", Sucursal=3,
                   Codigo_de_Articulo=10, Fecha_Comprobante=d("2025-05-10"), Bultos_Total=q(4)),
    ]
    return write_tables(spark, base, {"sales_lines": lines})


def test_month_to_date_summary(spark, lines_base):
    got = sales.sales_report(spark, lines_base).collect()
    assert_same_rows(got, [(1, 10, 8.5), (1, 11, 0), (3, 10, 4)])


def test_freshness_is_the_latest_date_of_the_detail(spark, lines_base):
    assert sales.sales_freshness_marker(spark, lines_base).collect()[0][0] == d("2025-05-29")


def test_document_type_mix_sees_what_the_filters_remove(spark, lines_base):
    got = sales.sales_document_type_mix(spark, lines_base).collect()
    assert_same_rows(got, [(1, 1, "FCVTA", 3, 10, 0), (1, 1, "DVVTA", 1, -1.5, 0), (None, 1, "FCVTA", 1, 8, 0),
                           (1, 2, "FCVTA", 1, 50, 0), (1, 1, "PRESU", 1, 50, 0), (2, 1, "FCVTA", 1, 1, 0),
                           (3, 1, "FCVTA", 1, 4, 0)])


def test_document_identity_filter_treats_null_as_failing(spark, tmp_path):
    base = str(tmp_path / "ids")
    f = MTD.format(b=1, day="2025-05-30")
    write_tables(spark, base, {"sales_lines": [
        sales_line(1, f, "2025-05-01", "2025-05-30", Letra="A", Numero=10),
        sales_line(2, f, "2025-05-01", "2025-05-30", Letra="a", Numero=10),
        sales_line(3, f, "2025-05-01", "2025-05-30", Letra="A", Numero=None),
        sales_line(4, f, "2025-05-01", "2025-05-30", Letra="A ", Numero=10),
        sales_line(5, f, "2025-05-01", "2025-05-30", Letra="A", Numero=50001),
    ]})
    assert [r["line_id"] for r in sales.filter_document_identity(spark, base).collect()] == [1]


def test_a_line_added_to_a_known_document_and_article_is_late(spark, scratch):
    may = dict(Letra="A", Serie_Punto_de_venta=1, Codigo_de_Articulo=7, Fecha_Comprobante=d("2025-05-10"))
    first = ("ventas-1-2025-05-15.xls", "2025-05-01", "2025-05-15")
    second = ("ventas-1-2025-05-22.xls", "2025-05-01", "2025-05-22")
    write_tables(spark, scratch, {"sales_lines": [
        sales_line(1, *first, Numero=1, Bultos_Total=q(5), **may),
        sales_line(2, *second, Numero=1, Bultos_Total=q(3), **may),
        sales_line(3, *second, Numero=1, Bultos_Total=q(5), **may),
        sales_line(4, *first, Numero=2, Bultos_Total=q(5), **may),
        sales_line(5, *second, Numero=2, Bultos_Total=None, **may)]})
    assert [r["line_id"] for r in sales.late_posted_lines(spark, scratch).collect()] == [2]


def test_repeated_lines_are_found_without_moving_whole_lines(spark, tmp_path):
    """A value in another column is another line, and no step shuffles more than a digest of each line."""
    file, text = ("r-1-2025-05-30.xls", "2025-05-01", "2025-05-30"), "made up for the test"
    rows = [sales_line(1, *file, Razon_Social=text), sales_line(2, *file, Razon_Social=text), sales_line(3, *file, Domicilio=text)]
    base = write_tables(spark, str(tmp_path), {"sales_lines": rows})
    found = sales.sales_duplicate_lines(spark, base)
    assert [tuple(r) for r in found.collect()] == [(file[0], 1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
