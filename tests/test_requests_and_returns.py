"""Requested reports and matched returns on built rows with missing values, ties and repeats."""

from branchmart.plans.requests import requested_reports
from branchmart.plans.returns import match_returns_to_invoices
from branchmart.sources.tables import SCHEMAS
from builders import d, q, sales_line, write_tables
from helpers import assert_same_rows

CUT = ("v-1-2025-05-30.xls", "2025-05-01", "2025-05-30")


def request(spark, request_id, date_from, date_to, branches, companies, doc_types, tenant="B"):
    values = {"request_id": request_id, "tenant": tenant, "date_from": d(date_from), "date_to": d(date_to),
              "branches": branches, "companies": companies, "doc_types": doc_types}
    return tuple(values.get(f.name) for f in SCHEMAS["report_requests"].fields)


def test_requests_take_what_their_filters_name(spark, tmp_path):
    def line(line_id, day, branch, cases, **more):
        return sales_line(line_id, *CUT, Fecha_Comprobante=d(day), Sucursal=branch, Codigo_de_Articulo=7,
                          Bultos_Total=q(cases), **more)

    whole = request(spark, 1, "2025-05-01", "2025-05-30", None, None, None)
    base = write_tables(spark, str(tmp_path), {
        "sales_lines": [line(1, "2025-05-01", 1, 5), line(2, "2025-05-20", 1, None), line(3, "2025-05-20", 2, 3),
                        line(4, "2025-05-30", 1, -1, Comprobante="DVVTA"), line(5, "2025-05-30", None, 50),
                        line(6, "2025-05-30", 1, 20, Empresa=None)],
        "report_requests": [whole, whole,
                            request(spark, 2, "2025-05-01", "2025-05-20", [1, 1], [1], ["FCVTA"]),
                            request(spark, 3, "2025-05-01", "2025-05-30", [], None, None),
                            request(spark, 4, "2025-05-30", "2025-05-01", None, None, None),
                            request(spark, 5, "2025-05-01", "2025-05-30", None, None, None, tenant="S")]})
    assert_same_rows(requested_reports(spark, base).collect(), [(1, 1, 7, 24), (1, 2, 7, 3), (2, 1, 7, 5)])


def test_returns_find_the_latest_earlier_invoice(spark, tmp_path):
    def line(line_id, doc, day, client, article=7):
        return sales_line(line_id, *CUT, Comprobante=doc, Fecha_Comprobante=d(day), Cliente=client,
                          Codigo_de_Articulo=article)

    base = write_tables(spark, str(tmp_path), {"sales_lines": [
        line(1, "FCVTA", "2025-05-02", 1), line(2, "FCVTA", "2025-05-05", 1), line(3, "FCVTA", "2025-05-05", 1),
        line(4, "FCVTA", "2025-05-09", 1), line(5, "FCVTA", "2025-05-02", None), line(6, "FCVTA", "2025-05-02", 2, 8),
        line(10, "DVVTA", "2025-05-08", 1), line(11, "DVVTA", "2025-05-05", 1), line(12, "DVVTA", "2025-05-01", 1),
        line(13, "DVVTA", "2025-05-08", None), line(14, "DVVTA", "2025-05-08", 2), line(10, "DVVTA", "2025-05-08", 1)]})
    assert_same_rows(match_returns_to_invoices(spark, base).collect(), [
        (10, 3, d("2025-05-05"), 3), (10, 3, d("2025-05-05"), 3), (11, 3, d("2025-05-05"), 0), (12, None, None, None),
        (13, None, None, None), (14, None, None, None)])
