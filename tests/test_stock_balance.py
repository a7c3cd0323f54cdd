"""Transfers and stock movements on built rows: shared shortages, unknown and empty warehouses, skipped days."""

from branchmart.plans.stock_balance import stock_movement_reconciliation, stock_transfer_plan
from builders import d, fetch, q, record, sales_line, write_tables
from helpers import assert_same_rows

CUT = ("v-1-2025-05-30.xls", "2025-05-01", "2025-05-30")


def sold(line_id, warehouse, day, cases, article=7):
    return sales_line(line_id, *CUT, Fecha_Comprobante=d(day), Deposito=warehouse, Codigo_de_Articulo=article,
                      Bultos_Total=q(cases))


def snapshot(fetch_id, warehouse, day, records):
    return fetch(fetch_id, "B", warehouse, day, f"{day}T10:00:00", records)


def test_largest_surplus_fills_largest_shortage(spark, tmp_path):
    day = "2025-05-30"
    base = write_tables(spark, str(tmp_path), {
        "stock_payloads": [
            snapshot(1, 1, day, [record(1, 7, "a", 10), record(1, 8, "b", 5)]), snapshot(2, 2, day, [record(2, 7, "a", 4)]),
            snapshot(3, 3, day, []), snapshot(4, 4, day, [record(4, 7, "a", None), record(4, None, "a", 9)]),
            snapshot(5, 5, day, None)],
        "sales_lines": [sold(1, 3, "2025-05-02", 8), sold(2, 4, "2025-05-02", 5), sold(3, 5, "2025-05-02", 50),
                        sold(4, 1, "2025-05-02", -3), sold(5, 2, "2025-05-02", None)]})
    assert_same_rows(stock_transfer_plan(spark, base).collect(), [(7, 1, 3, 8), (7, 1, 4, 2), (7, 2, 4, 3)])


def test_movements_between_successive_snapshots(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {
        "stock_payloads": [snapshot(1, 1, "2025-05-24", [record(1, 7, "a", 10)]), snapshot(2, 1, "2025-05-25", None),
                           snapshot(3, 1, "2025-05-27", [record(1, 7, "a", 6), record(1, 8, "b", 2)]),
                           snapshot(4, 1, "2025-05-28", []), snapshot(5, 2, "2025-05-28", [record(2, 7, "a", 1)])],
        "sales_lines": [sold(1, 1, "2025-05-24", 99), sold(2, 1, "2025-05-25", 3), sold(3, 1, "2025-05-27", 2),
                        sold(4, 1, "2025-05-28", 1, article=9), sold(5, 2, "2025-05-28", 1)]})
    first, second = (d("2025-05-24"), d("2025-05-27")), (d("2025-05-27"), d("2025-05-28"))
    assert_same_rows(stock_movement_reconciliation(spark, base).collect(), [
        (1, 7, *first, 10, 6, 5, 1), (1, 8, *first, 0, 2, 0, 2), (1, 7, *second, 6, 0, 0, -6), (1, 8, *second, 2, 0, 0, -2),
        (1, 9, *second, 0, 0, 1, 1)])
