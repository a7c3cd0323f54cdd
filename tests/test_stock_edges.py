"""Stock matrix rules on hand-built rows: null keys, zero versus empty, exclusions, fan-out."""

import pytest

from branchmart.plans import stock
from branchmart.plans.reports import run_stock_report
from builders import fetch, record, write_tables
from helpers import assert_same_rows

DAY = "2025-05-30"


@pytest.fixture(scope="module")
def edge_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("edge-stock"))
    records = [
        record(1, 10, "Agua", 5, 1), record(2, 10, "Agua", 7), record(3, 10, "Agua", -2),
        record(1, 10, "Agua 2L", 1),            # a second description gives a second row
        record(1, 11, "Limón", None, 3),        # only NULL cases: the cell is 0
        record(4, 12, "Envase", 9),             # excluded article: no Oeste column at all
        record(1, 13, "Nuevo", 4),              # no category row
        record(1, 14, "Suelto", 6),             # no brand
        record(9, 10, "Agua", 100),             # unknown warehouse
        record(None, 10, "Agua", 20),           # NULL warehouse matches the NULL warehouse row
        record(3, 15, "Soda", 3),               # category listed twice: counted twice
    ]
    payloads = [
        fetch(1, "B", 1, DAY, "2025-05-30 07:00:00", [record(1, 10, "Agua", 999)]),  # superseded
        fetch(2, "B", 1, DAY, "2025-05-30 08:00:00", records),
        fetch(3, "B", 1, DAY, "2025-05-30 09:00:00", None, status=500, error="timeout"),  # failed, ignored
        fetch(4, "B", 1, DAY, "2025-05-30 10:00:00", None, status=200, error="envelope"),  # no stock list
        fetch(5, "S", 1, DAY, "2025-05-30 08:00:00", [record(1, 10, "Agua", 50)]),  # other tenant
    ]
    warehouses = [("B", 1, "Centro", None, "S"), ("B", 2, "Centro", None, "S"), ("B", 3, "Norte", None, "S"),
                  ("B", 4, "Oeste", None, "S"), ("B", None, "Norte", None, "S"), ("S", 1, "Capital", None, "S")]
    exclusions = [("B", 12, "SI", None), ("B", None, "NO", None), ("S", 10, "SI", None)]
    categories = [("B", 10, "AGUAS", "Alfa", None, None), ("B", 11, "JUGOS", "Beta", None, None),
                  ("B", 12, "ENVASES", "Alfa", None, None), ("B", 14, "JUGOS", None, None, None),
                  ("B", 15, "AGUAS", "Beta", None, None), ("B", 15, "AGUAS", "Beta", None, None),
                  ("S", 10, "OTRA", "Otra", None, None)]
    return write_tables(spark, base, {"stock_payloads": payloads, "warehouses": warehouses,
                                      "excluded_articles": exclusions, "article_categories": categories})


def test_cells_follow_matrix_rules(spark, edge_base):
    got = stock.stock_report(spark, edge_base).collect()
    assert_same_rows(got, [
        (10, "Agua", "AGUAS", "Alfa", "Centro", 12), (10, "Agua", "AGUAS", "Alfa", "Norte", 18),
        (10, "Agua 2L", "AGUAS", "Alfa", "Centro", 1), (11, "Limón", "JUGOS", "Beta", "Centro", 0),
        (15, "Soda", "AGUAS", "Beta", "Norte", 6),
    ])


def test_wide_matrix_keeps_zero_and_empty_apart(spark, edge_base):
    rows = {(r["idArticulo"], r["dsArticulo"]): r for r in stock.stock_matrix_wide(spark, edge_base).collect()}
    assert stock.stock_matrix_wide(spark, edge_base).columns == [
        "idArticulo", "dsArticulo", "GENERICO", "MARCA", "Centro", "Norte"]
    assert float(rows[(11, "Limón")]["Centro"]) == 0.0 and rows[(11, "Limón")]["Norte"] is None
    assert rows[(15, "Soda")]["Centro"] is None


def test_tenants_never_mix(spark, edge_base):
    got = stock.multi_tenant_stock_report(spark, edge_base).where("tenant = 'S'").collect()
    assert got == []  # tenant S lists article 10 as excluded


def test_unmapped_reasons(spark, edge_base):
    got = stock.unmapped_stock_rows(spark, edge_base).collect()
    assert_same_rows(got, [("no_branch", 1, 100), ("no_category", 2, 10)])


def test_branch_order_puts_missing_labels_last(spark, edge_base):
    rows = stock.sort_stock_by_branch(spark, edge_base).collect()
    orders = {r["Sucursal"]: r["branch_order"] for r in rows}
    assert orders == {"Centro": 1, "Norte": 2, None: 3}
    assert [r["branch_order"] for r in rows] == sorted(r["branch_order"] for r in rows)


def test_case_clash_fails_the_report(spark, tmp_path):
    base = str(tmp_path / "clash")
    write_tables(spark, base, {
        "stock_payloads": [fetch(1, "B", 1, DAY, "2025-05-30 08:00:00",
                                 [record(1, 10, "Agua", 1), record(2, 10, "Agua", 1)])],
        "warehouses": [("B", 1, "Sur", None, "S"), ("B", 2, "SUR", None, "S")],
        "excluded_articles": [("B", 99, "SI", None)],
        "article_categories": [("B", 10, "AGUAS", "Alfa", None, None)],
    })
    with pytest.raises(ValueError, match="SUR, Sur"):
        run_stock_report(spark, base, str(tmp_path / "out"))
    assert_same_rows(stock.branch_label_collision_check(spark, base).collect(), [("B", "sur", ["SUR", "Sur"])])


def test_stock_csv_has_row_numbers_and_sorted_branches(spark, edge_base, tmp_path):
    import glob

    folder = run_stock_report(spark, edge_base, str(tmp_path))
    text = open(glob.glob(f"{folder}/*.csv")[0], encoding="utf-8").read().splitlines()
    assert text[0] == ",idArticulo,dsArticulo,GENERICO,MARCA,Centro,Norte"
    assert [line.split(",")[0] for line in text[1:]] == ["0", "1", "2", "3"]
    assert text[1].startswith("0,10,Agua,AGUAS,Alfa,12")


def test_empty_stock_list_is_an_empty_warehouse(spark, tmp_path):
    base = str(tmp_path / "empty")
    write_tables(spark, base, {
        "stock_payloads": [fetch(1, "B", 1, DAY, "2025-05-30 08:00:00", [record(1, 10, "Agua", 5)]),
                           fetch(2, "B", 1, DAY, "2025-05-30 09:00:00", [])],
    })
    assert stock.filter_stock_snapshot(spark, base).collect() == []
    cov = stock.snapshot_coverage(spark, base).collect()[0]
    assert (cov["fetches"], cov["failed"], cov["empty"], cov["has_snapshot"]) == (2, 0, 1, True)


def test_labels_with_dots_and_accents_make_columns(spark, tmp_path):
    import glob

    base = str(tmp_path / "labels")
    write_tables(spark, base, {
        "stock_payloads": [fetch(1, "B", 1, DAY, "2025-05-30 08:00:00",
                                 [record(1, 10, "Agua", 1), record(2, 10, "Agua", 2)])],
        "warehouses": [("B", 1, "SUC. NORTE", None, "S"), ("B", 2, "MÉDANOS", None, "S")],
        "excluded_articles": [("B", 99, "SI", None)],
        "article_categories": [("B", 10, "AGUAS", "Alfa", None, None)],
    })
    folder = run_stock_report(spark, base, str(tmp_path / "out"))
    text = open(glob.glob(f"{folder}/*.csv")[0], encoding="utf-8").read().splitlines()
    assert text == [",idArticulo,dsArticulo,GENERICO,MARCA,MÉDANOS,SUC. NORTE", "0,10,Agua,AGUAS,Alfa,2.0000,1.0000"]


def test_unique_key_option_names_the_duplicates(spark, edge_base, tmp_path):
    from branchmart.plans.reports import run_stock_report as run

    with pytest.raises(ValueError, match="article_categories 15 x2"):
        run(spark, edge_base, str(tmp_path / "strict"), unique_keys=True)
