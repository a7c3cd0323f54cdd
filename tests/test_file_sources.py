"""Raw files on storage: dimension CSVs, stock JSON documents and export files round-trip."""

import json

import pytest

from branchmart.columns import EXPORT_COLUMNS
from branchmart.sources.files import read_dimension_csv, read_export_files, read_stock_json
from branchmart.sources.stock_payloads import current_stock
from test_exports import export_text, text_value


def test_dimension_csv_renames_and_types_keys(spark, tmp_path):
    path = tmp_path / "categories_s.csv"
    # made-up category file in the second tenant's spelling
    path.write_text('Codigo,GENERICO,MARCA,Extra\n10,AGUAS,"Alfa, la ""buena""",x\n11.0,JUGOS, Beta ,y\n',
                    encoding="utf-8")
    df = read_dimension_csv(spark, str(path), "S", {"Codigo": "CODIGO"}, ["GENERICO", "MARCA"])
    rows = sorted((r["tenant"], r["CODIGO"], r["MARCA"]) for r in df.collect())
    assert rows == [("S", 10, 'Alfa, la "buena"'), ("S", 11, " Beta ")]
    with pytest.raises(ValueError, match="CODIGO"):
        read_dimension_csv(spark, str(path), "S", {"CODIGO": "CODIGO"})


def test_stock_json_documents(spark, tmp_path):
    records = [{"idDeposito": 3, "idArticulo": 10, "dsArticulo": "Agua", "cantBultos": 5.5, "cantUnidades": 1}]
    (tmp_path / "w3.json").write_text(json.dumps({"dsStockFisicoApi": {"dsStock": records}}, indent=2))
    (tmp_path / "w4.json").write_text(json.dumps({"dsStockFisicoApi": {"dsStock": []}}))
    (tmp_path / "w5.json").write_text(json.dumps({"error": "x"}))
    payloads = read_stock_json(spark, str(tmp_path / "*.json"), "B", "2025-05-30")
    assert payloads.count() == 3
    stock = current_stock(payloads).collect()
    assert [(r["idDeposito"], r["idArticulo"], float(r["cantBultos"])) for r in stock] == [(3, 10, 5.5)]


def test_export_files_on_storage(spark, tmp_path):
    record = [text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)]
    (tmp_path / "ventas-1-2025-05-30.xls").write_bytes(export_text(EXPORT_COLUMNS, [record, record]))
    (tmp_path / "ventas-2-2025-05-30.xls").write_bytes(export_text(EXPORT_COLUMNS[::-1], [record[::-1]]))
    lines = read_export_files(spark, str(tmp_path / "*.xls"))
    got = sorted((r["file_name"], r["record_no"], r["Numero"]) for r in lines.collect())
    assert got == [("ventas-1-2025-05-30.xls", 1, 104), ("ventas-1-2025-05-30.xls", 2, 104),
                   ("ventas-2-2025-05-30.xls", 1, 104)]


def test_stock_report_from_files_matches_the_matrix_rules(spark, tmp_path):
    from branchmart.plans.stock import stock_report_from_files
    from helpers import assert_same_rows

    answers = {1: [(1, 10, "Agua", 5), (1, 10, "Agua 2L", 1), (1, 11, "Limón", None), (1, 13, "Nuevo", 4)],
               2: [(2, 10, "Agua", 7)], 3: [(3, 10, "Agua", -2), (3, 15, "Soda", 3)], 4: [(4, 12, "Envase", 9)]}
    for warehouse, records in answers.items():
        stock = [{"idDeposito": d, "idArticulo": a, "dsArticulo": s, "cantBultos": q, "cantUnidades": 0}
                 for d, a, s, q in records]
        (tmp_path / f"stock-{warehouse}.json").write_text(json.dumps({"dsStockFisicoApi": {"dsStock": stock}}),
                                                          encoding="utf-8")
    (tmp_path / "depositos.csv").write_text("Deposito,Sucursal,Descripcion\n1,Centro,a\n2,Centro,b\n3,Norte,c\n"
                                            "4,Oeste,d\n", encoding="utf-8")
    (tmp_path / "excluidos.csv").write_text("CODIGO,SIRVE\n12,SI\n", encoding="utf-8")
    (tmp_path / "categorias.csv").write_text("Codigo,GENERICO,MARCA\n10,AGUAS,Alfa\n11,JUGOS,Beta\n15,AGUAS,Beta\n"
                                             "15,AGUAS,Beta\n", encoding="utf-8")
    cells = stock_report_from_files(spark, str(tmp_path / "stock-*.json"), str(tmp_path / "depositos.csv"),
                                    str(tmp_path / "excluidos.csv"), str(tmp_path / "categorias.csv"),
                                    "S", "2025-05-30", category_key="Codigo")
    assert_same_rows(cells.collect(), [
        (10, "Agua", "AGUAS", "Alfa", "Centro", 12), (10, "Agua", "AGUAS", "Alfa", "Norte", -2),
        (10, "Agua 2L", "AGUAS", "Alfa", "Centro", 1), (11, "Limón", "JUGOS", "Beta", "Centro", 0),
        (15, "Soda", "AGUAS", "Beta", "Norte", 6)])
