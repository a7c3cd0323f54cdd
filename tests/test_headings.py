"""Renamed headings are found, unrelated ones stay unmatched, and such exports read like the others."""

import pytest

from branchmart.columns import EXPORT_COLUMNS, profile_columns
from branchmart.sources.export_files import parse_exports
from branchmart.sources.headings import heading_similarity, match_headings, parse_renamed_exports, renamed_headings
from branchmart.sources.tables import SCHEMAS

from builders import d, ts

# Headings made up for the test, by the listed column each stands for.
RENAMED = {"Descripcion Supervisor": "Desc. Supervisor", "Descripcion Sucursal": "Descrip. sucursal", "Numero": "Número",
           "Codigo de Articulo": "CODIGO_ARTICULO", "Subtotal Neto": "Sub total neto", "Descripción MARCA": "Descripcion Marca",
           "Fecha Comprobante": "Fecha del comprobante", "I.V.A. 10.5%": "IVA 10,5 %", "Cliente": "Clientes"}
UNRELATED = ["Observaciones", "Usuario", "Empresa", "Comprobante"]


def download(file_id, headings, status=200):
    values = {"Numero": "7", "Cliente": "12", "Codigo de Articulo": "5", "Fecha Comprobante": "03/05/2025", "Subtotal Neto": "1.5"}
    lines = ["\t".join(headings.get(c, c) for c in profile_columns("58")), "\t".join(values.get(c, "") for c in profile_columns("58"))]
    content = "\r\n".join(lines).encode("iso-8859-1")
    return (file_id, f"month-{file_id}-2025-05-30.xls", "month", file_id, d("2025-05-01"), d("2025-05-30"), ts("2025-05-31"), status,
            bytearray(content))


def test_renamed_headings_are_matched_and_unrelated_ones_are_not():
    found = match_headings([*RENAMED, "I.I.B.B(SALTA)"], [*RENAMED.values(), *UNRELATED])
    assert {listed: heading for heading, listed, _ in found} == RENAMED


@pytest.mark.parametrize("listed", EXPORT_COLUMNS)
def test_every_listed_column_resembles_itself_most(listed):
    upper = listed.upper().replace(" ", "_")
    assert heading_similarity(upper, listed) == 1.0
    assert [m[:2] for m in match_headings(EXPORT_COLUMNS, [upper])] == [(upper, listed)]


def test_nothing_to_match():
    assert match_headings([], ["Usuario"]) == [] and match_headings(["Numero"], []) == [] and heading_similarity("--", "Numero") == 0


def test_exports_with_renamed_headings_read_like_the_others(spark):
    plain = spark.createDataFrame([download(1, {}), download(2, {})], SCHEMAS["export_files"])
    changed = spark.createDataFrame([download(1, RENAMED), download(2, {}), download(3, RENAMED, 500)], SCHEMAS["export_files"])
    assert {(r.file_id, r.listed): r.heading for r in renamed_headings(changed).collect()} == {
        (1, listed): heading for listed, heading in RENAMED.items()}
    assert sorted(parse_renamed_exports(changed).collect()) == sorted(parse_exports(plain).collect())
