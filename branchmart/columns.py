"""Column vocabulary of the ERP sales export and the rule that names typed columns."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import types as T

# The 59 listed columns of the ERP invoice-line export, in export order and in
# the ERP's own spelling (uneven accents and dots included).
EXPORT_COLUMNS = [
    "Descripcion Empresa",
    "Descripcion Comprobante",
    "Letra",
    "Serie \\ Punto de venta",
    "Numero",
    "Regimen",
    "Motivo Rechazo / Devolucion",
    "Descripcion Motivo Rechazo / Devolucion",
    "Fecha Comprobante",
    "Emisor",
    "Sucursal",
    "Descripcion Sucursal",
    "Esquema",
    "Descripcion Esquema",
    "Deposito",
    "Descripcion Deposito",
    "Vendedor",
    "Descripcion Vendedor",
    "Sector de venta",
    "Descripcion de Sector de Venta",
    "Supervisor",
    "Descripcion Supervisor",
    "Descripcion Tipo IVA",
    "Fecha pedido",
    "Descripcion Transporte",
    "Cajero",
    "Cliente",
    "Razon Social",
    "Domicilio",
    "Codigo de Articulo",
    "Descripcion de Articulo",
    "MARCA",
    "Descripción MARCA",
    "GENERICO",
    "Descripción GENERICO",
    "Proveedor",
    "Precio de compra Bruto",
    "Precio de compra Neto",
    "Bultos Cerrados",
    "Unidades",
    "Bultos con Cargo",
    "Bultos sin Cargo",
    "Bultos Total",
    "Bultos Rechazados",
    "Precio Unitario Bruto",
    "Bonificacion %",
    "Precio Neto Unitario",
    "Subtotal Bruto",
    "Subtotal Bonificado",
    "Subtotal Neto",
    "I.V.A 21%",
    "I.V.A. 27%",
    "I.V.A. 10.5%",
    "Percepción 3337",
    "Percepción 5329",
    "Percepción 212",
    "I.I.B.B(SALTA)",
    "Impuestos Internos",
    "Subtotal Final",
]

# The one column the default (58-column) profile leaves out.
OPTIONAL_EXPORT_COLUMN = "I.I.B.B(SALTA)"

# Integer columns and date columns of the export; every column from
# "Precio de compra Bruto" onward is a quantity or amount; the rest is text.
_INTEGER_COLUMNS = {
    "Serie \\ Punto de venta", "Numero", "Sucursal", "Esquema", "Deposito", "Vendedor",
    "Sector de venta", "Supervisor", "Cliente", "Codigo de Articulo",
}
_DATE_COLUMNS = {"Fecha Comprobante", "Fecha pedido"}
_FIRST_AMOUNT = EXPORT_COLUMNS.index("Precio de compra Bruto")

AMOUNT = T.DecimalType(18, 4)


def typed_name(header: str) -> str:
    """Typed column name of an ERP header.

    Accents are removed, ``%`` becomes the word ``pct`` and every other run of
    non-alphanumeric characters becomes one underscore, trimmed at both ends:
    ``"I.V.A. 10.5%"`` gives ``"I_V_A_10_5_pct"``.
    """
    plain = unicodedata.normalize("NFKD", header)
    plain = "".join(ch for ch in plain if not unicodedata.combining(ch))
    plain = plain.replace("%", " pct ")
    return re.sub(r"[^0-9A-Za-z]+", "_", plain).strip("_")


def export_type(header: str) -> T.DataType:
    """Declared Spark type of an export column."""
    if header in _INTEGER_COLUMNS:
        return T.LongType()
    if header in _DATE_COLUMNS:
        return T.DateType()
    if EXPORT_COLUMNS.index(header) >= _FIRST_AMOUNT:
        return AMOUNT
    return T.StringType()


def profile_columns(profile: str = "58") -> list[str]:
    """ERP headers kept by a profile: ``"59"`` keeps all, ``"58"`` drops the optional one."""
    if profile == "59":
        return list(EXPORT_COLUMNS)
    if profile == "58":
        return [c for c in EXPORT_COLUMNS if c != OPTIONAL_EXPORT_COLUMN]
    raise ValueError(f"unknown export profile {profile!r}; use '58' or '59'")


def typed_columns(profile: str = "58") -> list[str]:
    """Typed names of the columns a profile keeps, in export order."""
    return [typed_name(c) for c in profile_columns(profile)]


EXPORT_TYPED = typed_columns("59")
# The ERP's own heading of each typed column, as report files show it.
HEADINGS = {typed_name(c): c for c in EXPORT_COLUMNS}
NUMERIC_EXPORT_TYPED = [typed_name(c) for c in EXPORT_COLUMNS
                        if isinstance(export_type(c), (T.LongType, T.DecimalType))]

# Texts that mean a missing value in exports and dimension files, compared exactly.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                  "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Document types of the sales report: invoices and returns.
REPORT_DOC_TYPES = ["FCVTA", "DVVTA"]


def quoted(name: str) -> str:
    """Backtick-quote a column name for Spark expressions (dots, slashes, accents)."""
    return "`" + name.replace("`", "``") + "`"
