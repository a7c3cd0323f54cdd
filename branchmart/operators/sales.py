"""Sales operators: newest cumulative cut, the report detail, filters and summaries.

Exports are cumulative ("sales to date") and saved by end date, so one
document line appears in several exports of a report and branch.  Every
sales figure therefore reads only the newest cut of each report and branch.
The newest cuts are found by a tiny aggregate (one row per export) that is
semi-joined back; AQE broadcasts it once its real size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchmart.columns import REPORT_DOC_TYPES
from branchmart.functions.exports import export_branch, export_report, report_branch



def zero() -> Column:
    """A decimal zero of the amount type."""
    return F.lit(0).cast("decimal(18,4)")

DOCUMENT_KEY = ["Comprobante", "Letra", "Serie_Punto_de_venta", "Numero"]


def with_report_branch(lines: DataFrame) -> DataFrame:
    return lines.withColumn("report_branch", report_branch(F.col("export_file")))


def newest_cut(lines: DataFrame) -> DataFrame:
    """Lines of the export with the greatest ``date_to`` per report and branch.

    The (report_branch, date_to) pairs are aggregated first, so the shuffle
    carries one row per export and map task, not the lines.
    """
    tagged = with_report_branch(lines)
    cuts = (tagged.groupBy("report_branch").agg(F.max("date_to").alias("date_to")))
    return tagged.join(cuts, ["report_branch", "date_to"], "left_semi")


def within_export_window() -> Column:
    """The document date lies in the export's own requested window (NULL dates out)."""
    return F.col("Fecha_Comprobante").between(F.col("date_from"), F.col("date_to"))


def report_filters(companies: list[int] | None = (1,), doc_types: list[str] | None = tuple(REPORT_DOC_TYPES)) -> Column:
    """Company and document-type filters the ERP applies to report exports.

    ``None`` leaves a dimension unconstrained.
    """
    cond = F.lit(True)
    if companies is not None:
        cond = cond & F.col("Empresa").isin(list(companies))
    if doc_types is not None:
        cond = cond & F.col("Comprobante").isin(list(doc_types))
    return cond


def sales_detail(lines: DataFrame, companies: list[int] | None = (1,),
                 doc_types: list[str] | None = tuple(REPORT_DOC_TYPES)) -> DataFrame:
    """Invoice lines that count as sales: newest cut, inside its window, report filters.

    Repeated lines are kept; each counts.
    """
    return newest_cut(lines).where(within_export_window() & report_filters(companies, doc_types))


def report_detail(lines: DataFrame, report: str, date_from: str, date_to: str,
                  branches: list[int] | None, companies: list[int] | None = (1,),
                  doc_types: list[str] | None = tuple(REPORT_DOC_TYPES)) -> DataFrame:
    """Detail of one requested report run: its newest export per branch, filtered as requested.

    The report filter is a prefix match on the export name, which reaches the
    Parquet scan; the branch is the number in the export name.
    """
    mine = lines.where(F.col("export_file").startswith(report + "-")
                       & (export_report(F.col("export_file")) == F.lit(report)))
    cond = F.col("Fecha_Comprobante").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    if branches is not None:
        cond = cond & export_branch(F.col("export_file")).isin(list(branches))
    return newest_cut(mine).where(cond & report_filters(companies, doc_types))


def filter_date_range(lines: DataFrame, date_from: str, date_to: str, column: str = "Fecha_Comprobante") -> DataFrame:
    """Lines dated within an inclusive range; NULL dates out."""
    return lines.where(F.col(column).between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))


def filter_branches(lines: DataFrame, branches: list[int], column: str = "Sucursal") -> DataFrame:
    return lines.where(F.col(column).isin(list(branches)))


def filter_document_types(lines: DataFrame, doc_types: list[str], column: str = "Comprobante") -> DataFrame:
    return lines.where(F.col(column).isin(list(doc_types)))


def filter_companies(lines: DataFrame, companies: list[int], column: str = "Empresa") -> DataFrame:
    return lines.where(F.col(column).isin(list(companies)))


def filter_document_identity(lines: DataFrame, letter: str | None = None, series: int | None = None,
                             number_from: int | None = None, number_to: int | None = None) -> DataFrame:
    """Lines picked by document identity; an argument left ``None`` constrains nothing.

    Comparisons are exact and a NULL field fails the test it is part of.
    """
    cond = F.lit(True)
    if letter is not None:
        cond = cond & (F.col("Letra") == F.lit(letter))
    if series is not None:
        cond = cond & (F.col("Serie_Punto_de_venta") == F.lit(series))
    if number_from is not None:
        cond = cond & (F.col("Numero") >= F.lit(number_from))
    if number_to is not None:
        cond = cond & (F.col("Numero") <= F.lit(number_to))
    return lines.where(F.coalesce(cond, F.lit(False)))


def total(column: str, alias: str | None = None) -> Column:
    """Sum with NULL as 0."""
    return F.sum(F.coalesce(F.col(column), zero())).alias(alias or column)


def cases_by_branch_article(detail: DataFrame) -> DataFrame:
    """Cases per branch and article, both present; returns add as delivered."""
    return (detail.where(F.col("Sucursal").isNotNull() & F.col("Codigo_de_Articulo").isNotNull())
            .groupBy("Sucursal", "Codigo_de_Articulo")
            .agg(total("Bultos_Total")))


def latest_document_date(detail: DataFrame) -> DataFrame:
    """One row: the greatest document date, compared as a date; NULL when empty."""
    return detail.agg(F.max("Fecha_Comprobante").alias("latest_document_date"))


def join_groupings(lines: DataFrame, categories: DataFrame, tenant: str, key: str = "CODIGO") -> DataFrame:
    """Attach a tenant's category file grouping to every line by article code, NULL matching NULL."""
    cat = (categories.where(F.col("tenant") == tenant)
           .select(F.col(key).alias("cat_key"), F.col("GENERICO").alias("category_generico"),
                   F.col("MARCA").alias("category_marca")))
    return lines.join(cat, lines["Codigo_de_Articulo"].eqNullSafe(cat["cat_key"]), "left").drop("cat_key")
