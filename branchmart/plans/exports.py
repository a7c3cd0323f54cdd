"""Queries over the archive of raw export downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.exports import report_branch
from branchmart.operators.sales import cases_by_branch_article, filter_date_range, report_filters
from branchmart.sources import tables
from branchmart.sources.export_files import latest_downloads, parse_exports, tokenize_exports, type_records, \
    validate_exports

# Header columns of the raw exports that carry the company and document type codes.
CODE_COLUMNS = {"Empresa": "bigint", "Comprobante": "string"}


def sales_export_ingest(spark: SparkSession, base: str, profile: str = "58") -> DataFrame:
    """Typed invoice lines of every archived export, whatever each file's header order."""
    return parse_exports(tables.export_files(spark, base), profile)


def sales_export_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per download: usable or not, header profile, missing and extra columns, data records."""
    return validate_exports(tables.export_files(spark, base))


def downloaded_report(files: DataFrame, report: str, date_from: str, date_to: str, branches: list[int]) -> DataFrame:
    """The lines of one report's downloads that lie in its period and come from its branches."""
    mine = files.where((F.col("report") == report) & F.col("branch").isin(branches))
    return filter_date_range(downloaded_detail(mine), date_from, date_to)


def downloaded_detail(files: DataFrame, companies: list[int] | None = (1,),
                      doc_types: list[str] | None = ("FCVTA", "DVVTA")) -> DataFrame:
    """Typed lines of the newest download of every report and branch, filtered like the report.

    The newest cut is chosen among the latest usable downloads by the end
    date in the file name; lines must lie in that download's window, and the
    company and document type come from the files' own code columns.
    """
    latest = latest_downloads(files)
    names = latest.select("file_name", "date_from", "date_to",
                          report_branch(F.col("file_name")).alias("report_branch"))
    newest = names.groupBy("report_branch").agg(F.max("date_to").alias("date_to"))
    chosen = names.join(newest, ["report_branch", "date_to"], "left_semi")
    lines = type_records(tokenize_exports(latest.join(chosen.select("file_name"), "file_name", "left_semi"),
                                          "58", tuple(CODE_COLUMNS)), "58", CODE_COLUMNS)
    windowed = (lines.join(chosen, "file_name")
                .where(F.col("Fecha_Comprobante").between(F.col("date_from"), F.col("date_to"))))
    return windowed.where(report_filters(companies, doc_types))


def downloaded_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Cases per branch and article computed straight from the archived downloads.

    The raw-file form of the sales summary: newest download per report and
    branch, lines inside its window, company 1, invoices and returns, each
    file bound to columns by its own header.
    """
    return cases_by_branch_article(downloaded_detail(tables.export_files(spark, base)))
