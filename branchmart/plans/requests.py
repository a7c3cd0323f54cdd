"""Serves the requests for sales reports, each with its own window and filters, in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.operators.sales import newest_cut, total, within_export_window
from branchmart.sources import tables

REQUESTED_CASES_SQL = r"""
WITH tagged AS (SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines),
     newest AS (SELECT report_branch, max(date_to) AS date_to FROM tagged GROUP BY 1),
     lines AS (SELECT * FROM tagged JOIN newest USING (report_branch, date_to)
               WHERE Fecha_Comprobante BETWEEN date_from AND date_to)
SELECT request_id, Sucursal, Codigo_de_Articulo, SUM(COALESCE(Bultos_Total, 0))::DECIMAL(28, 4) AS Bultos_Total
FROM (SELECT DISTINCT * FROM report_requests WHERE tenant = 'B') r
JOIN lines l ON l.Fecha_Comprobante BETWEEN r.date_from AND r.date_to
 AND (r.branches IS NULL OR list_contains(r.branches, l.Sucursal))
 AND (r.companies IS NULL OR list_contains(r.companies, l.Empresa))
 AND (r.doc_types IS NULL OR list_contains(r.doc_types, l.Comprobante))
WHERE Sucursal IS NOT NULL AND Codigo_de_Articulo IS NOT NULL
GROUP BY 1, 2, 3
"""


def _asked_for(wanted: str, value: str) -> Column:
    """A missing list takes every value, an empty one none."""
    return F.col(wanted).isNull() | F.array_contains(wanted, F.col(value))


def requested_cases(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Cases per request, branch and article over the newest exports.

    Lines are summed per day first. A request becomes one row per day of its
    window, so both sides meet by the day and no line is compared with
    requests for other days.
    """
    daily = (newest_cut(lines).where(within_export_window())
             .where("Sucursal is not null and Codigo_de_Articulo is not null")
             .groupBy("Fecha_Comprobante", "Sucursal", "Codigo_de_Articulo", "Empresa", "Comprobante")
             .agg(total("Bultos_Total")))
    days = (requests.select("request_id", "date_from", "date_to", "branches", "companies", "doc_types").distinct()
            .where("date_from <= date_to")
            .withColumn("Fecha_Comprobante", F.explode(F.sequence("date_from", "date_to"))))
    return (daily.join(days, "Fecha_Comprobante")
            .where(_asked_for("branches", "Sucursal") & _asked_for("companies", "Empresa")
                   & _asked_for("doc_types", "Comprobante"))
            .groupBy("request_id", "Sucursal", "Codigo_de_Articulo")
            .agg(F.sum("Bultos_Total").cast("decimal(28,4)").alias("Bultos_Total")))


def requested_reports(spark: SparkSession, base: str, tenant: str = "B") -> DataFrame:
    """The cases that every report request of a tenant asks for."""
    return requested_cases(tables.report_requests(spark, base).where(F.col("tenant") == tenant),
                           tables.sales_lines(spark, base))
