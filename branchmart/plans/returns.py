"""Checks returned goods against what was sold before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.operators.sales import sales_detail
from branchmart.sources import tables

INVOICES_OF_RETURNS_SQL = r"""
WITH tagged AS (SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines),
     newest AS (SELECT report_branch, max(date_to) AS date_to FROM tagged GROUP BY 1),
     detail AS (SELECT line_id, Comprobante, Cliente, Codigo_de_Articulo AS article, Fecha_Comprobante AS day
                FROM tagged JOIN newest USING (report_branch, date_to)
                WHERE Fecha_Comprobante BETWEEN date_from AND date_to AND Empresa = 1),
     matched AS (SELECT r.line_id, max({'day': i.day, 'id': i.line_id}) AS found
                 FROM detail r JOIN detail i ON i.Cliente = r.Cliente AND i.article = r.article AND i.day <= r.day
                 WHERE r.Comprobante = 'DVVTA' AND i.Comprobante = 'FCVTA' GROUP BY 1)
SELECT r.line_id, found.id AS invoice_line_id, found.day AS invoice_date, (r.day - found.day)::INT AS days
FROM detail r LEFT JOIN matched USING (line_id) WHERE r.Comprobante = 'DVVTA'
"""

ASKED = ["Cliente", "Codigo_de_Articulo", "Fecha_Comprobante"]


def latest_invoices(detail: DataFrame) -> DataFrame:
    """Every returned line with the latest invoice line of its client and article up to that day.

    Both sides are first reduced to one row per client, article and day, so
    the ordered search holds at most one row a day, however much a client buys.
    """
    returns = detail.where("Comprobante = 'DVVTA'").select("line_id", *ASKED)
    days = (detail.where("Cliente is not null and Codigo_de_Articulo is not null").groupBy(*ASKED)
            .agg(F.max(F.when(F.col("Comprobante") == "FCVTA", F.col("line_id"))).alias("sold")))
    until = Window.partitionBy("Cliente", "Codigo_de_Articulo").orderBy("Fecha_Comprobante")
    invoice = F.when(F.col("sold").isNotNull(), F.struct("sold", F.col("Fecha_Comprobante").alias("day")))
    found = days.select(*ASKED, F.last(invoice, ignorenulls=True).over(until).alias("invoice"))
    return (returns.join(found, ASKED, "left")
            .select("line_id", F.col("invoice.sold").alias("invoice_line_id"), F.col("invoice.day").alias("invoice_date"),
                    F.datediff("Fecha_Comprobante", "invoice.day").alias("days")))


def match_returns_to_invoices(spark: SparkSession, base: str) -> DataFrame:
    """The invoice line that each returned line of the sales detail goes back to."""
    return latest_invoices(sales_detail(tables.sales_lines(spark, base)))
