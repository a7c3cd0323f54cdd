"""What the sales lines reveal about their own columns, and what clients may want next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchmart.columns import EXPORT_TYPED
from branchmart.operators import dependencies
from branchmart.operators.sales import sales_detail
from branchmart.operators.suggestions import suggest_items
from branchmart.sources import tables

# The columns that describe a line; quantities and amounts follow them.
DESCRIBING_COLUMNS = EXPORT_TYPED[:EXPORT_TYPED.index("Precio_de_compra_Bruto")]

SUGGESTED_ARTICLES_SQL = r"""
WITH cuts AS (
  SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines
),
newest AS (SELECT report_branch, max(date_to) AS date_to FROM cuts GROUP BY report_branch),
bought AS (
  SELECT DISTINCT Cliente, Codigo_de_Articulo AS article FROM cuts JOIN newest USING (report_branch, date_to)
  WHERE Fecha_Comprobante BETWEEN date_from AND date_to AND Empresa = 1 AND Comprobante = 'FCVTA'
    AND Cliente IS NOT NULL AND Codigo_de_Articulo IS NOT NULL
),
buyers AS (SELECT article, COUNT(*) AS buyers FROM bought GROUP BY article),
together AS (
  SELECT a.article AS article, b.article AS other, COUNT(*) AS common
  FROM bought a JOIN bought b ON a.Cliente = b.Cliente AND a.article <> b.article
  GROUP BY 1, 2 HAVING COUNT(*) >= 5
),
reasons AS (
  SELECT Cliente, other, article AS because_of, common, common / buyers AS share,
         row_number() OVER (PARTITION BY Cliente, other ORDER BY common / buyers DESC, common DESC, article) AS choice
  FROM bought JOIN together USING (article) JOIN buyers USING (article)
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.Cliente = bought.Cliente AND o.article = together.other)
)
SELECT Cliente, row_number() OVER (PARTITION BY Cliente ORDER BY share DESC, common DESC, other) AS position,
       other AS Codigo_de_Articulo, because_of, common, share
FROM reasons WHERE choice = 1
QUALIFY position <= 10
"""


def column_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """Describing columns of the sales lines that one or two others determine, to learn keys and spot redundant columns."""
    return dependencies.column_dependencies(tables.sales_lines(spark, base), DESCRIBING_COLUMNS)


def suggested_articles(spark: SparkSession, base: str) -> DataFrame:
    """Up to ten articles for each client that they aren't invoiced for yet, with the bought article that speaks for each."""
    return suggest_items(sales_detail(tables.sales_lines(spark, base), doc_types=["FCVTA"]), "Cliente", "Codigo_de_Articulo")
