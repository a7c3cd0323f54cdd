"""Profiles, sketches, baskets, forecasts and segments over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.columns import NUMERIC_EXPORT_TYPED
from branchmart.operators import profiling, sketches
from branchmart.operators.baskets import pair_support
from branchmart.operators.forecast import weekly_forecast
from branchmart.operators.sales import sales_detail
from branchmart.operators.segments import client_features, segment_clients
from branchmart.session import checkpoint_root
from branchmart.sources import tables
from branchmart.sources.stock_payloads import current_stock, is_good_fetch
from branchmart.sources.tables import SCHEMAS

_NUMERIC_PROFILE_PARTS = [
    f"""SELECT '{c}' AS "column", COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean,
       STDDEV_SAMP(CAST({c} AS DOUBLE)) AS std, MIN(CAST({c} AS DOUBLE)) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, MAX(CAST({c} AS DOUBLE)) AS max FROM sales_lines"""
    for c in NUMERIC_EXPORT_TYPED
]
NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(_NUMERIC_PROFILE_PARTS)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS "column", {i + 1} AS position, '{f.dataType.simpleString()}' AS spark_type,
       COUNT({f.name}) AS non_null, COUNT(*) AS rows FROM sales_lines"""
    for i, f in enumerate(SCHEMAS["sales_lines"].fields))

HEAVY_ARTICLES_SQL = """
SELECT Codigo_de_Articulo, COUNT(*) AS lines FROM sales_lines WHERE Codigo_de_Articulo IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 0.0095 * (SELECT COUNT(*) FROM sales_lines)
"""

ARTICLE_PAIRS_SQL = r"""
WITH sales_with_cut AS (
  SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines
),
newest_cut AS (SELECT report_branch, max(date_to) AS date_to FROM sales_with_cut GROUP BY report_branch),
detail AS (
  SELECT s.* FROM sales_with_cut s JOIN newest_cut n USING (report_branch, date_to)
  WHERE Fecha_Comprobante BETWEEN date_from AND date_to AND Empresa = 1 AND Comprobante = 'FCVTA'
),
items AS (
  SELECT DISTINCT Letra, Serie_Punto_de_venta, Numero, Codigo_de_Articulo FROM detail
  WHERE Letra IS NOT NULL AND Serie_Punto_de_venta IS NOT NULL AND Numero IS NOT NULL
    AND Codigo_de_Articulo IS NOT NULL
)
SELECT a.Codigo_de_Articulo AS article_a, b.Codigo_de_Articulo AS article_b, COUNT(*) AS documents
FROM items a JOIN items b USING (Letra, Serie_Punto_de_venta, Numero)
WHERE a.Codigo_de_Articulo < b.Codigo_de_Articulo
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""


def profile_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric export column."""
    lines = tables.sales_lines(spark, base).select(*NUMERIC_EXPORT_TYPED)
    return profiling.profile_numeric(lines, NUMERIC_EXPORT_TYPED)


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Position, type, non-null count and row count of every column of the landed lines."""
    return profiling.profile_columns(tables.sales_lines(spark, base))


def approx_distinct_clients_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct clients per branch, at a fixed memory cost per branch."""
    d = sales_detail(tables.sales_lines(spark, base)).where(F.col("Sucursal").isNotNull())
    return sketches.approx_distinct(d, ["Sucursal"], F.col("Cliente"), "clients")


def approx_line_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of final line amount per branch."""
    d = sales_detail(tables.sales_lines(spark, base)).where(F.col("Sucursal").isNotNull())
    return sketches.approx_quantiles(d, ["Sucursal"], "Subtotal_Final", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_articles(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Articles holding at least one percent of all landed lines, with their line counts."""
    lines = tables.sales_lines(spark, base).select("Codigo_de_Articulo")
    return sketches.heavy_hitters(lines, "Codigo_de_Articulo", share)


def approx_distinct_articles_per_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct articles with stock per current snapshot of each warehouse and day."""
    stock = current_stock(tables.stock_payloads(spark, base))
    held = F.when(F.col("cantBultos") > 0, F.col("idArticulo"))
    snapshots = (tables.stock_payloads(spark, base)
                 .where(is_good_fetch())
                 .select("tenant", F.col("idDeposito").alias("fetch_deposito"), "snapshot_date").distinct())
    counted = sketches.approx_distinct(stock, ["tenant", "fetch_deposito", "snapshot_date"], held, "articles")
    return (snapshots.join(counted, ["tenant", "fetch_deposito", "snapshot_date"], "left")
            .select("tenant", "fetch_deposito", "snapshot_date",
                    F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")))


def article_pair_support(spark: SparkSession, base: str, min_documents: int = 5) -> DataFrame:
    """Pairs of articles invoiced on the same document, with the number of documents holding both."""
    d = sales_detail(tables.sales_lines(spark, base), doc_types=["FCVTA"])
    return pair_support(d, ["Letra", "Serie_Punto_de_venta", "Numero"], "Codigo_de_Articulo", min_documents)


def weekly_demand_forecast(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Next week's cases per branch and article, for replenishment.

    Without ``as_of`` the forecast starts the day after the latest document date.
    """
    d = sales_detail(tables.sales_lines(spark, base))
    if as_of is None:
        latest = d.agg(F.max("Fecha_Comprobante")).first()[0]
        as_of = str(latest)
    return weekly_forecast(d, as_of)


def client_segments(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Clients grouped into k segments by frequency, amount and category mix."""
    # one row per client, written once to the shared checkpoint folder: the
    # scaler, every k-means pass and the final assignment read that copy
    checkpoint_root(spark)
    features = client_features(sales_detail(tables.sales_lines(spark, base))).checkpoint(eager=True)
    seg = segment_clients(features, k=k)
    share_cols = [c for c in features.columns if c.startswith("share_")]
    return seg.select("Cliente", "segment", "documents", "lines", "amount", *share_cols)

