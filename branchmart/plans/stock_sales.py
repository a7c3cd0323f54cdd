"""Queries that put stock next to sales: value at cost, cover days, dead and missing stock.

Stock is tenant B's current snapshot of one day; sales come from the landed
lines.  Both sides are aggregated to one row per article (or warehouse and
article) before they meet, so the join is between two compact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.ordering import latest_key
from branchmart.operators import sales as sales_ops
from branchmart.operators.sales import total
from branchmart.operators.stock import sum_or_zero
from branchmart.sources import tables
from branchmart.sources.stock_payloads import current_stock_of

SNAPSHOT = "2025-05-30"
MONTH_FROM = "2025-05-01"
MONTH_TO = "2025-05-30"


def cases_per_article(spark: SparkSession, base: str, tenant: str = "B", snapshot_date: str = SNAPSHOT) -> DataFrame:
    """Cases per article over all warehouses of a tenant's current snapshot, no exclusions."""
    stock = current_stock_of(tables.stock_payloads(spark, base), tenant, snapshot_date)
    return (stock.where(F.col("idArticulo").isNotNull())
            .groupBy("idArticulo").agg(sum_or_zero("cantBultos", "cases")))


def stock_value_at_cost(spark: SparkSession, base: str) -> DataFrame:
    """Stock per article valued at the latest net purchase price seen on sales lines.

    The latest price is ``max_by`` over (date, line id) packed into one key, a
    hash aggregate that combines map-side, so a frequent article never
    gathers its lines in one task and no line is sorted.
    """
    cases = cases_per_article(spark, base)
    lines = tables.sales_lines(spark, base).where(F.col("Precio_de_compra_Neto").isNotNull()
                                                  & F.col("Codigo_de_Articulo").isNotNull())
    latest = (lines.groupBy(F.col("Codigo_de_Articulo").alias("idArticulo"))
              .agg(F.max_by("Precio_de_compra_Neto",
                            latest_key(F.col("Fecha_Comprobante"), F.col("line_id"), "date")).alias("unit_cost")))
    # cases fit decimal(19,4) (up to 10^15 cases), which keeps the product exact
    # at 8 decimals before the single half-up rounding to 4.
    value = F.round(F.col("cases").cast("decimal(19,4)") * F.col("unit_cost"), 4).cast("decimal(38,4)")
    return (cases.join(latest, "idArticulo", "left")
            .select("idArticulo", "cases", "unit_cost", value.alias("stock_value")))


def may_detail(spark: SparkSession, base: str) -> DataFrame:
    """Sales detail dated in the month the stock is compared with."""
    return sales_ops.filter_date_range(sales_ops.sales_detail(tables.sales_lines(spark, base)), MONTH_FROM, MONTH_TO)


def stock_cover_days(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Days of sales the stock covers, per warehouse and article, at the month's daily average."""
    stock = current_stock_of(tables.stock_payloads(spark, base), "B", SNAPSHOT)
    held = (stock.where(F.col("fetch_deposito").isNotNull() & F.col("idArticulo").isNotNull())
            .groupBy(F.col("fetch_deposito").alias("Deposito"), "idArticulo")
            .agg(sum_or_zero("cantBultos", "stock")))
    sold = (may_detail(spark, base)
            .groupBy("Deposito", F.col("Codigo_de_Articulo").alias("idArticulo"))
            .agg(total("Bultos_Total", "sold")))
    out = held.join(sold, ["Deposito", "idArticulo"], "left").withColumn(
        "sold", F.coalesce(F.col("sold"), sales_ops.zero().cast("decimal(28,4)")))
    cover = F.when(F.col("sold") > 0,
                   F.col("stock").cast("double") / (F.col("sold").cast("double") / F.lit(float(days))))
    return out.select("Deposito", "idArticulo", "stock", "sold", cover.alias("cover_days"))


def dead_stock(spark: SparkSession, base: str) -> DataFrame:
    """Articles in stock that sold nothing in the month (any export, company or type)."""
    cases = cases_per_article(spark, base).where(F.col("cases") > 0)
    sold = (sales_ops.filter_date_range(tables.sales_lines(spark, base), MONTH_FROM, MONTH_TO)
            .where(F.col("Bultos_Total") > 0)
            .select(F.col("Codigo_de_Articulo").alias("idArticulo")).distinct())
    return cases.join(sold, "idArticulo", "left_anti")


def sold_not_stocked(spark: SparkSession, base: str) -> DataFrame:
    """Articles sold in the month that the tenant held no positive stock of."""
    sold = (may_detail(spark, base).where(F.col("Codigo_de_Articulo").isNotNull())
            .groupBy("Codigo_de_Articulo").agg(total("Bultos_Total", "sold"))
            .where(F.col("sold") > 0))
    stocked = (cases_per_article(spark, base).where(F.col("cases") > 0)
               .select(F.col("idArticulo").alias("Codigo_de_Articulo")))
    return sold.join(stocked, "Codigo_de_Articulo", "left_anti")
