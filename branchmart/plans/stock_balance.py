"""Stock against sales per warehouse: transfers that even out shortages, and movements sales don't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchmart.operators.sales import sales_detail, total, zero
from branchmart.operators.stock import sum_or_zero
from branchmart.plans.stock_sales import SNAPSHOT, may_detail
from branchmart.sources import tables
from branchmart.sources.stock_payloads import current_stock, is_good_fetch


def known_snapshots(payloads: DataFrame) -> DataFrame:
    """(Deposito, snapshot_date) of every answer that tells the stock, also of those that say there is none."""
    return payloads.where(is_good_fetch()).select(F.col("idDeposito").alias("Deposito"), "snapshot_date").distinct()


def match_balances(balances: DataFrame) -> DataFrame:
    """Transfers (idArticulo, from_deposito, to_deposito, cases) for balances (Deposito, idArticulo, balance).

    The largest surplus of an article fills its largest shortage first. Both
    are laid end to end along one line each; between two neighbouring ends one
    warehouse gives to one other, so no warehouse is paired with all others.
    """
    surplus = F.col("balance") > 0
    largest_first = Window.partitionBy("idArticulo", surplus).orderBy(F.abs("balance").desc(), "Deposito")
    along = Window.partitionBy("idArticulo").orderBy("end", "Deposito")
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ends = balances.where("balance <> 0").withColumn(
        "end", F.sum(F.abs("balance")).over(largest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (ends.select("idArticulo",
                        F.first(F.when(surplus, F.col("Deposito")), ignorenulls=True).over(ahead).alias("from_deposito"),
                        F.first(F.when(~surplus, F.col("Deposito")), ignorenulls=True).over(ahead).alias("to_deposito"),
                        (F.col("end") - F.coalesce(F.lag("end").over(along), zero())).cast("decimal(28,4)").alias("cases"))
            .where("cases > 0 and from_deposito is not null and to_deposito is not null"))


def stock_transfer_plan(spark: SparkSession, base: str, tenant: str = "B", snapshot_date: str = SNAPSHOT) -> DataFrame:
    """Cases to move so that warehouses with less than a month's sales are filled from those with more.

    Warehouses whose stock is unknown on that day take no part.
    """
    payloads = tables.stock_payloads(spark, base).where(
        (F.col("tenant") == tenant) & (F.col("snapshot_date") == F.lit(snapshot_date).cast("date")))
    held = (current_stock(payloads).groupBy(F.col("fetch_deposito").alias("Deposito"), "idArticulo")
            .agg(sum_or_zero("cantBultos", "balance")))
    sold = (may_detail(spark, base).groupBy("Deposito", F.col("Codigo_de_Articulo").alias("idArticulo"))
            .agg((-F.greatest(total("Bultos_Total"), zero())).alias("balance"))
            .join(known_snapshots(payloads), "Deposito", "left_semi"))
    balances = (held.unionByName(sold).where("Deposito is not null and idArticulo is not null")
                .groupBy("Deposito", "idArticulo").agg(F.sum("balance").alias("balance")))
    return match_balances(balances)


def stock_movement_reconciliation(spark: SparkSession, base: str, tenant: str = "B") -> DataFrame:
    """Stock change between successive snapshots of a warehouse next to its sales in between.

    What sales don't explain are receipts, losses and miscounts. Days without
    a snapshot are skipped. Every pair of snapshots names the days whose
    stock or sales it needs, so figures meet it by the day.
    """
    payloads = tables.stock_payloads(spark, base).where(F.col("tenant") == tenant)
    by_day = Window.partitionBy("Deposito").orderBy("snapshot_date")
    pairs = (known_snapshots(payloads).withColumn("previous_date", F.lag("snapshot_date").over(by_day))
             .where("previous_date is not null"))

    def needs(day, kind: str, figure: str):
        return F.struct(day.alias("day"), F.lit(kind).alias("kind"), F.lit(figure).alias("figure"))

    sold_days = F.sequence(F.date_add("previous_date", 1), F.col("snapshot_date"))
    needed = pairs.select("*", F.inline(F.concat(
        F.array(needs(F.col("previous_date"), "stock", "opening"), needs(F.col("snapshot_date"), "stock", "closing")),
        F.transform(sold_days, lambda day: needs(day, "sales", "sold")))))

    stock = (current_stock(payloads)
             .groupBy(F.col("fetch_deposito").alias("Deposito"), "idArticulo", F.col("snapshot_date").alias("day"))
             .agg(sum_or_zero("cantBultos", "cases")).withColumn("kind", F.lit("stock")))
    sales = (sales_detail(tables.sales_lines(spark, base))
             .groupBy("Deposito", F.col("Codigo_de_Articulo").alias("idArticulo"), F.col("Fecha_Comprobante").alias("day"))
             .agg(total("Bultos_Total", "cases")).withColumn("kind", F.lit("sales")))

    def figure(name: str):
        return F.sum(F.when(F.col("figure") == name, F.col("cases")).otherwise(zero())).cast("decimal(28,4)").alias(name)

    return (stock.unionByName(sales).where("idArticulo is not null").join(needed, ["Deposito", "day", "kind"])
            .groupBy("Deposito", "idArticulo", "previous_date", "snapshot_date")
            .agg(figure("opening"), figure("closing"), figure("sold"))
            .withColumn("unexplained", (F.col("closing") - F.col("opening") + F.col("sold")).cast("decimal(28,4)")))
