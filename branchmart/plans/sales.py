"""Sales queries: the month-to-date report and the analyses built on the sales detail.

"Detail" below is ``operators.sales.sales_detail``: the newest cut of each
report and branch, lines inside that export's window, company 1 and the two
report document types, repeated lines counted.  Every grouped figure is a
single partial+final aggregate; windows only run over already-aggregated
rows and are partitioned by branch or month, and order-dependent figures
over all articles use the distributed running sum of ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchmart.operators import sales as ops
from branchmart.operators.ordering import running_sum
from branchmart.operators.sales import DOCUMENT_KEY, total
from branchmart.sources import tables

REPORT_NAME = "ventas_hasta_hoy"
REPORT_FROM = "2025-05-01"
REPORT_TO = "2025-05-30"
REPORT_BRANCHES = [1, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 15, 16]


def detail(spark: SparkSession, base: str) -> DataFrame:
    return ops.sales_detail(tables.sales_lines(spark, base))


def month_to_date_detail(spark: SparkSession, base: str, report: str = REPORT_NAME,
                         date_from: str = REPORT_FROM, date_to: str = REPORT_TO,
                         branches: list[int] | None = None) -> DataFrame:
    """Detail of the month-to-date sales report run."""
    return ops.report_detail(tables.sales_lines(spark, base), report, date_from, date_to,
                             REPORT_BRANCHES if branches is None else branches)


def sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Cases sold per branch and article in the month-to-date report."""
    return ops.cases_by_branch_article(month_to_date_detail(spark, base))


def sales_freshness_marker(spark: SparkSession, base: str) -> DataFrame:
    """Latest document date of the month-to-date report detail (one row)."""
    return ops.latest_document_date(month_to_date_detail(spark, base))


def sales_matrix_wide(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date cases sold: one row per article, one column per requested branch.

    Branches that were not requested but sold get columns after the others.
    """
    summary = sales_report(spark, base).withColumn("branch", F.col("Sucursal").cast("string"))
    sold = {r[0] for r in summary.select("Sucursal").where("Sucursal is not null").distinct().collect()}
    labels = [str(b) for b in [*REPORT_BRANCHES, *sorted(sold - set(REPORT_BRANCHES))]]
    return (summary.groupBy("Codigo_de_Articulo").pivot("branch", labels).agg(F.first("Bultos_Total"))
            .orderBy("Codigo_de_Articulo"))


def monthly_sales_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Lines and totals per month and branch of every report's newest cut, all companies and types."""
    lines = ops.newest_cut(tables.sales_lines(spark, base)).where(ops.within_export_window())
    return (lines.withColumn("month", F.trunc("Fecha_Comprobante", "MM").cast("date"))
            .groupBy("month", "Sucursal")
            .agg(F.count(F.lit(1)).alias("lines"), total("Bultos_Total", "bultos_total"),
                 total("Subtotal_Final", "subtotal_final")))


def filter_document_identity(spark: SparkSession, base: str, letter: str | None = "A",
                             series: int | None = None, number_from: int | None = 1,
                             number_to: int | None = 50000) -> DataFrame:
    """Lines picked by document letter, point-of-sale series and number range."""
    return (ops.filter_document_identity(tables.sales_lines(spark, base), letter, series, number_from, number_to)
            .select("line_id", "Letra", "Serie_Punto_de_venta", "Numero"))


def join_sales_groupings(spark: SparkSession, base: str, tenant: str = "B") -> DataFrame:
    """Every sales line with its tenant's category file grouping (GENERICO, MARCA)."""
    lines = tables.sales_lines(spark, base).select("line_id", "Codigo_de_Articulo")
    return (ops.join_groupings(lines, tables.article_categories(spark, base), tenant)
            .select("line_id", "Codigo_de_Articulo", "category_generico", "category_marca"))


def sales_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines repeated inside one export: identical in every column but the landed-row id.

    Lines are grouped by export file and the SHA-256 digest of their content,
    so the shuffle never carries whole lines, however many of them repeat.
    The content is digested as JSON, which names each column that has a value:
    NULLs compare equal, and a value never counts for another column.
    """
    lines = tables.sales_lines(spark, base)
    content = F.to_json(F.struct(*[c for c in lines.columns if c not in ("line_id", "export_file")]))
    return (lines.select("export_file", "line_id", F.unhex(F.sha2(content, 256)).alias("digest"))
            .groupBy("export_file", "digest")
            .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("export_file", "first_line_id", "copies"))


def sales_document_type_mix(spark: SparkSession, base: str) -> DataFrame:
    """Lines, cases and amount per branch, company and document type, before the report filters."""
    lines = ops.newest_cut(tables.sales_lines(spark, base)).where(ops.within_export_window())
    return (lines.groupBy("Sucursal", "Empresa", "Comprobante")
            .agg(F.count(F.lit(1)).alias("lines"), total("Bultos_Total", "bultos"),
                 total("Subtotal_Final", "subtotal_final")))


def daily_sales_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Lines, cases and final amount per branch and day."""
    d = detail(spark, base).where(F.col("Sucursal").isNotNull() & F.col("Fecha_Comprobante").isNotNull())
    return (d.groupBy("Sucursal", "Fecha_Comprobante")
            .agg(F.count(F.lit(1)).alias("lines"), total("Bultos_Total", "bultos"),
                 total("Subtotal_Final", "subtotal_final")))


def sales_by_category_brand(spark: SparkSession, base: str) -> DataFrame:
    """Cases and net amount per category and brand description."""
    return (detail(spark, base).groupBy("Descripcion_GENERICO", "Descripcion_MARCA")
            .agg(total("Bultos_Total", "bultos"), total("Subtotal_Neto", "subtotal_neto")))


def returns_ratio_by_branch_article(spark: SparkSession, base: str) -> DataFrame:
    """Cases returned against cases invoiced, per branch and article."""
    d = detail(spark, base).where(F.col("Sucursal").isNotNull() & F.col("Codigo_de_Articulo").isNotNull())
    qty = F.coalesce(F.col("Bultos_Total"), ops.zero())
    out = (d.groupBy("Sucursal", "Codigo_de_Articulo")
           .agg(F.sum(F.when(F.col("Comprobante") == "FCVTA", qty).otherwise(ops.zero())).alias("sold"),
                F.sum(F.when(F.col("Comprobante") == "DVVTA", F.abs(qty)).otherwise(ops.zero())).alias("returned")))
    return out.withColumn("ratio", F.when(F.col("sold") > 0,
                                          F.col("returned").cast("double") / F.col("sold").cast("double")))


def top_articles_per_branch(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k articles with most cases sold in each branch.

    ``row_number() <= k`` over a branch window plans as a window group limit:
    each task keeps only its k best rows per branch before the shuffle.
    """
    cases = (detail(spark, base)
             .where(F.col("Sucursal").isNotNull() & F.col("Codigo_de_Articulo").isNotNull())
             .groupBy("Sucursal", "Codigo_de_Articulo").agg(total("Bultos_Total", "bultos")))
    w = Window.partitionBy("Sucursal").orderBy(F.col("bultos").desc(), F.col("Codigo_de_Articulo").asc())
    return (cases.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("Sucursal", "rank", "Codigo_de_Articulo", "bultos"))


def branch_sales_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Branches ranked by final amount with their share of the total.

    The window runs over one row per branch (the branch dimension), never
    over lines.
    """
    amounts = (detail(spark, base).where(F.col("Sucursal").isNotNull())
               .groupBy("Sucursal").agg(total("Subtotal_Final", "amount")))
    everything = Window.partitionBy()
    grand = F.sum("amount").over(everything)
    return (amounts
            .withColumn("rank", F.rank().over(Window.orderBy(F.col("amount").desc())).cast("int"))
            .withColumn("share", F.when(grand != 0, F.col("amount").cast("double") / grand.cast("double"))))


def seller_performance(spark: SparkSession, base: str) -> DataFrame:
    """Documents, clients, lines and net amount per seller."""
    return (detail(spark, base).groupBy("Vendedor")
            .agg(F.countDistinct(*DOCUMENT_KEY).alias("documents"),
                 F.countDistinct("Cliente").alias("clients"),
                 F.count(F.lit(1)).alias("lines"),
                 total("Subtotal_Neto", "subtotal_neto")))


def client_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per client: first and last purchase date, documents and final amount."""
    return (detail(spark, base).where(F.col("Cliente").isNotNull()).groupBy("Cliente")
            .agg(F.min("Fecha_Comprobante").alias("first_date"), F.max("Fecha_Comprobante").alias("last_date"),
                 F.countDistinct(*DOCUMENT_KEY).alias("documents"), total("Subtotal_Final", "subtotal_final")))


def document_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lines, cases, final amount and date per sales document."""
    d = detail(spark, base)
    for k in DOCUMENT_KEY:
        d = d.where(F.col(k).isNotNull())
    return (d.groupBy(*DOCUMENT_KEY)
            .agg(F.count(F.lit(1)).alias("lines"), total("Bultos_Total", "bultos"),
                 total("Subtotal_Final", "subtotal_final"), F.min("Fecha_Comprobante").alias("document_date")))


def month_over_month_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Final amount per branch and month beside the previous calendar month's.

    The previous row of the same branch (a window over its monthly totals,
    a handful of rows per branch) counts only when it is the calendar month
    before, so a gap month gives NULL.
    """
    monthly = (detail(spark, base).where(F.col("Sucursal").isNotNull() & F.col("Fecha_Comprobante").isNotNull())
               .withColumn("month", F.trunc("Fecha_Comprobante", "MM").cast("date"))
               .groupBy("Sucursal", "month").agg(total("Subtotal_Final", "amount")))
    w = Window.partitionBy("Sucursal").orderBy("month")
    out = monthly.withColumn("previous", F.when(F.lag("month").over(w) == F.add_months("month", -1),
                                                 F.lag("amount").over(w)))
    return out.withColumn("change", F.when(
        F.col("previous").isNotNull() & (F.col("previous") != 0),
        (F.col("amount") - F.col("previous")).cast("double") / F.col("previous").cast("double")))


def running_sales_by_branch_day(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date cumulative cases per branch, day by day.

    The window is partitioned by branch and month over daily totals, so no
    window partition exceeds 31 rows.
    """
    daily = (detail(spark, base).where(F.col("Sucursal").isNotNull() & F.col("Fecha_Comprobante").isNotNull())
             .groupBy("Sucursal", "Fecha_Comprobante").agg(total("Bultos_Total", "bultos")))
    w = (Window.partitionBy("Sucursal", F.trunc("Fecha_Comprobante", "MM")).orderBy("Fecha_Comprobante")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("month_to_date", F.sum("bultos").over(w).cast("decimal(28,4)"))


def abc_article_classification(spark: SparkSession, base: str, a_limit: float = 0.80,
                               b_limit: float = 0.95) -> DataFrame:
    """Classify articles A, B or C by their cumulative share of final sales amount."""
    amounts = (detail(spark, base).where(F.col("Codigo_de_Articulo").isNotNull())
               .groupBy("Codigo_de_Articulo").agg(total("Subtotal_Final", "amount")))
    positive = F.greatest(F.col("amount"), ops.zero())
    order = [F.col("amount").desc(), F.col("Codigo_de_Articulo").asc()]
    ranked = running_sum(amounts, order, positive, "cum_positive", total_name="all_positive")
    share = F.when(F.col("all_positive") > 0,
                   F.col("cum_positive").cast("double") / F.col("all_positive").cast("double"))
    return (ranked.withColumn("cum_share", share)
            .withColumn("class", F.when((F.col("amount") > 0) & (F.col("cum_share") <= a_limit), "A")
                        .when((F.col("amount") > 0) & (F.col("cum_share") <= b_limit), "B")
                        .otherwise("C"))
            .select("Codigo_de_Articulo", "amount", "cum_share", "class"))


def discount_summary(spark: SparkSession, base: str) -> DataFrame:
    """Gross amount and discount granted per branch and discount percentage."""
    return (detail(spark, base).groupBy("Sucursal", "Bonificacion_pct")
            .agg(F.count(F.lit(1)).alias("lines"), total("Subtotal_Bruto", "subtotal_bruto"),
                 total("Subtotal_Bonificado", "subtotal_bonificado")))


TAX_COLUMNS = ["I_V_A_21_pct", "I_V_A_27_pct", "I_V_A_10_5_pct", "Percepcion_3337", "Percepcion_5329",
               "Percepcion_212", "I_I_B_B_SALTA", "Impuestos_Internos"]


def tax_totals_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Totals of each tax and perception column per branch."""
    return detail(spark, base).groupBy("Sucursal").agg(*[total(c) for c in TAX_COLUMNS])


def new_vs_returning_clients(spark: SparkSession, base: str) -> DataFrame:
    """Per month: clients buying for the first time versus clients who bought before."""
    d = (detail(spark, base).where(F.col("Fecha_Comprobante").isNotNull())
         .withColumn("month", F.trunc("Fecha_Comprobante", "MM").cast("date")))
    months = d.select("month").distinct()
    active = d.where(F.col("Cliente").isNotNull()).select("Cliente", "month").distinct()
    first = active.groupBy("Cliente").agg(F.min("month").alias("first_month"))
    counts = (active.join(first, "Cliente")
              .groupBy("month")
              .agg(F.count(F.when(F.col("month") == F.col("first_month"), F.lit(1))).alias("new_clients"),
                   F.count(F.when(F.col("month") > F.col("first_month"), F.lit(1))).alias("returning_clients")))
    return (months.join(counts, "month", "left")
            .select("month", F.coalesce("new_clients", F.lit(0)).alias("new_clients"),
                    F.coalesce("returning_clients", F.lit(0)).alias("returning_clients")))


def price_change_articles(spark: SparkSession, base: str) -> DataFrame:
    """Average gross unit price per article in April and May 2025, with the relative change."""
    d = detail(spark, base).where(F.col("Codigo_de_Articulo").isNotNull())
    month = F.trunc("Fecha_Comprobante", "MM")
    price = F.col("Precio_Unitario_Bruto")
    out = (d.groupBy("Codigo_de_Articulo")
           .agg(F.avg(F.when(month == F.lit("2025-04-01").cast("date"), price)).cast("double").alias("april_avg"),
                F.avg(F.when(month == F.lit("2025-05-01").cast("date"), price)).cast("double").alias("may_avg"))
           .where(F.col("april_avg").isNotNull() & F.col("may_avg").isNotNull()))
    return out.withColumn("change", F.when(F.col("april_avg") != 0, F.col("may_avg") / F.col("april_avg") - 1))


def order_to_invoice_lag(spark: SparkSession, base: str) -> DataFrame:
    """Lines per branch and number of days between order and invoice."""
    d = detail(spark, base).where(F.col("Sucursal").isNotNull() & F.col("Fecha_pedido").isNotNull()
                                  & F.col("Fecha_Comprobante").isNotNull())
    return (d.withColumn("lag_days", F.datediff("Fecha_Comprobante", "Fecha_pedido").cast("int"))
            .groupBy("Sucursal", "lag_days").agg(F.count(F.lit(1)).alias("lines")))


def supervisor_seller_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Net amount per supervisor and seller, with supervisor subtotals and a grand total.

    ``grouping_id`` tells subtotal rows from groups whose key is really NULL.
    """
    rolled = (detail(spark, base).rollup("Supervisor", "Vendedor")
              .agg(total("Subtotal_Neto", "subtotal_neto"), F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "seller").when(F.col("gid") == 1, "supervisor").otherwise("total")
    return rolled.select(level.alias("level"), "Supervisor", "Vendedor", "subtotal_neto")


def branch_assortment_breadth(spark: SparkSession, base: str) -> DataFrame:
    """Distinct articles with positive cases each branch sold, per category description."""
    d = detail(spark, base).where(F.col("Sucursal").isNotNull())
    sold = F.when(F.col("Bultos_Total") > 0, F.col("Codigo_de_Articulo"))
    return d.groupBy("Sucursal", "Descripcion_GENERICO").agg(F.countDistinct(sold).alias("articles"))


def client_concentration(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Share of each branch's final amount that comes from its k largest clients."""
    per_client = (detail(spark, base).where(F.col("Sucursal").isNotNull() & F.col("Cliente").isNotNull())
                  .groupBy("Sucursal", "Cliente").agg(total("Subtotal_Final", "amount")))
    w = Window.partitionBy("Sucursal").orderBy(F.col("amount").desc(), F.col("Cliente").asc())
    top = (per_client.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
           .groupBy("Sucursal").agg(F.sum("amount").cast("decimal(28,4)").alias("top10_amount")))
    totals = per_client.groupBy("Sucursal").agg(F.count(F.lit(1)).alias("clients"),
                                                F.sum("amount").cast("decimal(28,4)").alias("total_amount"))
    out = totals.join(top, "Sucursal")
    return out.select("Sucursal", "clients", "top10_amount", "total_amount",
                      F.when(F.col("total_amount") != 0,
                             F.col("top10_amount").cast("double") / F.col("total_amount").cast("double"))
                      .alias("top10_share"))


def excluded_articles_sold(spark: SparkSession, base: str, tenant: str = "B") -> DataFrame:
    """Sales of articles the tenant's exclusion list removes from the stock report."""
    ex = (tables.excluded_articles(spark, base).where((F.col("tenant") == tenant) & F.col("CODIGO").isNotNull())
          .select(F.col("CODIGO").alias("Codigo_de_Articulo")))
    d = detail(spark, base).where(F.col("Codigo_de_Articulo").isNotNull())
    return (d.join(ex, "Codigo_de_Articulo", "left_semi")
            .groupBy("Sucursal", "Codigo_de_Articulo")
            .agg(F.count(F.lit(1)).alias("lines"), total("Bultos_Total", "bultos")))


def export_cut_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive cumulative cuts of one report and branch: earlier lines versus what the later cut holds.

    Per-export counts are one row per export; pairing uses ``lead`` over those
    rows, and the later cut's lines are counted against the earlier end date
    by joining the lines with the (small) pair table.
    """
    lines = ops.with_report_branch(tables.sales_lines(spark, base))
    exports = lines.groupBy("report_branch", "export_file", "date_to").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("report_branch").orderBy("date_to")
    pairs = (exports.select("report_branch", F.col("date_to").alias("earlier_date_to"),
                            F.col("n").alias("earlier_lines"),
                            F.lead("export_file").over(w).alias("later_file"),
                            F.lead("date_to").over(w).alias("later_date_to"))
             .where(F.col("later_file").isNotNull()))
    later = (lines.join(pairs.select("later_file", "earlier_date_to"), lines["export_file"] == pairs["later_file"])
             .where(F.col("Fecha_Comprobante") <= F.col("earlier_date_to"))
             .groupBy("later_file").agg(F.count(F.lit(1)).alias("later_lines")))
    out = pairs.join(later, "later_file", "left")
    return out.select("report_branch", "earlier_date_to", "later_date_to", "earlier_lines",
                      F.coalesce("later_lines", F.lit(0)).alias("later_lines"),
                      (F.coalesce("later_lines", F.lit(0)) - F.col("earlier_lines")).alias("difference"))


def late_posted_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines first seen in a later cut although dated inside the previous cut's window.

    For each cut with a previous cut of the same report and branch, the lines
    of a document and article dated inside the previous cut's window are
    counted against those the previous cut holds; the lines beyond that number
    were posted late. Quantities and price only tell which lines these are,
    because a value may be missing in one of the cuts.
    """
    lines = ops.with_report_branch(tables.sales_lines(spark, base))
    exports = lines.select("report_branch", "export_file", "date_from", "date_to").distinct()
    w = Window.partitionBy("report_branch").orderBy("date_to")
    prev = (exports.select("export_file",
                           F.lag("export_file").over(w).alias("previous_file"),
                           F.lag("date_from").over(w).alias("previous_from"),
                           F.lag("date_to").over(w).alias("previous_to"))
            .where(F.col("previous_file").isNotNull()))
    key = DOCUMENT_KEY + ["Codigo_de_Articulo"]
    candidates = (lines.join(prev, "export_file")
                  .where(F.col("Fecha_Comprobante").between(F.col("previous_from"), F.col("previous_to"))))
    amounts = ["Bultos_Total", "Unidades", "Precio_Unitario_Bruto"]
    alike = lines.groupBy("export_file", *key, *amounts).agg(F.count(F.lit(1)).alias("alike"))
    held = alike.groupBy("export_file", *key).agg(F.sum("alike").alias("held"))

    def with_count(rows: DataFrame, counts: DataFrame) -> DataFrame:
        """Adds the previous cut's count; 0 where it has no such line."""
        *keys, count = counts.columns
        other = counts.select(*[F.col(k).alias(f"earlier_{k}") for k in keys], count)
        cond = [F.col("previous_file") == F.col("earlier_export_file")] + [
            F.col(k).eqNullSafe(F.col(f"earlier_{k}")) for k in keys[1:]]
        return rows.join(other, cond, "left").drop(*[f"earlier_{k}" for k in keys]).fillna(0, [count])

    same = Window.partitionBy("export_file", *key, *amounts).orderBy("line_id")
    known_first = Window.partitionBy("export_file", *key).orderBy(F.col("known").desc(), "line_id")
    return (with_count(with_count(candidates, alike), held)
            .withColumn("known", F.row_number().over(same) <= F.col("alike"))
            .withColumn("number", F.row_number().over(known_first)).where("number > held")
            .select("report_branch", "export_file", "previous_file", "line_id", *key, "Fecha_Comprobante"))


def export_currency(spark: SparkSession, base: str) -> DataFrame:
    """Per report and branch: its newest cut, how many cuts exist, and the newest cut's lines and dates.

    Shows which branches' exports lag behind the others before a report is
    built from them.
    """
    lines = ops.with_report_branch(tables.sales_lines(spark, base))
    exports = (lines.groupBy("report_branch", "export_file", "date_from", "date_to")
               .agg(F.count(F.lit(1)).alias("lines"), F.max("Fecha_Comprobante").alias("latest_document_date")))
    newest = exports.groupBy("report_branch").agg(
        F.max(F.struct("date_to", "export_file", "date_from", "lines", "latest_document_date")).alias("n"),
        F.count(F.lit(1)).alias("cuts"))
    return newest.select("report_branch", F.col("n.export_file").alias("newest_export"),
                         F.col("n.date_from").alias("date_from"), F.col("n.date_to").alias("date_to"), "cuts",
                         F.col("n.lines").alias("lines"), F.col("n.latest_document_date").alias("latest_document_date"))
