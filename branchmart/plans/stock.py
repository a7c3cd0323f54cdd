"""Stock queries: the stock matrix and the checks and views around it.

Each query takes a session and the folder holding the landed tables and
returns a lazy DataFrame; report jobs that also write files live in
``plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.ordering import ident_of, latest_key
from branchmart.operators import stock as ops
from branchmart.operators.checks import duplicate_dimension_keys
from branchmart.session import checkpoint_root
from branchmart.sources import tables
from branchmart.sources.stock_payloads import (
    current_stock, current_stock_of, flatten_records, is_good_fetch, STOCK_ARRAY)

DEFAULT_TENANT = "B"
DEFAULT_SNAPSHOT = "2025-05-30"


def enriched_stock(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                   snapshot_date: str = DEFAULT_SNAPSHOT, category_key: str = "CODIGO") -> DataFrame:
    """One tenant's current stock of one day, with branch, category and brand, exclusions removed."""
    stock = current_stock_of(tables.stock_payloads(spark, base), tenant, snapshot_date)
    return ops.enrich_stock(stock, tables.warehouses(spark, base), tables.excluded_articles(spark, base),
                            tables.article_categories(spark, base), tenant, category_key=category_key)


def stock_report(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                 snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Cases each branch holds of each article: the non-empty cells of the stock matrix."""
    return ops.stock_cells(enriched_stock(spark, base, tenant, snapshot_date))


def multi_tenant_stock_report(spark: SparkSession, base: str, snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Stock matrix cells of every tenant in one plan, each tenant using only its own dimensions."""
    stock = current_stock_of(tables.stock_payloads(spark, base), None, snapshot_date)
    enriched = ops.enrich_stock(stock, tables.warehouses(spark, base), tables.excluded_articles(spark, base),
                                tables.article_categories(spark, base), tenant=None)
    return ops.stock_cells(enriched, by_tenant=True)


def matrix_cells(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                 snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The matrix cells written once to the shared checkpoint folder.

    Finding the branch labels and pivoting both read the cells; the copy
    (one row per cell) keeps the stock answers from being read twice.
    """
    checkpoint_root(spark)
    return stock_report(spark, base, tenant, snapshot_date).checkpoint(eager=True)


def stock_matrix_wide(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                      snapshot_date: str = DEFAULT_SNAPSHOT, labels: list[str] | None = None) -> DataFrame:
    """The stock matrix as the report file shows it: one row per article, one column per branch."""
    cells = (stock_report(spark, base, tenant, snapshot_date) if labels is not None
             else matrix_cells(spark, base, tenant, snapshot_date))
    return ops.pivot_matrix(cells, labels)


def sort_stock_by_branch(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                         snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Enriched stock rows with their branch position, missing labels last."""
    ranked = ops.branch_order(enriched_stock(spark, base, tenant, snapshot_date))
    return ops.sort_by_branch(ranked).select("idDeposito", "idArticulo", "Sucursal", "cantBultos", "branch_order")


def preview_rows(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                 snapshot_date: str = DEFAULT_SNAPSHOT, n: int = 5) -> DataFrame:
    """The first cells of the stock report in key order, for a quick look.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its n best
    rows, so nothing but n rows per task reaches the final merge.
    """
    return stock_report(spark, base, tenant, snapshot_date).orderBy(*ops.CELL_KEYS).limit(n)


def unmapped_stock_rows(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                        snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Rows and cases the stock report loses for a missing branch, category, brand or article field."""
    return ops.unmapped_rows(enriched_stock(spark, base, tenant, snapshot_date))


def stock_by_category_brand(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                            snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Cases by category and brand, with category subtotals and a grand total."""
    return ops.category_brand_rollup(enriched_stock(spark, base, tenant, snapshot_date))


def stock_units_by_branch(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                          snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Loose units per article and branch, the quantity the cases matrix leaves out."""
    rows = ops.surviving_rows(enriched_stock(spark, base, tenant, snapshot_date))
    return rows.groupBy("idArticulo", "Sucursal").agg(ops.sum_or_zero("cantUnidades"))


def filter_stock_snapshot(spark: SparkSession, base: str, tenant: str = DEFAULT_TENANT,
                          warehouse: int = 1, snapshot_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Stock records of one warehouse on one day, from its current answer.

    The warehouse and day filters apply to the fetch columns and reach the scan.
    """
    payloads = tables.stock_payloads(spark, base).where(F.col("idDeposito") == F.lit(warehouse))
    return (current_stock_of(payloads, tenant, snapshot_date)
            .select("idDeposito", "idArticulo", "dsArticulo", "cantBultos", "cantUnidades"))


def stock_payload_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every good stock answer, superseded answers included."""
    return (flatten_records(tables.stock_payloads(spark, base))
            .select("fetch_id", "tenant", "snapshot_date", "idDeposito", "idArticulo", "dsArticulo",
                    "cantBultos", "cantUnidades"))


def excluded_stock_rows(spark: SparkSession, base: str) -> DataFrame:
    """What the exclusion list removes from current stock, per tenant, day and article."""
    stock = current_stock(tables.stock_payloads(spark, base))
    ex = tables.excluded_articles(spark, base).select(F.col("tenant").alias("ex_tenant"),
                                                      F.col("CODIGO").alias("ex_key"))
    return (ops.semi_join_exclusions(stock, ex)
            .groupBy("tenant", "snapshot_date", "idArticulo")
            .agg(F.count(F.lit(1)).alias("records"), ops.sum_or_zero("cantBultos")))


def article_description_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Articles whose current records carry more than one description.

    The distinct (tenant, article, description) triples are found first, so the
    list gathered per article holds one entry per spelling, never its records.
    """
    stock = current_stock(tables.stock_payloads(spark, base))
    described = (stock.where(F.col("idArticulo").isNotNull() & F.col("dsArticulo").isNotNull())
                 .select("tenant", "idArticulo", "dsArticulo").distinct())
    return (described.groupBy("tenant", "idArticulo")
            .agg(F.array_sort(F.collect_list("dsArticulo")).alias("descriptions"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def negative_stock_positions(spark: SparkSession, base: str) -> DataFrame:
    """Current records with negative cases."""
    return (current_stock(tables.stock_payloads(spark, base))
            .where(F.col("cantBultos") < 0)
            .select("tenant", "fetch_deposito", "snapshot_date", "idArticulo", "dsArticulo", "cantBultos"))


def stock_change_between_snapshots(spark: SparkSession, base: str, before: str = "2025-05-29",
                                   after: str = "2025-05-30") -> DataFrame:
    """Change in cases per warehouse and article between two snapshot days.

    Only warehouses with a current snapshot on both days take part; both
    days are summed in one conditional aggregate, with no self-join.
    """
    payloads = tables.stock_payloads(spark, base).where(
        F.col("snapshot_date").isin(F.lit(before).cast("date"), F.lit(after).cast("date")))
    on_both = (payloads.where(is_good_fetch())
               .groupBy("tenant", F.col("idDeposito").alias("fetch_deposito"))
               .agg(F.countDistinct("snapshot_date").alias("days"))
               .where(F.col("days") == 2).drop("days"))
    stock = current_stock(payloads).where(F.col("idArticulo").isNotNull())
    zero = F.lit(0).cast("decimal(18,4)")
    qty = F.coalesce(F.col("cantBultos"), zero)

    def on_day(day: str):
        return F.sum(F.when(F.col("snapshot_date") == F.lit(day).cast("date"), qty).otherwise(zero))

    return (stock.join(on_both, ["tenant", "fetch_deposito"], "left_semi")
            .groupBy("tenant", "fetch_deposito", "idArticulo")
            .agg(on_day(before).alias("cases_before"), on_day(after).alias("cases_after"))
            .withColumn("change", F.col("cases_after") - F.col("cases_before")))


def stock_history_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Daily cases held per tenant and branch label over all snapshot days."""
    stock = current_stock(tables.stock_payloads(spark, base))
    wh = tables.warehouses(spark, base).select(F.col("tenant").alias("wh_tenant"),
                                               F.col("Deposito").alias("wh_key"), "Sucursal")
    return (ops.join_warehouses(stock, wh)
            .groupBy("tenant", "snapshot_date", "Sucursal")
            .agg(F.countDistinct("fetch_deposito").alias("warehouses"), ops.sum_or_zero("cantBultos")))


def snapshot_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per requested warehouse and day: fetches, failures, empty answers and the latest good one."""
    p = tables.stock_payloads(spark, base)
    good = is_good_fetch()
    return (p.groupBy("tenant", "idDeposito", "snapshot_date")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count(F.when((F.col("http_status") != 200) | F.col("http_status").isNull() | ~good,
                                F.lit(1))).alias("failed"),
                 F.count(F.when(good & (F.size(F.col(STOCK_ARRAY)) == 0), F.lit(1))).alias("empty"),
                 F.max(good).alias("has_snapshot"),
                 F.max(F.when(good, F.col("fetched_at"))).alias("latest_good_at")))


def missing_snapshots(spark: SparkSession, base: str, first_day: str = "2025-05-24",
                      last_day: str = "2025-05-30") -> DataFrame:
    """Listed warehouses without a usable snapshot on a day of the week.

    Each distinct warehouse expands to the days of the week by ``explode`` of
    a date sequence (no join), then good fetches are anti-joined away.
    """
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    wanted = (tables.warehouses(spark, base).where(F.col("Deposito").isNotNull())
              .select("tenant", "Deposito").distinct()
              .select("tenant", "Deposito", F.explode(days).alias("snapshot_date")))
    good = (tables.stock_payloads(spark, base).where(is_good_fetch())
            .select("tenant", F.col("idDeposito").alias("Deposito"), "snapshot_date"))
    return wanted.join(good, ["tenant", "Deposito", "snapshot_date"], "left_anti")


def dimension_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse and article codes listed more than once in a tenant's dimension files."""
    return duplicate_dimension_keys({
        "warehouses": (tables.warehouses(spark, base), "Deposito"),
        "article_categories": (tables.article_categories(spark, base), "CODIGO"),
        "excluded_articles": (tables.excluded_articles(spark, base), "CODIGO"),
    })


def branch_label_collision_check(spark: SparkSession, base: str) -> DataFrame:
    """Branch labels of one tenant that differ only by letter case."""
    from branchmart.operators.checks import case_collisions

    return case_collisions(tables.warehouses(spark, base), "tenant", "Sucursal")


def warehouse_stock_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per current snapshot of a warehouse and day: records, articles, cases, units and problem records.

    A quick health view of every snapshot the reports read: how much it
    holds and how many of its records are negative or lack an article.
    """
    stock = current_stock(tables.stock_payloads(spark, base))
    snapshots = (tables.stock_payloads(spark, base).where(is_good_fetch())
                 .groupBy("tenant", F.col("idDeposito").alias("fetch_deposito"), "snapshot_date")
                 .agg(F.max(latest_key(F.col("fetched_at"), F.col("fetch_id"))).alias("w"))
                 .select("tenant", "fetch_deposito", "snapshot_date", ident_of(F.col("w")).alias("fetch_id")))
    figures = (stock.groupBy("fetch_id")
               .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("idArticulo").alias("articles"),
                    ops.sum_or_zero("cantBultos"), ops.sum_or_zero("cantUnidades"),
                    F.count(F.when(F.col("cantBultos") < 0, F.lit(1))).alias("negative_records"),
                    F.count(F.when(F.col("idArticulo").isNull(), F.lit(1))).alias("records_without_article")))
    zero = F.lit(0).cast("decimal(28,4)")
    return (snapshots.join(figures, "fetch_id", "left")
            .select("tenant", "fetch_deposito", "snapshot_date", "fetch_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("records", "articles")],
                    F.coalesce("cantBultos", zero).alias("cantBultos"),
                    F.coalesce("cantUnidades", zero).alias("cantUnidades"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("negative_records", "records_without_article")]))


def stock_report_from_files(spark: SparkSession, stock_json: str | list[str], warehouses_csv: str,
                            exclusions_csv: str, categories_csv: str, tenant: str = DEFAULT_TENANT,
                            snapshot_date: str = DEFAULT_SNAPSHOT, category_key: str = "CODIGO") -> DataFrame:
    """Matrix cells from the raw files: stock answer documents and the tenant's three dimension files.

    ``category_key`` is the article code column of the category file
    (``Codigo`` in some tenants' files).  The plan is the same as over the
    landed tables; only the readers differ.
    """
    from branchmart.sources.files import read_dimension_csv, read_stock_json

    payloads = read_stock_json(spark, stock_json, tenant, snapshot_date)
    warehouses = read_dimension_csv(spark, warehouses_csv, tenant, {"Deposito": "Deposito"}, ["Sucursal"])
    exclusions = read_dimension_csv(spark, exclusions_csv, tenant, {"CODIGO": "CODIGO"}, ["SIRVE"])
    categories = read_dimension_csv(spark, categories_csv, tenant, {category_key: "CODIGO"}, ["GENERICO", "MARCA"])
    stock = current_stock_of(payloads, tenant, snapshot_date)
    return ops.stock_cells(ops.enrich_stock(stock, warehouses, exclusions, categories, tenant))
