"""Single report steps as queries: each join, projection, filter and sink on its own.

The report jobs chain these steps; running one alone shows what it does to
the data, which is how a failing report is taken apart.  Sink steps write
to a fresh folder under the shared checkpoint root and read the files back,
so they return exactly what a reader of the files gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.columns import typed_columns
from branchmart.operators import sales as sales_ops
from branchmart.operators import stock as stock_ops
from branchmart.plans import sales as sales_q
from branchmart.plans import stock as stock_q
from branchmart.plans.reports import numbered_matrix
from branchmart.session import fresh_folder
from branchmart.sinks.files import CSV_OPTIONS, write_csv, write_marker, write_partitioned
from branchmart.sources import tables
from branchmart.sources.stock_payloads import current_stock, current_stock_of

TENANT = "B"
DAY = "2025-05-30"


def _day_stock(spark: SparkSession, base: str) -> DataFrame:
    return current_stock_of(tables.stock_payloads(spark, base), TENANT, DAY)


def join_warehouses(spark: SparkSession, base: str) -> DataFrame:
    """Current stock of the day with every matching warehouse row's branch and description."""
    wh = stock_ops.tenant_dimension(tables.warehouses(spark, base), TENANT, "Deposito", "wh_key",
                                    ["Sucursal", "Descripcion_Deposito"])
    joined = stock_ops.join_warehouses(_day_stock(spark, base), wh, ["Sucursal", "Descripcion_Deposito"])
    return joined.select("fetch_id", "idDeposito", "idArticulo", "cantBultos", "Sucursal", "Descripcion_Deposito")


def anti_join_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Current stock of the day without the articles on the exclusion list (NULL matching NULL)."""
    ex = stock_ops.tenant_dimension(tables.excluded_articles(spark, base), TENANT, "CODIGO", "ex_key", [])
    return (stock_ops.anti_join_exclusions(_day_stock(spark, base), ex)
            .select("fetch_id", "idDeposito", "idArticulo", "cantBultos"))


def join_categories(spark: SparkSession, base: str) -> DataFrame:
    """Current stock of the day with every matching category row's GENERICO and MARCA."""
    cat = stock_ops.tenant_dimension(tables.article_categories(spark, base), TENANT, "CODIGO", "cat_key",
                                     ["GENERICO", "MARCA"])
    return (stock_ops.join_categories(_day_stock(spark, base), cat)
            .select("fetch_id", "idDeposito", "idArticulo", "cantBultos", "GENERICO", "MARCA"))


def union_stock_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The records of every current snapshot, all tenants and days, as one table."""
    return (current_stock(tables.stock_payloads(spark, base))
            .select("tenant", "snapshot_date", "fetch_deposito", "fetch_id", "idDeposito", "idArticulo",
                    "dsArticulo", "cantBultos", "cantUnidades"))


def project_sales_columns(spark: SparkSession, base: str) -> DataFrame:
    """The month-to-date report detail trimmed to the 58 kept columns, in export order."""
    return sales_q.month_to_date_detail(spark, base).select("line_id", *typed_columns("58"))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Lines dated within the report window, both ends included."""
    lines = tables.sales_lines(spark, base)
    return sales_ops.filter_date_range(lines, sales_q.REPORT_FROM, sales_q.REPORT_TO).select(
        "line_id", "Fecha_Comprobante")


def filter_branches(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the report's branches."""
    return sales_ops.filter_branches(tables.sales_lines(spark, base), sales_q.REPORT_BRANCHES).select(
        "line_id", "Sucursal")


def filter_document_types(spark: SparkSession, base: str) -> DataFrame:
    """Invoice and return lines."""
    return sales_ops.filter_document_types(tables.sales_lines(spark, base), ["FCVTA", "DVVTA"]).select(
        "line_id", "Comprobante")


def filter_companies(spark: SparkSession, base: str) -> DataFrame:
    """Lines of company 1."""
    return sales_ops.filter_companies(tables.sales_lines(spark, base), [1]).select("line_id", "Empresa")


def number_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """The stock matrix with its 0-based row number in key order, as the report file holds it."""
    return numbered_matrix(stock_ops.pivot_matrix(stock_q.matrix_cells(spark, base)))


def sink_csv(spark: SparkSession, base: str) -> DataFrame:
    """The month-to-date summary written as the report CSV and read back with its types."""
    folder = write_csv(sales_q.sales_report(spark, base),
                       f"{fresh_folder(spark, 'summary-csv')}/pivot",
                       single_file_order=["Sucursal", "Codigo_de_Articulo"])
    schema = "Sucursal bigint, Codigo_de_Articulo bigint, Bultos_Total decimal(28,4)"
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)


def sink_freshness_marker(spark: SparkSession, base: str) -> DataFrame:
    """The freshness marker written as its one-line file and read back as a date."""
    folder = write_marker(sales_q.sales_freshness_marker(spark, base), "latest_document_date",
                          f"{fresh_folder(spark, 'marker')}/fecha")
    return spark.read.text(folder).select(
        F.to_date(F.nullif(F.col("value"), F.lit("")), "yyyy-MM-dd").alias("latest_document_date"))


def sink_branch_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every usable download kept by report, end date and branch, read back from the archive."""
    files = tables.export_files(spark, base).where((F.col("http_status") == 200) & F.col("content").isNotNull())
    folder = f"{fresh_folder(spark, 'archive')}/raw"
    write_partitioned(files.select("file_id", "file_name", "content", "report", "date_to", "branch"),
                      folder, ["report", "date_to", "branch"])
    return (spark.read.schema("file_id bigint, file_name string, content binary, report string, date_to date, "
                              "branch bigint").parquet(folder)
            .select("file_id", "file_name", "report", "date_to", "branch",
                    F.length("content").cast("bigint").alias("bytes")))

