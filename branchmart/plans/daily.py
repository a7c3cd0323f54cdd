"""The daily run: all stock and sales reports of one day, published together.

A run writes its reports into a folder of its own, logs what each should hold,
and counts the records in the files. Only when all agree is the run named in
the file ``latest``, which is replaced in one step. Readers follow that file,
so they see all reports of one run or all of the one before; a run that stops
half-way changes nothing for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.operators import sales as sales_ops
from branchmart.operators import stock as stock_ops
from branchmart.plans import sales as sales_q
from branchmart.plans import stock as stock_q
from branchmart.plans.reports import write_sales_files, write_stock_matrix
from branchmart.plans.sales_sql import REPORT_DETAIL_CTE
from branchmart.plans.stock_sql import MULTI_TENANT_STOCK_CELLS_SQL
from branchmart.session import fresh_folder
from branchmart.sinks.files import replace_text

LOG = "output string, rows long, bultos decimal(28,4)"
TENANT_FORMATS = {"B": "csv", "S": "xlsx"}

DAILY_LOG_SQL = f"""
WITH cells AS ({MULTI_TENANT_STOCK_CELLS_SQL}), {REPORT_DETAIL_CTE},
     sold AS (SELECT * FROM report_detail WHERE Sucursal IS NOT NULL AND Codigo_de_Articulo IS NOT NULL)
SELECT 'stock_b', count(DISTINCT (idArticulo, dsArticulo, GENERICO, MARCA)), coalesce(sum(cantBultos), 0) FROM cells WHERE tenant = 'B'
UNION ALL
SELECT 'stock_s', count(DISTINCT (idArticulo, dsArticulo, GENERICO, MARCA)), coalesce(sum(cantBultos), 0) FROM cells WHERE tenant = 'S'
UNION ALL SELECT 'ventas_hasta_hoy-2025-05-30', count(*), coalesce(sum(Bultos_Total), 0) FROM report_detail
UNION ALL SELECT 'pivot-2025-05-30', count(DISTINCT (Sucursal, Codigo_de_Articulo)), coalesce(sum(Bultos_Total), 0) FROM sold
UNION ALL SELECT 'fecha', 1, NULL
"""


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,4)").alias("bultos")


def run_daily_reports(spark: SparkSession, base: str, out: str, day: str = stock_q.DEFAULT_SNAPSHOT,
                      report: str = sales_q.REPORT_NAME, date_from: str = sales_q.REPORT_FROM) -> DataFrame:
    """Write and publish all reports of ``day`` under ``out``; returns the run's log, one row per report.

    The freshness marker is the last report written. Folders of earlier runs stay, so that their readers can finish.
    """
    run = f"run-{day}-{uuid.uuid4().hex}"
    folder, logged, written = f"{out}/{run}", [], {}
    for tenant, output in TENANT_FORMATS.items():
        cells = stock_q.stock_report(spark, base, tenant, day).persist()
        try:
            expected = cells.agg(F.count_distinct(*stock_ops.REPORT_KEYS).alias("rows"), _total("cantBultos")).first()
            name = f"stock_{tenant.lower()}"
            logged.append((name, *expected))
            written[name] = write_stock_matrix(cells, folder, tenant, output)
        finally:
            cells.unpersist()
    detail = sales_q.month_to_date_detail(spark, base, report, date_from, day).persist()
    try:
        name = f"{report}-{day}"
        logged.append((name, *detail.agg(F.count(F.lit(1)), _total("Bultos_Total")).first()))
        logged.append((f"pivot-{day}", *sales_ops.cases_by_branch_article(detail)
                       .agg(F.count(F.lit(1)), _total("Bultos_Total")).first()))
        logged.append(("fecha", 1, None))
        written |= write_sales_files(detail, folder, report, day, name)
    finally:
        detail.unpersist()
    wrong = [f"{name}: {written[name]} records instead of {rows}" for name, rows, _ in logged if written[name] != rows]
    if wrong:
        raise RuntimeError(f"reports of {folder} are not published: " + "; ".join(wrong))
    spark.createDataFrame(logged, LOG).coalesce(1).write.parquet(f"{folder}/log")
    replace_text(spark, f"{out}/latest", run)
    return published_log(spark, out)


def published_run(spark: SparkSession, out: str) -> str:
    """The folder of the reports that readers should use now."""
    return f"{out}/{spark.read.text(f'{out}/latest').first()[0]}"


def published_log(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(f"{published_run(spark, out)}/log")


def daily_reports_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The daily run and its log. Without ``out`` it goes to a fresh folder under the shared checkpoint root."""
    return run_daily_reports(spark, base, out or fresh_folder(spark, "daily-reports"))
