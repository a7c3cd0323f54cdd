"""Report jobs: read the landed tables, compute, and write the report files.

These are the runs a data team schedules.  Each job writes only inside the
output folder it is given and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.columns import HEADINGS, typed_columns
from branchmart.functions.periods import split_month_windows
from branchmart.operators import sales as sales_ops
from branchmart.operators import stock as stock_ops
from branchmart.operators.ordering import number_rows
from branchmart.plans import sales as sales_q
from branchmart.plans import stock as stock_q
from branchmart.plans.exports import downloaded_report
from branchmart.session import checkpoint_root, fresh_folder
from branchmart.sinks.files import csv_rows, write_csv, write_marker, write_partitioned
from branchmart.sinks.workbook import write_workbooks
from branchmart.sources import tables
from branchmart.sources.export_files import parse_exports, validate_exports
from branchmart.sources.stock_payloads import flatten_records, quarantined_fetches


def numbered_matrix(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The wide matrix with a leading 0-based row number in key order, as the report file shows it."""
    keys = keys or stock_ops.REPORT_KEYS
    numbered = number_rows(matrix, [F.col(k) for k in keys], name="row")
    return numbered.select("row", *[F.col(f"`{c}`") for c in matrix.columns]).orderBy("row")


def check_unique_dimension_keys(spark: SparkSession, base: str, tenant: str) -> None:
    """Fail, naming them, when the tenant's dimension files list a warehouse or article key twice."""
    dupes = (stock_q.dimension_key_check(spark, base).where(F.col("tenant") == tenant)
             .orderBy("dimension", "key_value").collect())
    if dupes:
        listed = ", ".join(f"{r['dimension']} {r['key_value']} x{r['copies']}" for r in dupes)
        raise ValueError(f"tenant {tenant}: dimension keys listed more than once: {listed}")


def run_stock_report(spark: SparkSession, base: str, out: str, tenant: str = "B",
                     snapshot_date: str = "2025-05-30", output: str = "csv", unique_keys: bool = False) -> str:
    """Write one tenant's stock matrix: CSV (row number, four keys, sorted branches) or a workbook.

    Fails, naming them, when two branch labels differ only by case.  With
    ``unique_keys`` it also refuses dimension files that list a key twice,
    which would otherwise multiply the stock joined to it.
    """
    if unique_keys:
        check_unique_dimension_keys(spark, base, tenant)
    cells = stock_q.stock_report(spark, base, tenant, snapshot_date).persist()
    try:
        write_stock_matrix(cells, out, tenant, output)
        return f"{out}/stock_{tenant.lower()}"
    finally:
        cells.unpersist()


def write_stock_matrix(cells: DataFrame, out: str, tenant: str, output: str = "csv") -> int:
    """Write the matrix of one tenant's cells under ``out``; returns the rows that its files hold."""
    path = f"{out}/stock_{tenant.lower()}"
    # the row number column has no name in the report files: the header starts with a comma
    numbered = numbered_matrix(stock_ops.pivot_matrix(cells)).withColumnRenamed("row", "")
    if output == "csv":
        return csv_rows(cells.sparkSession, write_csv(numbered, path, single_file_order=["``"]))
    files = write_workbooks(numbered.withColumn("tenant", F.lit(tenant)), path, f"stock_{tenant.lower()}", "tenant", ["``"])
    return files.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def run_multi_tenant_stock_report(spark: SparkSession, base: str, out: str,
                                  snapshot_date: str = "2025-05-30") -> dict[str, str]:
    """Tenant B's matrix as CSV and tenant S's as a workbook, each with its own branch columns."""
    return {"B": run_stock_report(spark, base, out, "B", snapshot_date, "csv"),
            "S": run_stock_report(spark, base, out, "S", snapshot_date, "xlsx")}


def run_sales_report(spark: SparkSession, base: str, out: str, from_downloads: bool = False,
                     report: str = sales_q.REPORT_NAME, date_from: str = sales_q.REPORT_FROM,
                     date_to: str = sales_q.REPORT_TO, branches: list[int] | None = None) -> dict[str, str]:
    """Month-to-date sales: detail workbooks per branch, summary CSV, then the freshness marker.

    The detail comes from the landed lines, or with ``from_downloads`` straight
    from the archived raw downloads of the same report, period and branches.
    It is persisted once for its three uses. The files carry the ERP's headings.
    The marker is written last, so it only ever announces a run whose reports
    were both written.
    """
    branches = sales_q.REPORT_BRANCHES if branches is None else branches
    if from_downloads:
        source = downloaded_report(tables.export_files(spark, base), report, date_from, date_to, branches)
    else:
        source = sales_q.month_to_date_detail(spark, base, report, date_from, date_to, branches)
    detail = source.persist()
    try:
        write_sales_files(detail, out, report, date_to, "detail")
    finally:
        detail.unpersist()
    return {"detail": f"{out}/detail", "summary": f"{out}/pivot-{date_to}", "marker": f"{out}/fecha"}


def write_sales_files(detail: DataFrame, out: str, report: str, date_to: str, detail_name: str) -> dict[str, int]:
    """Write the detail workbooks, the summary and then the marker under ``out``; returns the rows in each one's files."""
    kept = detail.select(*typed_columns("58"), F.coalesce(F.col("Sucursal").cast("string"), F.lit("none")).alias("branch_group"))
    books = write_workbooks(kept, f"{out}/{detail_name}", report, "branch_group", ["Numero", "Codigo_de_Articulo"],
                            headings=HEADINGS)
    summary = sales_ops.cases_by_branch_article(detail).withColumnsRenamed(HEADINGS)
    label = f"pivot-{date_to}"
    write_csv(summary, f"{out}/{label}", single_file_order=["Sucursal", "Codigo de Articulo"])
    written = {detail_name: books.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0],
               label: csv_rows(detail.sparkSession, f"{out}/{label}")}
    write_marker(sales_ops.latest_document_date(detail), "latest_document_date", f"{out}/fecha")
    return written | {"fecha": 1}


def run_monthly_sales_backfill(spark: SparkSession, base: str, out: str, date_from: str = "2025-03-01",
                               date_to: str = "2025-05-30") -> DataFrame:
    """Re-land the newest cut's lines month by month, trimmed to the 59 columns, partitioned by month.

    The range is split into calendar months clipped at both ends (a handful
    of rows, broadcast).  Only the months written are replaced, so a rerun of
    some months leaves the others as they were.  Returns the lines and
    totals per month and branch of everything landed.
    """
    months = (spark.range(1).select(F.lit(date_from).cast("date").alias("date_from"),
                                    F.lit(date_to).cast("date").alias("date_to")))
    windows = split_month_windows(months)
    lines = sales_ops.newest_cut(tables.sales_lines(spark, base)).where(sales_ops.within_export_window())
    monthly = (lines.withColumn("month", F.trunc("Fecha_Comprobante", "MM").cast("date"))
               .join(F.broadcast(windows), "month")
               .where(F.col("Fecha_Comprobante").between(F.col("window_from"), F.col("window_to"))))
    write_partitioned(monthly.select(*typed_columns("59"), "month"), f"{out}/lines", ["month"])
    landed = spark.read.parquet(f"{out}/lines")
    return (landed.groupBy("month", "Sucursal")
            .agg(F.count(F.lit(1)).alias("lines"), sales_ops.total("Bultos_Total", "bultos_total"),
                 sales_ops.total("Subtotal_Final", "subtotal_final")))


def run_stock_payload_ingest(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Flatten good answers into records partitioned by tenant and day; keep failed ones aside."""
    payloads = tables.stock_payloads(spark, base)
    write_partitioned(quarantined_fetches(payloads), f"{out}/quarantine", ["tenant"])
    records = flatten_records(payloads).select("fetch_id", "tenant", "snapshot_date", "idDeposito", "idArticulo",
                                               "dsArticulo", "cantBultos", "cantUnidades")
    write_partitioned(records, f"{out}/records", ["tenant", "snapshot_date"])
    return {"records": f"{out}/records", "quarantine": f"{out}/quarantine"}


def run_sales_export_ingest(spark: SparkSession, base: str, out: str, profile: str = "58") -> dict[str, str]:
    """Validate every download, keep each raw file by report, end date and branch, then land typed lines.

    The validation table is written before any file is parsed.  Raw files are
    kept as a partitioned table, so a rerun replaces exactly their partitions.
    """
    files = tables.export_files(spark, base)
    validation = validate_exports(files)
    validation.write.mode("overwrite").parquet(f"{out}/validation")
    usable = files.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    write_partitioned(usable.select("file_id", "file_name", "requested_at", "content", "report", "date_to", "branch"),
                      f"{out}/raw", ["report", "date_to", "branch"])
    write_partitioned(parse_exports(files, profile), f"{out}/lines", ["file_name"])
    return {"validation": f"{out}/validation", "raw": f"{out}/raw", "lines": f"{out}/lines"}


def export_workbooks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the sales detail and stock matrix workbooks and return their manifest.

    Without ``out`` the files go to a fresh folder under the shared checkpoint root.
    """
    return run_export_workbooks(spark, base, out or fresh_folder(spark, "workbooks"))


def run_export_workbooks(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Workbooks of the sales detail per branch and of the stock matrix per tenant; returns the manifest.

    The detail is checkpointed once: sizing the workbooks and writing them
    both read that copy instead of recomputing the lines.
    """
    checkpoint_root(spark)
    detail = sales_q.month_to_date_detail(spark, base).select(
        *typed_columns("58"), F.coalesce(F.col("Sucursal").cast("string"), F.lit("none")).alias("branch_group")
    ).checkpoint(eager=True)
    sales_files = write_workbooks(detail, f"{out}/sales", "detalle", "branch_group", ["Numero", "Codigo_de_Articulo"])
    cells = stock_q.multi_tenant_stock_report(spark, base)
    stock_files = write_workbooks(cells, f"{out}/stock", "stock", "tenant", stock_ops.CELL_KEYS, keep_group=True)
    return sales_files.withColumn("report", F.lit("sales_detail")).unionByName(
        stock_files.withColumn("report", F.lit("stock_cells")))
