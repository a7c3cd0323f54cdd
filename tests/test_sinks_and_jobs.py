"""Sinks and report jobs: CSV dialect, marker order, partition overwrite, workbooks."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from branchmart.plans import reports, sales
from branchmart.sinks.files import write_csv, write_marker, write_partitioned
from branchmart.sinks.workbook import read_workbook, write_workbooks
from helpers import assert_same_rows


def test_csv_keeps_spaces_and_doubles_quotes(spark, tmp_path):
    df = spark.createDataFrame([("  con espacios  ", 'dice "hola"', 12345678.5)], "a string, b string, c double")
    folder = write_csv(df, str(tmp_path / "out"), single_file_order=["a"])
    text = open(glob.glob(f"{folder}/*.csv")[0], encoding="utf-8").read()
    assert '"dice ""hola"""' in text and "  con espacios  " in text
    rows = list(csv.reader(open(glob.glob(f"{folder}/*.csv")[0], encoding="utf-8")))
    assert rows[1][:2] == ["  con espacios  ", 'dice "hola"']


def test_marker_holds_one_iso_date(spark, tmp_path):
    import datetime

    df = spark.createDataFrame([(datetime.date(2025, 5, 3),)], "latest_document_date date")
    folder = write_marker(df, "latest_document_date", str(tmp_path / "fecha"))
    assert open(glob.glob(f"{folder}/*.txt")[0]).read().strip() == "2025-05-03"


def test_partition_overwrite_replaces_only_written_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "v long, p string"), path, ["p"])
    write_partitioned(spark.createDataFrame([(3, "b")], "v long, p string"), path, ["p"])
    assert_same_rows(spark.read.parquet(path).select("v", "p").collect(), [(1, "a"), (3, "b")])


def test_workbooks_split_at_the_row_limit(spark, tmp_path):
    df = spark.createDataFrame([(g, i, f"<{i}> & co") for g in ("x", "y") for i in range(7)],
                               "g string, i long, t string")
    manifest = write_workbooks(df, str(tmp_path / "wb"), "libro", "g", ["i"], rows_per_sheet=3).collect()
    assert all(r["rows"] <= 3 for r in manifest)
    for g in ("x", "y"):
        books = [r for r in manifest if r["group"] == g]
        assert sum(r["rows"] for r in books) == 7 and len({r["bucket"] for r in books}) <= 3
        read = [row for r in books for row in read_workbook(r["path"])[1:]]
        assert sorted(int(i) for i, _ in read) == list(range(7))
        for r in books:
            sheet = read_workbook(r["path"])
            assert sheet[0] == ["i", "t"] and [int(i) for i, _ in sheet[1:]] == sorted(int(i) for i, _ in sheet[1:])
            assert all(t == f"<{i}> & co" for i, t in sheet[1:])


def test_sales_report_job_writes_marker_last(spark, sf001, tmp_path):
    out = str(tmp_path / "sales")
    written = reports.run_sales_report(spark, sf001, out)
    summary = glob.glob(f"{written['summary']}/*.csv")[0]
    marker = glob.glob(f"{written['marker']}/*.txt")[0]
    assert os.path.getmtime(marker) >= os.path.getmtime(summary)
    expected = sales.sales_freshness_marker(spark, sf001).collect()[0][0]
    assert open(marker).read().strip() == expected.isoformat()
    rows = list(csv.reader(open(summary, encoding="utf-8")))
    assert rows[0] == ["Sucursal", "Codigo de Articulo", "Bultos Total"]
    keys = [(int(a), int(b)) for a, b, _ in rows[1:]]
    assert keys == sorted(keys) and len(keys) == sales.sales_report(spark, sf001).count()
    assert glob.glob(f"{written['detail']}/*.xlsx")


def test_failed_summary_leaves_the_marker_alone(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "sales")
    reports.run_sales_report(spark, sf001, out)
    marker = glob.glob(f"{out}/fecha/*.txt")[0]
    before = open(marker).read()

    def broken(*args, **kwargs):
        raise RuntimeError("disk full")

    monkeypatch.setattr(reports, "write_csv", broken)
    with pytest.raises(RuntimeError):
        reports.run_sales_report(spark, sf001, out)
    assert open(glob.glob(f"{out}/fecha/*.txt")[0]).read() == before


def test_backfill_rerun_replaces_only_its_months(spark, sf001, tmp_path):
    out = str(tmp_path / "backfill")
    totals = reports.run_monthly_sales_backfill(spark, sf001, out)
    assert_same_rows(totals.collect(), sales.monthly_sales_backfill(spark, sf001)
                     .where(F.col("month").between("2025-03-01", "2025-05-01")).collect())
    reports.run_monthly_sales_backfill(spark, sf001, out, "2025-05-10", "2025-05-30")
    again = spark.read.parquet(f"{out}/lines")
    assert again.select("month").distinct().count() == 3
    assert len(again.columns) == 60
    may = again.where("month = DATE'2025-05-01'")
    assert may.where("Fecha_Comprobante < DATE'2025-05-10'").count() == 0 and may.count() > 0
    assert again.where("month = DATE'2025-04-01'").count() == \
        totals.where("month = DATE'2025-04-01'").groupBy().sum("lines").collect()[0][0]


def test_ingest_keeps_failed_fetches_aside(spark, sf001, tmp_path):
    written = reports.run_stock_payload_ingest(spark, str(sf001), str(tmp_path / "ingest"))
    quarantine = spark.read.parquet(written["quarantine"])
    assert quarantine.where("http_status = 200 AND error IS NULL").count() == 0
    assert spark.read.parquet(written["records"]).count() == \
        spark.read.parquet(f"{sf001}/stock_payloads.parquet").selectExpr(
            "sum(size(payload.dsStockFisicoApi.dsStock)) AS n").where("n IS NOT NULL").collect()[0][0]


def test_export_workbooks_hold_every_row(spark, sf001, tmp_path):
    manifest = reports.export_workbooks(spark, sf001, str(tmp_path / "books")).collect()
    detail_rows = sum(r["rows"] for r in manifest if r["report"] == "sales_detail")
    assert detail_rows == sales.month_to_date_detail(spark, sf001).count()
    first = next(r for r in manifest if r["report"] == "sales_detail")
    assert len(read_workbook(first["path"])) == first["rows"] + 1


def test_rerunning_jobs_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "rerun")

    def files():
        found = {}
        for path in sorted(glob.glob(f"{out}/**/*", recursive=True)):
            if os.path.isfile(path) and not os.path.basename(path).startswith(("_", ".")) \
                    and not path.endswith(".crc"):
                rel = os.path.relpath(path, out)
                key = rel.split("/part-")[0] if "/part-" in rel else rel
                found.setdefault(key, []).append(open(path, "rb").read() if path.endswith((".csv", ".txt"))
                                                 else os.path.getsize(path) > 0)
        return found

    def run_all():
        reports.run_stock_report(spark, sf001, out)
        reports.run_sales_report(spark, sf001, out)
        reports.run_stock_payload_ingest(spark, sf001, out)

    run_all()
    first = files()
    run_all()
    assert files() == first
    ingest = spark.read.parquet(f"{out}/records")
    assert ingest.count() == spark.read.parquet(f"{sf001}/stock_payloads.parquet").selectExpr(
        "sum(size(payload.dsStockFisicoApi.dsStock))").collect()[0][0]


def test_sales_report_job_from_downloads(spark, sf001, tmp_path):
    from branchmart.columns import EXPORT_COLUMNS
    from builders import d, ts, write_tables

    def export(file_id, report, branch, *lines):
        header = ["Empresa", "Comprobante", *EXPORT_COLUMNS]
        text = "\t".join(header) + "\n"
        for day, article, cases in lines:
            values = {"Empresa": "1", "Comprobante": "FCVTA", "Sucursal": str(branch), "Fecha Comprobante": day,
                      "Codigo de Articulo": article, "Bultos Total": cases}
            text += "\t".join(values.get(h, "") for h in header) + "\n"
        return (file_id, f"{report}-{branch}-2025-05-30.xls", report, branch, d("2025-04-01"), d("2025-05-30"),
                ts("2025-05-30 20:00:00"), 200, text.encode("iso-8859-1"))

    base = write_tables(spark, str(tmp_path / "tables"), {"export_files": [
        export(1, "mayo", 1, ("02/05/2025", "10", "5"), ("03/05/2025", "10", "2"), ("30/04/2025", "10", "100")),
        export(2, "mayo", 2, ("02/05/2025", "10", "1000")),
        export(3, "otro", 1, ("02/05/2025", "10", "10000")),
    ]})
    written = reports.run_sales_report(spark, base, str(tmp_path / "raw"), from_downloads=True, report="mayo",
                                       branches=[1])
    rows = list(csv.reader(open(glob.glob(f"{written['summary']}/*.csv")[0], encoding="utf-8")))
    assert rows == [["Sucursal", "Codigo de Articulo", "Bultos Total"], ["1", "10", "7.0000"]]
    assert glob.glob(f"{written['marker']}/*.txt") and glob.glob(f"{written['detail']}/*.xlsx")


def test_multi_tenant_job_writes_csv_and_workbook(spark, sf001, tmp_path):
    from branchmart.columns import profile_columns
    from branchmart.plans import stock

    out = str(tmp_path / "tenants")
    written = reports.run_multi_tenant_stock_report(spark, sf001, out)
    header_b = open(glob.glob(f"{written['B']}/*.csv")[0], encoding="utf-8").readline().strip().split(",")
    labels_b = sorted({r[0] for r in stock.stock_report(spark, sf001, tenant="B").select("Sucursal").collect()})
    assert header_b == ["", "idArticulo", "dsArticulo", "GENERICO", "MARCA"] + labels_b
    books = glob.glob(f"{written['S']}/*.xlsx")
    sheet = read_workbook(books[0])
    labels_s = sorted({r[0] for r in stock.stock_report(spark, sf001, tenant="S").select("Sucursal").collect()})
    assert sheet[0] == [None, "idArticulo", "dsArticulo", "GENERICO", "MARCA"] + labels_s or \
        sheet[0] == ["", "idArticulo", "dsArticulo", "GENERICO", "MARCA"] + labels_s
    detail = reports.run_sales_report(spark, sf001, str(tmp_path / "sales"))["detail"]
    first_book = read_workbook(sorted(glob.glob(f"{detail}/*.xlsx"))[0])
    assert first_book[0] == profile_columns("58")


def test_each_task_writes_one_workbook(spark, tmp_path, monkeypatch):
    df = spark.range(60).selectExpr("id AS i", "CASE WHEN id % 6 > 0 THEN CAST(id % 6 AS string) END AS g")
    dealt, deal = [], type(df).repartitionById
    monkeypatch.setattr(type(df), "repartitionById", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    files = write_workbooks(df, str(tmp_path / "wb"), "libro", "g", ["i"], rows_per_sheet=10)
    tasks = dealt[0].groupBy(F.spark_partition_id()).agg(F.count_distinct(F.coalesce("g", F.lit("none")), "__bucket")).collect()
    assert len(tasks) == 6 and {r[1] for r in tasks} == {1} and files.agg(F.sum("rows")).first()[0] == 60
