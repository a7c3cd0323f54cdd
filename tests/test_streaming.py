"""Incremental jobs on built rows: late arrivals, failed fetches, replayed batches."""


from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.current_stock import CurrentStockTable
from branchmart.streaming.sales_detail import SalesDetailTable
from branchmart.streaming.sales_summary import SalesSummaryTable
from builders import d, fetch, q, record, sales_line
from helpers import assert_same_rows

DAY = "2025-05-30"


def payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stock_payloads"])


def test_current_stock_upserts_by_warehouse_and_day(spark, tmp_path):
    table = CurrentStockTable(spark, str(tmp_path))
    newer = fetch(2, "B", 1, DAY, "2025-05-30 09:00:00", [record(1, 10, "Agua", 5), record(1, 10, "Agua", 5)])
    older = fetch(1, "B", 1, DAY, "2025-05-30 08:00:00", [record(1, 11, "Soda", 7)])
    failed = fetch(3, "B", 1, DAY, "2025-05-30 10:00:00", None, status=500)
    table.apply_batch(payloads(spark, [newer]), 0)
    table.apply_batch(payloads(spark, [older, failed]), 1)   # late, older answer and a failure
    table.apply_batch(payloads(spark, [older, failed]), 1)   # the same batch replayed
    got = table.read().select("fetch_id", "idArticulo", "cantBultos").collect()
    assert_same_rows(got, [(2, 10, 5), (2, 10, 5)])
    emptied = fetch(4, "B", 1, DAY, "2025-06-02 07:00:00", [])
    table.apply_batch(payloads(spark, [emptied]), 2)          # a later empty answer empties the warehouse
    assert table.read().collect() == []


def test_sales_summary_keeps_the_newest_cut(spark, tmp_path):
    table = SalesSummaryTable(spark, str(tmp_path), "ventas_hasta_hoy", "2025-05-01", "2025-05-30", [1])
    schema = SCHEMAS["sales_lines"]
    new = "ventas_hasta_hoy-1-2025-05-30.xls"
    old = "ventas_hasta_hoy-1-2025-05-15.xls"
    part1 = [sales_line(1, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                        Fecha_Comprobante=d("2025-05-20"), Bultos_Total=q(3))]
    part2 = [sales_line(2, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                        Fecha_Comprobante=d("2025-05-21"), Bultos_Total=q(4)),
             sales_line(3, old, "2025-05-01", "2025-05-15", Sucursal=1, Codigo_de_Articulo=10,
                        Fecha_Comprobante=d("2025-05-02"), Bultos_Total=q(100))]
    table.apply_batch(spark.createDataFrame(part1, schema), 0)
    table.apply_batch(spark.createDataFrame(part2, schema), 1)
    table.apply_batch(spark.createDataFrame(part2, schema), 1)   # replayed batch
    assert_same_rows(table.read().collect(), [(1, 10, 7)])


def test_detail_upsert_ignores_older_exports_and_reruns(spark, tmp_path):
    table = SalesDetailTable(spark, str(tmp_path))
    schema = SCHEMAS["sales_lines"]
    new = [sales_line(i, "r-1-2025-05-30.xls", "2025-05-01", "2025-05-30") for i in (1, 2)]
    old = [sales_line(3, "r-1-2025-05-15.xls", "2025-05-01", "2025-05-15")]
    other = [sales_line(4, "r-2-2025-05-15.xls", "2025-05-01", "2025-05-15")]
    table.apply(spark.createDataFrame(old + other, schema))
    table.apply(spark.createDataFrame(new, schema))
    table.apply(spark.createDataFrame(old, schema))
    table.apply(spark.createDataFrame(new, schema))
    got = table.read().select("line_id", "report_branch").collect()
    assert_same_rows(got, [(1, "r-1"), (2, "r-1"), (4, "r-2")])


def test_stream_resumes_from_its_checkpoint(spark, tmp_path):
    table = CurrentStockTable(spark, str(tmp_path / "job"))
    landing = str(tmp_path / "landing")
    first = [fetch(1, "B", 1, DAY, "2025-05-30 08:00:00", [record(1, 10, "Agua", 1)]),
             fetch(2, "B", 2, DAY, "2025-05-30 08:00:00", [record(2, 11, "Soda", 2)])]
    for row in first:
        payloads(spark, [row]).write.mode("append").parquet(landing)
    table.run(landing, max_files=1)          # two files, one per micro-batch
    later = fetch(3, "B", 1, DAY, "2025-05-30 09:00:00", [record(1, 10, "Agua", 7)])
    payloads(spark, [later]).write.mode("append").parquet(landing)
    table.run(landing, max_files=1)          # a restart reads only the new file
    got = table.read().select("fetch_deposito", "fetch_id", "cantBultos").collect()
    assert_same_rows(got, [(1, 3, 7), (2, 2, 2)])
    batches = spark.read.parquet(table.log_path).select("batch_id").distinct().count()
    assert batches == 3


def test_detail_upsert_through_its_stream(spark, tmp_path):
    table = SalesDetailTable(spark, str(tmp_path / "job"))
    landing = str(tmp_path / "landing")
    schema = SCHEMAS["sales_lines"]
    newer = [sales_line(i, "r-1-2025-05-30.xls", "2025-05-01", "2025-05-30") for i in (1, 2)]
    older = [sales_line(3, "r-1-2025-05-15.xls", "2025-05-01", "2025-05-15")]
    spark.createDataFrame(newer, schema).write.mode("append").parquet(landing)
    table.run(landing)
    spark.createDataFrame(older, schema).write.mode("append").parquet(landing)
    table.run(landing)                      # restart: only the late, older export is new
    assert_same_rows(table.read().select("line_id", "date_to").collect(),
                     [(1, d("2025-05-30")), (2, d("2025-05-30"))])


def test_sales_summary_through_its_stream(spark, tmp_path):
    table = SalesSummaryTable(spark, str(tmp_path / "job"), "ventas_hasta_hoy", "2025-05-01", "2025-05-30", [1])
    landing = str(tmp_path / "landing")
    schema = SCHEMAS["sales_lines"]
    new = "ventas_hasta_hoy-1-2025-05-30.xls"
    first = [sales_line(1, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                        Fecha_Comprobante=d("2025-05-20"), Bultos_Total=q(3))]
    second = [sales_line(2, new, "2025-05-01", "2025-05-30", Sucursal=1, Codigo_de_Articulo=10,
                         Fecha_Comprobante=d("2025-05-21"), Bultos_Total=q(4))]
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    table.run(landing)
    spark.createDataFrame(second, schema).write.mode("append").parquet(landing)
    table.run(landing)
    assert_same_rows(table.read().collect(), [(1, 10, 7)])
