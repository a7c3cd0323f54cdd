"""Changes between exports and silences, from lines that land late, in parts and twice."""

from builders import d, q, sales_line
from branchmart.sources.tables import SCHEMAS
from branchmart.streaming.silence import SilenceAlarms
from branchmart.streaming.summary_changes import SummaryChanges


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sales_lines"])


def sold(line_id, end, cases, article=7, day="2025-05-01", **fields):
    return sales_line(line_id, f"ventas-1-{end}.xls", "2025-05-01", end, Sucursal=1, Codigo_de_Articulo=article,
                      Fecha_Comprobante=d(day), Bultos_Total=q(cases), **fields)


def test_a_late_export_corrects_the_changes(spark, scratch):
    table = SummaryChanges(spark, scratch)
    assert table.changes().count() == 0
    table.apply_batch(lines(spark, [sold(1, "2025-05-03", 5), sold(2, "2025-05-20", 9), sold(3, "2025-05-20", None, 8)]), 0)
    assert {(str(r["date_to"]), int(r["change"])) for r in table.changes().collect()} == {("2025-05-03", 5), ("2025-05-20", 4)}
    late = lines(spark, [sold(4, "2025-05-10", 2), sold(5, "2025-05-10", 1, 9)])
    for _ in range(2):  # the second time as after a crash
        table.apply_batch(late, 1)
    assert {(str(r["date_to"]), r["Codigo_de_Articulo"], int(r["change"])) for r in table.changes().collect()} == {
        ("2025-05-03", 7, 5), ("2025-05-10", 7, -3), ("2025-05-10", 9, 1), ("2025-05-20", 7, 7), ("2025-05-20", 9, -1)}
    # an export without a line that counts still stands between its neighbours
    table.apply_batch(lines(spark, [sold(6, "2025-05-15", 99, Empresa=2)]), 2)
    assert {(str(r["date_to"]), int(r["change"])) for r in table.changes().where("Codigo_de_Articulo = 7").collect()} == {
        ("2025-05-03", 5), ("2025-05-10", -3), ("2025-05-15", -2), ("2025-05-20", 9)}


def test_one_alarm_per_silence(spark, scratch):
    table = SilenceAlarms(spark, scratch)
    assert table.alarms().count() == 0
    table.apply_batch(lines(spark, [sold(1, "2025-05-30", 1, day="2025-05-01", Cliente=4),
                                    sold(2, "2025-05-30", 1, day="2025-05-09", Cliente=5)]), 0)
    assert [(r["kind"], str(r["last_date"]), str(r["resumed_on"]), r["days"]) for r in table.alarms().collect()] == [
        ("branch", "2025-05-01", "2025-05-09", 8)]
    late = lines(spark, [sold(3, "2025-05-30", 1, day="2025-05-05"), sold(4, "2025-05-30", 1, day="2025-05-16", Cliente=5),
                         sales_line(5, "x", "2025-05-01", "2025-05-30", Fecha_Comprobante=d("2025-05-17"))])
    for _ in range(2):
        table.apply_batch(late, 1)
    got = sorted((r["kind"], r["id"], str(r["last_date"]), str(r["resumed_on"]), r["days"]) for r in table.alarms().collect())
    assert got == [("branch", 1, "2025-05-01", "2025-05-05", 4), ("branch", 1, "2025-05-05", "2025-05-09", 4),
                   ("branch", 1, "2025-05-09", "2025-05-16", 7), ("client", 4, "2025-05-01", "None", 16)]
