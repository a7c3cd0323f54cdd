"""The daily run publishes all reports together or none."""

import pytest

from branchmart.plans import daily, reports
from branchmart.sinks.workbook import read_workbook


def test_runs_replace_each_other_as_a_whole(spark, data_root, scratch, monkeypatch):
    base = f"{data_root}/sf0.001"
    log = {r["output"]: r for r in daily.run_daily_reports(spark, base, scratch).collect()}
    first = daily.published_run(spark, scratch)
    assert spark.read.option("header", True).csv(f"{first}/stock_b").count() == log["stock_b"]["rows"]
    books = [p.path for p in spark.read.format("binaryFile").load(f"{first}/stock_s").select("path").collect()]
    assert sum(len(read_workbook(p.removeprefix("file:"))) - 1 for p in books) == log["stock_s"]["rows"]

    def stop(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(reports, "write_marker", stop)
        with pytest.raises(OSError):
            daily.run_daily_reports(spark, base, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(reports, "csv_rows", lambda *args: -1)
        with pytest.raises(RuntimeError, match="stock_b: -1 records"):
            daily.run_daily_reports(spark, base, scratch)
    assert daily.published_run(spark, scratch) == first

    daily.run_daily_reports(spark, base, scratch)
    second = daily.published_run(spark, scratch)
    assert second != first and spark.read.text(f"{second}/fecha").count() == 1
