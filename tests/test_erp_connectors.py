"""ERP connectors: the requests they make, the files they store and what is read back, without a server."""

import datetime
import json

import pytest

from branchmart.columns import EXPORT_COLUMNS
from branchmart.sources import erp
from test_exports import export_text, text_value

DAY = datetime.date
REQUESTS = ("tenant string, report string, branches array<long>, date_from date, date_to date, companies array<long>, "
            "doc_types array<string>")


class _Reply:
    def __init__(self, status, body):
        self.status, self._body = status, body

    def read(self):
        return self._body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


@pytest.fixture()
def calls(monkeypatch):
    """Answers every request with a file that names it, and lists what was asked."""
    seen = []

    def answer(request, timeout):
        seen.append((request.full_url, request.data, dict(request.header_items())))
        if request.full_url.endswith("api/export"):
            return _Reply(200, json.dumps({"pcArchivo": f"files/{len(seen)}.xls"}).encode())
        if "api/stock" in request.full_url:
            return _Reply(200, b"{}")
        record = [text_value(h, i) for i, h in enumerate(EXPORT_COLUMNS)]
        return _Reply(200, export_text(EXPORT_COLUMNS[::-1], [record[::-1], record[::-1]]))

    monkeypatch.setattr(erp.urllib.request, "urlopen", answer)
    return seen


def fetch(spark, rows, archive, branches=None, schema=REQUESTS):
    """The manifest of the requests, fetched in this process."""
    units = [r.asDict() | {"date_from": str(r["date_from"]), "date_to": str(r["date_to"])}
             for r in erp.export_units(spark.createDataFrame(rows, schema), branches).collect()]
    # made-up addresses and session cookies for the test
    reader = erp._ExportReader({"archive_dir": str(archive), "requests": json.dumps(units), "export_path": "api/export",
                                "base_url": "http://erp.invalid/", "base_url.S": "http://other.invalid/",
                                "session_cookie": "sid=test", "max_parallel": "2"})
    return [row for part in reader.partitions() for row in reader.read(part)]


def test_no_export_overwrites_another(spark, tmp_path, calls):
    rows = [(tenant, "ventas", [1, 1], start, DAY(2025, 5, 30), [1], ["FCVTA"])
            for tenant in "BS" for start in (DAY(2025, 5, 1), DAY(2025, 5, 20))]
    rows += [("B", "ventas", [1], DAY(2025, 5, 1), DAY(2025, 5, 30), [2, 1], None)]
    manifest = fetch(spark, rows, tmp_path)
    assert len({row[8] for row in manifest}) == 5 and len(list(tmp_path.rglob("*.xls"))) == 5
    assert {row[7] for row in manifest} == {"ventas-1-2025-05-30.xls"}
    asked = [json.loads(data)["dsFiltrosRepCbtsVta"]["eFiltros"][0] for _, data, _ in calls if data]
    assert sorted((f["empresas"], f["tiposdoc"]) for f in asked) == [("1", "FCVTA")] * 4 + [("1,2", "")]
    assert {url.split("/")[2] for url, _, _ in calls} == {"erp.invalid", "other.invalid"}
    lines = erp.stored_sales_lines(spark, spark.createDataFrame(manifest, erp.EXPORT_SCHEMA))
    assert sorted((r["tenant"], r["Numero"]) for r in lines.collect()) == [("B", 104)] * 6 + [("S", 104)] * 4


def test_windows_and_branches_of_requests(spark, tmp_path, calls):
    schema = "tenant string, report string, branches array<long>, date_from date, date_to date"
    branches = spark.createDataFrame([("B", 1), ("B", 2), ("B", 2), ("B", None), ("S", 3)], "tenant string, Sucursal long")
    window = (DAY(2025, 4, 20), DAY(2025, 5, 31))
    manifest = fetch(spark, [("B", "all", None, *window), ("B", "one", [9], *window), ("B", "none", [], *window)],
                     tmp_path, branches, schema)
    months = [("2025-04-20", "2025-04-30"), ("2025-05-01", "2025-05-31")]
    assert sorted((row[1], row[2], str(row[3]), str(row[4])) for row in manifest) == [
        (report, branch, *month) for report, branch in (("all", 1), ("all", 2), ("one", 9)) for month in months]
    assert {row[5:7] for row in manifest} == {("1", "DVVTA,FCVTA")}


def test_failed_exports_are_named(spark):
    day = DAY(2025, 5, 1)
    row = ("B", "ventas", 5, day, day, "1", "FCVTA", "x.xls", None, None, 500, None, "HTTP 500")
    with pytest.raises(RuntimeError, match="branch 5: HTTP 500"):
        erp.stored_sales_lines(spark, spark.createDataFrame([row], erp.EXPORT_SCHEMA))
    assert erp.stored_sales_lines(spark, spark.createDataFrame([], erp.EXPORT_SCHEMA)).count() == 0


def test_stock_requests(calls):
    reader = erp._StockReader({"warehouses": "7,8,9", "snapshot_date": "2025-05-30", "tenant": "B",
                               "base_url": "http://erp.invalid/", "stock_path": "api/stock", "max_parallel": "2"})
    parts = reader.partitions()
    assert len(parts) == 2 and len([row for part in parts for row in reader.read(part)]) == 3
    url = calls[0][0]
    assert url.startswith("http://erp.invalid/api/stock?") and "idDeposito=7" in url
    assert "DD-MM-AAAA=30-05-2025" in url and "frescura=false" in url
