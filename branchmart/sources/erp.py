"""ERP connectors: stock snapshots and sales exports fetched by executor tasks.

Both are Python data sources.  Their units of work (one warehouse for stock,
one branch and date window for sales) are dealt into at most
``max_parallel`` input partitions, so the requests run in parallel on
executors instead of in a serial loop, with the load on the ERP capped.  Each
request has a timeout and a bounded number of retries; a task retry repeats
only its own request.  The session cookie is passed as an option and never
written to rows or logs.

Tenants are separate ERP instances that number their branches independently.
The options ``base_url``, ``stock_path``, ``export_path`` and
``session_cookie`` can be given per tenant, as in ``base_url.S``.
"""

from __future__ import annotations

import datetime
import json
import posixpath
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from branchmart.sources.tables import STOCK_PAYLOAD
from branchmart.storage import open_store

# Name of the stock request's date parameter in the ERP's web API.  The
# endpoint paths depend on the ERP installation and are passed as the
# ``stock_path`` and ``export_path`` options of the http transport.
STOCK_DATE_PARAM = "DD-MM-AAAA"

FETCH_SCHEMA = ("tenant string, idDeposito bigint, snapshot_date date, fetched_at timestamp, "
                "http_status int, answer string, error string")
EXPORT_SCHEMA = ("tenant string, report string, branch bigint, date_from date, date_to date, companies string, "
                 "doc_types string, file_name string, path string, "
                 "requested_at timestamp, http_status int, bytes bigint, error string")


def _http(url: str, cookie: str | None, data: bytes | None = None, timeout: float = 60.0,
          retries: int = 3) -> tuple[int, bytes | None, str | None]:
    headers = {"Content-Type": "application/json"} if data is not None else {}
    if cookie:
        headers["Cookie"] = cookie
    error = None
    for attempt in range(retries):
        try:
            request = urllib.request.Request(url, data=data, headers=headers)
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read(), None
        except urllib.error.HTTPError as exc:
            if exc.code < 500:
                return exc.code, None, str(exc.reason)
            error = f"HTTP {exc.code}"
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            error = type(exc).__name__
        time.sleep(min(2 ** attempt, 10))
    return 0, None, error


def _option(options: dict, name: str, tenant: str | None) -> str | None:
    """A tenant's own value of an option, else the one for all tenants."""
    return options.get(f"{name}.{tenant}", options.get(name))


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


class _Unit(InputPartition):
    def __init__(self, value):
        super().__init__(value)


def _spread(units: list, options: dict) -> list[_Unit]:
    """Deal the units of work into at most ``max_parallel`` partitions (default 16).

    Each partition runs its requests one after another, so no more than that
    many requests reach the ERP at once, however many executors there are.
    """
    parts = max(1, min(len(units), int(options.get("max_parallel", 16))))
    return [_Unit(units[i::parts]) for i in range(parts)] if units else []


class _StockReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return _spread([int(w) for w in self.options["warehouses"].split(",") if w.strip()], self.options)

    def read(self, partition):
        for warehouse in partition.value:
            yield self._fetch(warehouse)

    def _fetch(self, warehouse: int):
        day = datetime.date.fromisoformat(self.options["snapshot_date"])
        tenant = self.options.get("tenant", "")
        query = urllib.parse.urlencode({"idDeposito": warehouse, "frescura": "false",
                                        STOCK_DATE_PARAM: day.strftime("%d-%m-%Y")})
        base, path, cookie = (_option(self.options, name, tenant) for name in ("base_url", "stock_path", "session_cookie"))
        status, body, error = _http(f"{base}{path}?{query}", cookie, timeout=float(self.options.get("timeout", 60)))
        text = body.decode("utf-8") if body is not None else None
        return (tenant, warehouse, day, _now(), status, text, error)


class ErpStockSource(DataSource):
    """``spark.read.format("erp_stock")``: one raw stock answer per listed warehouse.

    Options: ``warehouses`` (comma-separated ids), ``snapshot_date`` (ISO),
    ``tenant``, ``base_url``, ``stock_path``, ``session_cookie``,
    ``timeout``, ``max_parallel`` (concurrent requests, default 16).
    """

    @classmethod
    def name(cls):
        return "erp_stock"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return _StockReader(self.options)


class _ExportReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return _spread(json.loads(self.options["requests"]), self.options)

    def read(self, partition):
        for unit in partition.value:
            yield self._export(**unit)

    def _export(self, tenant, report, branch, date_from, date_to, companies, doc_types):
        requested = _now()
        status, body, error = self._request(tenant, branch, date_from, date_to, companies, doc_types)
        name, path = f"{report}-{branch}-{date_to}.xls", None
        if status == 200 and body is not None:
            # everything that tells two requests apart is part of the path
            folders = [tenant or "none", companies or "all", doc_types or "all", date_from]
            path = posixpath.join(self.options["archive_dir"], *[urllib.parse.quote(f, safe=" ,") for f in folders], name)
            _store(path, body)
        return (tenant, report, int(branch), datetime.date.fromisoformat(date_from), datetime.date.fromisoformat(date_to),
                companies, doc_types, name, path, requested, status, len(body) if body is not None else None, error)

    def _request(self, tenant, branch, date_from, date_to, companies, doc_types):
        # field names and fixed values of the ERP's export filter: no document
        # identity, one branch and window, brand and category as article groupings
        filters = {"letra": None, "serie": None, "numero": None, "numeroHasta": None,
                   "fechadesde": date_from, "fechahasta": date_to, "idsucur": str(branch), "timbrado": "",
                   "empresas": companies, "tiposdoc": doc_types, "formasagruart": "MARCA,GENERICO,,,,,,,,"}
        body = json.dumps({"dsFiltrosRepCbtsVta": {"eFiltros": [filters]}, "pcTipo": "D"}).encode("utf-8")
        base, path, cookie = (_option(self.options, name, tenant) for name in ("base_url", "export_path", "session_cookie"))
        status, reply, error = _http(f"{base}{path}", cookie, data=body)
        if status != 200 or reply is None:
            return status, None, error
        target = json.loads(reply.decode("utf-8")).get("pcArchivo")
        if not target:
            return status, None, "export reply without pcArchivo"
        return _http(f"{base}{target}", cookie)


def _store(path: str, body: bytes) -> None:
    """Writes a file under a temporary name and then gives it its own, in any store that ``pyarrow.fs`` knows."""
    store, place = open_store(path)
    store.create_dir(posixpath.dirname(place))
    temporary = f"{place}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temporary, compression=None) as out:
        out.write(body)
    store.move(temporary, place)


class ErpSalesExportSource(DataSource):
    """``spark.read.format("erp_sales_exports")``: request and download one export per branch and window.

    Options: ``requests`` (JSON list of objects with tenant, report, branch,
    date_from, date_to, companies and doc_types), ``archive_dir`` (shared folder
    or store the files go to), ``base_url``, ``export_path``,
    ``session_cookie``, ``max_parallel``.  Yields the manifest of stored files.
    """

    @classmethod
    def name(cls):
        return "erp_sales_exports"

    def schema(self):
        return EXPORT_SCHEMA

    def reader(self, schema):
        return _ExportReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ErpStockSource)
    spark.dataSource.register(ErpSalesExportSource)


def fetch_stock(spark: SparkSession, warehouses: DataFrame, snapshot_date: str, tenant: str,
                **options: str) -> DataFrame:
    """Fetch today's stock of every warehouse of a tenant; answers are parsed in the JVM.

    ``warehouses`` holds the tenant's warehouse file; its distinct ids (a
    small dimension) become the partitions of the read.
    """
    register(spark)
    ids = sorted({r[0] for r in warehouses.where((F.col("tenant") == tenant) & F.col("Deposito").isNotNull())
                  .select("Deposito").distinct().collect()})
    raw = (spark.read.format("erp_stock")
           .option("warehouses", ",".join(str(i) for i in ids)).option("snapshot_date", snapshot_date)
           .option("tenant", tenant).options(**options).load())
    return raw.withColumn("payload", F.from_json("answer", STOCK_PAYLOAD))


def with_all_branches(requests: DataFrame, sales_branches: DataFrame) -> DataFrame:
    """Gives requests without a branch list all branches of their tenant; an empty list stays empty."""
    every = (sales_branches.where(F.col("Sucursal").isNotNull())
             .groupBy("tenant").agg(F.collect_set("Sucursal").alias("every_branch")))
    return (requests.join(every, "tenant", "left")
            .withColumn("branches", F.coalesce("branches", "every_branch")).drop("every_branch"))


def export_units(requests: DataFrame, sales_branches: DataFrame | None = None) -> DataFrame:
    """One row per export to ask for: each request's branches by calendar months, with the request's own filters.

    Requests without a tenant, companies or document types column ask for the
    only instance, company 1, and invoices and returns; NULL lists ask for all.
    """
    from branchmart.functions.periods import split_month_windows

    if sales_branches is not None:
        requests = with_all_branches(requests, sales_branches)

    def listed(name: str, default: str) -> Column:
        if name not in requests.columns:
            return F.lit(default)
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.col(name).cast("array<string>"))), ","), F.lit(""))

    tenant = F.col("tenant") if "tenant" in requests.columns else F.lit(None).cast("string")
    keep = ["tenant", "report", "branch", "companies", "doc_types"]
    branches = requests.select(tenant.alias("tenant"), "report", "date_from", "date_to",
                               listed("companies", "1").alias("companies"), listed("doc_types", "DVVTA,FCVTA").alias("doc_types"),
                               F.explode(F.array_distinct("branches")).alias("branch")).where("branch is not null")
    return (split_month_windows(branches, keep=keep)
            .select(*keep, F.col("window_from").alias("date_from"), F.col("window_to").alias("date_to")).distinct())


def fetch_sales_exports(spark: SparkSession, requests: DataFrame, archive_dir: str,
                        sales_branches: DataFrame | None = None, **options: str) -> DataFrame:
    """Request and store one export per requested branch and calendar-month window; returns the manifest.

    A request without a branch list asks for all branches of its tenant, as
    ``sales_branches`` lists them; without that table it gives no work.
    """
    register(spark)
    units = [r.asDict() | {"date_from": str(r["date_from"]), "date_to": str(r["date_to"])}
             for r in export_units(requests, sales_branches).collect()]
    return (spark.read.format("erp_sales_exports").option("requests", json.dumps(units))
            .option("archive_dir", archive_dir).options(**options).load())


def stored_sales_lines(spark: SparkSession, manifest: DataFrame, profile: str = "58") -> DataFrame:
    """The stored exports of a manifest as typed invoice lines, with their tenant; fails if any could not be fetched."""
    from branchmart.sources.export_files import tokenize_exports, type_records
    from branchmart.sources.files import read_export_files

    rows = manifest.collect()
    failed = [f"{r['report']} branch {r['branch']}: {r['error']}" for r in rows if r["path"] is None]
    if failed:
        raise RuntimeError("exports that could not be fetched: " + "; ".join(failed))
    lines = type_records(tokenize_exports(spark.createDataFrame([], "file_name string, content binary"), profile), profile)
    lines = lines.withColumn("tenant", F.lit(None).cast("string"))
    for tenant in {r["tenant"] for r in rows}:
        paths = sorted({r["path"] for r in rows if r["tenant"] == tenant})
        lines = lines.unionByName(read_export_files(spark, paths, profile).withColumn("tenant", F.lit(tenant).cast("string")))
    return lines


def fetch_sales_lines(spark: SparkSession, requests: DataFrame, archive_dir: str, profile: str = "58",
                      sales_branches: DataFrame | None = None, **options: str) -> DataFrame:
    """Request, store and read back the exports of the requested runs as typed invoice lines.

    The manifest (one row per file) is kept, so that reading the lines again
    doesn't repeat the requests.
    """
    manifest = fetch_sales_exports(spark, requests, archive_dir, sales_branches, **options)
    return stored_sales_lines(spark, spark.createDataFrame(manifest.collect(), manifest.schema), profile)
