"""What came of the requests to the ERP: the good answer after failed attempts, for stock and for sales exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.ordering import ident_of, latest_key
from branchmart.functions.periods import export_file_label
from branchmart.operators.intervals import uncovered_ranges
from branchmart.sources import tables
from branchmart.sources.erp import with_all_branches
from branchmart.sources.stock_payloads import current_fetches, is_good_fetch

STOCK_ANSWERS_SQL = """
WITH listed AS (SELECT DISTINCT tenant, Deposito FROM warehouses WHERE Deposito IS NOT NULL),
     day AS (SELECT *, payload.dsStockFisicoApi.dsStock IS NOT NULL AS good FROM stock_payloads WHERE snapshot_date = DATE '2025-05-30'),
     best AS (SELECT * FROM day WHERE good
              QUALIFY row_number() OVER (PARTITION BY tenant, idDeposito ORDER BY fetched_at DESC, fetch_id DESC) = 1),
     tries AS (SELECT tenant, idDeposito, count(*) AS attempts, count(*) FILTER (NOT good) AS failed FROM day GROUP BY 1, 2)
SELECT l.tenant, l.Deposito, DATE '2025-05-30', coalesce(attempts, 0), coalesce(failed, 0), fetch_id, fetched_at,
       len(payload.dsStockFisicoApi.dsStock)
FROM listed l LEFT JOIN tries t ON t.tenant = l.tenant AND t.idDeposito = l.Deposito
LEFT JOIN best b ON b.tenant = l.tenant AND b.idDeposito = l.Deposito
"""

EXPORT_ANSWERS_SQL = """
WITH every AS (SELECT tenant, list(DISTINCT Sucursal) AS listed FROM sales_branches WHERE Sucursal IS NOT NULL GROUP BY 1),
     asked AS (SELECT DISTINCT request_id, r.tenant, report, date_from, date_to, unnest(coalesce(branches, listed)) AS branch
               FROM report_requests r LEFT JOIN every USING (tenant)),
     calls AS (SELECT *, export_status = 200 AND coalesce(download_status, 0) = 200 AND content IS NOT NULL AS good FROM export_calls),
     best AS (SELECT * FROM calls WHERE good
              QUALIFY row_number() OVER (PARTITION BY request_id, branch ORDER BY called_at DESC, call_id DESC) = 1),
     tries AS (SELECT request_id, branch, count(*) AS attempts, count(*) FILTER (NOT good) AS failed FROM calls GROUP BY 1, 2)
SELECT a.request_id, tenant, a.branch, date_from, date_to, report || '-' || a.branch || '-' || date_to || '.xls',
       coalesce(attempts, 0), coalesce(failed, 0), call_id, pcArchivo, octet_length(content)
FROM asked a LEFT JOIN tries USING (request_id, branch) LEFT JOIN best b USING (request_id, branch)
WHERE a.branch IS NOT NULL
"""


MISSING_WINDOWS_SQL = """
WITH every AS (SELECT tenant, list(DISTINCT Sucursal) AS listed FROM sales_branches WHERE Sucursal IS NOT NULL GROUP BY 1),
     days AS (SELECT DISTINCT request_id, r.tenant, coalesce(branches, listed) AS branches, companies,
                     coalesce(doc_types, [NULL]) AS types, doc_types IS NULL AS all_types,
                     unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE AS day
              FROM report_requests r LEFT JOIN every USING (tenant)),
     per_branch AS (SELECT DISTINCT request_id, tenant, all_types, day, types, companies, unnest(branches) AS branch FROM days),
     per_company AS (SELECT DISTINCT request_id, tenant, all_types, day, types, branch, unnest(companies) AS company FROM per_branch),
     wanted AS (SELECT DISTINCT tenant, branch, company, all_types, day, unnest(types) AS doc_type FROM per_company),
     good AS (SELECT DISTINCT request_id, branch FROM export_calls
              WHERE export_status = 200 AND download_status = 200 AND content IS NOT NULL),
     held_days AS (SELECT DISTINCT d.tenant, g.branch, d.day, d.companies, d.types, d.all_types FROM good g JOIN days d USING (request_id)),
     held_company AS (SELECT DISTINCT tenant, branch, day, types, all_types, unnest(companies) AS company FROM held_days),
     held AS (SELECT DISTINCT tenant, branch, day, company, all_types, unnest(types) AS doc_type FROM held_company),
     missing AS (SELECT DISTINCT tenant, branch, company, doc_type, day FROM wanted w
                 WHERE branch IS NOT NULL AND company IS NOT NULL AND (all_types OR doc_type IS NOT NULL)
                   AND NOT EXISTS (SELECT 1 FROM held h WHERE h.tenant = w.tenant AND h.branch = w.branch AND h.company = w.company
                                   AND h.day = w.day AND (h.all_types OR h.doc_type = w.doc_type))),
     runs AS (SELECT *, day - row_number() OVER (PARTITION BY tenant, branch, company, doc_type ORDER BY day)::INT AS run FROM missing)
SELECT tenant, branch, company, doc_type, min(day), max(day) FROM runs GROUP BY tenant, branch, company, doc_type, run
"""


def fetch_stock_snapshots(spark: SparkSession, base: str, snapshot_date: str = "2025-05-30") -> DataFrame:
    """Every listed warehouse with its latest good stock answer of a day, and how many attempts it took.

    Warehouses that never answered, or were never asked, have no fetch.
    """
    payloads = tables.stock_payloads(spark, base).where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    listed = (tables.warehouses(spark, base).where("Deposito is not null")
              .select("tenant", F.col("Deposito").alias("idDeposito")).distinct())
    key = ["tenant", "idDeposito"]
    tries = payloads.groupBy(*key).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~is_good_fetch()).alias("failed"))
    answers = (payloads.join(current_fetches(payloads).select("fetch_id"), "fetch_id", "left_semi")
               .select(*key, "fetch_id", "fetched_at", F.size("payload.dsStockFisicoApi.dsStock").cast("long").alias("records")))
    return (listed.join(tries, key, "left").join(answers, key, "left")
            .select(*key, F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("failed", F.lit(0)).alias("failed"),
                    "fetch_id", "fetched_at", "records"))


def good_call():
    """The export was made, its download succeeded and its content was kept."""
    return F.coalesce((F.col("export_status") == 200) & (F.col("download_status") == 200) & F.col("content").isNotNull(),
                      F.lit(False))


def fetch_sales_exports(spark: SparkSession, base: str) -> DataFrame:
    """Every requested branch with its latest good download, and how many calls it took.

    A request without a branch list asks for all branches of its tenant.
    Branches that never got a file have no call.
    """
    asked = (with_all_branches(tables.report_requests(spark, base), tables.sales_branches(spark, base))
             .select("request_id", "tenant", "report", "date_from", "date_to",
                     F.explode(F.array_distinct("branches")).alias("branch")).where("branch is not null").distinct())
    calls, key = tables.export_calls(spark, base), ["request_id", "branch"]
    tries = calls.groupBy(*key).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~good_call()).alias("failed"),
                                    ident_of(F.max(F.when(good_call(), latest_key(F.col("called_at"), F.col("call_id")))))
                                    .alias("call_id"))
    files = calls.select("call_id", "pcArchivo", F.octet_length("content").cast("long").alias("bytes"))
    return (asked.join(tries, key, "left").join(files, "call_id", "left")
            .select("request_id", "tenant", "branch", "date_from", "date_to",
                    export_file_label(F.col("report"), F.col("branch"), F.col("date_to")).alias("file_name"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("failed", F.lit(0)).alias("failed"),
                    "call_id", "pcArchivo", "bytes"))


def missing_export_windows(spark: SparkSession, base: str) -> DataFrame:
    """The date windows that requests ask for and no usable download holds, per tenant, branch, company and document type.

    A request for all document types stays one with a NULL type, and what it
    got also holds every single type. Requests that overlap share their windows.
    """
    requests = tables.report_requests(spark, base).distinct()
    types = F.coalesce("doc_types", F.array(F.lit(None).cast("string")))
    asked = requests.select("request_id", "tenant", "branches", "date_from", "date_to", F.col("doc_types").isNull().alias("all_types"),
                            F.explode(types).alias("doc_type"), "companies")
    asked = (asked.where(F.col("all_types") | F.col("doc_type").isNotNull())
             .withColumn("company", F.explode("companies")).where("company is not null").drop("companies"))
    wanted = (with_all_branches(asked, tables.sales_branches(spark, base))
              .withColumn("branch", F.explode("branches")).where("branch is not null"))
    key = ["tenant", "branch", "company", "doc_type"]
    good = tables.export_calls(spark, base).where(good_call()).select("request_id", "branch").distinct()
    held = (asked.join(good, "request_id").select("tenant", "branch", "company", F.col("doc_type").alias("held_type"),
                                                  "date_from", "date_to").distinct())
    serves = F.col("held_type").isNull() | (F.col("held_type") == F.col("doc_type"))
    held = wanted.select(*key).distinct().join(held, ["tenant", "branch", "company"]).where(serves)
    return uncovered_ranges(wanted.select(*key, "date_from", "date_to"), held.select(*key, "date_from", "date_to"), key)
