"""Queries over requested report runs: date texts, month windows and file labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions import periods as fn
from branchmart.sources import tables

FORMATTED_DATES_SQL = """
SELECT request_id, strftime(date_to, '%d-%m-%Y') AS stock_date_text,
       strftime(date_from, '%Y-%m-%d') AS from_text, strftime(date_to, '%Y-%m-%d') AS to_text
FROM report_requests
"""

MONTH_WINDOWS_SQL = """
SELECT request_id, CAST(m AS DATE) AS month,
       GREATEST(CAST(m AS DATE), date_from) AS window_from,
       LEAST(CAST(last_day(m) AS DATE), date_to) AS window_to
FROM report_requests, generate_series(date_trunc('month', date_from), date_trunc('month', date_to),
                                      INTERVAL 1 MONTH) t(m)
WHERE date_from <= date_to
"""

REPORT_LABELS_SQL = """
SELECT DISTINCT request_id, b AS branch,
       report || '-' || CAST(b AS VARCHAR) || '-' || strftime(date_to, '%Y-%m-%d') || '.xls' AS file_label,
       'pivot-' || strftime(date_to, '%Y-%m-%d') AS summary_label,
       'Reporte ' || strftime(date_from, '%B %Y') AS month_label
FROM report_requests, unnest(branches) t(b)
WHERE b IS NOT NULL
"""


def format_period_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each requested window as the stock service's and the sales export's date texts."""
    r = tables.report_requests(spark, base)
    return r.select("request_id", fn.stock_date_text(F.col("date_to")).alias("stock_date_text"),
                    fn.iso_date_text(F.col("date_from")).alias("from_text"),
                    fn.iso_date_text(F.col("date_to")).alias("to_text"))


def split_month_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each requested range split into calendar-month windows clipped at both ends."""
    return fn.split_month_windows(tables.report_requests(spark, base), keep=["request_id"])


def label_reports(spark: SparkSession, base: str) -> DataFrame:
    """File and sheet names of each requested report run, one row per requested branch."""
    r = tables.report_requests(spark, base)
    per_branch = (r.select("request_id", "report", "date_from", "date_to",
                           F.explode(F.array_distinct(F.filter("branches", lambda b: b.isNotNull()))).alias("branch")))
    return per_branch.select(
        "request_id", "branch",
        fn.export_file_label(F.col("report"), F.col("branch"), F.col("date_to")).alias("file_label"),
        fn.summary_label(F.col("date_to")).alias("summary_label"),
        fn.month_title(F.col("date_from")).alias("month_label"))
