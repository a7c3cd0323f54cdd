"""Command line for the scheduled jobs.

    python -m branchmart.cli stock-report --tables /data/landed --out /reports [--tenant B] [--day 2025-05-30]
    python -m branchmart.cli multi-tenant-stock-report --tables ... --out ...
    python -m branchmart.cli sales-report --tables ... --out ...
    python -m branchmart.cli monthly-backfill --tables ... --out ... --from 2025-03-01 --to 2025-05-30
    python -m branchmart.cli stock-ingest --tables ... --out ...
    python -m branchmart.cli export-ingest --tables ... --out ... [--profile 58]
    python -m branchmart.cli current-stock --landing /landing/stock_answers --out /jobs/current-stock
    python -m branchmart.cli mtd-sales-stream --landing /landing/sales_lines --out /jobs/mtd

With ``--master`` a local session is started; without it the session comes
from ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from branchmart.plans import reports
from branchmart.session import DEFAULT_CONF, local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="branchmart")
    parser.add_argument("job", choices=["stock-report", "multi-tenant-stock-report", "sales-report",
                                        "monthly-backfill", "stock-ingest", "export-ingest", "current-stock",
                                        "mtd-sales-stream"])
    parser.add_argument("--tables", help="folder holding the landed <table>.parquet datasets")
    parser.add_argument("--landing", help="landing folder read as a stream by the incremental jobs")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--out", required=True, help="output folder of the job")
    parser.add_argument("--tenant", default="B")
    parser.add_argument("--day", default="2025-05-30", help="snapshot day of the stock report")
    parser.add_argument("--output", choices=["csv", "xlsx"], default="csv")
    parser.add_argument("--from", dest="date_from", default=None)
    parser.add_argument("--to", dest="date_to", default="2025-05-30")
    parser.add_argument("--profile", choices=["58", "59"], default="58")
    parser.add_argument("--from-downloads", action="store_true",
                        help="build the sales report from the archived raw downloads")
    parser.add_argument("--unique-keys", action="store_true",
                        help="refuse dimension files that list a warehouse or article key twice")
    parser.add_argument("--master", help="start a local session, e.g. local[8]")
    args = parser.parse_args(argv)
    streaming = args.job in ("current-stock", "mtd-sales-stream")
    if streaming and not args.landing:
        parser.error("--landing is required for the incremental jobs")
    if not streaming and not args.tables:
        parser.error("--tables is required for the report jobs")

    if args.master:
        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "*"
        spark = local_session(cores=cores)
    else:
        builder = SparkSession.builder.appName("branchmart")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()

    if args.job == "stock-report":
        print(reports.run_stock_report(spark, args.tables, args.out, args.tenant, args.day, args.output,
                                       args.unique_keys))
    elif args.job == "multi-tenant-stock-report":
        print(reports.run_multi_tenant_stock_report(spark, args.tables, args.out, args.day))
    elif args.job == "sales-report":
        print(reports.run_sales_report(spark, args.tables, args.out, args.from_downloads))
    elif args.job == "monthly-backfill":
        reports.run_monthly_sales_backfill(spark, args.tables, args.out, args.date_from or "2025-03-01",
                                           args.date_to).show()
    elif args.job == "stock-ingest":
        print(reports.run_stock_payload_ingest(spark, args.tables, args.out))
    elif args.job == "export-ingest":
        print(reports.run_sales_export_ingest(spark, args.tables, args.out, args.profile))
    elif args.job == "current-stock":
        from branchmart.streaming.current_stock import CurrentStockTable

        CurrentStockTable(spark, args.out).run(args.landing, args.max_files)
    else:
        from branchmart.plans.sales import REPORT_BRANCHES, REPORT_NAME
        from branchmart.streaming.sales_summary import SalesSummaryTable

        SalesSummaryTable(spark, args.out, REPORT_NAME, args.date_from or "2025-05-01", args.date_to,
                          REPORT_BRANCHES) \
            .run(args.landing, args.max_files)


if __name__ == "__main__":
    main()
