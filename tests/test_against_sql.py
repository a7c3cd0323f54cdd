"""Every query with a SQL statement returns exactly the rows the SQL states, on two data sets.

The second data set holds nulls, repeated rows and repeated keys.
"""

import pytest

from branchmart.plans import (daily, discovery, fetches, insights, periods, requests, returns, sales, sales_sql, steps, steps_sql, stock, stock_balance,
                              stock_sales, stock_sales_sql, stock_sql)

from conftest import duck_views
from helpers import assert_same_rows

CASES = [
    (stock.stock_report, stock_sql.STOCK_REPORT_CELLS_SQL),
    (stock.multi_tenant_stock_report, stock_sql.MULTI_TENANT_STOCK_CELLS_SQL),
    (stock.sort_stock_by_branch, stock_sql.SORTED_STOCK_BY_BRANCH_SQL),
    (stock.preview_rows, stock_sql.FIRST_REPORT_CELLS_SQL),
    (stock.unmapped_stock_rows, stock_sql.UNMAPPED_STOCK_ROWS_SQL),
    (stock.stock_by_category_brand, stock_sql.STOCK_BY_CATEGORY_BRAND_SQL),
    (stock.stock_units_by_branch, stock_sql.STOCK_UNITS_BY_BRANCH_SQL),
    (stock.filter_stock_snapshot, stock_sql.WAREHOUSE_SNAPSHOT_SQL),
    (stock.stock_payload_ingest, stock_sql.GOOD_FETCH_RECORDS_SQL),
    (stock.excluded_stock_rows, stock_sql.EXCLUDED_STOCK_ROWS_SQL),
    (stock.article_description_conflicts, stock_sql.ARTICLE_DESCRIPTION_CONFLICTS_SQL),
    (stock.negative_stock_positions, stock_sql.NEGATIVE_STOCK_POSITIONS_SQL),
    (stock.stock_change_between_snapshots, stock_sql.STOCK_CHANGE_SQL),
    (stock.stock_history_by_branch, stock_sql.STOCK_HISTORY_BY_BRANCH_SQL),
    (stock.snapshot_coverage, stock_sql.SNAPSHOT_COVERAGE_SQL),
    (stock.missing_snapshots, stock_sql.MISSING_SNAPSHOTS_SQL),
    (stock.dimension_key_check, stock_sql.DIMENSION_KEY_CHECK_SQL),
    (stock.branch_label_collision_check, stock_sql.CASE_COLLISIONS_SQL),
    (stock.warehouse_stock_summary, stock_sql.WAREHOUSE_STOCK_SUMMARY_SQL),
    (sales.sales_report, sales_sql.MONTH_TO_DATE_CASES_SQL),
    (sales.sales_freshness_marker, sales_sql.LATEST_DOCUMENT_DATE_SQL),
    (sales.monthly_sales_backfill, sales_sql.MONTHLY_BACKFILL_TOTALS_SQL),
    (sales.filter_document_identity, sales_sql.DOCUMENT_IDENTITY_LINES_SQL),
    (sales.join_sales_groupings, sales_sql.SALES_GROUPINGS_SQL),
    (sales.sales_duplicate_lines, sales_sql.DUPLICATE_LINES_SQL),
    (sales.sales_document_type_mix, sales_sql.DOCUMENT_TYPE_MIX_SQL),
    (sales.daily_sales_by_branch, sales_sql.DAILY_SALES_SQL),
    (sales.sales_by_category_brand, sales_sql.CATEGORY_BRAND_SALES_SQL),
    (sales.returns_ratio_by_branch_article, sales_sql.RETURNS_RATIO_SQL),
    (sales.top_articles_per_branch, sales_sql.TOP_ARTICLES_SQL),
    (sales.branch_sales_ranking, sales_sql.BRANCH_RANKING_SQL),
    (sales.seller_performance, sales_sql.SELLER_PERFORMANCE_SQL),
    (sales.client_sales_summary, sales_sql.CLIENT_SUMMARY_SQL),
    (sales.document_totals, sales_sql.DOCUMENT_TOTALS_SQL),
    (sales.month_over_month_by_branch, sales_sql.MONTH_OVER_MONTH_SQL),
    (sales.running_sales_by_branch_day, sales_sql.RUNNING_SALES_SQL),
    (sales.abc_article_classification, sales_sql.ABC_CLASSES_SQL),
    (sales.discount_summary, sales_sql.DISCOUNT_SUMMARY_SQL),
    (sales.tax_totals_by_branch, sales_sql.TAX_TOTALS_SQL),
    (sales.new_vs_returning_clients, sales_sql.NEW_VS_RETURNING_SQL),
    (sales.price_change_articles, sales_sql.PRICE_CHANGE_SQL),
    (sales.order_to_invoice_lag, sales_sql.ORDER_LAG_SQL),
    (sales.supervisor_seller_rollup, sales_sql.SUPERVISOR_ROLLUP_SQL),
    (sales.branch_assortment_breadth, sales_sql.ASSORTMENT_BREADTH_SQL),
    (sales.client_concentration, sales_sql.CLIENT_CONCENTRATION_SQL),
    (sales.excluded_articles_sold, sales_sql.EXCLUDED_ARTICLES_SOLD_SQL),
    (sales.export_cut_reconciliation, sales_sql.EXPORT_CUT_RECONCILIATION_SQL),
    (sales.export_currency, sales_sql.EXPORT_CURRENCY_SQL),
    (stock_sales.stock_value_at_cost, stock_sales_sql.STOCK_VALUE_AT_COST_SQL),
    (stock_sales.stock_cover_days, stock_sales_sql.STOCK_COVER_DAYS_SQL),
    (stock_sales.dead_stock, stock_sales_sql.DEAD_STOCK_SQL),
    (stock_sales.sold_not_stocked, stock_sales_sql.SOLD_NOT_STOCKED_SQL),
    (stock_balance.stock_transfer_plan, stock_sales_sql.STOCK_TRANSFERS_SQL),
    (stock_balance.stock_movement_reconciliation, stock_sales_sql.STOCK_MOVEMENTS_SQL),
    (periods.format_period_dates, periods.FORMATTED_DATES_SQL),
    (periods.split_month_windows, periods.MONTH_WINDOWS_SQL),
    (periods.label_reports, periods.REPORT_LABELS_SQL),
    (insights.profile_numeric, insights.NUMERIC_PROFILE_SQL),
    (requests.requested_reports, requests.REQUESTED_CASES_SQL),
    (returns.match_returns_to_invoices, returns.INVOICES_OF_RETURNS_SQL),
    (fetches.fetch_stock_snapshots, fetches.STOCK_ANSWERS_SQL),
    (fetches.fetch_sales_exports, fetches.EXPORT_ANSWERS_SQL),
    (fetches.missing_export_windows, fetches.MISSING_WINDOWS_SQL),
    (daily.daily_reports_run, daily.DAILY_LOG_SQL),
    (discovery.suggested_articles, discovery.SUGGESTED_ARTICLES_SQL),
    (insights.article_pair_support, insights.ARTICLE_PAIRS_SQL),
    (insights.profile_columns, insights.COLUMN_PROFILE_SQL),
    (insights.approx_heavy_articles, insights.HEAVY_ARTICLES_SQL),
    (steps.join_warehouses, steps_sql.WAREHOUSE_JOIN_SQL),
    (steps.anti_join_exclusions, steps_sql.EXCLUSION_ANTI_JOIN_SQL),
    (steps.join_categories, steps_sql.CATEGORY_JOIN_SQL),
    (steps.union_stock_snapshots, steps_sql.CURRENT_SNAPSHOTS_SQL),
    (steps.project_sales_columns, steps_sql.KEPT_COLUMNS_SQL),
    (steps.filter_date_range, steps_sql.DATE_RANGE_SQL),
    (steps.filter_branches, steps_sql.BRANCH_FILTER_SQL),
    (steps.filter_document_types, steps_sql.DOCUMENT_TYPE_FILTER_SQL),
    (steps.filter_companies, steps_sql.COMPANY_FILTER_SQL),
    (steps.sink_csv, steps_sql.SUMMARY_CSV_SQL),
    (steps.sink_freshness_marker, steps_sql.MARKER_SQL),
    (steps.sink_branch_archive, steps_sql.ARCHIVE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, request, dataset, query, sql):
    base = request.getfixturevalue(dataset)
    got = query(spark, base).collect()
    expected = duck_views(base).sql(sql).fetchall()
    assert_same_rows(got, expected)
