"""Physical plans of the main reports: pushed filters, pruned columns, no Python, no cartesian product."""

import numpy as np
import pytest

from branchmart.plans import insights, sales, stock


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [stock.stock_report, stock.multi_tenant_stock_report, sales.sales_report,
                                   sales.daily_sales_by_branch, sales.top_articles_per_branch])
def test_report_plans_stay_in_the_jvm(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_stock_filters_reach_the_scan(spark, sf001):
    text = plan_text(stock.stock_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(tenant), IsNotNull(snapshot_date), EqualTo(tenant,B)" in text


def test_sales_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(sales.sales_report(spark, sf001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and all("Razon_Social" not in line for line in scans)
    assert any("StringStartsWith(export_file,ventas_hasta_hoy-)" in line for line in scans)


def test_top_k_uses_a_window_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan_text(sales.top_articles_per_branch(spark, sf001))


def test_segments_assign_each_client_to_its_nearest_centre(spark, sf001):
    from branchmart.operators.sales import sales_detail
    from branchmart.operators.segments import client_features, segment_clients
    from branchmart.sources import tables

    seg = segment_clients(client_features(sales_detail(tables.sales_lines(spark, sf001))), k=4)
    rows = seg.select("segment", "features").collect()
    points = np.array([r["features"].toArray() for r in rows])
    labels = np.array([r["segment"] for r in rows])
    centres = np.array([points[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() > 0.98
    assert len(insights.client_segments(spark, sf001).collect()) == len(rows)


@pytest.mark.parametrize("query", [stock.stock_report, stock.warehouse_stock_summary])
def test_latest_picks_are_hash_aggregates(spark, sf001, query):
    assert "SortAggregate" not in plan_text(query(spark, sf001))


def test_latest_price_is_a_hash_aggregate(spark, sf001):
    from branchmart.plans import stock_sales

    assert "SortAggregate" not in plan_text(stock_sales.stock_value_at_cost(spark, sf001))
