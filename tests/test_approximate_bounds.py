"""Approximate queries stay inside their error bounds against exact answers, on two data sets."""

import pytest

from branchmart.plans import insights
from branchmart.plans.sales_sql import SALES_DETAIL_CTE
from branchmart.plans.stock_sql import CURRENT_STOCK_CTE
from conftest import duck_views


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_clients_within_five_percent(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    exact = dict(duck_views(base).sql("WITH " + SALES_DETAIL_CTE + """
        SELECT Sucursal, COUNT(DISTINCT Cliente) FROM detail WHERE Sucursal IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["Sucursal"]: r["clients"] for r in insights.approx_distinct_clients_by_branch(spark, base).collect()}
    assert set(got) == set(exact)
    for branch, n in exact.items():
        assert abs(got[branch] - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_line_value_quantiles_within_one_percent_of_rank(spark, request, dataset):
    import math

    base = request.getfixturevalue(dataset)
    con = duck_views(base)
    values = {}
    for branch, v in con.sql("WITH " + SALES_DETAIL_CTE + """
            SELECT Sucursal, CAST(Subtotal_Final AS DOUBLE) FROM detail
            WHERE Sucursal IS NOT NULL AND Subtotal_Final IS NOT NULL""").fetchall():
        values.setdefault(branch, []).append(v)
    got = insights.approx_line_value_quantiles(spark, base).collect()
    assert {r["Sucursal"] for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r["Sucursal"]])
        n = len(ordered)
        assert r["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == float(r[name])]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_articles_per_snapshot_within_bounds(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    exact = {(t, w, d): n for t, w, d, n in duck_views(base).sql("WITH " + CURRENT_STOCK_CTE + """,
        snaps AS (SELECT DISTINCT tenant, idDeposito AS fetch_deposito, snapshot_date FROM good_fetches)
        SELECT s.tenant, s.fetch_deposito, s.snapshot_date,
               COUNT(DISTINCT CASE WHEN c.cantBultos > 0 THEN c.idArticulo END)
        FROM snaps s LEFT JOIN current_stock c USING (tenant, fetch_deposito, snapshot_date)
        GROUP BY 1, 2, 3""").fetchall()}
    got = {(r["tenant"], r["fetch_deposito"], r["snapshot_date"]): r["articles"]
           for r in insights.approx_distinct_articles_per_warehouse(spark, base).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n)
