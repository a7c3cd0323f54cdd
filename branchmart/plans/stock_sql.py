"""SQL (DuckDB dialect) stating what the stock queries return.

The views are the landed tables under their own names.  These statements are
the executable specification the stock queries are tested against.
"""

# Records of the current snapshot: per (tenant, warehouse, day) the good
# fetch with the latest fetched_at, ties to the larger fetch_id.
CURRENT_STOCK_CTE = """
good_fetches AS (
  SELECT * FROM stock_payloads WHERE payload.dsStockFisicoApi.dsStock IS NOT NULL
),
winning_fetches AS (
  SELECT fetch_id FROM (
    SELECT fetch_id, row_number() OVER (
      PARTITION BY tenant, idDeposito, snapshot_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM good_fetches) WHERE rn = 1
),
current_stock AS (
  SELECT g.fetch_id, g.tenant, g.snapshot_date, g.idDeposito AS fetch_deposito,
         r.idDeposito, r.idArticulo, r.dsArticulo, r.cantBultos, r.cantUnidades
  FROM good_fetches g JOIN winning_fetches w ON g.fetch_id = w.fetch_id,
       unnest(g.payload.dsStockFisicoApi.dsStock) AS t(r)
)
"""


def enriched_stock_cte(tenant: str = "B", snapshot_date: str = "2025-05-30") -> str:
    """Current stock of one tenant and day with branch, category and brand, exclusions removed."""
    return CURRENT_STOCK_CTE + f""",
enriched AS (
  SELECT s.*, w.Sucursal, c.GENERICO, c.MARCA
  FROM (SELECT * FROM current_stock WHERE tenant = '{tenant}' AND snapshot_date = DATE '{snapshot_date}') s
  LEFT JOIN (SELECT Deposito, Sucursal FROM warehouses WHERE tenant = '{tenant}') w
    ON s.idDeposito IS NOT DISTINCT FROM w.Deposito
  LEFT JOIN (SELECT CODIGO, GENERICO, MARCA FROM article_categories WHERE tenant = '{tenant}') c
    ON s.idArticulo IS NOT DISTINCT FROM c.CODIGO
  WHERE NOT EXISTS (SELECT 1 FROM excluded_articles x
                    WHERE x.tenant = '{tenant}' AND x.CODIGO IS NOT DISTINCT FROM s.idArticulo)
),
surviving AS (
  SELECT * FROM enriched
  WHERE idArticulo IS NOT NULL AND dsArticulo IS NOT NULL AND GENERICO IS NOT NULL
    AND MARCA IS NOT NULL AND Sucursal IS NOT NULL
)
"""


STOCK_REPORT_CELLS_SQL = "WITH " + enriched_stock_cte() + """
SELECT idArticulo, dsArticulo, GENERICO, MARCA, Sucursal,
       CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM surviving GROUP BY idArticulo, dsArticulo, GENERICO, MARCA, Sucursal
"""

MULTI_TENANT_STOCK_CELLS_SQL = "WITH " + CURRENT_STOCK_CTE + """,
enriched AS (
  SELECT s.*, w.Sucursal, c.GENERICO, c.MARCA
  FROM (SELECT * FROM current_stock WHERE snapshot_date = DATE '2025-05-30') s
  LEFT JOIN warehouses w ON s.tenant = w.tenant AND s.idDeposito IS NOT DISTINCT FROM w.Deposito
  LEFT JOIN article_categories c ON s.tenant = c.tenant AND s.idArticulo IS NOT DISTINCT FROM c.CODIGO
  WHERE NOT EXISTS (SELECT 1 FROM excluded_articles x
                    WHERE x.tenant = s.tenant AND x.CODIGO IS NOT DISTINCT FROM s.idArticulo)
)
SELECT tenant, idArticulo, dsArticulo, GENERICO, MARCA, Sucursal,
       CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM enriched
WHERE idArticulo IS NOT NULL AND dsArticulo IS NOT NULL AND GENERICO IS NOT NULL
  AND MARCA IS NOT NULL AND Sucursal IS NOT NULL
GROUP BY tenant, idArticulo, dsArticulo, GENERICO, MARCA, Sucursal
"""

SORTED_STOCK_BY_BRANCH_SQL = "WITH " + enriched_stock_cte() + """
SELECT idDeposito, idArticulo, Sucursal, cantBultos,
       CAST(dense_rank() OVER (ORDER BY Sucursal ASC NULLS LAST) AS INTEGER) AS branch_order
FROM enriched
"""

FIRST_REPORT_CELLS_SQL = "WITH " + enriched_stock_cte() + """
SELECT idArticulo, dsArticulo, GENERICO, MARCA, Sucursal,
       CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM surviving GROUP BY idArticulo, dsArticulo, GENERICO, MARCA, Sucursal
ORDER BY idArticulo, dsArticulo COLLATE "C", GENERICO COLLATE "C", MARCA COLLATE "C", Sucursal COLLATE "C"
LIMIT 5
"""

UNMAPPED_STOCK_ROWS_SQL = "WITH " + enriched_stock_cte() + """,
reasons AS (
  SELECT CASE WHEN idArticulo IS NULL OR dsArticulo IS NULL THEN 'null_article'
              WHEN Sucursal IS NULL THEN 'no_branch'
              WHEN GENERICO IS NULL OR MARCA IS NULL THEN 'no_category' END AS reason,
         cantBultos
  FROM enriched
)
SELECT reason, COUNT(*) AS rows, CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""

STOCK_BY_CATEGORY_BRAND_SQL = "WITH " + enriched_stock_cte() + """
SELECT GENERICO, MARCA, CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM surviving GROUP BY ROLLUP (GENERICO, MARCA)
"""

STOCK_UNITS_BY_BRANCH_SQL = "WITH " + enriched_stock_cte() + """
SELECT idArticulo, Sucursal, CAST(SUM(COALESCE(cantUnidades, 0)) AS DECIMAL(28,4)) AS cantUnidades
FROM surviving GROUP BY idArticulo, Sucursal
"""

WAREHOUSE_SNAPSHOT_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT idDeposito, idArticulo, dsArticulo, cantBultos, cantUnidades
FROM current_stock WHERE tenant = 'B' AND fetch_deposito = 1 AND snapshot_date = DATE '2025-05-30'
"""

GOOD_FETCH_RECORDS_SQL = """
SELECT p.fetch_id, p.tenant, p.snapshot_date, r.idDeposito, r.idArticulo, r.dsArticulo,
       r.cantBultos, r.cantUnidades
FROM stock_payloads p, unnest(p.payload.dsStockFisicoApi.dsStock) AS t(r)
WHERE p.payload.dsStockFisicoApi.dsStock IS NOT NULL
"""

EXCLUDED_STOCK_ROWS_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT s.tenant, s.snapshot_date, s.idArticulo, COUNT(*) AS records,
       CAST(SUM(COALESCE(s.cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM current_stock s
WHERE EXISTS (SELECT 1 FROM excluded_articles x
              WHERE x.tenant = s.tenant AND x.CODIGO IS NOT DISTINCT FROM s.idArticulo)
GROUP BY s.tenant, s.snapshot_date, s.idArticulo
"""

ARTICLE_DESCRIPTION_CONFLICTS_SQL = "WITH " + CURRENT_STOCK_CTE + """,
described AS (
  SELECT DISTINCT tenant, idArticulo, dsArticulo FROM current_stock
  WHERE idArticulo IS NOT NULL AND dsArticulo IS NOT NULL
)
SELECT tenant, idArticulo, list_sort(list(dsArticulo COLLATE "C")) AS descriptions, COUNT(*) AS n
FROM described GROUP BY tenant, idArticulo HAVING COUNT(*) >= 2
"""

NEGATIVE_STOCK_POSITIONS_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT tenant, fetch_deposito, snapshot_date, idArticulo, dsArticulo, cantBultos
FROM current_stock WHERE cantBultos < 0
"""

STOCK_CHANGE_SQL = "WITH " + CURRENT_STOCK_CTE + """,
days AS (
  SELECT DISTINCT tenant, fetch_deposito FROM (
    SELECT tenant, idDeposito AS fetch_deposito, snapshot_date FROM stock_payloads
    WHERE payload.dsStockFisicoApi.dsStock IS NOT NULL
      AND snapshot_date IN (DATE '2025-05-29', DATE '2025-05-30'))
  GROUP BY tenant, fetch_deposito HAVING COUNT(DISTINCT snapshot_date) = 2
)
SELECT s.tenant, s.fetch_deposito, s.idArticulo,
       CAST(SUM(CASE WHEN snapshot_date = DATE '2025-05-29' THEN COALESCE(cantBultos, 0) ELSE 0 END) AS DECIMAL(28,4)) AS cases_before,
       CAST(SUM(CASE WHEN snapshot_date = DATE '2025-05-30' THEN COALESCE(cantBultos, 0) ELSE 0 END) AS DECIMAL(28,4)) AS cases_after,
       CAST(SUM(CASE WHEN snapshot_date = DATE '2025-05-30' THEN COALESCE(cantBultos, 0) ELSE 0 END)
          - SUM(CASE WHEN snapshot_date = DATE '2025-05-29' THEN COALESCE(cantBultos, 0) ELSE 0 END) AS DECIMAL(29,4)) AS change
FROM current_stock s JOIN days d ON s.tenant = d.tenant AND s.fetch_deposito = d.fetch_deposito
WHERE s.snapshot_date IN (DATE '2025-05-29', DATE '2025-05-30') AND s.idArticulo IS NOT NULL
GROUP BY s.tenant, s.fetch_deposito, s.idArticulo
"""

STOCK_HISTORY_BY_BRANCH_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT s.tenant, s.snapshot_date, w.Sucursal, COUNT(DISTINCT s.fetch_deposito) AS warehouses,
       CAST(SUM(COALESCE(s.cantBultos, 0)) AS DECIMAL(28,4)) AS cantBultos
FROM current_stock s
LEFT JOIN warehouses w ON s.tenant = w.tenant AND s.idDeposito IS NOT DISTINCT FROM w.Deposito
GROUP BY s.tenant, s.snapshot_date, w.Sucursal
"""

SNAPSHOT_COVERAGE_SQL = """
SELECT tenant, idDeposito, snapshot_date, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE http_status <> 200 OR http_status IS NULL
                        OR payload.dsStockFisicoApi.dsStock IS NULL) AS failed,
       COUNT(*) FILTER (WHERE payload.dsStockFisicoApi.dsStock IS NOT NULL
                        AND len(payload.dsStockFisicoApi.dsStock) = 0) AS empty,
       bool_or(payload.dsStockFisicoApi.dsStock IS NOT NULL) AS has_snapshot,
       MAX(fetched_at) FILTER (WHERE payload.dsStockFisicoApi.dsStock IS NOT NULL) AS latest_good_at
FROM stock_payloads GROUP BY tenant, idDeposito, snapshot_date
"""

MISSING_SNAPSHOTS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_date
              FROM generate_series(DATE '2025-05-24', DATE '2025-05-30', INTERVAL 1 DAY) t(d)),
     wh AS (SELECT DISTINCT tenant, Deposito FROM warehouses WHERE Deposito IS NOT NULL)
SELECT wh.tenant, wh.Deposito, days.snapshot_date
FROM wh CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM stock_payloads p
                  WHERE p.tenant = wh.tenant AND p.idDeposito = wh.Deposito
                    AND p.snapshot_date = days.snapshot_date
                    AND p.payload.dsStockFisicoApi.dsStock IS NOT NULL)
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT tenant, 'warehouses' AS dimension, Deposito AS key_value, COUNT(*) AS copies
FROM warehouses GROUP BY tenant, Deposito HAVING COUNT(*) > 1
UNION ALL
SELECT tenant, 'article_categories', CODIGO, COUNT(*) FROM article_categories
GROUP BY tenant, CODIGO HAVING COUNT(*) > 1
UNION ALL
SELECT tenant, 'excluded_articles', CODIGO, COUNT(*) FROM excluded_articles
GROUP BY tenant, CODIGO HAVING COUNT(*) > 1
"""

CASE_COLLISIONS_SQL = """
WITH labels AS (SELECT DISTINCT tenant, Sucursal FROM warehouses WHERE Sucursal IS NOT NULL)
SELECT tenant, lower(Sucursal) AS folded, list_sort(list(Sucursal COLLATE "C")) AS labels
FROM labels GROUP BY tenant, lower(Sucursal) HAVING COUNT(*) >= 2
"""

WAREHOUSE_STOCK_SUMMARY_SQL = "WITH " + CURRENT_STOCK_CTE + """,
snapshots AS (
  SELECT g.tenant, g.idDeposito AS fetch_deposito, g.snapshot_date, g.fetch_id
  FROM good_fetches g JOIN winning_fetches w ON g.fetch_id = w.fetch_id
),
figures AS (
  SELECT fetch_id, COUNT(*) AS records, COUNT(DISTINCT idArticulo) AS articles,
         SUM(COALESCE(cantBultos, 0)) AS cantBultos, SUM(COALESCE(cantUnidades, 0)) AS cantUnidades,
         COUNT(*) FILTER (WHERE cantBultos < 0) AS negative_records,
         COUNT(*) FILTER (WHERE idArticulo IS NULL) AS records_without_article
  FROM current_stock GROUP BY fetch_id
)
SELECT s.tenant, s.fetch_deposito, s.snapshot_date, s.fetch_id, COALESCE(f.records, 0) AS records,
       COALESCE(f.articles, 0) AS articles, CAST(COALESCE(f.cantBultos, 0) AS DECIMAL(28,4)) AS cantBultos,
       CAST(COALESCE(f.cantUnidades, 0) AS DECIMAL(28,4)) AS cantUnidades,
       COALESCE(f.negative_records, 0) AS negative_records,
       COALESCE(f.records_without_article, 0) AS records_without_article
FROM snapshots s LEFT JOIN figures f ON s.fetch_id = f.fetch_id
"""
