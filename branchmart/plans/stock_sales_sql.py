"""SQL (DuckDB dialect) for the queries that compare stock with sales."""

from branchmart.plans.sales_sql import SALES_DETAIL_CTE
from branchmart.plans.stock_sql import CURRENT_STOCK_CTE

_CASES_CTE = """,
cases AS (
  SELECT idArticulo, CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS cases
  FROM current_stock
  WHERE tenant = 'B' AND snapshot_date = DATE '2025-05-30' AND idArticulo IS NOT NULL
  GROUP BY idArticulo
)
"""

STOCK_VALUE_AT_COST_SQL = "WITH " + CURRENT_STOCK_CTE + _CASES_CTE + """,
priced AS (
  SELECT Codigo_de_Articulo, Precio_de_compra_Neto, row_number() OVER (
    PARTITION BY Codigo_de_Articulo ORDER BY Fecha_Comprobante DESC NULLS LAST, line_id DESC) AS rn
  FROM sales_lines WHERE Precio_de_compra_Neto IS NOT NULL AND Codigo_de_Articulo IS NOT NULL
)
SELECT c.idArticulo, c.cases, p.Precio_de_compra_Neto AS unit_cost,
       CAST(ROUND(CAST(c.cases AS DECIMAL(19,4)) * p.Precio_de_compra_Neto, 4) AS DECIMAL(38,4)) AS stock_value
FROM cases c LEFT JOIN (SELECT * FROM priced WHERE rn = 1) p ON p.Codigo_de_Articulo = c.idArticulo
"""

STOCK_COVER_DAYS_SQL = "WITH " + CURRENT_STOCK_CTE + "," + SALES_DETAIL_CTE + """,
held AS (
  SELECT fetch_deposito AS Deposito, idArticulo, CAST(SUM(COALESCE(cantBultos, 0)) AS DECIMAL(28,4)) AS stock
  FROM current_stock
  WHERE tenant = 'B' AND snapshot_date = DATE '2025-05-30' AND fetch_deposito IS NOT NULL AND idArticulo IS NOT NULL
  GROUP BY 1, 2
),
sold AS (
  SELECT Deposito, Codigo_de_Articulo AS idArticulo, SUM(COALESCE(Bultos_Total, 0)) AS sold
  FROM detail WHERE Fecha_Comprobante BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'
  GROUP BY 1, 2
)
SELECT h.Deposito, h.idArticulo, h.stock, CAST(COALESCE(s.sold, 0) AS DECIMAL(28,4)) AS sold,
       CASE WHEN s.sold > 0 THEN CAST(h.stock AS DOUBLE) / (CAST(s.sold AS DOUBLE) / 30.0) END AS cover_days
FROM held h LEFT JOIN sold s ON s.Deposito = h.Deposito AND s.idArticulo = h.idArticulo
"""

DEAD_STOCK_SQL = "WITH " + CURRENT_STOCK_CTE + _CASES_CTE + """
SELECT idArticulo, cases FROM cases c
WHERE cases > 0 AND NOT EXISTS (
  SELECT 1 FROM sales_lines s WHERE s.Codigo_de_Articulo = c.idArticulo
    AND s.Fecha_Comprobante BETWEEN DATE '2025-05-01' AND DATE '2025-05-30' AND s.Bultos_Total > 0)
"""

SOLD_NOT_STOCKED_SQL = "WITH " + CURRENT_STOCK_CTE + _CASES_CTE + "," + SALES_DETAIL_CTE + """,
sold AS (
  SELECT Codigo_de_Articulo, CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS sold
  FROM detail WHERE Codigo_de_Articulo IS NOT NULL
    AND Fecha_Comprobante BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'
  GROUP BY 1
)
SELECT s.Codigo_de_Articulo, s.sold FROM sold s LEFT JOIN cases c ON c.idArticulo = s.Codigo_de_Articulo
WHERE s.sold > 0 AND (c.cases IS NULL OR c.cases <= 0)
"""

STOCK_TRANSFERS_SQL = "WITH " + CURRENT_STOCK_CTE + "," + SALES_DETAIL_CTE + """,
figures AS (
  SELECT fetch_deposito AS Deposito, idArticulo, COALESCE(cantBultos, 0) AS stock, 0 AS sold
  FROM current_stock WHERE tenant = 'B' AND snapshot_date = DATE '2025-05-30'
  UNION ALL
  SELECT Deposito, Codigo_de_Articulo, 0, COALESCE(Bultos_Total, 0) FROM detail
  WHERE Fecha_Comprobante BETWEEN DATE '2025-05-01' AND DATE '2025-05-30' AND Deposito IN (
    SELECT idDeposito FROM good_fetches WHERE tenant = 'B' AND snapshot_date = DATE '2025-05-30')
),
balances AS (
  SELECT Deposito, idArticulo, SUM(stock) - GREATEST(SUM(sold), 0) AS balance
  FROM figures WHERE Deposito IS NOT NULL AND idArticulo IS NOT NULL GROUP BY 1, 2
),
ends AS (
  SELECT *, SUM(abs(balance)) OVER (
    PARTITION BY idArticulo, balance > 0 ORDER BY abs(balance) DESC, Deposito) AS upto
  FROM balances WHERE balance <> 0
)
SELECT g.idArticulo, g.Deposito AS from_deposito, t.Deposito AS to_deposito,
       CAST(LEAST(g.upto, t.upto) - GREATEST(g.upto - g.balance, t.upto + t.balance) AS DECIMAL(28,4)) AS cases
FROM ends g JOIN ends t ON g.idArticulo = t.idArticulo AND g.balance > 0 AND t.balance < 0
WHERE LEAST(g.upto, t.upto) > GREATEST(g.upto - g.balance, t.upto + t.balance)
"""

STOCK_MOVEMENTS_SQL = "WITH " + CURRENT_STOCK_CTE + "," + SALES_DETAIL_CTE + """,
pairs AS (
  SELECT Deposito, lag(snapshot_date) OVER (PARTITION BY Deposito ORDER BY snapshot_date) AS previous_date, snapshot_date
  FROM (SELECT DISTINCT idDeposito AS Deposito, snapshot_date FROM good_fetches WHERE tenant = 'B')
),
figures AS (
  SELECT p.*, idArticulo, cantBultos AS opening, 0 AS closing, 0 AS sold
  FROM pairs p JOIN current_stock s ON s.tenant = 'B' AND s.fetch_deposito = Deposito AND s.snapshot_date = previous_date
  UNION ALL
  SELECT p.*, idArticulo, 0, cantBultos, 0
  FROM pairs p JOIN current_stock s ON s.tenant = 'B' AND s.fetch_deposito = Deposito AND s.snapshot_date = p.snapshot_date
  WHERE previous_date IS NOT NULL
  UNION ALL
  SELECT p.*, Codigo_de_Articulo, 0, 0, Bultos_Total
  FROM pairs p JOIN detail d ON d.Deposito = p.Deposito AND Fecha_Comprobante > previous_date
   AND Fecha_Comprobante <= snapshot_date
),
sums AS (
  SELECT Deposito, idArticulo, previous_date, snapshot_date, SUM(COALESCE(opening, 0)) AS opening,
         SUM(COALESCE(closing, 0)) AS closing, SUM(COALESCE(sold, 0)) AS sold
  FROM figures WHERE idArticulo IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT Deposito, idArticulo, previous_date, snapshot_date, CAST(opening AS DECIMAL(28,4)) AS opening,
       CAST(closing AS DECIMAL(28,4)) AS closing, CAST(sold AS DECIMAL(28,4)) AS sold,
       CAST(closing - opening + sold AS DECIMAL(28,4)) AS unexplained
FROM sums
"""
