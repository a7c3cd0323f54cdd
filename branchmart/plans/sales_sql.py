"""SQL (DuckDB dialect) stating what the sales queries return.

The views are the landed tables under their own names.
"""

from branchmart.columns import EXPORT_TYPED

# The sales detail: lines of the newest cut per report and branch, dated
# inside that export's window, company 1, invoices and returns.
SALES_DETAIL_CTE = r"""
sales_with_cut AS (
  SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines
),
newest_cut AS (
  SELECT report_branch, max(date_to) AS date_to FROM sales_with_cut GROUP BY report_branch
),
cut_lines AS (
  SELECT s.* FROM sales_with_cut s JOIN newest_cut n USING (report_branch, date_to)
),
windowed AS (
  SELECT * FROM cut_lines WHERE Fecha_Comprobante BETWEEN date_from AND date_to
),
detail AS (
  SELECT * FROM windowed WHERE Empresa = 1 AND Comprobante IN ('FCVTA', 'DVVTA')
)
"""

# Detail of the month-to-date report run: its newest export per branch.
REPORT_DETAIL_CTE = r"""
report_lines AS (
  SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch,
         CAST(regexp_extract(export_file, '-(\d+)-\d{4}-\d{2}-\d{2}\.xls$', 1) AS BIGINT) AS export_branch
  FROM sales_lines
  WHERE regexp_extract(export_file, '^(.*)-\d+-\d{4}-\d{2}-\d{2}\.xls$', 1) = 'ventas_hasta_hoy'
),
report_cut AS (
  SELECT report_branch, max(date_to) AS date_to FROM report_lines GROUP BY report_branch
),
report_detail AS (
  SELECT r.* FROM report_lines r JOIN report_cut c USING (report_branch, date_to)
  WHERE Fecha_Comprobante BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'
    AND export_branch IN (1, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 15, 16)
    AND Empresa = 1 AND Comprobante IN ('FCVTA', 'DVVTA')
)
"""

MONTH_TO_DATE_CASES_SQL = "WITH " + REPORT_DETAIL_CTE + """
SELECT Sucursal, Codigo_de_Articulo, CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS Bultos_Total
FROM report_detail WHERE Sucursal IS NOT NULL AND Codigo_de_Articulo IS NOT NULL
GROUP BY Sucursal, Codigo_de_Articulo
"""

LATEST_DOCUMENT_DATE_SQL = "WITH " + REPORT_DETAIL_CTE + """
SELECT MAX(Fecha_Comprobante) AS latest_document_date FROM report_detail
"""

MONTHLY_BACKFILL_TOTALS_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT CAST(date_trunc('month', Fecha_Comprobante) AS DATE) AS month, Sucursal, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos_total,
       CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS subtotal_final
FROM windowed GROUP BY 1, 2
"""

DOCUMENT_IDENTITY_LINES_SQL = """
SELECT line_id, Letra, Serie_Punto_de_venta, Numero FROM sales_lines
WHERE Letra = 'A' AND Numero BETWEEN 1 AND 50000
"""

SALES_GROUPINGS_SQL = """
SELECT s.line_id, s.Codigo_de_Articulo, c.GENERICO AS category_generico, c.MARCA AS category_marca
FROM sales_lines s
LEFT JOIN (SELECT * FROM article_categories WHERE tenant = 'B') c
  ON s.Codigo_de_Articulo IS NOT DISTINCT FROM c.CODIGO
"""

DOCUMENT_TYPE_MIX_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal, Empresa, Comprobante, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos,
       CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS subtotal_final
FROM windowed GROUP BY 1, 2, 3
"""

DAILY_SALES_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal, Fecha_Comprobante, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos,
       CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS subtotal_final
FROM detail WHERE Sucursal IS NOT NULL AND Fecha_Comprobante IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_BRAND_SALES_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Descripcion_GENERICO, Descripcion_MARCA,
       CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos,
       CAST(SUM(COALESCE(Subtotal_Neto, 0)) AS DECIMAL(28,4)) AS subtotal_neto
FROM detail GROUP BY 1, 2
"""

RETURNS_RATIO_SQL = "WITH " + SALES_DETAIL_CTE + """,
t AS (
  SELECT Sucursal, Codigo_de_Articulo,
         CAST(SUM(CASE WHEN Comprobante = 'FCVTA' THEN COALESCE(Bultos_Total, 0) ELSE 0 END) AS DECIMAL(28,4)) AS sold,
         CAST(SUM(CASE WHEN Comprobante = 'DVVTA' THEN abs(COALESCE(Bultos_Total, 0)) ELSE 0 END) AS DECIMAL(28,4)) AS returned
  FROM detail WHERE Sucursal IS NOT NULL AND Codigo_de_Articulo IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN sold > 0 THEN CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS ratio FROM t
"""

TOP_ARTICLES_SQL = "WITH " + SALES_DETAIL_CTE + """,
t AS (
  SELECT Sucursal, Codigo_de_Articulo, CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos
  FROM detail WHERE Sucursal IS NOT NULL AND Codigo_de_Articulo IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Sucursal ORDER BY bultos DESC, Codigo_de_Articulo) AS INTEGER) AS rank
  FROM t
)
SELECT Sucursal, rank, Codigo_de_Articulo, bultos FROM r WHERE rank <= 10
"""

BRANCH_RANKING_SQL = "WITH " + SALES_DETAIL_CTE + """,
t AS (
  SELECT Sucursal, CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS amount
  FROM detail WHERE Sucursal IS NOT NULL GROUP BY 1
)
SELECT Sucursal, amount, CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rank,
       CASE WHEN SUM(amount) OVER () <> 0 THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER () AS DOUBLE) END AS share
FROM t
"""

SELLER_PERFORMANCE_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Vendedor,
       COUNT(DISTINCT CASE WHEN Comprobante IS NOT NULL AND Letra IS NOT NULL AND Serie_Punto_de_venta IS NOT NULL
                                AND Numero IS NOT NULL THEN (Comprobante, Letra, Serie_Punto_de_venta, Numero) END) AS documents,
       COUNT(DISTINCT Cliente) AS clients, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Subtotal_Neto, 0)) AS DECIMAL(28,4)) AS subtotal_neto
FROM detail GROUP BY 1
"""

CLIENT_SUMMARY_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Cliente, MIN(Fecha_Comprobante) AS first_date, MAX(Fecha_Comprobante) AS last_date,
       COUNT(DISTINCT CASE WHEN Comprobante IS NOT NULL AND Letra IS NOT NULL AND Serie_Punto_de_venta IS NOT NULL
                                AND Numero IS NOT NULL THEN (Comprobante, Letra, Serie_Punto_de_venta, Numero) END) AS documents,
       CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS subtotal_final
FROM detail WHERE Cliente IS NOT NULL GROUP BY 1
"""

DOCUMENT_TOTALS_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Comprobante, Letra, Serie_Punto_de_venta, Numero, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos,
       CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS subtotal_final,
       MIN(Fecha_Comprobante) AS document_date
FROM detail
WHERE Comprobante IS NOT NULL AND Letra IS NOT NULL AND Serie_Punto_de_venta IS NOT NULL AND Numero IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

MONTH_OVER_MONTH_SQL = "WITH " + SALES_DETAIL_CTE + """,
m AS (
  SELECT Sucursal, CAST(date_trunc('month', Fecha_Comprobante) AS DATE) AS month,
         CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS amount
  FROM detail WHERE Sucursal IS NOT NULL AND Fecha_Comprobante IS NOT NULL GROUP BY 1, 2
)
SELECT a.Sucursal, a.month, a.amount, p.amount AS previous,
       CASE WHEN p.amount IS NOT NULL AND p.amount <> 0
            THEN CAST((a.amount - p.amount) AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS change
FROM m a LEFT JOIN m p ON a.Sucursal = p.Sucursal AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

RUNNING_SALES_SQL = "WITH " + SALES_DETAIL_CTE + """,
d AS (
  SELECT Sucursal, Fecha_Comprobante, CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos
  FROM detail WHERE Sucursal IS NOT NULL AND Fecha_Comprobante IS NOT NULL GROUP BY 1, 2
)
SELECT Sucursal, Fecha_Comprobante, bultos,
       CAST(SUM(bultos) OVER (PARTITION BY Sucursal, date_trunc('month', Fecha_Comprobante)
                              ORDER BY Fecha_Comprobante) AS DECIMAL(28,4)) AS month_to_date
FROM d
"""

ABC_CLASSES_SQL = "WITH " + SALES_DETAIL_CTE + """,
a AS (
  SELECT Codigo_de_Articulo, CAST(SUM(COALESCE(Subtotal_Final, 0)) AS DECIMAL(28,4)) AS amount
  FROM detail WHERE Codigo_de_Articulo IS NOT NULL GROUP BY 1
),
c AS (
  SELECT *, SUM(GREATEST(amount, 0)) OVER (ORDER BY amount DESC, Codigo_de_Articulo
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
         SUM(GREATEST(amount, 0)) OVER () AS all_pos
  FROM a
),
s AS (SELECT *, CASE WHEN all_pos > 0 THEN CAST(cum_pos AS DOUBLE) / CAST(all_pos AS DOUBLE) END AS cum_share FROM c)
SELECT Codigo_de_Articulo, amount, cum_share,
       CASE WHEN amount > 0 AND cum_share <= 0.80 THEN 'A' WHEN amount > 0 AND cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM s
"""

DISCOUNT_SUMMARY_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal, Bonificacion_pct, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Subtotal_Bruto, 0)) AS DECIMAL(28,4)) AS subtotal_bruto,
       CAST(SUM(COALESCE(Subtotal_Bonificado, 0)) AS DECIMAL(28,4)) AS subtotal_bonificado
FROM detail GROUP BY 1, 2
"""

TAX_TOTALS_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal,
       CAST(SUM(COALESCE(I_V_A_21_pct, 0)) AS DECIMAL(28,4)) AS I_V_A_21_pct,
       CAST(SUM(COALESCE(I_V_A_27_pct, 0)) AS DECIMAL(28,4)) AS I_V_A_27_pct,
       CAST(SUM(COALESCE(I_V_A_10_5_pct, 0)) AS DECIMAL(28,4)) AS I_V_A_10_5_pct,
       CAST(SUM(COALESCE(Percepcion_3337, 0)) AS DECIMAL(28,4)) AS Percepcion_3337,
       CAST(SUM(COALESCE(Percepcion_5329, 0)) AS DECIMAL(28,4)) AS Percepcion_5329,
       CAST(SUM(COALESCE(Percepcion_212, 0)) AS DECIMAL(28,4)) AS Percepcion_212,
       CAST(SUM(COALESCE(I_I_B_B_SALTA, 0)) AS DECIMAL(28,4)) AS I_I_B_B_SALTA,
       CAST(SUM(COALESCE(Impuestos_Internos, 0)) AS DECIMAL(28,4)) AS Impuestos_Internos
FROM detail GROUP BY 1
"""

NEW_VS_RETURNING_SQL = "WITH " + SALES_DETAIL_CTE + """,
d AS (SELECT Cliente, CAST(date_trunc('month', Fecha_Comprobante) AS DATE) AS month
      FROM detail WHERE Fecha_Comprobante IS NOT NULL),
f AS (SELECT Cliente, MIN(month) AS first_month FROM d WHERE Cliente IS NOT NULL GROUP BY 1),
cm AS (SELECT DISTINCT d.Cliente, d.month, f.first_month FROM d JOIN f USING (Cliente))
SELECT m.month,
       COUNT(cm.Cliente) FILTER (WHERE cm.month = cm.first_month) AS new_clients,
       COUNT(cm.Cliente) FILTER (WHERE cm.month > cm.first_month) AS returning_clients
FROM (SELECT DISTINCT month FROM d) m LEFT JOIN cm ON cm.month = m.month
GROUP BY m.month
"""

PRICE_CHANGE_SQL = "WITH " + SALES_DETAIL_CTE + """,
p AS (
  SELECT Codigo_de_Articulo,
         AVG(Precio_Unitario_Bruto) FILTER (WHERE date_trunc('month', Fecha_Comprobante) = DATE '2025-04-01') AS april_avg,
         AVG(Precio_Unitario_Bruto) FILTER (WHERE date_trunc('month', Fecha_Comprobante) = DATE '2025-05-01') AS may_avg
  FROM detail WHERE Codigo_de_Articulo IS NOT NULL GROUP BY 1
)
SELECT Codigo_de_Articulo, CAST(april_avg AS DOUBLE) AS april_avg, CAST(may_avg AS DOUBLE) AS may_avg,
       CASE WHEN april_avg <> 0 THEN CAST(may_avg AS DOUBLE) / CAST(april_avg AS DOUBLE) - 1 END AS change
FROM p WHERE april_avg IS NOT NULL AND may_avg IS NOT NULL
"""

ORDER_LAG_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal, CAST(Fecha_Comprobante - Fecha_pedido AS INTEGER) AS lag_days, COUNT(*) AS lines
FROM detail WHERE Sucursal IS NOT NULL AND Fecha_pedido IS NOT NULL AND Fecha_Comprobante IS NOT NULL
GROUP BY 1, 2
"""

SUPERVISOR_ROLLUP_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT CASE GROUPING(Supervisor, Vendedor) WHEN 0 THEN 'seller' WHEN 1 THEN 'supervisor' ELSE 'total' END AS level,
       Supervisor, Vendedor, CAST(SUM(COALESCE(Subtotal_Neto, 0)) AS DECIMAL(28,4)) AS subtotal_neto
FROM detail GROUP BY ROLLUP (Supervisor, Vendedor)
"""

ASSORTMENT_BREADTH_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal, Descripcion_GENERICO,
       COUNT(DISTINCT CASE WHEN Bultos_Total > 0 THEN Codigo_de_Articulo END) AS articles
FROM detail WHERE Sucursal IS NOT NULL GROUP BY 1, 2
"""

CLIENT_CONCENTRATION_SQL = "WITH " + SALES_DETAIL_CTE + """,
c AS (
  SELECT Sucursal, Cliente, SUM(COALESCE(Subtotal_Final, 0)) AS amount
  FROM detail WHERE Sucursal IS NOT NULL AND Cliente IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY Sucursal ORDER BY amount DESC, Cliente) AS pos FROM c),
t AS (
  SELECT Sucursal, COUNT(*) AS clients,
         CAST(SUM(amount) FILTER (WHERE pos <= 10) AS DECIMAL(28,4)) AS top10_amount,
         CAST(SUM(amount) AS DECIMAL(28,4)) AS total_amount
  FROM r GROUP BY 1
)
SELECT *, CASE WHEN total_amount <> 0 THEN CAST(top10_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS top10_share
FROM t
"""

EXCLUDED_ARTICLES_SOLD_SQL = "WITH " + SALES_DETAIL_CTE + """
SELECT Sucursal, Codigo_de_Articulo, COUNT(*) AS lines,
       CAST(SUM(COALESCE(Bultos_Total, 0)) AS DECIMAL(28,4)) AS bultos
FROM detail d
WHERE Codigo_de_Articulo IS NOT NULL
  AND EXISTS (SELECT 1 FROM excluded_articles x WHERE x.tenant = 'B' AND x.CODIGO = d.Codigo_de_Articulo)
GROUP BY 1, 2
"""

EXPORT_CUT_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines
),
e AS (SELECT report_branch, export_file, date_to, COUNT(*) AS n FROM l GROUP BY 1, 2, 3),
p AS (
  SELECT report_branch, date_to AS earlier_date_to, n AS earlier_lines,
         lead(export_file) OVER (PARTITION BY report_branch ORDER BY date_to) AS later_file,
         lead(date_to) OVER (PARTITION BY report_branch ORDER BY date_to) AS later_date_to
  FROM e
)
SELECT p.report_branch, p.earlier_date_to, p.later_date_to, p.earlier_lines,
       (SELECT COUNT(*) FROM l WHERE l.export_file = p.later_file AND l.Fecha_Comprobante <= p.earlier_date_to) AS later_lines,
       (SELECT COUNT(*) FROM l WHERE l.export_file = p.later_file AND l.Fecha_Comprobante <= p.earlier_date_to)
         - p.earlier_lines AS difference
FROM p WHERE p.later_file IS NOT NULL
"""

_LINE_CONTENT = ["export_file", "date_from", "date_to", "Empresa", "Comprobante"] + EXPORT_TYPED

DUPLICATE_LINES_SQL = f"""
SELECT export_file, MIN(line_id) AS first_line_id, COUNT(*) AS copies
FROM sales_lines GROUP BY {", ".join(_LINE_CONTENT)} HAVING COUNT(*) >= 2
"""

EXPORT_CURRENCY_SQL = r"""
WITH l AS (SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines),
e AS (
  SELECT report_branch, export_file, date_from, date_to, COUNT(*) AS lines,
         MAX(Fecha_Comprobante) AS latest_document_date
  FROM l GROUP BY 1, 2, 3, 4
),
r AS (SELECT *, row_number() OVER (PARTITION BY report_branch ORDER BY date_to DESC, export_file DESC) AS rn,
             COUNT(*) OVER (PARTITION BY report_branch) AS cuts FROM e)
SELECT report_branch, export_file AS newest_export, date_from, date_to, cuts, lines, latest_document_date
FROM r WHERE rn = 1
"""
