"""SQL (DuckDB dialect) stating what the single-step queries return."""

from branchmart.columns import typed_columns
from branchmart.plans.sales_sql import LATEST_DOCUMENT_DATE_SQL, MONTH_TO_DATE_CASES_SQL, REPORT_DETAIL_CTE
from branchmart.plans.stock_sql import CURRENT_STOCK_CTE

_DAY_STOCK = "WITH " + CURRENT_STOCK_CTE + """,
day_stock AS (SELECT * FROM current_stock WHERE tenant = 'B' AND snapshot_date = DATE '2025-05-30')
"""

WAREHOUSE_JOIN_SQL = _DAY_STOCK + """
SELECT s.fetch_id, s.idDeposito, s.idArticulo, s.cantBultos, w.Sucursal, w.Descripcion_Deposito
FROM day_stock s LEFT JOIN (SELECT * FROM warehouses WHERE tenant = 'B') w
  ON s.idDeposito IS NOT DISTINCT FROM w.Deposito
"""

EXCLUSION_ANTI_JOIN_SQL = _DAY_STOCK + """
SELECT fetch_id, idDeposito, idArticulo, cantBultos FROM day_stock s
WHERE NOT EXISTS (SELECT 1 FROM excluded_articles x
                  WHERE x.tenant = 'B' AND x.CODIGO IS NOT DISTINCT FROM s.idArticulo)
"""

CATEGORY_JOIN_SQL = _DAY_STOCK + """
SELECT s.fetch_id, s.idDeposito, s.idArticulo, s.cantBultos, c.GENERICO, c.MARCA
FROM day_stock s LEFT JOIN (SELECT * FROM article_categories WHERE tenant = 'B') c
  ON s.idArticulo IS NOT DISTINCT FROM c.CODIGO
"""

CURRENT_SNAPSHOTS_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT tenant, snapshot_date, fetch_deposito, fetch_id, idDeposito, idArticulo, dsArticulo, cantBultos, cantUnidades
FROM current_stock
"""

KEPT_COLUMNS_SQL = "WITH " + REPORT_DETAIL_CTE + f"""
SELECT line_id, {", ".join(typed_columns("58"))} FROM report_detail
"""

DATE_RANGE_SQL = """
SELECT line_id, Fecha_Comprobante FROM sales_lines
WHERE Fecha_Comprobante BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'
"""

BRANCH_FILTER_SQL = """
SELECT line_id, Sucursal FROM sales_lines WHERE Sucursal IN (1, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 15, 16)
"""

DOCUMENT_TYPE_FILTER_SQL = """
SELECT line_id, Comprobante FROM sales_lines WHERE Comprobante IN ('FCVTA', 'DVVTA')
"""

COMPANY_FILTER_SQL = """
SELECT line_id, Empresa FROM sales_lines WHERE Empresa = 1
"""

SUMMARY_CSV_SQL = MONTH_TO_DATE_CASES_SQL

MARKER_SQL = LATEST_DOCUMENT_DATE_SQL

ARCHIVE_SQL = """
SELECT file_id, file_name, report, date_to, branch, CAST(octet_length(content) AS BIGINT) AS bytes
FROM export_files WHERE http_status = 200 AND content IS NOT NULL
"""
