"""Stock operators: enrichment with dimensions, exclusions, the stock matrix.

Joins match NULL with NULL (``eqNullSafe``), as the warehouse and category
files are matched in the business process, and every matching dimension row
counts, so a key listed twice multiplies stock (see the key checks in
``operators.checks``).  Dimension tables are narrowed to their join key and
the columns the report needs before the join; AQE broadcasts them once their
real size is known and falls back to a sort-merge join beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REPORT_KEYS = ["idArticulo", "dsArticulo", "GENERICO", "MARCA"]
CELL_KEYS = REPORT_KEYS + ["Sucursal"]


def tenant_dimension(dim: DataFrame, tenant: str, key: str, alias: str, keep: list[str]) -> DataFrame:
    """One tenant's rows of a dimension file, key renamed and columns narrowed."""
    return (dim.where(F.col("tenant") == tenant)
            .select(F.col(key).alias(alias), *keep))


def join_warehouses(stock: DataFrame, warehouses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left join adding the warehouse columns (``Sucursal`` at least) by record warehouse.

    ``warehouses`` carries ``wh_key`` (the renamed ``Deposito``) and, when the
    stock spans tenants, ``wh_tenant``.
    """
    keep = keep or ["Sucursal"]
    cond = stock["idDeposito"].eqNullSafe(warehouses["wh_key"])
    if "wh_tenant" in warehouses.columns:
        cond = cond & (stock["tenant"] == warehouses["wh_tenant"])
    return stock.join(warehouses, cond, "left").select(stock["*"], *[warehouses[c] for c in keep])


def anti_join_exclusions(stock: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop every record whose article is on the exclusion list, NULL matching NULL.

    Being listed is enough: the free-text ``SIRVE`` flag is not consulted.
    """
    cond = stock["idArticulo"].eqNullSafe(exclusions["ex_key"])
    if "ex_tenant" in exclusions.columns:
        cond = cond & (stock["tenant"] == exclusions["ex_tenant"])
    return stock.join(exclusions, cond, "left_anti")


def semi_join_exclusions(stock: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Keep only the records the exclusion list would remove."""
    cond = stock["idArticulo"].eqNullSafe(exclusions["ex_key"])
    if "ex_tenant" in exclusions.columns:
        cond = cond & (stock["tenant"] == exclusions["ex_tenant"])
    return stock.join(exclusions, cond, "left_semi")


def join_categories(stock: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join adding ``GENERICO`` and ``MARCA`` by article code."""
    cond = stock["idArticulo"].eqNullSafe(categories["cat_key"])
    if "cat_tenant" in categories.columns:
        cond = cond & (stock["tenant"] == categories["cat_tenant"])
    return stock.join(categories, cond, "left").select(stock["*"], categories["GENERICO"], categories["MARCA"])


def enrich_stock(stock: DataFrame, warehouses: DataFrame, exclusions: DataFrame,
                 categories: DataFrame, tenant: str | None,
                 warehouse_key: str = "Deposito", exclusion_key: str = "CODIGO",
                 category_key: str = "CODIGO") -> DataFrame:
    """Current stock with branch, category and brand, excluded articles removed.

    With ``tenant`` given, each dimension is first cut to that tenant; with
    ``tenant=None`` the joins also match on tenant, so several tenants run
    in one plan without ever mixing ids.  The exclusion runs first: it only
    removes rows and so shrinks both joins.
    """
    if tenant is not None:
        wh = tenant_dimension(warehouses, tenant, warehouse_key, "wh_key", ["Sucursal"])
        ex = tenant_dimension(exclusions, tenant, exclusion_key, "ex_key", [])
        cat = tenant_dimension(categories, tenant, category_key, "cat_key", ["GENERICO", "MARCA"])
    else:
        wh = warehouses.select(F.col("tenant").alias("wh_tenant"), F.col(warehouse_key).alias("wh_key"), "Sucursal")
        ex = exclusions.select(F.col("tenant").alias("ex_tenant"), F.col(exclusion_key).alias("ex_key"))
        cat = categories.select(F.col("tenant").alias("cat_tenant"), F.col(category_key).alias("cat_key"),
                                "GENERICO", "MARCA")
    kept = anti_join_exclusions(stock, ex)
    return join_categories(join_warehouses(kept, wh), cat)


def all_keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def surviving_rows(enriched: DataFrame) -> DataFrame:
    """Rows that reach the matrix: every article key and the branch label present.

    With these filters Catalyst turns both left joins into inner joins.
    """
    return enriched.where(all_keys_present(CELL_KEYS))


def sum_or_zero(column: str, alias: str | None = None) -> Column:
    """Sum treating NULL as 0, so a group of only NULLs gives 0 rather than NULL."""
    return F.sum(F.coalesce(F.col(column), F.lit(0).cast("decimal(18,4)"))).alias(alias or column)


def stock_cells(enriched: DataFrame, by_tenant: bool = False, value: str = "cantBultos") -> DataFrame:
    """Non-empty cells of the article-by-branch matrix: cases summed per cell.

    Warehouses of one branch add up.  The aggregate is partial before the
    shuffle, so the exchange carries one row per cell and map task.
    """
    keys = (["tenant"] if by_tenant else []) + CELL_KEYS
    return surviving_rows(enriched).groupBy(*keys).agg(sum_or_zero(value))


def branch_order(enriched: DataFrame) -> DataFrame:
    """Enriched rows with ``branch_order``: dense rank of the branch label, NULL last.

    The label ranks are computed on the distinct labels only (a handful of
    rows) and joined back, so no window spans the stock rows themselves.
    """
    labels = enriched.select("Sucursal").distinct()
    ranked = labels.select(
        "Sucursal",
        F.dense_rank().over(Window.orderBy(F.col("Sucursal").asc_nulls_last())).cast("int").alias("branch_order"))
    return enriched.join(ranked, enriched["Sucursal"].eqNullSafe(ranked["Sucursal"]), "left").select(
        enriched["*"], ranked["branch_order"])


def sort_by_branch(enriched: DataFrame) -> DataFrame:
    """Enriched rows sorted by branch label, missing labels last."""
    return enriched.orderBy(F.col("Sucursal").asc_nulls_last(), "idDeposito", "idArticulo")


def loss_reason() -> Column:
    """Why a row is left out of the matrix: the first missing field, or NULL."""
    return (F.when(F.col("idArticulo").isNull() | F.col("dsArticulo").isNull(), F.lit("null_article"))
            .when(F.col("Sucursal").isNull(), F.lit("no_branch"))
            .when(F.col("GENERICO").isNull() | F.col("MARCA").isNull(), F.lit("no_category")))


def unmapped_rows(enriched: DataFrame) -> DataFrame:
    """Rows and cases the matrix loses, per reason."""
    return (enriched.withColumn("reason", loss_reason())
            .where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), sum_or_zero("cantBultos")))


def category_brand_rollup(enriched: DataFrame) -> DataFrame:
    """Cases by category and brand with category subtotals and a grand total.

    ``rollup`` expands each row into three grouping sets before the partial
    aggregate, so the shuffle still carries one row per group and map task.
    Surviving rows never have NULL category or brand, so NULL marks a subtotal.
    """
    return (surviving_rows(enriched)
            .rollup("GENERICO", "MARCA")
            .agg(sum_or_zero("cantBultos")))


def check_label_collisions(labels: list[str]) -> None:
    """Fail when two branch labels differ only by letter case (they would clash as columns)."""
    folded: dict[str, list[str]] = {}
    for label in labels:
        folded.setdefault(label.lower(), []).append(label)
    clashes = [sorted(v) for v in folded.values() if len(v) > 1]
    if clashes:
        raise ValueError("branch labels differ only by case: " + "; ".join(", ".join(c) for c in clashes))


def branch_labels(cells: DataFrame, label: str = "Sucursal") -> list[str]:
    """Sorted distinct branch labels of the cells: one small column, bounded by the branch count."""
    labels = [r[0] for r in cells.select(label).distinct().collect()]
    labels.sort()
    check_label_collisions(labels)
    return labels


def pivot_matrix(cells: DataFrame, labels: list[str] | None = None, keys: list[str] | None = None,
                 label: str = "Sucursal", value: str = "cantBultos") -> DataFrame:
    """Wide matrix: one row per article, one column per branch label.

    Without ``labels`` they are discovered from the cells (one extra job) and
    checked for case clashes.  A cell with no stock rows stays NULL; a cell of
    only NULL quantities is 0 already in ``cells``.  The pivot runs over the
    aggregated cells, so it is a second, small aggregate.
    """
    keys = keys or REPORT_KEYS
    if labels is None:
        labels = branch_labels(cells, label)
    else:
        check_label_collisions(list(labels))
    return cells.groupBy(*keys).pivot(label, list(labels)).agg(F.first(value)).orderBy(*keys)
