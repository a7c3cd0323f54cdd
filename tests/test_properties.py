"""Properties: totals are preserved, and results do not depend on row order or file split."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchmart.operators import stock as stock_ops
from branchmart.plans import sales, stock
from branchmart.sources.stock_payloads import current_stock
from builders import fetch, record
from conftest import TABLES
from helpers import bag


@pytest.fixture(scope="module")
def resplit(spark, sf001, tmp_path_factory):
    """The same tables, shuffled and written as many small files."""
    base = str(tmp_path_factory.mktemp("resplit"))
    for t in TABLES:
        df = spark.read.parquet(f"{sf001}/{t}.parquet")
        df.withColumn("__r", F.rand(7)).orderBy("__r").drop("__r").repartition(5) \
            .write.parquet(f"{base}/{t}.parquet")
    return base


@pytest.mark.parametrize("query", [stock.stock_report, stock.multi_tenant_stock_report, sales.sales_report,
                                   sales.top_articles_per_branch, sales.abc_article_classification,
                                   stock.preview_rows])
def test_results_do_not_depend_on_file_split(spark, sf001, resplit, query):
    assert bag(query(spark, sf001).collect()) == bag(query(spark, resplit).collect())


def test_matrix_total_equals_surviving_rows(spark, sf001):
    rows = stock_ops.surviving_rows(stock.enriched_stock(spark, sf001))
    surviving = rows.agg(F.sum(F.coalesce("cantBultos", F.lit(0)))).collect()[0][0]
    cells = stock.stock_report(spark, sf001).agg(F.sum("cantBultos")).collect()[0][0]
    assert surviving == cells


def test_tenants_never_mix(spark, sf001):
    both = stock.multi_tenant_stock_report(spark, sf001)
    for tenant in ("B", "S"):
        alone = stock.stock_report(spark, sf001, tenant=tenant)
        assert bag(both.where(F.col("tenant") == tenant).drop("tenant").collect()) == bag(alone.collect())


fetch_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 2), st.integers(0, 5), st.booleans(),
                                st.integers(0, 3)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(fetch_rows)
def test_current_snapshot_is_the_latest_good_fetch(spark, rows):
    day = datetime.date(2025, 5, 30)
    payloads, expected = [], {}
    for i, (warehouse, day_offset, hour, good, n) in enumerate(rows):
        records = [record(warehouse, 100 + i, f"art {i}", k) for k in range(n)] if good else None
        when = f"2025-05-30 0{hour}:00:00"
        snapshot = str(day - datetime.timedelta(days=day_offset))
        payloads.append(fetch(i + 1, "B", warehouse, snapshot, when, records, status=200 if good else 500))
        if good:
            key = (warehouse, snapshot)
            best = expected.get(key)
            if best is None or (hour, i + 1) > best[0]:
                expected[key] = ((hour, i + 1), [(i + 1, 100 + i, k) for k in range(n)])
    df = spark.createDataFrame(payloads, "fetch_id long, tenant string, idDeposito long, snapshot_date date, "
                                         "fetched_at timestamp, http_status int, payload struct<dsStockFisicoApi:"
                                         "struct<dsStock:array<struct<idDeposito:bigint,idArticulo:bigint,"
                                         "dsArticulo:string,cantBultos:decimal(18,4),cantUnidades:decimal(18,4)>>>>,"
                                         " error string")
    got = sorted((r["fetch_id"], r["idArticulo"], int(r["cantBultos"])) for r in current_stock(df).collect())
    assert got == sorted(row for _, rs in expected.values() for row in rs)


def unpivot(wide, keys):
    labels = [c for c in wide.columns if c not in keys]
    stacked = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"`{label}`").alias("value")) for label in labels])).alias("x"))
    return stacked.where(F.col("x.value").isNotNull()).select(*keys, "x.label", "x.value")


def test_stock_matrix_round_trips_to_cells(spark, sf001):
    wide = stock.stock_matrix_wide(spark, sf001)
    assert bag(unpivot(wide, stock_ops.REPORT_KEYS).collect()) == bag(stock.stock_report(spark, sf001).collect())


def test_sales_matrix_round_trips_to_summary(spark, sf001):
    wide = sales.sales_matrix_wide(spark, sf001)
    back = unpivot(wide, ["Codigo_de_Articulo"]).select(
        F.col("label").cast("bigint").alias("Sucursal"), "Codigo_de_Articulo", "value")
    assert bag(back.collect()) == bag(sales.sales_report(spark, sf001).collect())


def test_late_posted_lines_match_brute_force(spark, sf001):
    import collections

    rows = spark.read.parquet(f"{sf001}/sales_lines.parquet").collect()
    key = lambda r: (r["Comprobante"], r["Letra"], r["Serie_Punto_de_venta"], r["Numero"], r["Codigo_de_Articulo"])
    amounts = lambda r: (r["Bultos_Total"], r["Unidades"], r["Precio_Unitario_Bruto"])
    cuts = collections.defaultdict(dict)
    for r in rows:
        branch = r["export_file"].rsplit("-", 3)[0]
        cuts[branch].setdefault(r["export_file"], (r["date_from"], r["date_to"], collections.defaultdict(list), []))
        cuts[branch][r["export_file"]][2][key(r)].append(amounts(r))
        cuts[branch][r["export_file"]][3].append(r)
    expected = []
    for exports in cuts.values():
        ordered = sorted(exports.items(), key=lambda kv: kv[1][1])
        for (prev_name, prev), (name, cur) in zip(ordered, ordered[1:]):
            groups = collections.defaultdict(list)
            for r in sorted(cur[3], key=lambda r: r["line_id"]):
                dated = r["Fecha_Comprobante"]
                if dated is not None and prev[0] <= dated <= prev[1]:
                    groups[key(r)].append(r)
            for k, group in groups.items():
                left, new = list(prev[2].get(k, [])), []
                more = len(group) - len(left)
                for r in group:
                    if amounts(r) in left:
                        left.remove(amounts(r))
                    else:
                        new.append(r["line_id"])
                expected += new[-more:] if more > 0 else []
    got = [r["line_id"] for r in sales.late_posted_lines(spark, sf001).collect()]
    assert sorted(got) == sorted(expected) and expected


cut_rows = st.lists(st.tuples(st.sampled_from(["r", "Reporte May 2025"]), st.integers(1, 3), st.integers(1, 28),
                              st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(0, 4))),
                    min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(cut_rows)
def test_newest_cut_and_duplicates_match_brute_force(spark, rows):
    from branchmart.operators.sales import newest_cut
    from branchmart.plans.sales import sales_duplicate_lines
    from branchmart.sources.tables import SCHEMAS
    from builders import q, sales_line

    lines = []
    for i, (report, branch, day, client, cases) in enumerate(rows):
        name = f"{report}-{branch}-2025-05-{day:02d}.xls"
        lines.append(sales_line(i, name, "2025-05-01", f"2025-05-{day:02d}", Sucursal=branch, Cliente=client,
                                Bultos_Total=q(cases)))
    df = spark.createDataFrame(lines, SCHEMAS["sales_lines"])
    newest = {}
    for line_id, name, _, date_to, *_ in lines:
        group = name.rsplit("-", 3)[0]
        newest[group] = max(newest.get(group, date_to), date_to)
    expected = sorted(r[0] for r in lines if r[3] == newest[r[1].rsplit("-", 3)[0]])
    assert sorted(r["line_id"] for r in newest_cut(df).collect()) == expected

    import tempfile

    base = tempfile.mkdtemp(prefix="dupes-")
    df.write.parquet(f"{base}/sales_lines.parquet")
    groups = {}
    for r in lines:
        groups.setdefault(tuple(r[1:]), []).append(r[0])
    dupes = sorted((k[0], min(v), len(v)) for k, v in groups.items() if len(v) >= 2)
    got = sorted(tuple(r) for r in sales_duplicate_lines(spark, base).collect())
    assert got == dupes
