"""Operators checked against brute force on small built rows."""

import datetime
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from branchmart.functions.periods import split_month_windows
from branchmart.operators.baskets import pair_support
from branchmart.operators.forecast import weekly_forecast
from branchmart.operators.ordering import number_rows, running_sum
from branchmart.operators.profiling import profile_columns, profile_numeric
from branchmart.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from helpers import assert_same_rows


def test_number_rows_and_running_sum_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    numbered = {r["k"]: r["row"] for r in number_rows(df, order).collect()}
    assert [numbered[k] for k, _ in expected] == list(range(500))
    got = {r["k"]: (r["cum"], r["total"]) for r in running_sum(df, order, F.col("v"), "cum", "total").collect()}
    cum = list(itertools.accumulate(v for _, v in expected))
    assert [got[k][0] for k, _ in expected] == cum
    assert {t for _, t in got.values()} == {sum(v for _, v in rows)}


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (4, None)], "a long, b long")
    got = {r["column"]: r for r in profile_numeric(df, ["a", "b"]).collect()}
    a = got["a"]
    assert (a["count"], a["min"], a["p25"], a["p50"], a["p75"], a["max"]) == (4, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert abs(a["std"] - 1.2909944487358056) < 1e-12
    b = got["b"]
    assert b["count"] == 0 and b["mean"] is None and b["p50"] is None


def test_single_value_column_has_no_deviation(spark):
    df = spark.createDataFrame([(7,)], "a long")
    row = profile_numeric(df, ["a"]).collect()[0]
    assert row["std"] is None and row["p25"] == row["p75"] == 7.0


def test_column_profile(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "a long, `b.c` string")
    assert_same_rows(profile_columns(df).collect(), [("a", 1, "bigint", 1, 2), ("b.c", 2, "string", 1, 2)])


def test_month_windows_clip_both_ends(spark):
    df = spark.createDataFrame([(1, datetime.date(2025, 1, 31), datetime.date(2025, 3, 1)),
                                (2, datetime.date(2025, 5, 10), datetime.date(2025, 5, 5))],
                               "request_id long, date_from date, date_to date")
    got = split_month_windows(df, keep=["request_id"]).collect()
    d = datetime.date
    assert_same_rows(got, [(1, d(2025, 1, 1), d(2025, 1, 31), d(2025, 1, 31)),
                           (1, d(2025, 2, 1), d(2025, 2, 1), d(2025, 2, 28)),
                           (1, d(2025, 3, 1), d(2025, 3, 1), d(2025, 3, 1))])


def test_sketches_stay_within_their_bounds(spark):
    rng = random.Random(5)
    rows = [(b, rng.randint(0, 3000 if b == 1 else 40), float(rng.randint(1, 10_000))) for b in (1, 2, 3)
            for _ in range(4000 if b == 1 else 300)]
    df = spark.createDataFrame(rows, "branch long, client long, amount double")
    exact = {b: len({c for bb, c, _ in rows if bb == b}) for b in (1, 2, 3)}
    for r in approx_distinct(df, ["branch"], F.col("client"), "clients").collect():
        assert abs(r["clients"] - exact[r["branch"]]) <= max(2, 0.05 * exact[r["branch"]])
    for r in approx_quantiles(df, ["branch"], "amount", {"p50": 0.5, "p90": 0.9}).collect():
        values = sorted(a for bb, _, a in rows if bb == r["branch"])
        n = len(values)
        assert r["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exact_counts(spark):
    rows = [(1,)] * 500 + [(2,)] * 10 + [(i,) for i in range(100, 590)]
    got = heavy_hitters(spark.createDataFrame(rows, "a long"), "a", 0.01).collect()
    assert_same_rows(got, [(1, 500), (2, 10)])


def test_pair_support_matches_brute_force(spark):
    rng = random.Random(9)
    baskets = {doc: {rng.randint(1, 12) for _ in range(rng.randint(1, 6))} for doc in range(300)}
    rows = [(doc, item) for doc, items in baskets.items() for item in items] + [(1, None), (None, 3)]
    rows += rows[:40]  # repeated lines do not count twice
    df = spark.createDataFrame(rows, "doc long, item long")
    counts = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    expected = [(a, b, n) for (a, b), n in counts.items() if n >= 5]
    assert_same_rows(pair_support(df, ["doc"], "item", 5).collect(), expected)


def test_forecast_matches_brute_force(spark):
    d0 = datetime.date(2025, 5, 30)
    rows = [(1, 10, d0 - datetime.timedelta(days=k), float(k % 4)) for k in range(0, 70)]
    rows.append((1, 10, None, 5.0))
    df = spark.createDataFrame(rows, "Sucursal long, Codigo_de_Articulo long, Fecha_Comprobante date, "
                                     "Bultos_Total double")
    got = weekly_forecast(df, "2025-05-30").collect()[0]
    weekly = [sum(q for _, _, day, q in rows if day is not None and (d0 - day).days // 7 == w) for w in range(10)]
    expected = sum(0.5 ** (w + 1) * y for w, y in enumerate(weekly))
    assert abs(got["forecast_bultos"] - expected) < 1e-9
    assert got["week_start"] == datetime.date(2025, 5, 31) and got["week_end"] == datetime.date(2025, 6, 6)
    assert got["last_week_bultos"] == weekly[0] and got["weeks_with_sales"] == 10


def test_quartiles_match_numpy(spark):
    import numpy as np

    rng = random.Random(13)
    rows = [(float(rng.randint(0, 40)), rng.random() * 1000 if rng.random() > 0.1 else None, float(i % 7))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    expected = {}
    for j, name in enumerate("abc"):
        vals = np.array([r[j] for r in rows if r[j] is not None])
        expected[name] = np.percentile(vals, [25, 50, 75], method="linear")
    for accuracy in (10_000, 40):
        got = {r["column"]: r for r in profile_numeric(df, ["a", "b", "c"], accuracy=accuracy).collect()}
        for name in "abc":
            assert np.allclose([got[name]["p25"], got[name]["p50"], got[name]["p75"]], expected[name])


def test_latest_key_orders_like_time_then_id(spark):
    from branchmart.functions.ordering import ident_of, latest_key

    rng = random.Random(1)
    rows = []
    for _ in range(2000):
        t = None if rng.random() < 0.1 else datetime.datetime(2025, 5, rng.randint(1, 3), rng.randint(0, 23),
                                                              tzinfo=datetime.timezone.utc)
        d = None if rng.random() < 0.1 else datetime.date(1960 + rng.randint(0, 90), 1, 1)
        rows.append((rng.randint(0, 20), t, d, rng.choice([rng.randint(-2**63, 2**63 - 1), rng.randint(0, 9)])))
    df = spark.createDataFrame(rows, "g int, t timestamp, d date, id long")
    got = df.groupBy("g").agg(F.max(F.struct("t", "id")).alias("s1"), F.max(F.struct("d", "id")).alias("s2"),
                              F.max(latest_key(F.col("t"), F.col("id"))).alias("k1"),
                              F.max(latest_key(F.col("d"), F.col("id"), "date")).alias("k2"))
    assert got.where((F.col("s1.id") != ident_of(F.col("k1"))) | (F.col("s2.id") != ident_of(F.col("k2")))).count() == 0


def test_sized_conf_scales_with_the_input():
    from branchmart.session import sized_conf

    big = sized_conf(100 * 2**40, executor_cores=8000)
    small = sized_conf(10 * 2**20, executor_cores=8)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_report_labels_edges(spark, tmp_path):
    from branchmart.plans.periods import label_reports
    from builders import ts, write_tables

    base = str(tmp_path / "requests")
    rows = [(1, "B", "ventas_hasta_hoy", datetime.date(2025, 5, 1), datetime.date(2025, 5, 30), [3, 3, None, 1],
             [1], ["FCVTA"], ts("2025-05-30 23:00:00")),
            (2, "B", "Reporte", datetime.date(2025, 1, 31), datetime.date(2025, 3, 1), None, [1], None,
             ts("2025-03-01 23:00:00")),
            (3, "B", "x", datetime.date(2025, 2, 1), datetime.date(2025, 2, 1), [], [1], None,
             ts("2025-02-01 23:00:00"))]
    write_tables(spark, base, {"report_requests": rows})
    got = sorted(tuple(r) for r in label_reports(spark, base).collect())
    assert got == [(1, 1, "ventas_hasta_hoy-1-2025-05-30.xls", "pivot-2025-05-30", "Reporte May 2025"),
                   (1, 3, "ventas_hasta_hoy-3-2025-05-30.xls", "pivot-2025-05-30", "Reporte May 2025")]
