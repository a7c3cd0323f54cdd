"""Profiles merged from daily ones: moments as in SQL, quartiles by their rank among the values."""

import pytest

from branchmart.columns import NUMERIC_EXPORT_TYPED
from branchmart.plans.period_profiles import PERIOD_MOMENTS_SQL, merged_profiles, period_profiles, store_profiles
from branchmart.sources import tables
from conftest import duck_views


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_every_period(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    con = duck_views(base)
    expected = {row[:3]: row[3:] for row in con.sql(PERIOD_MOMENTS_SQL).fetchall()}
    got = period_profiles(spark, base).collect()
    assert {(r["date_from"], r["date_to"], r["column"]) for r in got} == set(expected) and len(got) == len(expected)
    con.execute("CREATE TABLE detail AS " + PERIOD_MOMENTS_SQL.split("periods AS")[0].rstrip().rstrip(",") + " SELECT * FROM lines")
    for row in got:
        moments = expected[row["date_from"], row["date_to"], row["column"]]
        assert row["count"] == moments[0]
        for name, value in zip(("mean", "std", "min", "max"), moments[1:]):
            assert row[name] == (value if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)), (row, name)
    for row in got[::7]:
        for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if row["count"]:
                below, upto = con.execute(
                    f"SELECT count(*) FILTER ({row['column']}::DOUBLE < $1), count(*) FILTER ({row['column']}::DOUBLE <= $1) "
                    "FROM detail WHERE Fecha_Comprobante BETWEEN $2 AND $3", [row[name], row["date_from"], row["date_to"]]).fetchone()
                near = max(1, 0.01 * row["count"])
                assert below < upto and below + 1 - near <= share * row["count"] <= upto + near, (row, name)


def test_a_newer_export_replaces_the_profiles(spark, sf001, scratch):
    lines = tables.sales_lines(spark, sf001)
    store_profiles(lines.where("date_to < '2025-05-30'"), scratch, NUMERIC_EXPORT_TYPED[:2])
    store_profiles(lines, scratch, NUMERIC_EXPORT_TYPED[:2])
    once = store_profiles(lines, f"{scratch}/once", NUMERIC_EXPORT_TYPED[:2])
    stored, whole = (spark.read.parquet(p).drop("sketch") for p in (f"{scratch}/report_branch=*", once))
    assert stored.count() == whole.count()


def test_sketches_of_a_day_are_merged_before_periods_take_them(spark, sf001, scratch):
    columns = NUMERIC_EXPORT_TYPED[:2]
    profiles = spark.read.parquet(store_profiles(tables.sales_lines(spark, sf001), scratch, columns))
    plan = merged_profiles(profiles, tables.report_requests(spark, sf001), columns)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [column" in plan and plan.count("kll_merge_agg_double(sketch") == 2
