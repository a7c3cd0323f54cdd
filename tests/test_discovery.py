"""Column dependencies against a comparison of all pairs of lines, and article suggestions on rows made up for the test."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from branchmart.operators import dependencies, suggestions
from branchmart.operators.dependencies import breaking_lines, column_dependencies
from branchmart.operators.suggestions import suggest_items
from branchmart.plans import discovery

NAMES = ["b", "a", "Z", "d.e"]
SCHEMA = "b long, a string, Z string, `d.e` date"


def by_comparison(rows, names):
    """Every statement that holds, by looking at every two lines."""
    def lines_judged(determinants, dependent):
        places = [names.index(n) for n in (*determinants, dependent)]
        judged = [tuple(r[p] for p in places) for r in rows if all(r[p] is not None for p in places)]
        broken = any(x[:-1] == y[:-1] and x[-1] != y[-1] for x, y in combinations(judged, 2))
        return 0 if broken else len(judged)

    found = set()
    for dependent in names:
        others = sorted(n for n in names if n != dependent)
        single = {a: lines_judged([a], dependent) for a in others}
        found |= {(a, None, dependent, n) for a, n in single.items() if n}
        for a, b in combinations(others, 2):
            n = lines_judged([a, b], dependent)
            if n and not single[a] and not single[b]:
                found.add((a, b, dependent, n))
    return found


few = st.one_of(st.none(), st.integers(0, 2))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(few, few, few), max_size=12))
def test_dependencies_equal_a_comparison_of_all_lines(spark, rows):
    lines = spark.createDataFrame(rows, "x long, y long, z long")
    found = [tuple(r) for r in column_dependencies(lines, ["x", "y", "z"]).collect()]
    assert len(found) == len(set(found)) and set(found) == by_comparison(rows, ["x", "y", "z"])


def test_dependencies_of_text_compare_exactly_and_span_tasks(spark):
    rows = [(1, "x", "North", None), (1, "x ", "North", None), (2, "x", "north", None), (3, "é", "South", None)] * 3
    lines = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {tuple(r) for r in column_dependencies(lines, NAMES).collect()} == by_comparison(rows, NAMES)


def test_lines_are_compared_less_often_while_nothing_new_is_refuted(monkeypatch):
    sizes = []
    compare = dependencies._compare_neighbours
    monkeypatch.setattr(dependencies, "_compare_neighbours", lambda *a: (sizes.append(len(a[0])), compare(*a)))
    refuting = pa.RecordBatch.from_pydict({"c0": [1, 1, 2], "c1": [1, 2, 2]})
    refuted, judged = dependencies.compared(iter([refuting] * 200), 2)
    assert refuted[0, 0] == judged[0, 0] & ~1 and len(sizes) < 10


def test_a_single_late_line_breaks_a_dependency(spark):
    # Batches of two lines: the one that differs is most likely not compared, but tested with all lines.
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        for late in range(50, 60):
            rows = [(i % 3, i % 3 + (i == late), 7) for i in range(60)]
            lines = spark.createDataFrame(rows, "x long, y long, z long").coalesce(1)
            found = {tuple(r) for r in column_dependencies(lines, ["x", "y", "z"]).collect()}
            assert found == by_comparison(rows, ["x", "y", "z"])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_lines_that_break_a_dependency(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, None), (None, "d")], "code long, name string")
    assert sorted(tuple(r) for r in breaking_lines(lines, ["code"], "name").collect()) == [(2, "b"), (2, "c")]


def test_too_many_columns_fail(spark):
    with pytest.raises(ValueError, match="at most 63"):
        column_dependencies(spark.range(1), [f"c{i}" for i in range(64)])


def test_landed_lines_have_the_dependency_of_branch_and_description(spark, sf001):
    found = {(r.determinant_a, r.determinant_b, r.dependent) for r in discovery.column_dependencies(spark, sf001).collect()}
    assert ("Sucursal", None, "Descripcion_Sucursal") in found


def test_suggestions_need_enough_common_buyers_and_break_ties_by_code(spark):
    # Six clients buy 1, 2 and 3; client 7 only 1; client 8 only 9, which nobody else buys.
    rows = [(c, i) for c in range(6) for i in (1, 2, 3)] + [(7, 1), (7, 1), (8, 9), (None, 1), (9, None)]
    found = suggest_items(spark.createDataFrame(rows, "c long, i long"), "c", "i").collect()
    assert [tuple(r) for r in sorted(found)] == [(7, 1, 2, 1, 6, 6 / 7), (7, 2, 3, 1, 6, 6 / 7)]


def test_suggestions_store_no_pairs_and_equal_a_comparison_of_all_baskets(spark, monkeypatch):
    # Purchases made up for the test: some articles are popular, and clients own most companions of what they buy.
    monkeypatch.setattr(suggestions, "GROUP_PURCHASES", 1000, raising=False)
    monkeypatch.setattr(suggestions, "OFFERS_AT_ONCE", 50, raising=False)
    made = np.random.default_rng(5)
    bought = sorted({(int(c), int(80 * made.random() ** 2)) for c in made.integers(0, 60, 3000)})
    owned = {c: {i for d, i in bought if d == c} for c in range(60)}
    buyers = {i: {c for c in owned if i in owned[c]} for i in range(80)}
    expected = []
    for client, items in owned.items():
        reasons = {}
        for item in items:
            for other in set(buyers) - items:
                common = len(buyers[item] & buyers[other])
                if common >= 5:
                    reasons.setdefault(other, []).append((-common / len(buyers[item]), -common, item))
        best = sorted((*min(found)[:2], other, min(found)[2]) for other, found in reasons.items())[:3]
        expected += [(client, n, other, item, -common, -share) for n, (share, common, other, item) in enumerate(best, 1)]
    found = suggest_items(spark.createDataFrame(bought, "c long, i long"), "c", "i", most=3)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_suggestions_of_no_purchases(spark):
    assert suggest_items(spark.createDataFrame([], "c long, i long"), "c", "i").count() == 0
