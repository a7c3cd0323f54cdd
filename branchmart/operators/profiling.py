"""Column profiles of a table: schema with non-null counts, and numeric summaries.

Numeric summaries are exact, including linearly interpolated quartiles, and
stay distributed: a quantile sketch brackets each needed rank, exact counts
prove the bracket, and only the values inside brackets are stacked and
ranked.  No task ever holds a whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.operators.ordering import running_sum

QUARTILES = [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, lower-case type, non-null count, row count.

    A single aggregate counts every column at once; ``inline`` turns that one
    row into a row per column.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString().lower()).alias("spark_type"),
                        F.col(f"__c{i}").alias("non_null"), F.col("__rows").alias("rows"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)))


def profile_numeric(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column, as doubles.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 4 give
    1.75, 2.5, 3.25).  A column without values has count 0 and NULL statistics.

    The quartiles are exact without sorting whole columns:

    1. one aggregate gives the moments and, from the quantile sketch, a value
       bracket around each needed rank (the sketch's rank error is at most
       n / ``accuracy``, and the bracket is three times wider);
    2. one aggregate counts, per bracket, the values below it and inside it,
       which proves the needed ranks lie inside; a bracket that does not is
       widened to the whole column, so the result never depends on the sketch;
    3. a proven bracket whose ends are equal holds one value only, which is
       the answer; the values inside the others are ranked exactly by a
       range-partitioned running sum, and those at the needed ranks are picked.

    Steps 1 and 2 are single aggregates over the table's own columns and
    return one small row to the driver; only step 3 stacks values, and only
    those inside a bracket.
    """
    spark = df.sparkSession
    eps = 3.0 / accuracy
    probs = sorted({max(0.0, p - eps) for _, p in QUARTILES} | {min(1.0, p + eps) for _, p in QUARTILES})
    doubles = [F.col(f"`{name}`").cast("double") for name in columns]
    moments = df.agg(*[agg for i, v in enumerate(doubles) for agg in (
        F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
        F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
        F.percentile_approx(v, probs, accuracy).alias(f"approx{i}"))]).collect()[0]
    first = {i: {"count": moments[f"n{i}"], "mean": moments[f"mean{i}"], "std": moments[f"std{i}"],
                 "min": moments[f"min{i}"], "max": moments[f"max{i}"], "approx": moments[f"approx{i}"]}
             for i in range(len(columns)) if moments[f"n{i}"]}

    # brackets[c][q] = [low value, high value, rank lo, rank hi, interpolation fraction]
    brackets: dict[int, list[list]] = {}
    for c, row in first.items():
        approx = dict(zip(probs, row["approx"]))
        n = row["count"]
        brackets[c] = []
        for _, p in QUARTILES:
            h = (n - 1) * p
            brackets[c].append([approx[max(0.0, p - eps)], approx[min(1.0, p + eps)],
                                math.floor(h), math.ceil(h), h - math.floor(h)])

    counted_brackets = df.agg(*[expr for c, bs in brackets.items() for i, b in enumerate(bs) for expr in (
        F.count(F.when(doubles[c] < F.lit(float(b[0])), F.lit(1))).alias(f"below{c}_{i}"),
        F.count(F.when(doubles[c].between(F.lit(float(b[0])), F.lit(float(b[1]))), F.lit(1)))
        .alias(f"inside{c}_{i}"))]).collect()[0] if brackets else None
    offsets, settled, start = {}, [], 0
    for c in sorted(brackets):
        for i, b in enumerate(brackets[c]):
            below, inside = counted_brackets[f"below{c}_{i}"], counted_brackets[f"inside{c}_{i}"]
            if not (below <= b[2] and b[3] < below + inside):
                b[0], b[1] = -math.inf, math.inf
                below, inside = 0, first[c]["count"]
            if b[0] == b[1]:
                settled.append((c, QUARTILES[i][0], float(b[0])))
                continue
            offsets[(c, i)] = (start, below)
            start += inside
    # one nullable (column, quartile, value) struct per bracket; array_compact
    # keeps those whose value lies in its bracket, so only they become rows
    cells = [F.when(doubles[c].between(F.lit(float(b[0])), F.lit(float(b[1]))),
                    F.struct(F.lit(c).alias("c"), F.lit(i).alias("q"), doubles[c].alias("v")))
             for c, i in offsets for b in [brackets[c][i]]]
    values = spark.createDataFrame(settled, "c int, q string, value double")
    if cells:
        counted = df.select(F.inline(F.array_compact(F.array(*cells)))).groupBy("c", "q", "v").agg(F.count(F.lit(1)).alias("n"))
        ranked = running_sum(counted, [F.col("c"), F.col("q"), F.col("v")], F.col("n"), "upto")
        wanted = [(c, i, before + brackets[c][i][k] - below, k, brackets[c][i][4])
                  for (c, i), (before, below) in offsets.items() for k in (2, 3)]
        targets = spark.createDataFrame(wanted, "tc int, tq int, g long, which int, frac double")
        hits = (ranked.join(F.broadcast(targets), (F.col("c") == F.col("tc")) & (F.col("q") == F.col("tq"))
                            & (F.col("g") >= F.col("upto") - F.col("n")) & (F.col("g") < F.col("upto")))
                .groupBy("tc", "tq").agg(F.max(F.when(F.col("which") == 2, F.col("v"))).alias("v_lo"),
                                        F.max(F.when(F.col("which") == 3, F.col("v"))).alias("v_hi"),
                                        F.first("frac").alias("frac")))
        values = values.union(hits.select(
            "tc", F.element_at(F.array(*[F.lit(n) for n, _ in QUARTILES]), F.col("tq") + 1),
            F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))))
    quart = values.groupBy("c").pivot("q", [name for name, _ in QUARTILES]).agg(F.first("value"))
    stats = spark.createDataFrame(
        [(i, name, first[i]["count"] if i in first else 0, *(first[i][k] if i in first else None
                                                           for k in ("mean", "std", "min", "max")))
         for i, name in enumerate(columns)],
        "c int, column string, count long, mean double, std double, min double, max double")
    return (stats.join(quart, "c", "left")
            .select("column", "count", "mean", "std", "min", *[name for name, _ in QUARTILES], "max"))
