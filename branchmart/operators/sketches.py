"""Approximate distinct counts and quantiles: fixed-size sketches that merge map-side.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` keep a bounded state per group whatever its
size, so a branch holding a third of all lines costs the same memory as any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# group well inside a 5% error band (five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], value, alias: str) -> DataFrame:
    return df.groupBy(*group).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(alias))


def approx_quantiles(df: DataFrame, group: list[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """Per group: exact count of non-null values and approximate quantiles that are data values."""
    probs = list(probabilities.values())
    out = (df.where(F.col(value).isNotNull()).groupBy(*group)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("__q")))
    return out.select(*group, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(probabilities)])


def heavy_hitters(df: DataFrame, key: str, share: float, margin: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are exact: a grouped count combines map-side, so a key with a third
    of the rows costs one counter per task.  The cut-off sits ``margin`` (as a
    fraction of ``share``) below the share to absorb nothing but rounding.
    """
    total = df.count()
    threshold = share * (1 - margin) * total
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= F.lit(threshold)))
