"""Data-quality checks on the dimension files that would silently distort reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_dimension_keys(dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys listed more than once per tenant: each would multiply the rows joined to it.

    ``dimensions`` maps a dimension name to its table and key column.  A NULL
    key counts as one value, as it matches NULL in the null-safe joins.
    """
    parts = [
        df.groupBy("tenant", F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("tenant", F.lit(name).alias("dimension"), "key_value", "copies")
        for name, (df, key) in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def case_collisions(df: DataFrame, group: str, label: str) -> DataFrame:
    """Labels of one group that differ only by letter case.

    Distinct labels are grouped by their lower-case form; groups of two or
    more distinct labels are returned with the labels sorted by code point.
    """
    labels = df.where(F.col(label).isNotNull()).select(group, label).distinct()
    return (labels.groupBy(group, F.lower(F.col(label)).alias("folded"))
            .agg(F.array_sort(F.collect_list(label)).alias("labels"))
            .where(F.size("labels") >= 2))
