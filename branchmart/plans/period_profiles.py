"""Profiles of the numeric sales columns for any period, put together from stored daily ones.

A daily profile holds the number, sum, spread and extremes of a column's
values, and a quantile sketch. All of them can be merged, so a period is
answered without reading its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.columns import NUMERIC_EXPORT_TYPED
from branchmart.operators.sales import newest_cut, within_export_window
from branchmart.session import fresh_folder
from branchmart.sinks.files import write_partitioned
from branchmart.sources import tables

# Values that a sketch keeps; ranks are then off by 0.2 % of the values at most in practice.
SKETCH_SIZE = 2000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

PERIOD_MOMENTS_SQL = r"""
WITH tagged AS (SELECT *, regexp_replace(export_file, '-\d{4}-\d{2}-\d{2}\.xls$', '') AS report_branch FROM sales_lines),
     newest AS (SELECT report_branch, max(date_to) AS date_to FROM tagged GROUP BY 1),
     lines AS (SELECT * FROM tagged JOIN newest USING (report_branch, date_to) WHERE Fecha_Comprobante BETWEEN date_from AND date_to),
     periods AS (SELECT DISTINCT date_from AS lo, date_to AS hi FROM report_requests WHERE tenant = 'B' AND date_from <= date_to)
""" + "UNION ALL".join(f"""
SELECT lo, hi, '{c}', count({c}), avg({c}::DOUBLE), stddev_samp({c}::DOUBLE), min({c})::DOUBLE, max({c})::DOUBLE
FROM periods LEFT JOIN lines ON Fecha_Comprobante BETWEEN lo AND hi GROUP BY 1, 2
""" for c in NUMERIC_EXPORT_TYPED)


def daily_profiles(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One profile per report and branch, document date and column with values; ``spread`` sums squared deviations."""
    parts = []
    for i, column in enumerate(columns):
        value = F.col(column).cast("double")
        parts.append((F.count(column).alias(f"count{i}"), F.sum(F.col(column).cast("decimal(38,4)")).alias(f"total{i}"),
                      F.var_pop(value).alias(f"variance{i}"), F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}"),
                      F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(f"sketch{i}")))
    daily = lines.groupBy("report_branch", "Fecha_Comprobante").agg(*[agg for part in parts for agg in part])
    rows = F.array(*[F.struct(F.lit(column).alias("column"), F.col(f"count{i}").alias("count"), F.col(f"total{i}").alias("total"),
                              (F.col(f"variance{i}") * F.col(f"count{i}")).alias("spread"), F.col(f"min{i}").alias("min"),
                              F.col(f"max{i}").alias("max"), F.col(f"sketch{i}").alias("sketch"))
                     for i, column in enumerate(columns)])
    return daily.select("report_branch", F.col("Fecha_Comprobante").alias("day"), F.inline(rows)).where("count > 0")


def store_profiles(lines: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Store the profiles of each report and branch's newest export; they replace those of the export before."""
    newest = newest_cut(lines).where(within_export_window())
    return write_partitioned(daily_profiles(newest, columns or NUMERIC_EXPORT_TYPED), path, ["report_branch"])


def merged_profiles(profiles: DataFrame, periods: DataFrame, columns: list[str]) -> DataFrame:
    """One row per period (date_from, date_to) and column; without values the count is 0 and the rest NULL.

    Sketches are large, so those of a day are merged into one before any period
    takes them, and all days of a column are kept together for its periods.
    """
    key = ["date_from", "date_to", "column"]
    asked = (periods.select("date_from", "date_to").where("date_from <= date_to").distinct()
             .withColumn("column", F.explode(F.array(*map(F.lit, columns)))))
    days = asked.withColumn("day", F.explode(F.sequence("date_from", "date_to")))
    parts = days.join(profiles, ["day", "column"])
    whole = parts.groupBy(*key).agg(
        F.sum("count").alias("count"), (F.sum("total").cast("double") / F.sum("count")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    daily = profiles.groupBy("column", "day").agg(F.kll_merge_agg_double("sketch").alias("sketch")).repartition("column")
    sketches = daily.join(F.broadcast(days), ["column", "day"]).groupBy(*key).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    off = F.col("total").cast("double") / F.col("parts.count") - F.col("mean")
    spread = (parts.select(*key, "count", "total", "spread").alias("parts").join(whole.select(*key, "mean"), key)
              .groupBy(*key).agg(F.sum(F.col("spread") + F.col("count") * off * off).alias("spread")))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("spread") / (F.col("count") - 1)))
    return (asked.join(whole.join(spread, key).join(sketches, key), key, "left")
            .select(*key, F.coalesce("count", F.lit(0)).alias("count"), "mean", deviation.alias("std"), "min", *quartiles, "max"))


def period_profiles(spark: SparkSession, base: str, path: str | None = None, tenant: str = "B") -> DataFrame:
    """Profiles for every period that a tenant's report requests name.

    The daily ones are stored in ``path``, or in a fresh folder under the shared checkpoint root.
    """
    path = store_profiles(tables.sales_lines(spark, base), path or fresh_folder(spark, "period-profiles"))
    periods = tables.report_requests(spark, base).where(F.col("tenant") == tenant)
    return merged_profiles(spark.read.parquet(path), periods, NUMERIC_EXPORT_TYPED)
