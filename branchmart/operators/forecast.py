"""Next-week demand per branch and article from the daily sales history.

The forecast is an exponentially weighted average of the weekly totals before
the forecast date: week 0 is the last seven days, week w weighs
``alpha * (1 - alpha) ** w``, and weeks without sales count as zero.  Because the weights only depend on a line's week, the whole
forecast is one grouped sum of ``cases * weight(week)``; no per-series state,
sort or Python runs, and every (branch, article) series is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_forecast(history: DataFrame, as_of: str, alpha: float = 0.5,
                    keys: tuple[str, ...] = ("Sucursal", "Codigo_de_Articulo"),
                    date: str = "Fecha_Comprobante", quantity: str = "Bultos_Total") -> DataFrame:
    """Forecast of the seven days after ``as_of`` per series in ``keys``.

    Every series with a line up to ``as_of`` gets a row, however old the line.
    """
    day = F.lit(as_of).cast("date")
    week = F.floor(F.datediff(day, F.col(date)) / 7).cast("int")
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), week)
    qty = F.coalesce(F.col(quantity).cast("double"), F.lit(0.0))
    recent = history.where(F.col(date) <= day)
    for k in keys:
        recent = recent.where(F.col(k).isNotNull())
    return (recent.withColumn("__week", week)
            .groupBy(*keys)
            .agg(F.sum(qty * weight).alias("forecast_bultos"),
                 F.sum(F.when(F.col("__week") == 0, qty).otherwise(0.0)).alias("last_week_bultos"),
                 F.countDistinct("__week").alias("weeks_with_sales"))
            .select(*keys, F.date_add(day, 1).alias("week_start"), F.date_add(day, 7).alias("week_end"),
                    "forecast_bultos", "last_week_bultos", "weeks_with_sales"))
