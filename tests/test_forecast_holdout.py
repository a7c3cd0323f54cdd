"""Held-out check of the demand forecast: made a week, two and three weeks before the last date."""

import datetime

import pytest
from pyspark.sql import functions as F

from branchmart.operators.forecast import weekly_forecast
from branchmart.operators.sales import sales_detail
from branchmart.sources import tables


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_forecast_beats_last_week_and_tracks_the_total(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    lines = sales_detail(tables.sales_lines(spark, base)).where(
        F.col("Sucursal").isNotNull() & F.col("Codigo_de_Articulo").isNotNull())
    last = lines.agg(F.max("Fecha_Comprobante")).first()[0]
    qty = F.coalesce(F.col("Bultos_Total").cast("double"), F.lit(0.0))
    for back in (7, 14, 21):
        as_of = last - datetime.timedelta(days=back)
        forecast = weekly_forecast(lines.where(F.col("Fecha_Comprobante") <= F.lit(as_of)), str(as_of))
        week = lines.where(F.col("Fecha_Comprobante").between(F.lit(as_of + datetime.timedelta(days=1)),
                                                            F.lit(as_of + datetime.timedelta(days=7))))
        actual = week.groupBy("Sucursal", "Codigo_de_Articulo").agg(F.sum(qty).alias("y"))
        both = (forecast.join(actual, ["Sucursal", "Codigo_de_Articulo"], "full")
                .fillna(0.0, ["forecast_bultos", "last_week_bultos", "y"]))
        errors = both.agg(F.avg(F.abs(F.col("forecast_bultos") - F.col("y"))).alias("weighted"),
                          F.avg(F.abs(F.col("last_week_bultos") - F.col("y"))).alias("naive"),
                          F.sum("forecast_bultos").alias("predicted"), F.sum("y").alias("sold")).first()
        assert errors["weighted"] < errors["naive"]
        assert abs(errors["predicted"] / errors["sold"] - 1) < 0.25
