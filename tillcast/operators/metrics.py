"""Forecast error metrics as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAPE_EPS = 2.0 ** -52


def forecast_errors(df: DataFrame, keys: list[str], actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Per key: n, MSE, MAE and RMSE of ``actual - forecast``."""
    e = F.col(actual) - F.col(forecast)
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(actual)), F.lit(MAPE_EPS))).alias("_ape"))
    return out.withColumn("rmse", F.sqrt("mse")).withColumn("mape", F.col("_ape") * 100).drop("_ape")
