"""Weekly revenue series, the chronological hold-out split and stand-in forecasts.

The stand-in forecast (the training mean, on the raw or the log scale)
exercises the split, alignment and scoring steps of the weekly backtest
without a fitted model, and is the baseline any model must beat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.metrics import forecast_errors
from ..operators.series import revenue_series
from ..operators.windows import chronological_split, position

CUTOFF = dt.date(2017, 1, 1)


def weekly_revenue(facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return revenue_series(facts, keys, "week")


def from_cutoff(series: DataFrame, cutoff=CUTOFF, label_col: str = "week_end") -> DataFrame:
    """Keep buckets whose *label* is on or after the cutoff (filter after bucketing)."""
    return series.where(F.col(label_col) >= F.lit(cutoff))


def log_series(series: DataFrame, value_col: str = "payment_value") -> DataFrame:
    """Positive buckets only, with the natural log of the value."""
    return series.where(F.col(value_col) > 0).withColumn(f"log_{value_col}", F.log(F.col(value_col)))


def weekly_split(facts: DataFrame, keys: list[str] | None = None, cutoff=CUTOFF, frac: float = 0.8) -> DataFrame:
    """Positive weeks from the cutoff with log revenue, position and 'train'/'test' split."""
    keys = list(keys or [])
    s = log_series(from_cutoff(weekly_revenue(facts, keys), cutoff))
    return chronological_split(s, keys, "week_end", frac).select(
        *keys, "week_end", "position", "split", "payment_value", "log_payment_value")


def split_counts(split: DataFrame) -> DataFrame:
    """Weeks to train and to test on; a split without weeks has its row too."""
    counts = split.agg(*[F.count(F.when(F.col("split") == name, 1)).alias(name) for name in ("train", "test")])
    return counts.select(F.explode(F.array(*[F.struct(F.lit(name).alias("split"), F.col(name).alias("n_weeks")) for name in counts.columns]))).select("col.*")


def mean_forecasts(split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key: raw training mean, exp(training mean of logs) and the hold-out length ``h``.

    One aggregation over the split; no join is needed to attach the horizon.
    """
    keys = list(keys or [])
    is_train = F.col("split") == "train"
    return split.groupBy(*keys).agg(
        F.avg(F.when(is_train, F.col("payment_value"))).alias("raw"),
        F.exp(F.avg(F.when(is_train, F.col("log_payment_value")))).alias("log"),
        F.count(F.when(~is_train, 1)).cast("int").alias("h"))


def test_steps(split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hold-out rows numbered 1..h per key, the step a forecast attaches by."""
    keys = list(keys or [])
    test = split.where(F.col("split") == "test")
    return test.withColumn("step", position(keys, ["week_end"]))


def stand_in_forecast(split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Step-indexed forecasts ``(keys, transform, step, forecast)`` repeating the training means."""
    keys = list(keys or [])
    means = mean_forecasts(split, keys).where(F.col("h") > 0)
    per_model = means.select(*keys, "h", F.explode(F.array(
        F.struct(F.lit("raw").alias("transform"), F.col("raw").alias("value")),
        F.struct(F.lit("log").alias("transform"), F.col("log").alias("value")))).alias("m"))
    return per_model.select(*keys, "m.transform", F.explode(F.sequence(F.lit(1), F.col("h"))).alias("step"),
                            F.col("m.value").alias("forecast"))


def align_forecast(forecast: DataFrame, split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach step-indexed forecasts to the hold-out weeks by position, never by date label."""
    keys = list(keys or [])
    test = test_steps(split, keys).select(*keys, "week_end", "step", F.col("payment_value").alias("actual"))
    return test.join(forecast, [*keys, "step"], "inner")


def compare_transforms(aligned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """MSE, MAE and RMSE per transform, on the original scale."""
    keys = list(keys or [])
    return forecast_errors(aligned, [*keys, "transform"]).select(*keys, "transform", "mse", "mae", "rmse")


def forecast_vs_actual(split: DataFrame, aligned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Training actuals (model null) and per-model test rows, as behind a forecast chart."""
    keys = list(keys or [])
    train = split.where(F.col("split") == "train").select(
        *keys, "week_end", "split", F.lit(None).cast("string").alias("model"),
        F.col("payment_value").alias("actual"), F.lit(None).cast("double").alias("forecast"))
    test = aligned.select(*keys, "week_end", F.lit("test").alias("split"), F.col("transform").alias("model"),
                          "actual", F.col("forecast").cast("double"))
    extra = [F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")]
    if "lower" in aligned.columns:
        test = aligned.select(*keys, "week_end", F.lit("test").alias("split"), F.col("transform").alias("model"),
                              "actual", F.col("forecast").cast("double"), "lower", "upper")
        return train.select("*", *extra).unionByName(test)
    return train.select("*", *extra).unionByName(test.select("*", *extra))


def seasonal_naive_forecast(split: DataFrame, keys: list[str] | None = None, m: int = 12) -> DataFrame:
    """Hold-out weeks ``(keys, week_end, step, actual, forecast)`` under the seasonal naive rule.

    Step ``h`` of the hold-out gets the training value one season earlier,
    ``y[n_train + h - m * ceil(h / m)]``, so horizons past one season repeat
    the last training season and no hold-out value is ever used.  Seasons are
    counted in positions of the split, the series the seasonal ARIMA sees.
    Keys whose training part is shorter than one season get no forecast.
    """
    keys = list(keys or [])
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    s = split.withColumn("_n_train", F.count(F.when(F.col("split") == "train", 1)).over(whole))
    step = F.col("position") - F.col("_n_train")
    src = F.col("_n_train") + step - F.lit(m) * F.ceil(step / F.lit(m))
    test = s.where((F.col("split") == "test") & (F.col("_n_train") >= m)).select(
        *keys, "week_end", step.cast("int").alias("step"), src.cast("int").alias("_src"),
        F.col("payment_value").alias("actual"))
    train = split.where(F.col("split") == "train").select(
        *keys, F.col("position").alias("_src"), F.col("payment_value").alias("forecast"))
    return test.join(train, [*keys, "_src"], "inner").select(*keys, "week_end", "step", "actual", "forecast")


def seasonal_naive_errors(split: DataFrame, keys: list[str] | None = None, m: int = 12) -> DataFrame:
    """Hold-out MSE, MAE, RMSE and MAPE of the seasonal naive forecast, one row per key.

    The bar a seasonal model has to clear: a key without a full training
    season keeps its row with ``n_test = 0`` and null errors.
    """
    keys = list(keys or [])
    errors = forecast_errors(seasonal_naive_forecast(split, keys, m), keys).select(
        *keys, F.col("n").alias("n_test"), "mse", "mae", "rmse", "mape")
    if not keys:
        return errors.select(F.coalesce("n_test", F.lit(0)).alias("n_test"), "mse", "mae", "rmse", "mape")
    return split.select(*keys).distinct().join(errors, keys, "left").select(
        *keys, F.coalesce("n_test", F.lit(0)).alias("n_test"), "mse", "mae", "rmse", "mape")


def model_comparison(split: DataFrame, arima_aligned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hold-out errors of every weekly model per key, ranked by RMSE (1 = best).

    Models: the seasonal ARIMA on raw and log revenue (``arima_aligned`` as
    returned by the backtest), the seasonal naive forecast and the raw and log
    training means.  Each model is scored on the hold-out weeks it could
    forecast, counted in ``n_test``.
    """
    keys = list(keys or [])
    rows = [
        arima_aligned.select(*keys, F.concat(F.lit("arima_"), "transform").alias("model"), "actual", "forecast"),
        seasonal_naive_forecast(split, keys).select(*keys, F.lit("seasonal_naive").alias("model"), "actual",
                                                    "forecast"),
        align_forecast(stand_in_forecast(split, keys), split, keys).select(
            *keys, F.concat(F.lit("mean_"), "transform").alias("model"), "actual", "forecast"),
    ]
    scored = rows[0].unionByName(rows[1]).unionByName(rows[2])
    errors = forecast_errors(scored, [*keys, "model"])
    order = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    rank = F.row_number().over(order.orderBy(F.col("rmse").asc_nulls_last(), "model")).cast("int")
    return errors.select(*keys, "model", F.col("n").alias("n_test"), "rmse", "mae", "mape", rank.alias("rank"))
