"""Seasonal ARIMA backtests for many series at once.

A series table ``(keys..., transform, week_end, y, split)`` is shuffled so
that each (series, transform) lands whole in one task; the task runs the
stepwise order search of :mod:`tillcast.functions.arima` and returns one model
row.  Models are ordinary rows (orders, coefficients, standard errors, fit
criteria, search trace and the state needed to forecast), so they can be
written, inspected and scored in a later job.  Forecasting is a map over
model rows; scoring is a join by step and a grouped aggregate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir, ship_package
from ..functions import arima as core
from ..operators.metrics import forecast_errors
from ..operators.windows import position

TRACE_TYPE = T.ArrayType(T.StructType([
    T.StructField("orders", T.StringType()), T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("seasonal_p", T.IntegerType()), T.StructField("seasonal_d", T.IntegerType()),
    T.StructField("seasonal_q", T.IntegerType()), T.StructField("intercept", T.BooleanType()),
    T.StructField("aic", T.DoubleType()), T.StructField("status", T.StringType())]))

MODEL_FIELDS = [
    T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("seasonal_p", T.IntegerType()), T.StructField("seasonal_d", T.IntegerType()),
    T.StructField("seasonal_q", T.IntegerType()), T.StructField("m", T.IntegerType()),
    T.StructField("intercept", T.BooleanType()),
    T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("std_error", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()), T.StructField("loglik", T.DoubleType()),
    T.StructField("aic", T.DoubleType()), T.StructField("n_obs", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("history", T.ArrayType(T.DoubleType())), T.StructField("resid", T.ArrayType(T.DoubleType())),
    T.StructField("trace", TRACE_TYPE),
]


def _clean(v):
    return None if v is None or (isinstance(v, float) and not math.isfinite(v)) else float(v)


def fit_models(series: DataFrame, keys: list[str], ts: str = "week_end", y: str = "y", seasonal: bool = True,
               m: int = 12, min_len: int = 8, partitions: int | None = None) -> DataFrame:
    """One model row per key: the stepwise search's best order fitted to the series.

    The series are hash-partitioned by key first, with an explicit partition
    count, so that adaptive execution cannot pack many CPU-heavy fits into one
    task.
    """
    keys = list(keys)
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(key_fields + MODEL_FIELDS)
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        kv = [pdf.iloc[0][k] for k in keys]
        v = pdf[y].astype(float).to_numpy()
        empty = [None] * 8 + [[], [], []] + [None, None, None, len(v)]
        if len(v) < min_len or not np.all(np.isfinite(v)):
            return pd.DataFrame([kv + empty + ["too_short" if len(v) < min_len else "bad_values", v.tolist(), [], []]],
                                columns=names)
        best, trace = core.auto_arima(v, seasonal=seasonal, m=m)
        tr = [dict(orders=t[0], p=t[1], d=t[2], q=t[3], seasonal_p=t[4], seasonal_d=t[5], seasonal_q=t[6],
                   intercept=bool(t[7]), aic=_clean(t[8]), status=t[9]) for t in trace]
        if best is None:
            return pd.DataFrame([kv + empty + ["failed", v.tolist(), [], tr]], columns=names)
        o = best.order
        row = kv + [o.p, o.d, o.q, o.P, o.D, o.Q, o.m, o.intercept, best.names,
                    [float(x) for x in best.params], [_clean(x) for x in best.se],
                    float(best.sigma2), float(best.loglik), float(best.aic), int(best.n_obs), best.status,
                    v.tolist(), [float(x) for x in best.resid], tr]
        return pd.DataFrame([row], columns=names)

    ship_package(series.sparkSession)
    # several partitions per core even out fits of very different cost
    n = partitions or max(4 * series.sparkSession.sparkContext.defaultParallelism, 1)
    src = series.select(*keys, ts, y).repartition(n, *keys)
    return src.groupBy(*keys).applyInPandas(run, schema)


def search_trace(models: DataFrame, keys: list[str]) -> DataFrame:
    """Every candidate tried, in search order, with ``is_best`` marking the chosen one."""
    t = models.select(*keys, F.posexplode("trace").alias("attempt", "c"),
                      F.col("p").alias("_p"), F.col("q").alias("_q"), F.col("seasonal_p").alias("_sp"),
                      F.col("seasonal_q").alias("_sq"), F.col("intercept").alias("_i"))
    best = ((F.col("c.p") == F.col("_p")) & (F.col("c.q") == F.col("_q")) & (F.col("c.seasonal_p") == F.col("_sp"))
            & (F.col("c.seasonal_q") == F.col("_sq")) & (F.col("c.intercept") == F.col("_i")))
    return t.select(*keys, (F.col("attempt") + 1).cast("int").alias("attempt"), "c.orders", "c.p", "c.d", "c.q",
                    "c.seasonal_p", "c.seasonal_d", "c.seasonal_q", "c.intercept", "c.aic", "c.status",
                    F.coalesce(best, F.lit(False)).alias("is_best"))


def summary(models: DataFrame, keys: list[str]) -> DataFrame:
    """One row per model term: estimate and standard error, with the model's orders and criteria."""
    orders = F.format_string("(%d,%d,%d)(%d,%d,%d)[%d]", "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "m")
    return models.select(*keys, orders.alias("orders"), "sigma2", "loglik", "aic", "n_obs", "status",
                         F.inline_outer(F.arrays_zip(F.col("terms").alias("term"), F.col("coef").alias("estimate"),
                                                     F.col("std_error").alias("std_error"))))


FORECAST_FIELDS = [T.StructField("step", T.IntegerType()), T.StructField("forecast", T.DoubleType()),
                   T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType())]


def forecast(models: DataFrame, horizons: DataFrame, keys: list[str], exp_keys: tuple = ()) -> DataFrame:
    """Forecast each model ``h`` steps from the end of its training series, with 95% bounds.

    ``horizons`` holds ``(keys..., h)``.  Rows of models whose transform is in
    ``exp_keys`` are mapped back with ``exp`` (forecast and bounds alike).
    """
    keys = list(keys)
    joined = models.join(horizons, keys, "inner").where(F.col("status") == "ok")
    key_fields = [joined.schema[k] for k in keys]
    schema = T.StructType(key_fields + FORECAST_FIELDS)

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                rd = r._asdict()
                o = core.Order(rd["p"], rd["d"], rd["q"], rd["seasonal_p"], rd["seasonal_d"], rd["seasonal_q"],
                               rd["m"], bool(rd["intercept"]))
                mean, lo, hi = core.forecast(np.asarray(rd["history"], float), o, np.asarray(rd["coef"], float),
                                             np.asarray(rd["resid"], float), rd["sigma2"], int(rd["h"]))
                for s in range(int(rd["h"])):
                    out.append([rd[k] for k in keys] + [s + 1, float(mean[s]), float(lo[s]), float(hi[s])])
            yield pd.DataFrame(out, columns=schema.fieldNames())

    ship_package(models.sparkSession)
    fc = joined.select(*keys, "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "m", "intercept",
                       "history", "coef", "resid", "sigma2", "h").mapInPandas(run, schema)
    if exp_keys and "transform" in keys:
        back = F.col("transform").isin(list(exp_keys))
        for c in ("forecast", "lower", "upper"):
            fc = fc.withColumn(c, F.when(back, F.exp(F.col(c))).otherwise(F.col(c)))
    return fc


def transform_long(split: DataFrame, keys: list[str]) -> DataFrame:
    """Raw and log versions of a split weekly series stacked under a ``transform`` column."""
    return split.select(*keys, "week_end", "split", "payment_value", F.explode(F.array(
        F.struct(F.lit("raw").alias("transform"), F.col("payment_value").alias("y")),
        F.struct(F.lit("log").alias("transform"), F.col("log_payment_value").alias("y")))).alias("s")) \
        .select(*keys, "s.transform", "week_end", "split", "payment_value", "s.y")


def backtest(split: DataFrame, keys: list[str], m: int = 12):
    """Seasonal search on the training weeks of raw and log revenue, hold-out forecasts and errors.

    Returns ``(models, aligned, errors)``; ``aligned`` has one row per key,
    transform and test week with actual, forecast and bounds on the revenue scale.
    """
    keys = list(keys)
    mk = [*keys, "transform"]
    long = transform_long(split, keys)
    # forecasts and the order report both read the models: store them once in the
    # shared folder so the fits run a single time and later stages start from the table
    shared_dir(split.sparkSession)
    models = fit_models(long.where(F.col("split") == "train"), mk, seasonal=True, m=m).checkpoint(eager=True)
    test = long.where(F.col("split") == "test").withColumn("step", position(mk, ["week_end"]))
    horizons = test.groupBy(*mk).agg(F.max("step").alias("h"))
    fc = forecast(models, horizons, mk, exp_keys=("log",))
    aligned = test.select(*mk, "week_end", "step", F.col("payment_value").alias("actual")).join(fc, [*mk, "step"])
    errors = forecast_errors(aligned, mk).select(*mk, F.col("n").alias("n_test"), "mse", "mae", "rmse")
    orders = models.select(*mk, "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "m", "aic",
                           F.col("status").alias("model_status"))
    return models, aligned, orders.join(errors, mk, "left")
