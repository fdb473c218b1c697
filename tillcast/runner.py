"""Batch runs that write their results: the fact build with its side tables, and the backtests.

Every output is a Parquet table under one output folder, so downstream jobs
(and later runs of the models) read stored tables instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.windows import scaling_bounds
from .plans import arima, daily, facts as fx, lstm, quality, weekly
from .sources import responses as rs
from .sources.tables import load_shop_tables


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; an existing path is an error, never replaced."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def build_fact_tables(spark: SparkSession, in_folder: str, out_folder: str) -> dict[str, int]:
    """Parse responses, validate inputs, build and write ``order_facts`` and its side tables.

    Writes ``weather``, ``holidays``, ``rejected_responses`` (the retry queue),
    ``quarantine/<table>__<rule>``, ``order_facts`` (partitioned by year) and
    ``stage_counts``.  The stage counts take a second pass over the inputs; the
    rows counted while the facts are written must agree with them.
    """
    out = out_folder.rstrip("/")
    t = load_shop_tables(spark, in_folder)
    _write(rs.weather_from_responses(t["api_responses"]), f"{out}/weather")
    _write(rs.holidays_from_responses(t["api_responses"]), f"{out}/holidays")
    _write(rs.rejected_responses(t["api_responses"]), f"{out}/rejected_responses")
    quality.write_quarantine(t, f"{out}/quarantine")
    weather = spark.read.parquet(f"{out}/weather")
    facts = fx.facts_from_complete(fx.complete_orders(fx.joined_orders(t)), weather, t["holiday_calendar"])
    from pyspark.sql import Observation
    obs = Observation("facts")
    observed = facts.observe(obs, F.count(F.lit(1)).alias("complete"),
                             F.count(F.when(F.col("is_holiday"), 1)).alias("holiday"))
    _write(observed.withColumn("year", F.year("date")), f"{out}/order_facts", ["year"])
    counts = fx.order_stage_counts(t)
    _write(counts, f"{out}/stage_counts")
    got = {r.stage: r.n_rows for r in spark.read.parquet(f"{out}/stage_counts").collect()}
    seen = obs.get
    if seen["complete"] != got["complete"]:
        raise RuntimeError(f"fact count {seen['complete']} differs from stage count {got['complete']}")
    return got


def weekly_backtest(spark: SparkSession, facts_path: str, out_folder: str, keys: list[str] | None = None) -> None:
    """Weekly split, seasonal ARIMA models, hold-out forecasts and errors, and the comparison of the
    models with the seasonal naive and training-mean baselines, written as tables."""
    keys = list(keys or [])
    facts = spark.read.parquet(facts_path)
    _write(weekly.weekly_split(facts, keys), f"{out_folder}/weekly_split")
    split = spark.read.parquet(f"{out_folder}/weekly_split")
    models, _, _ = arima.backtest(split, keys)
    _write(models, f"{out_folder}/arima_models")
    models = spark.read.parquet(f"{out_folder}/arima_models")
    mk = [*keys, "transform"]
    long = arima.transform_long(split, keys)
    from .operators.windows import position
    test = long.where(F.col("split") == "test").withColumn("step", position(mk, ["week_end"]))
    horizons = test.groupBy(*mk).agg(F.max("step").alias("h"))
    fc = arima.forecast(models, horizons, mk, exp_keys=("log",))
    aligned = test.select(*mk, "week_end", "step", F.col("payment_value").alias("actual")).join(fc, [*mk, "step"])
    _write(aligned, f"{out_folder}/arima_forecasts")
    from .operators.metrics import forecast_errors
    aligned = spark.read.parquet(f"{out_folder}/arima_forecasts")
    _write(forecast_errors(aligned, mk), f"{out_folder}/arima_errors")
    _write(weekly.model_comparison(split, aligned, keys), f"{out_folder}/model_comparison")


def daily_backtest(spark: SparkSession, facts_path: str, out_folder: str, n_iter: int = 10, k: int = 3,
                   seed: int = 42) -> None:
    """Daily panel, scaler bounds, tuned LSTM per category, predictions and the performance report."""
    facts = spark.read.parquet(facts_path)
    panel = daily.top_categories(daily.daily_category_sales(facts), 12)
    _write(panel, f"{out_folder}/daily_sales")
    panel = spark.read.parquet(f"{out_folder}/daily_sales")
    _write(scaling_bounds(panel, [daily.KEY], "payment_value"), f"{out_folder}/scaler_bounds")
    labelled, scores, models = lstm.tune(panel, n_iter, k, seed)
    _write(scores, f"{out_folder}/lstm_cv_scores")
    _write(models, f"{out_folder}/lstm_models")
    models = spark.read.parquet(f"{out_folder}/lstm_models")
    preds = lstm.predict(labelled, models)
    _write(preds, f"{out_folder}/lstm_predictions")
    _write(lstm.report(spark.read.parquet(f"{out_folder}/lstm_predictions"), models), f"{out_folder}/performance")
