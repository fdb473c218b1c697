"""Ready-to-run jobs over a folder of landed shop tables.

Each function takes a session and the folder holding ``<table>.parquet``
files and returns a DataFrame.  Model fits and streams run first; the other jobs
run when the caller writes or collects them.  They are thin compositions of the plans in :mod:`tillcast.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import approx, daily, facts as fx, outlook, quality, reconcile, weekly
from .sources import responses as rs
from .sources.tables import load_shop_tables


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The shop tables of ``folder`` as they are now, files landed since the last job included."""
    return load_shop_tables(spark, folder)


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.build_order_facts(_tables(spark, folder))


# ---- sources -------------------------------------------------------------

def weather_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    return rs.weather_from_responses(_tables(spark, folder)["api_responses"])


def holidays_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    return rs.holidays_from_responses(_tables(spark, folder)["api_responses"])


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    return rs.rejected_responses(_tables(spark, folder)["api_responses"])


def holiday_dates_union(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rs.holiday_dates_union(t["api_responses"], t["holiday_calendar"])


# ---- fact build ----------------------------------------------------------

def _translations(t: dict[str, DataFrame]) -> DataFrame:
    return t["category_names"].select("product_category_name", "product_category_name_english")


def recode_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fx.recode_categories(_translations(t), t.get("category_groups"))


def first_payment_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return fx.first_payment_per_order(_tables(spark, folder)["purchase_payments"])


def first_item_per_order(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    out = fx.first_item_per_order(t["purchase_lines"], t["products"], _translations(t),
                                  ["product_category_name"], t.get("category_groups"))
    return out.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                      "product_category_name", "product_category_name_english", "category_combined")


def orders_with_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fx.orders_with_first_payment(t["purchases"], t["purchase_payments"]).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "payment_sequential",
        "payment_type", "payment_value")


def translated_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fx.translated_products(t["products"], _translations(t), t.get("category_groups")).select(
        "product_id", "product_category_name", "product_category_name_english", "category_combined")


def build_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts(spark, folder)


def order_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.order_stage_counts(_tables(spark, folder))


def profile_joined_orders(spark: SparkSession, folder: str) -> DataFrame:
    return fx.profile_columns(fx.joined_orders(_tables(spark, folder)))


def enrich_weather(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    days = t["purchases"].select(F.to_date("order_purchase_timestamp").alias("date")).distinct()
    weather = rs.weather_from_responses(t["api_responses"]).withColumn("has_weather", F.lit(True))
    out = days.join(weather, "date", "left")
    return out.select("date", "temp", "cloudcover", "precip",
                      F.coalesce("has_weather", F.lit(False)).alias("has_weather"))


def flag_holidays(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fx.flag_holidays(fx.purchase_days(t["purchases"]), t["holiday_calendar"]).select(
        "date", "is_holiday", F.col("n_purchases").cast("bigint"))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fx.weather_coverage(fx.build_order_facts(t), rs.weather_from_responses(t["api_responses"]))


def raw_input_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_input_checks(_tables(spark, folder))


def preview_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.preview_order_facts(_facts(spark, folder), 10)


# ---- series --------------------------------------------------------------

def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_revenue(_facts(spark, folder))


def weekly_revenue_from_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.from_cutoff(weekly.weekly_revenue(_facts(spark, folder)))


def log_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.log_series(weekly.from_cutoff(weekly.weekly_revenue(_facts(spark, folder))))


def weekly_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_split(_facts(spark, folder))


def weekly_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.split_counts(weekly.weekly_split(_facts(spark, folder)))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.revenue_series(_facts(spark, folder), [], "day")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.revenue_series(_facts(spark, folder), [], "month")


def weekly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_revenue(_facts(spark, folder), ["category_combined"])


def _facts_with_first_item(spark: SparkSession, folder: str, col: str) -> DataFrame:
    """Facts carrying a column of the order's first item, from the same pass over the lines."""
    return fx.build_order_facts(_tables(spark, folder), carry=(col,))


def weekly_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_revenue(_facts_with_first_item(spark, folder, "product_id"), ["product_id"])


def weekly_revenue_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_revenue(_facts_with_first_item(spark, folder, "seller_id"), ["seller_id"])


# ---- forecasts for many series, beyond the hold-out ----------------------

def category_revenue_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Every category's twelve weeks after the data ends, with 95% bounds."""
    return outlook.revenue_outlook(_facts(spark, folder), ["category_combined"])


def global_seller_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out forecasts of every seller from one model trained on all of them."""
    return outlook.seller_forecast(_facts_with_first_item(spark, folder, "seller_id"))


def coherent_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out forecasts of the shop, its categories and their sellers that add up."""
    return outlook.coherent_forecast(_facts_with_first_item(spark, folder, "seller_id"))


def product_demand_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which products sell often and evenly enough for a model of their own."""
    return outlook.demand_classes(_facts_with_first_item(spark, folder, "product_id"))


# ---- where the money goes ------------------------------------------------

def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment under the one cause for which the revenue series count it or not."""
    return reconcile.revenue_reconciliation(_tables(spark, folder))


def item_revenue_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Payments credited to the categories of all items bought, beside what the category series count."""
    t = _tables(spark, folder)
    return reconcile.item_revenue_attribution(t, weekly.weekly_revenue(fx.build_order_facts(t), ["category_combined"]))


def revenue_change_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Week-to-week changes per category, split into more orders and dearer orders."""
    return reconcile.revenue_change_explained(_facts(spark, folder))


# ---- stand-in forecasts and scoring --------------------------------------

def _aligned(spark: SparkSession, folder: str):
    split = weekly.weekly_split(_facts(spark, folder))
    return split, weekly.align_forecast(weekly.stand_in_forecast(split), split)


def mean_forecast_weekly_errors(spark: SparkSession, folder: str) -> DataFrame:
    _, aligned = _aligned(spark, folder)
    from .operators.metrics import forecast_errors
    return forecast_errors(aligned.where(F.col("transform") == "raw"), []).select(
        F.col("n").alias("n_test"), "mse", "mae", "rmse")


def mean_forecast_weekly_mape(spark: SparkSession, folder: str) -> DataFrame:
    _, aligned = _aligned(spark, folder)
    from .operators.metrics import forecast_errors
    return forecast_errors(aligned.where(F.col("transform") == "raw"), []).select("mape")


def compare_transforms(spark: SparkSession, folder: str) -> DataFrame:
    _, aligned = _aligned(spark, folder)
    return weekly.compare_transforms(aligned)


def align_forecast_steps(spark: SparkSession, folder: str) -> DataFrame:
    _, aligned = _aligned(spark, folder)
    return aligned.where(F.col("transform") == "raw").select("week_end", "step", "actual", "forecast")


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    split, aligned = _aligned(spark, folder)
    return weekly.forecast_vs_actual(split, aligned)


# ---- daily panel ---------------------------------------------------------

def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_category_sales(_facts(spark, folder))


def _top_panel(spark: SparkSession, folder: str) -> DataFrame:
    return daily.top_categories(_panel(spark, folder), 12)


def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder)


def category_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return daily.category_first_seen(_panel(spark, folder))


def top_categories_by_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return _top_panel(spark, folder)


def category_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return daily.scaled_panel(_top_panel(spark, folder)).select(
        "category_combined", "date", "payment_value", "lo", "hi", "sales_scaled")


def minmax_inverse(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.windows import minmax_inverse as inv
    s = daily.scaled_panel(_top_panel(spark, folder))
    return s.select("category_combined", "date",
                    inv(F.col("sales_scaled"), F.col("lo"), F.col("hi")).alias("restored"))


def daily_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return daily.feature_rows(_top_panel(spark, folder))


def sliding_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return daily.sliding_sequences(_top_panel(spark, folder)).select("category_combined", "date", "x", "y")


def _split_samples(spark: SparkSession, folder: str) -> DataFrame:
    return daily.sequence_split(daily.sliding_sequences(_top_panel(spark, folder)))


def sequence_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split_samples(spark, folder).select("category_combined", "date", "sample_position", "split")


def leak_free_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Samples with revenue scaled by bounds learnt before each category's test days.

    The bounds are written as a table of their own and read back, as a run on later days would do.
    Bounds and samples both need the panel, a row a day and category, so it is stored: the facts are built once.
    """
    from .operators.windows import scaling_bounds
    from .session import new_work_path, stored
    panel = stored(_top_panel(spark, folder))
    samples = daily.sequence_split(daily.sliding_sequences(panel))
    path = new_work_path(spark, "scaling-bounds")
    scaling_bounds(daily.marked_panel(panel, samples), ["category_combined"], "payment_value", fit_on="train").write.parquet(path)
    return daily.samples_scaled_by(samples, panel, spark.read.parquet(path))


def sales_driver_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How holidays, promotions and weather move each category's daily revenue."""
    return daily.driver_effects(_panel(spark, folder))


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    return daily.training_folds(_split_samples(spark, folder), 3).select("category_combined", "date", "fold")


def category_series_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return daily.series_lengths(_top_panel(spark, folder))


def category_mean_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily.mean_forecast_report(_split_samples(spark, folder))


# ---- approximate summaries -----------------------------------------------

def approx_weekly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.weekly_distinct_customers(_tables(spark, folder)["purchases"])


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.order_value_quantiles(_facts(spark, folder))


# ---- diagnostics ---------------------------------------------------------

def _weekly_from_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.from_cutoff(weekly.weekly_revenue(_facts(spark, folder)))


def adf_weekly(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import diagnostics
    return diagnostics.adf_test(_weekly_from_cutoff(spark, folder), [])


def acf_weekly(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import diagnostics
    return diagnostics.acf_table(_weekly_from_cutoff(spark, folder), [])


def pacf_weekly(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import diagnostics
    return diagnostics.pacf_table(_weekly_from_cutoff(spark, folder), [])


def kpss_differencing_order(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import diagnostics
    return diagnostics.kpss_order(_weekly_from_cutoff(spark, folder), [])


def seasonal_differencing_order(spark: SparkSession, folder: str) -> DataFrame:
    """OCSB seasonal differencing order (period 12 weeks) of the raw and log training series."""
    from .plans import diagnostics
    split = weekly.weekly_split(_facts(spark, folder)).where(F.col("split") == "train")
    long = split.select("week_end", F.explode(F.array(
        F.struct(F.lit("raw").alias("transform"), F.col("payment_value").alias("y")),
        F.struct(F.lit("log").alias("transform"), F.col("log_payment_value").alias("y")))).alias("s")) \
        .select("week_end", "s.transform", "s.y")
    return diagnostics.seasonal_order(long, ["transform"], 12, y="y")


def diagnostics_by_category(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import diagnostics
    series = weekly.from_cutoff(weekly.weekly_revenue(_facts(spark, folder), ["category_combined"]))
    return diagnostics.diagnostics(series, ["category_combined"])


# ---- streaming -----------------------------------------------------------
# Each job runs its stream until it has caught up with the landed files, with
# checkpoint and output in a fresh folder under the session's shared folder,
# and returns the resulting table.

def stream_dedup_purchases(spark: SparkSession, folder: str) -> DataFrame:
    from .session import new_work_path
    from .sources.tables import SCHEMAS
    from .streaming import streams
    run = new_work_path(spark, "dedup-purchases")
    streams.dedup_purchases(spark, folder, f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(SCHEMAS["purchases"]).parquet(f"{run}/table")


def stream_order_facts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from .session import new_work_path
    from .streaming import streams
    run = new_work_path(spark, "facts-upsert")
    streams.upsert_order_facts(spark, folder, folder, f"{run}/table", f"{run}/checkpoint", f"{run}/static")
    return streams.read_order_facts(spark, f"{run}/table")


def stream_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from .session import new_work_path
    from .streaming import streams
    run = new_work_path(spark, "weekly-stream")
    streams.weekly_revenue_stream(spark, folder, folder, f"{run}/table", f"{run}/checkpoint", f"{run}/static")
    return streams.read_weekly_revenue(spark, f"{run}/table")


def stream_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from .session import new_work_path
    from .streaming import streams
    run = new_work_path(spark, "responses-stream")
    streams.ingest_responses(spark, folder, f"{run}/tables", f"{run}/checkpoint")
    return streams.read_weather(spark, f"{run}/tables")


# ---- ARIMA ---------------------------------------------------------------

def _nonseasonal(series: DataFrame, transform: str) -> DataFrame:
    from .plans import arima
    long = series.select(F.lit(transform).alias("transform"), "week_end", F.col(
        "log_payment_value" if transform == "log" else "payment_value").alias("y"))
    return arima.fit_models(long, ["transform"], seasonal=False, m=1)


def auto_arima_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Stepwise non-seasonal order search on raw weekly revenue from the cutoff (zero weeks kept)."""
    return _nonseasonal(_weekly_from_cutoff(spark, folder), "raw").drop("history", "resid")


def auto_arima_log(spark: SparkSession, folder: str) -> DataFrame:
    """The same search on the log of positive weekly revenue from the cutoff."""
    return _nonseasonal(weekly.log_series(_weekly_from_cutoff(spark, folder)), "log").drop("history", "resid")


def _seasonal_models(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import arima
    split = weekly.weekly_split(_facts(spark, folder))
    long = arima.transform_long(split, []).where(F.col("split") == "train")
    return arima.fit_models(long, ["transform"], seasonal=True, m=12)


def seasonal_arima_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal (period 12 weeks) stepwise fits on the training weeks of raw and log revenue."""
    return _seasonal_models(spark, folder).drop("trace")


def arima_summary(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import arima
    return arima.summary(_seasonal_models(spark, folder), ["transform"])


def arima_search_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates tried by the non-seasonal (raw, log) and seasonal (raw, log) searches."""
    from .plans import arima
    base = _weekly_from_cutoff(spark, folder)
    nonseas = _nonseasonal(base, "raw").unionByName(_nonseasonal(weekly.log_series(base), "log"))
    parts = [nonseas.withColumn("search", F.lit("non_seasonal")),
             _seasonal_models(spark, folder).withColumn("search", F.lit("seasonal"))]
    models = parts[0].unionByName(parts[1])
    return arima.search_trace(models, ["search", "transform"])


def arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out forecasts of the seasonal raw and log models with 95% bounds, on the revenue scale."""
    from .plans import arima
    split = weekly.weekly_split(_facts(spark, folder))
    _, aligned, _ = arima.backtest(split, [])
    return aligned.select("transform", "step", "week_end", "actual", "forecast", "lower", "upper")


def weekly_arima_backtest(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import arima
    _, _, errors = arima.backtest(weekly.weekly_split(_facts(spark, folder)), [])
    return errors


def category_arima_models(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal models per category group and transform, fitted to the training weeks of the backtest.

    Orders, terms with estimates and standard errors, fit criteria and status,
    without the stored series and residuals, so the chosen models can be read
    and compared across categories.
    """
    from .plans import arima
    keys = ["category_combined"]
    split = weekly.weekly_split(_facts(spark, folder), keys)
    long = arima.transform_long(split, keys).where(F.col("split") == "train")
    return arima.fit_models(long, [*keys, "transform"], seasonal=True, m=12).drop("history", "resid", "trace")


def category_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per category group: seasonal ARIMA (raw, log), seasonal naive and training means, ranked by RMSE.

    The weekly split is small (categories x weeks) and feeds the fits and all
    three scorers, so it is checkpointed once instead of rebuilding the facts
    for each branch.
    """
    from .plans import arima
    from .session import shared_dir
    keys = ["category_combined"]
    shared_dir(spark)
    split = weekly.weekly_split(_facts(spark, folder), keys).checkpoint(eager=True)
    _, aligned, _ = arima.backtest(split, keys)
    return weekly.model_comparison(split, aligned, keys)


def weekly_seasonal_naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out errors of the seasonal naive forecast (the value 12 weeks earlier) on weekly revenue."""
    return weekly.seasonal_naive_errors(weekly.weekly_split(_facts(spark, folder)))


def category_seasonal_naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The same seasonal naive baseline per category group, to set beside the category ARIMA errors."""
    keys = ["category_combined"]
    return weekly.seasonal_naive_errors(weekly.weekly_split(_facts(spark, folder), keys), keys)


def category_weekly_arima_backtest(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import arima
    split = weekly.weekly_split(_facts(spark, folder), ["category_combined"])
    _, _, errors = arima.backtest(split, ["category_combined"])
    return errors


# ---- LSTM ----------------------------------------------------------------

def lstm_candidates(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import lstm
    return lstm.candidates(_top_panel(spark, folder), 10, 42).drop("candidate")


def fit_lstm(spark: SparkSession, folder: str) -> DataFrame:
    """One network per category with the default setting (50 units, dropout 0.2, batch 32, 10 epochs)."""
    from .plans import lstm
    from .session import shared_dir
    shared_dir(spark)
    labelled = lstm.labelled_panel(_top_panel(spark, folder)).checkpoint(eager=True)
    params = labelled.select("category_combined").distinct().select(
        "category_combined", *[F.lit(v).alias(k) for k, v in lstm.DEFAULT_PARAMS.items()])
    return lstm.fit_models(labelled, params)


def tune_lstm(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold R^2 of every candidate per category, the winner marked, with the refit's status."""
    from .plans import lstm
    _, scores, models = lstm.tune(_top_panel(spark, folder))
    mean = scores.groupBy("category_combined", "candidate").agg(
        F.avg("r2").alias("cv_score"), F.count("r2").cast("int").alias("n_folds"))
    cands = lstm.candidates(_top_panel(spark, folder))
    best = models.select("category_combined", *lstm.PARAM_COLS, F.lit(True).alias("is_best"),
                         F.col("status").alias("refit_status"), F.col("train_loss").alias("refit_loss"))
    out = mean.join(cands, ["category_combined", "candidate"]).join(
        best, ["category_combined", *lstm.PARAM_COLS], "left")
    return out.select("category_combined", *lstm.PARAM_COLS, "cv_score", "n_folds",
                      F.coalesce("is_best", F.lit(False)).alias("is_best"), "refit_status", "refit_loss")


def lstm_predict(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import lstm
    labelled, _, models = lstm.tune(_top_panel(spark, folder))
    return lstm.predict(labelled, models)


def category_lstm_backtest(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import lstm
    _, rep = lstm.backtest(_top_panel(spark, folder))
    return rep


def lstm_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Best settings, cross-validation score and hold-out errors of each category's tuned network."""
    from .plans import lstm
    return lstm.performance(_top_panel(spark, folder))


# ---- further reports -----------------------------------------------------

def arima_interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of hold-out weeks whose actual revenue falls inside the seasonal model's 95% interval.

    A well-calibrated interval covers about 95% of weeks; much less means the
    model is over-confident, which matters more than point error when the
    forecast drives stock decisions.
    """
    from .plans import arima
    _, aligned, _ = arima.backtest(weekly.weekly_split(_facts(spark, folder)), [])
    inside = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
    return aligned.groupBy("transform").agg(
        F.count(F.lit(1)).cast("int").alias("n_test"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))


def weekly_promotion_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: orders, share of orders paid below their first item's price, and that share of revenue.

    The promotion flag is one of the neural model's covariates; this shows how
    often it fires and how much revenue it touches, week by week.
    """
    from .operators.series import week_end
    facts = _facts(spark, folder)
    promo = F.col("promotion_flag") == 1
    return facts.groupBy(week_end("date").alias("week_end")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.avg(promo.cast("double")).alias("promotion_share"),
        F.try_divide(F.sum(F.when(promo, F.col("payment_value")).otherwise(0)), F.sum("payment_value")).cast("double")
        .alias("promotion_revenue_share"))
