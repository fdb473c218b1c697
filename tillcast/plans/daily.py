"""The daily category panel and the sample tables of the neural backtest.

The panel has one row per (date, category group) with the day's revenue and
covariates.  Scaling, feature vectors, 30-step windows, the chronological
split and cross-validation folds are all window expressions partitioned by
category, so each category's series stays in one task and categories never
influence each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.metrics import MAPE_EPS
from ..operators.regression import least_squares
from ..operators.windows import between_bounds, chronological_split, kfold_assign, minmax_inverse, minmax_scale, \
    position, sliding_windows

KEY = "category_combined"
FEATURES = ["is_holiday", "promotion_flag", "temp", "cloudcover", "precip"]
STEPS = 30


def daily_category_sales(facts: DataFrame) -> DataFrame:
    """Per date and category: revenue, and the covariates of the group's lowest order_id.

    Facts with any null column (incomplete weather) are left out first.
    """
    cond = F.lit(True)
    for c in facts.columns:
        cond = cond & F.col(c).isNotNull()
    full = facts.where(cond)
    pick = F.min(F.struct("order_id", *FEATURES)).alias("f")
    out = full.groupBy("date", KEY).agg(F.sum("payment_value").cast("double").alias("payment_value"), pick)
    return out.select("date", KEY, "payment_value", *[F.col(f"f.{c}").alias(c) for c in FEATURES])


def category_first_seen(panel: DataFrame) -> DataFrame:
    """Categories by first appearance: earliest date, then name; ranked 1..n."""
    first = panel.groupBy(KEY).agg(F.min("date").alias("first_seen"))
    w = Window.partitionBy(F.lit(0)).orderBy("first_seen", KEY)
    return first.withColumn("rank", F.row_number().over(w).cast("int"))


def top_categories(panel: DataFrame, n: int = 12) -> DataFrame:
    """Panel rows of the first ``n`` categories by first appearance."""
    # the panel has a row a day and category, so one task can rank it without building it again
    seen = panel.withColumn("_first", F.min("date").over(Window.partitionBy(KEY)))
    ranked = seen.withColumn("_rank", F.dense_rank().over(Window.orderBy("_first", KEY)))
    return ranked.where(F.col("_rank") <= n).select(*panel.columns)


def scaled_panel(panel: DataFrame) -> DataFrame:
    """Panel with per-category ``lo``, ``hi`` and ``sales_scaled`` in [0, 1]."""
    return minmax_scale(panel, [KEY], "payment_value", "sales_scaled")


def marked_panel(panel: DataFrame, samples: DataFrame) -> DataFrame:
    """Panel rows with ``split``: 'test' from the category's first test sample on, 'train' before it.

    ``samples`` are the split samples; a category without any loses its rows.
    """
    first = samples.groupBy(KEY).agg(F.min(F.when(F.col("split") == "test", F.col("date"))).alias("_first_test"))
    return panel.join(first, KEY).withColumn("split", F.when(F.col("date") >= F.col("_first_test"), "test").otherwise("train")).drop("_first_test")


def samples_scaled_by(samples: DataFrame, panel: DataFrame, bounds: DataFrame) -> DataFrame:
    """Samples whose target is the day's revenue between stored ``bounds``; unclipped, so test values may leave 0 to 1."""
    revenue = panel.select(KEY, "date", "payment_value")
    rows = samples.select(KEY, "date", "split", "x").join(revenue, [KEY, "date"]).join(bounds, KEY)
    return rows.select(KEY, "date", "split", "x", between_bounds(F.col("payment_value"), F.col("lo"), F.col("hi")).alias("y"), "lo", "hi")


def feature_vector() -> F.Column:
    """The five covariates as doubles, in a fixed order."""
    return F.array(F.col("is_holiday").cast("int").cast("double"), F.col("promotion_flag").cast("double"),
                   F.col("temp").cast("double"), F.col("cloudcover").cast("double"), F.col("precip").cast("double"))


def feature_rows(panel: DataFrame) -> DataFrame:
    return panel.select(KEY, "date", position([KEY], ["date"]).alias("position"),
                        feature_vector().alias("features"))


def sliding_sequences(panel: DataFrame, steps: int = STEPS) -> DataFrame:
    """One sample per row with ``steps`` earlier rows: x = their feature vectors, y = the row's scaled revenue.

    Steps count rows, not days (days without sales are skipped).
    """
    scaled = scaled_panel(panel).withColumn("features", feature_vector())
    x = sliding_windows(scaled, [KEY], "date", "features", steps)
    samples = scaled.select(KEY, "date", x.alias("x"), F.col("sales_scaled").alias("y"), "lo", "hi")
    return samples.where(F.size("x") == steps)


def sequence_split(samples: DataFrame, frac: float = 0.8) -> DataFrame:
    return chronological_split(samples, [KEY], "date", frac, "sample_position")


def training_folds(split_samples: DataFrame, k: int = 3) -> DataFrame:
    return kfold_assign(split_samples.where(F.col("split") == "train"), [KEY], "date", k)


def series_lengths(panel: DataFrame, steps: int = STEPS, frac: float = 0.8) -> DataFrame:
    """Daily rows, samples and training samples each category gets."""
    n = panel.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_days"))
    n_samples = F.greatest(F.col("n_days") - steps, F.lit(0))
    n_train = F.floor(n_samples * F.lit(frac))
    out = n.select(KEY, F.col("n_days").cast("bigint"), n_samples.cast("bigint").alias("n_samples"),
                   n_train.cast("bigint").alias("n_train"))
    out = out.withColumn("n_test", F.col("n_samples") - F.col("n_train"))
    return out.withColumn("status", F.when((F.col("n_train") >= 3) & (F.col("n_test") >= 1), "ok")
                          .otherwise("too_short"))


def driver_effects(panel: DataFrame) -> DataFrame:
    """Per category and covariate: its effect on the day's revenue by least squares, in revenue per unit.

    Effects without an estimate are null: covariates with one value, and categories that cannot be fitted.
    """
    named = panel.withColumn("is_holiday", F.col("is_holiday").cast("int"))
    fits = least_squares(named, [KEY], "payment_value", FEATURES)
    return fits.select(KEY, F.explode("terms").alias("t"), "n", "r_squared").select(
        KEY, "t.term", F.col("n").alias("n_days"), "t.estimate", "t.std_error", "r_squared")


def mean_forecast_report(split_samples: DataFrame) -> DataFrame:
    """Per category: RMSE and MAPE on the revenue scale of the training-mean stand-in prediction."""
    w = Window.partitionBy(KEY)
    s = split_samples.withColumn("pred", F.avg(F.when(F.col("split") == "train", F.col("y"))).over(w)) \
        .withColumn("n_train", F.count(F.when(F.col("split") == "train", 1)).over(w))
    test = s.where((F.col("split") == "test") & (F.col("n_train") > 0))
    actual = minmax_inverse(F.col("y"), F.col("lo"), F.col("hi"))
    pred = minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi"))
    e = actual - pred
    return test.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_test"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e) / F.greatest(F.abs(actual), F.lit(MAPE_EPS))) * 100).alias("mape"),
    ).select(KEY, "n_test", F.lit(None).cast("string").alias("best_params"), "rmse", "mape")
