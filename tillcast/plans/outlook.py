"""Forecasts from the weekly series of many keys at once: beyond the data, pooled over all sellers, and
coherent over shop, categories and sellers.  All of it is Spark expressions and aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..functions.smoothing import smoothed_forecast
from ..operators.regression import least_squares
from ..operators.series import resample_sum
from ..session import stored
from .weekly import CUTOFF, weekly_split

MIN_WEEKS = 24
RECENT, QUARTER = 4, 12  # weeks


def revenue_outlook(facts: DataFrame, keys: list[str], horizon: int = 12, cutoff: dt.date = CUTOFF) -> DataFrame:
    """The ``horizon`` weeks after the latest week of all facts, per key, with 95% bounds.

    ``(keys, week_end, step, n_weeks, forecast, lower, upper)``.  A key's history runs from the later of the cutoff and
    its first week to the latest week, weeks without facts as 0.  Below 24 weeks the forecast is null.
    """
    sums = stored(resample_sum(facts, keys, "date", "payment_value", "week"))
    latest = sums.agg(F.max("week_end")).first()[0]
    if latest is None:
        latest = cutoff
    by_week = F.map_from_entries(F.collect_list(F.struct("week_end", F.col("payment_value").cast("double"))))
    histories = sums.groupBy(*keys).agg(F.greatest(F.min("week_end"), F.lit(cutoff)).alias("first"), by_week.alias("revenue"))
    weeks = F.when(F.col("first") <= F.lit(latest), F.sequence("first", F.lit(latest), F.expr("interval 7 days"))).otherwise(F.array().cast("array<date>"))
    values = F.transform(weeks, lambda week: F.coalesce(F.try_element_at("revenue", week), F.lit(0.0)))
    ahead = F.when(F.size("values") >= MIN_WEEKS, smoothed_forecast(F.col("values"), horizon))
    rows = histories.select(*keys, values.alias("values")).select(*keys, F.size("values").alias("n_weeks"), ahead.alias("ahead"))
    steps = rows.select(*keys, "n_weeks", "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, F.date_add(F.lit(latest), F.col("step") * 7).alias("week_end"), "step", "n_weeks",
                        *[F.element_at("ahead", F.col("step"))[c].alias(c) for c in ("forecast", "lower", "upper")])


def week_calendar(sums: DataFrame) -> list[Row]:
    """Weeks of the hold-out split with the shop's revenue: a row per week of the time span, whatever the data's size."""
    split = weekly_split(sums.withColumnRenamed("week_end", "date"))
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    recent = Window.orderBy("position").rowsBetween(-RECENT, -1)
    return split.select("week_end", "position", "split", F.coalesce(F.sum("payment_value").over(before), F.lit(0.0)).alias("shop_before"),
                        F.coalesce(F.avg("payment_value").over(recent), F.lit(0.0)).alias("shop_recent")).orderBy("position").collect()


def as_column(calendar: list[Row]) -> Column:
    rows = [F.struct(*[F.lit(value).alias(name) for name, value in week.asDict().items()]) for week in calendar]
    return F.array(*rows)


SELLER_FEATURES = ["last", "recent", "quarter", "share"]


def seller_forecast(facts: DataFrame, key: str = "seller_id") -> DataFrame:
    """``(key, week_end, actual, forecast)`` for the hold-out weeks, from one regression over all keys together.

    A key's revenue is explained by its last week, its means over the last 4 and 12 weeks, and its share of all earlier
    revenue times the shop's recent level.  Every feature of a week comes from earlier weeks, and the coefficients
    from training weeks only.  Without enough training weeks, or if the features depend on each other, the share
    alone forecasts.
    """
    sums = stored(resample_sum(facts, [key], "date", "payment_value", "week"))
    calendar = week_calendar(sums)
    if not calendar:
        return sums.select(key, "week_end", F.lit(0.0).alias("actual"), F.lit(0.0).alias("forecast")).limit(0)
    train = [week.week_end for week in calendar if week.split == "train"]
    known = sums.where(F.col("week_end").isin(train)).select(key).distinct()
    grid = known.select(key, F.explode(as_column(calendar)).alias("w")).select(key, "w.*")
    panel = grid.join(sums, [key, "week_end"], "left").withColumn("actual", F.coalesce(F.col("payment_value").cast("double"), F.lit(0.0)))

    def mean(weeks: int) -> Column:
        return F.coalesce(F.avg("actual").over(Window.partitionBy(key).orderBy("position").rowsBetween(-weeks, -1)), F.lit(0.0))

    earlier = F.sum("actual").over(Window.partitionBy(key).orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    share = F.coalesce(F.try_divide(earlier, F.col("shop_before")) * F.col("shop_recent"), F.lit(0.0))
    panel = panel.select(key, "week_end", "position", "split", "actual", mean(1).alias("last"), mean(RECENT).alias("recent"),
                         mean(QUARTER).alias("quarter"), share.alias("share"))
    fit = least_squares(panel.where((F.col("split") == "train") & (F.col("position") > QUARTER)), [], "actual", SELLER_FEATURES).first()
    weights = {"share": 1.0} if fit.r_squared is None else {t.term: t.estimate or 0.0 for t in fit.terms}
    expected = sum((F.col(name) * weight for name, weight in weights.items()), F.lit(fit.intercept or 0.0))
    return panel.where(F.col("split") == "test").select(key, "week_end", "actual", F.greatest(expected, F.lit(0.0)).alias("forecast"))


def coherent_forecast(facts: DataFrame) -> DataFrame:
    """Hold-out forecasts of the shop, its categories and their sellers that add up by construction.

    ``(level, category_combined, seller_id, week_end, actual, forecast)``.  The shop's training weeks are smoothed and carried
    on; every seller of a category gets its share of the last training weeks' revenue, and categories and shop
    are sums of their sellers.  Series without a fact in a training week have no row.
    """
    keys = ["category_combined", "seller_id"]
    sums = stored(resample_sum(facts, keys, "date", "payment_value", "week"))
    calendar = week_calendar(sums)
    train, test = ([w.week_end for w in calendar if w.split == s] for s in ("train", "test"))
    training, held_out = F.col("week_end").isin(train), F.col("week_end").isin(test)
    weeks = sums.where(training).groupBy("week_end").agg(F.sum("payment_value").cast("double").alias("v"))
    history = F.transform(F.array_sort(F.collect_list(F.struct("week_end", "v"))), lambda w: w["v"])
    shop = weeks.agg(history.alias("v")).select(F.when(F.size("v") > 1, smoothed_forecast(F.col("v"), max(len(test), 1)).getField("forecast"))
                                               .otherwise(F.array_repeat(F.coalesce(F.try_element_at("v", F.lit(1)), F.lit(0.0)), len(test)))).first()[0]
    # a seller's share fades by half every quarter, so that those who left count little
    ages = F.create_map(*[F.lit(x) for age, week in enumerate(reversed(train)) for x in (week, 0.5 ** (age / QUARTER))]) if train else F.lit(None).cast("map<date,double>")
    sellers = sums.where(training).groupBy(*keys).agg(F.sum(F.col("payment_value").cast("double") * F.element_at(ages, F.col("week_end"))).alias("weight"))
    everything = sellers.agg(F.sum("weight")).first()[0] or 1.0
    steps = F.array(*[F.struct(F.lit(week).alias("week_end"), F.lit(total).alias("total")) for week, total in zip(test, shop)]) if test \
        else F.array().cast("array<struct<week_end:date,total:double>>")
    forecasts = sellers.select(*keys, "weight", F.explode(steps).alias("w")).select(
        *keys, "w.week_end", F.lit(True).alias("known"), (F.col("w.total") * F.col("weight") / everything).alias("forecast"))
    actuals = sums.where(held_out).select(*keys, "week_end", F.col("payment_value").alias("actual"))
    both = forecasts.join(actuals, [*keys, "week_end"], "full")
    # series that are new in a test week count in the sums above them, but have no row of their own
    levels = F.array(*[F.struct(F.lit(level).alias("level"), (F.col("category_combined") if level != "total" else F.lit("all")).alias("category_combined"),
                                (F.col("seller_id") if level == "seller" else F.lit("all")).alias("seller_id")) for level in ("total", "category", "seller")])
    rows = both.select(F.explode(levels).alias("s"), "week_end", "known", "actual", "forecast").select("s.*", "week_end", "known", "actual", "forecast")
    return rows.groupBy("level", "category_combined", "seller_id", "week_end").agg(
        F.max("known").alias("known"), F.coalesce(F.sum("actual").cast("double"), F.lit(0.0)).alias("actual"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("forecast")).where("known").drop("known")


def demand_classes(facts: DataFrame, key: str = "product_id", cutoff: dt.date = CUTOFF) -> DataFrame:
    """Keys by how often (mean gap between weeks with sales) and how evenly (squared coefficient of variation) they sell."""
    sums = stored(resample_sum(facts, [key], "date", "payment_value", "week"))
    latest = sums.agg(F.max("week_end")).first()[0]
    active = sums.where((F.col("week_end") >= F.lit(cutoff)) & (F.col("payment_value") > 0)).withColumn("v", F.col("payment_value").cast("double"))
    per_key = active.groupBy(key).agg(
        (F.datediff(F.lit(latest), F.min("week_end")) / 7 + 1).cast("bigint").alias("n_weeks"), F.count(F.lit(1)).alias("n_active"),
        F.sum("payment_value").cast("double").alias("revenue"), (F.var_pop("v") / (F.avg("v") * F.avg("v"))).alias("variation"))
    often, evenly = F.col("mean_gap") < 1.32, F.col("variation") < 0.49
    kind = F.when(F.col("n_active") == 1, "rare").when(often & evenly, "smooth").when(often, "erratic").when(evenly, "intermittent").otherwise("lumpy")
    return per_key.withColumn("mean_gap", F.col("n_weeks") / F.col("n_active")).select(
        key, "n_weeks", "n_active", "revenue", "mean_gap", "variation", kind.alias("demand_class"))
