"""Bucketing, gap filling, splits and windows on small made-up series."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillcast.operators.metrics import forecast_errors
from tillcast.operators.series import revenue_series
from tillcast.operators.windows import chronological_split, kfold_assign, minmax_inverse, minmax_scale
from tillcast.plans import daily, weekly


def facts(spark, rows):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(ts), Decimal(v)) for ts, v in rows],
                               "ts timestamp_ntz, payment_value decimal(12,2)")
    return df.select(F.to_date("ts").alias("date"), "payment_value")


WEEK_ROWS = [("2016-12-25 10:00:00", "1"), ("2016-12-26 00:00:00", "2"), ("2017-01-01 23:59:59", "4"),
             ("2017-01-02 00:00:00", "8"), ("2017-01-16 12:00:00", "16")]


def test_weeks_end_on_sunday_and_gaps_are_zero(spark):
    got = [(r.week_end.isoformat(), r.payment_value) for r in revenue_series(facts(spark, WEEK_ROWS)).orderBy("week_end").collect()]
    assert got == [("2016-12-25", 1.0), ("2017-01-01", 6.0), ("2017-01-08", 8.0), ("2017-01-15", 0.0),
                   ("2017-01-22", 16.0)]


def test_cutoff_filters_labels_not_orders(spark):
    first = weekly.from_cutoff(revenue_series(facts(spark, WEEK_ROWS))).orderBy("week_end").first()
    assert first.payment_value == 6.0


def test_months_and_days(spark):
    rows = [("2017-01-31 10:00:00", "1"), ("2017-04-01 00:00:00", "2")]
    months = [(r.month_end.isoformat(), r.payment_value)
              for r in revenue_series(facts(spark, rows), freq="month").orderBy("month_end").collect()]
    assert months == [("2017-01-31", 1.0), ("2017-02-28", 0.0), ("2017-03-31", 0.0), ("2017-04-30", 2.0)]
    assert revenue_series(facts(spark, rows), freq="day").count() == 61


def test_keyed_gap_fill_is_per_key(spark):
    df = facts(spark, WEEK_ROWS).withColumn("k", F.lit("a")).unionByName(
        facts(spark, [("2018-01-01 00:00:00", "5")]).withColumn("k", F.lit("b")))
    got = revenue_series(df, ["k"]).groupBy("k").count().orderBy("k").collect()
    assert [(r.k, r["count"]) for r in got] == [("a", 5), ("b", 1)]


def test_split_87_rows(spark):
    df = spark.range(87).withColumnRenamed("id", "t")
    out = chronological_split(df, [], "t").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 69, "test": 18}


def test_kfold_sizes(spark):
    df = spark.range(8).withColumnRenamed("id", "t")
    sizes = [r["count"] for r in kfold_assign(df, [], "t").groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 3, 2]


def test_minmax_constant_series(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, 3.0)], "t int, v double")
    s = minmax_scale(df, [], "v")
    assert [r.scaled for r in s.collect()] == [0.0, 0.0, 0.0]
    back = s.select(minmax_inverse(F.col("scaled"), F.col("lo"), F.col("hi")).alias("r")).collect()
    assert [r.r for r in back] == [3.0, 3.0, 3.0]


def panel(spark, n):
    rows = [(dt.date(2017, 1, 1) + dt.timedelta(days=2 * i), "cat", float(i + 1), i % 2 == 0, int(i % 3 == 0),
             20.0 + i, 50.0, 0.5) for i in range(n)]
    return spark.createDataFrame(rows, "date date, category_combined string, payment_value double, "
                                       "is_holiday boolean, promotion_flag int, temp double, cloudcover double, "
                                       "precip double")


def test_sliding_sequences_count_rows_not_days(spark):
    assert daily.sliding_sequences(panel(spark, 30)).count() == 0
    s = daily.sliding_sequences(panel(spark, 33)).orderBy("date").collect()
    assert len(s) == 3
    assert s[0].x[0] == [1.0, 1.0, 20.0, 50.0, 0.5] and s[0].x[-1][2] == 49.0  # rows 1..30, oldest first
    assert abs(s[0].y - 30 / 32) < 1e-12  # target is row 31, scaled


def test_error_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "actual double, forecast double")
    r = forecast_errors(df, []).first()
    assert (r.mse, r.mae, round(r.rmse, 6), round(r.mape, 6)) == (250.0, 15.0, 15.811388, 10.0)


def split_table(spark, series: dict, n_train: dict):
    """A split table built by hand: weekly positions per key, the first ``n_train[key]`` rows training."""
    rows = []
    for k, vals in series.items():
        for i, v in enumerate(vals):
            rows.append((k, dt.date(2017, 1, 1) + dt.timedelta(weeks=i), i + 1,
                         "train" if i < n_train[k] else "test", float(v)))
    return spark.createDataFrame(rows, "k string, week_end date, position int, split string, payment_value double")


def test_seasonal_naive_repeats_last_training_season(spark):
    a = [float(i * i % 17 + 1) for i in range(30)]     # 14 training weeks, 16 hold-out steps
    b = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]            # shorter than a season: no forecast
    split = split_table(spark, {"a": a, "b": b}, {"a": 14, "b": 5})
    got = {r.step: (r.actual, r.forecast) for r in weekly.seasonal_naive_forecast(split, ["k"]).collect()}
    season = a[14 - 12:14]
    want = {h: (a[14 + h - 1], season[(h - 1) % 12]) for h in range(1, 17)}
    assert got == want
    errs = {r.k: r for r in weekly.seasonal_naive_errors(split, ["k"]).collect()}
    e = [want[h][0] - want[h][1] for h in want]
    assert errs["a"].n_test == 16 and abs(errs["a"].mse - sum(x * x for x in e) / 16) < 1e-9
    assert errs["b"].n_test == 0 and errs["b"].mse is None
    whole = weekly.seasonal_naive_errors(split.where(F.col("k") == "a").drop("k")).collect()
    assert len(whole) == 1 and whole[0].n_test == 16 and abs(whole[0].mse - errs["a"].mse) < 1e-9
