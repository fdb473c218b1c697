"""Regressions, forecasts over many series and stored scaling bounds, on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast import jobs
from tillcast.functions import correlogram, smoothing
from tillcast.operators.regression import least_squares
from tillcast.operators.windows import minmax_scale, scaling_bounds
from tillcast.plans import facts as fx, outlook, weekly

from .shop import line, order, payment, product, tables, weather_body

MONDAY = dt.date(2017, 1, 2)


def sales(spark, series: dict, key="seller_id", category=None):
    """One fact a week and key, from MONDAY on; None: no fact."""
    rows = [(k, (category or {}).get(k, "c"), MONDAY + dt.timedelta(weeks=i), float(v)) for k, values in series.items() for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, f"{key} string, category_combined string, date date, v double").withColumn(
        "payment_value", F.col("v").cast("decimal(12,2)")).drop("v")


def test_least_squares_equals_a_direct_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3)) * [1, 1000, 0.01] + [5, 1e5, 0]
    y = 3 + x @ [1, 0.02, 50] + rng.normal(size=60)
    constant = np.column_stack([x[:, 0], np.full(60, 7.0), x[:, 2]])
    dependent = np.column_stack([x[:, 0], x[:, 1], 2 * x[:, 0] + 1])
    tables_ = {"full": (x, y), "constant": (constant, y), "dependent": (dependent, y), "flat": (x, np.full(60, 9.0)), "short": (x[:4], y[:4])}
    rows = [(k, *map(float, r), float(v)) for k, (xs, ys) in tables_.items() for r, v in zip(xs, ys)] + [("full", None, 1.0, 1.0, 1e9)]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, y double")
    got = {r.k: r for r in least_squares(df, ["k"], "y", ["a", "b", "c"]).collect()}
    for k, used in (("full", [0, 1, 2]), ("constant", [0, 2])):
        design = np.column_stack([np.ones(60), tables_[k][0][:, used]])
        beta, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
        errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss[0] / (60 - len(beta)))
        assert got[k].n == 60 and np.isclose(got[k].intercept, beta[0], rtol=1e-4)
        assert np.isclose(got[k].r_squared, 1 - rss[0] / ((y - y.mean()) ** 2).sum())
        assert np.allclose([got[k].terms[i].estimate for i in used], beta[1:], rtol=1e-5)
        assert np.allclose([got[k].terms[i].std_error for i in used], errors[1:], rtol=1e-5)
    assert got["constant"].terms[1].estimate is None
    for k in ("dependent", "flat", "short"):
        assert got[k].r_squared is None and all(t.estimate is None and t.std_error is None for t in got[k].terms)


def test_driver_effects_equal_a_direct_fit(spark, sf_small):
    panel = jobs.daily_category_sales(spark, sf_small).toPandas()
    got = {(r.category_combined, r.term): r for r in jobs.sales_driver_effects(spark, sf_small).collect()}
    assert len(got) == 5 * panel.category_combined.nunique()
    names = ["is_holiday", "promotion_flag", "temp", "cloudcover", "precip"]
    fitted = 0
    for category, days in panel.groupby("category_combined"):
        x = days[names].astype(float)
        used = [n for n in names if x[n].nunique() > 1]
        design = np.column_stack([np.ones(len(x)), x[used]])
        if len(x) <= len(used) + 1 or np.linalg.matrix_rank(design) < design.shape[1]:
            assert got[category, "temp"].estimate is None
            continue
        beta = np.linalg.lstsq(design, days.payment_value, rcond=None)[0]
        assert np.allclose([got[category, n].estimate for n in used], beta[1:], rtol=1e-4)
        fitted += 1
    assert fitted > 3


def test_partial_autocorrelations_of_five_numbers(spark):
    r = correlogram.autocorrelations(F.lit([1.0, 2.0, 3.0, 4.0, 5.0]), F.lit(3))
    got = spark.range(1).select(correlogram.partial_autocorrelations(r)).first()[0]
    assert np.allclose(got, [0.4, -0.309524, -0.294671], atol=1e-6)


def test_smoothing_picks_the_setting_with_the_smallest_errors(spark):
    y = [float(v) for v in np.random.default_rng(3).normal(100, 10, 40)]
    got = spark.range(1).select(smoothing.smoothed_forecast(F.lit(y), 3)).first()[0]
    best = None
    for a in smoothing.LEVEL_WEIGHTS:
        for b in smoothing.TREND_WEIGHTS:
            level, trend, errors = y[0], 0.0, 0.0
            for v in y[1:]:
                expected = level + 0.9 * trend
                errors += (v - expected) ** 2
                new = expected + a * (v - expected)
                level, trend = new, b * (new - level) + (1 - b) * 0.9 * trend
            best = min(best or (errors, 0), (errors, level + 0.9 * trend))
    assert np.isclose(got[0].forecast, best[1]) and np.isclose(got[0].upper - got[0].forecast, 1.96 * np.sqrt(best[0] / 38))
    assert all(s.lower <= s.forecast <= s.upper for s in got)


def test_outlook_covers_every_category(spark):
    series = {"a": [50] * 30, "b": [None] * 25 + [3, 4, 5, 6, 7], "c": [0] * 30, "gone": [20] * 6 + [None] * 24}
    got = {}
    for r in outlook.revenue_outlook(sales(spark, series, "k"), ["k"]).collect():
        got.setdefault(r.k, {})[r.step] = r
    last = MONDAY + dt.timedelta(weeks=29, days=6)
    assert {k: len(v) for k, v in got.items()} == dict.fromkeys(series, 12)
    assert got["a"][12].week_end == last + dt.timedelta(weeks=12)
    assert all(np.isclose(r.forecast, 50) and r.lower <= r.forecast <= r.upper for r in got["a"].values())
    assert all(r.forecast == 0 for r in got["c"].values())
    assert got["b"][1].n_weeks == 5 and got["b"][1].forecast is None
    assert got["gone"][1].n_weeks == 30 and got["gone"][1].forecast < 2
    assert outlook.revenue_outlook(sales(spark, series, "k").limit(0), ["k"]).count() == 0


def seller_series():
    rng = np.random.default_rng(4)
    series = {f"s{i}": [round(float(v), 2) for v in rng.gamma(3, 5 * (i + 1), 50)] for i in range(8)}
    return series | {"rare": [9.0] + [None] * 49, "late": [None] * 45 + [5.0] * 5}


def test_seller_forecast_uses_earlier_weeks_only_and_beats_zero(spark):
    series = seller_series()
    rows = {(r.seller_id, r.week_end): r for r in outlook.seller_forecast(sales(spark, series)).collect()}
    assert {k for k, _ in rows} == set(series) - {"late"} and len(rows) == 9 * 10
    assert sum((r.actual - r.forecast) ** 2 for r in rows.values()) < 0.5 * sum(r.actual**2 for r in rows.values())
    changed = series | {"s1": series["s1"][:44] + [900.0] + series["s1"][45:]}
    week = MONDAY + dt.timedelta(weeks=44, days=6)
    after = {(r.seller_id, r.week_end): r.forecast for r in outlook.seller_forecast(sales(spark, changed)).collect()}
    assert all(np.isclose(after[k], r.forecast) for k, r in rows.items() if k[1] <= week)
    assert any(not np.isclose(after[k], r.forecast) for k, r in rows.items() if k[1] > week)


def test_seller_forecast_without_enough_weeks(spark):
    got = outlook.seller_forecast(sales(spark, {"a": [5, 5, 5, 5, 5], "b": [15, 15, 15, 15, 15]})).collect()
    assert sorted((r.seller_id, r.forecast) for r in got) == [("a", 5.0), ("b", 15.0)]
    assert outlook.seller_forecast(sales(spark, {"a": [1]}).limit(0)).count() == 0


def test_coherent_forecasts_add_up(spark):
    series = seller_series()
    facts = sales(spark, series, category={"s0": "x", "s1": "x", "rare": "y"})
    rows = outlook.coherent_forecast(facts).collect()
    assert len(rows) == 10 * (1 + 3 + 9) and all(r.forecast >= 0 for r in rows)
    for week in {r.week_end for r in rows}:
        here = [r for r in rows if r.week_end == week]
        total = next(r for r in here if r.level == "total")
        assert np.isclose(total.forecast, sum(r.forecast for r in here if r.level == "category"), atol=0.01)
        for c in (r for r in here if r.level == "category"):
            assert np.isclose(c.forecast, sum(r.forecast for r in here if r.level == "seller" and r.category_combined == c.category_combined), atol=0.01)
    halved = facts.withColumn("payment_value", F.when(F.col("date") >= "2017-10-09", F.col("payment_value") / 2).otherwise(F.col("payment_value")).cast("decimal(12,2)"))
    same = {(r.level, r.category_combined, r.seller_id, r.week_end): r.forecast for r in outlook.coherent_forecast(halved).collect()}
    assert all(np.isclose(same[r.level, r.category_combined, r.seller_id, r.week_end], r.forecast) for r in rows)


def test_bounds_learnt_on_training_rows_ignore_test_values(spark):
    df = spark.createDataFrame([("a", "train", 2.0), ("a", "train", 4.0), ("a", "test", 9.0)], "k string, split string, v double")
    more = df.withColumn("v", F.when(F.col("split") == "test", F.col("v") * 2).otherwise(F.col("v")))
    for rows in (df, more):
        assert [tuple(r) for r in scaling_bounds(rows, ["k"], "v", fit_on="train").collect()] == [("a", 2.0, 4.0)]
    assert sorted(r.scaled for r in minmax_scale(df, ["k"], "v", fit_on="train").collect()) == [0.0, 1.0, 3.5]


def test_another_mapping_changes_the_groups(spark):
    t = tables(spark, purchases=[order("o1", "2017-03-01 10:00:00"), order("o2", "2017-03-02 10:00:00")],
               lines=[line("o1", 1, "p1", 10), line("o2", 1, "p2", 10)], payments=[payment("o1", 1, 10), payment("o2", 1, 20)],
               products=[product("p1", "c1"), product("p2", "c2")], names=[("c1", "art"), ("c2", "auto")])
    groups = spark.createDataFrame([("art", "gifts"), ("Auto", "cars"), ("art", "toys")], "label string, category_combined string")
    facts = fx.build_order_facts(t, carry=("product_category_name_english",))
    impact = {r.label: (r.old_group, r.new_group, r.n_orders, float(r.payment_value)) for r in fx.mapping_impact(facts, groups).collect()}
    assert impact == {"art": ("arts", "gifts", 1, 10.0), "auto": ("auto", "other", 1, 20.0)}
    changed = {r.order_id: r.category_combined for r in fx.build_order_facts(t | {"category_groups": groups}).collect()}
    assert changed == {"o1": "gifts", "o2": "other"}


@pytest.mark.parametrize("n, counts", [(87, {"train": 69, "test": 18}), (0, {"train": 0, "test": 0})])
def test_split_counts_keep_empty_splits(spark, n, counts):
    facts = sales(spark, {"a": [1] * 87}).limit(n)
    assert {r.split: r.n_weeks for r in weekly.split_counts(weekly.weekly_split(facts)).collect()} == counts


def test_reconciliation_adds_up(spark, odd_dir):
    rows = jobs.revenue_reconciliation(spark, odd_dir).collect()
    paid = spark.read.parquet(f"{odd_dir}/purchase_payments.parquet").distinct().agg(F.sum("payment_value")).first()[0]
    assert sum(r.amount for r in rows) == paid
    weeks = {r.week_end: r.payment_value for r in jobs.weekly_revenue(spark, odd_dir).collect() if r.payment_value}
    assert {r.week_end: float(r.amount) for r in rows if r.cause == "counted" and r.amount} == pytest.approx(weeks)


def test_training_set_builds_the_facts_once(spark, tmp_path):
    days = [MONDAY + dt.timedelta(days=i) for i in range(40)]
    weather = weather_body([(d, 20.0, 10.0, 0.0) for d in days])
    # made-up orders: one a day paying 1 to 40, each exported twice, and a large one a day that lacks its payment value or item
    t = tables(spark, purchases=[order(f"{k}{i}", f"{d} 10:00:00") for i, d in enumerate(days) for k in ("a", "a", "b", "c")],
               lines=[line(f"{k}{i}", 1, "p1", 900) for i in range(40) for k in ("a", "b")],
               payments=[payment(f"{k}{i}", 1, v) for i in range(40) for k, v in (("a", i + 1), ("a", i + 1), ("b", None), ("c", 900))],
               products=[product("p1", "c_art")], names=[("c_art", "art"), ("c_art", "art")],
               responses=[("weather", 2017, 200, dt.datetime(2019, 1, 1), weather)], calendar=[(str(MONDAY), "Made-up Day")])
    for name, df in t.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.leak_free_training_set(spark, str(tmp_path))
    assert not [f for f in got.inputFiles() if str(tmp_path) in f]
    rows = sorted(got.collect(), key=lambda r: r.date)
    assert [(r.date, r.split) for r in rows] == [(d, "train" if i < 8 else "test") for i, d in enumerate(days[30:])]
    assert {(r.category_combined, r.lo, r.hi) for r in rows} == {("arts", 1.0, 38.0)}
    assert np.allclose([r.y for r in rows], [i / 37 for i in range(30, 40)])
    assert rows[0].x[0] == [1.0, 1.0, 20.0, 10.0, 0.0] and {len(r.x) for r in rows} == {30}
