"""Statistics, ARIMA and LSTM properties on seeded synthetic series."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tillcast.functions import arima as A
from tillcast.functions import lstm as L
from tillcast.plans import arima as arima_plan
from tillcast.plans import lstm as lstm_plan


def test_arima_recovers_coefficients():
    rng = np.random.default_rng(1)
    e = rng.normal(size=501)
    y = np.zeros(500)
    for t in range(1, 500):
        y[t] = 0.7 * y[t - 1] + e[t] + 0.5 * e[t - 1]
    f = A.fit(y, A.Order(1, 0, 1))
    assert abs(f.params[0] - 0.7) < 0.1 and abs(f.params[1] - 0.5) < 0.1 and f.status == "ok"


def test_random_walk_forecast_is_last_value_with_sqrt_h_width():
    rng = np.random.default_rng(2)
    y = np.cumsum(rng.normal(size=300)) + 50
    f = A.fit(y, A.Order(0, 1, 0))
    mean, lo, hi = A.forecast(y, f.order, f.params, f.resid, f.sigma2, 6)
    assert np.allclose(mean, y[-1])
    assert np.allclose(hi - mean, A.Z95 * math.sqrt(f.sigma2) * np.sqrt(np.arange(1, 7)))


def test_seasonal_model_beats_non_seasonal_on_hold_out():
    rng = np.random.default_rng(5)
    t = np.arange(120)
    y = 50 + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(size=120)
    seas, _ = A.auto_arima(y[:96], seasonal=True, m=12)
    plain, _ = A.auto_arima(y[:96], seasonal=False)
    err = lambda f: np.mean((A.forecast(y[:96], f.order, f.params, f.resid, f.sigma2, 24)[0] - y[96:]) ** 2)
    assert err(seas) < err(plain)


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(4, 6, 3)), rng.normal(size=4)
    p = L.init_params(3, 5, rng)
    loss, g = L.loss_and_grads(p, X, y)
    for k in p:
        idx = np.unravel_index(min(1, p[k].size - 1), p[k].shape)
        q = {a: b.copy() for a, b in p.items()}
        q[k][idx] += 1e-6
        assert abs((L.loss_and_grads(q, X, y)[0] - loss) / 1e-6 - g[k][idx]) < 1e-4


def test_lstm_learns_planted_promotion_signal():
    rng = np.random.default_rng(0)
    n = 300
    F_ = np.zeros((n, 5))
    F_[:, 1] = rng.integers(0, 2, n)
    y = np.zeros(n)
    y[1:] = 0.3 + 0.5 * F_[:-1, 1] + 0.05 * rng.normal(size=n - 1)
    X, yy = L.windows(F_, y, 30)
    p, _ = L.train(X[:220], yy[:220], units=16, dropout=0.2, batch_size=16, epochs=20, seed=1)
    model = np.mean((L.predict(p, X[220:]) - yy[220:]) ** 2)
    mean = np.mean((yy[:220].mean() - yy[220:]) ** 2)
    assert model < 0.5 * mean
    p2, _ = L.train(X[:220], yy[:220], units=16, dropout=0.2, batch_size=16, epochs=20, seed=1)
    assert np.allclose(L.predict(p2, X[220:]), L.predict(p, X[220:]))


def series_table(spark, series: dict):
    rows = [(k, dt.date(2017, 1, 1) + dt.timedelta(weeks=i), float(v)) for k, vals in series.items()
            for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k string, week_end date, payment_value double")


def test_arima_jobs_survive_bad_series(spark):
    rng = np.random.default_rng(7)
    data = {"walk": rng.normal(size=50).cumsum() + 100, "short": [1.0, 2.0]}
    df = series_table(spark, data).withColumnRenamed("payment_value", "y")
    models = {r.k: r for r in arima_plan.fit_models(df, ["k"], seasonal=False, m=1).collect()}
    assert models["walk"].status == "ok" and models["short"].status == "too_short"
    horizons = spark.createDataFrame([("walk", 3), ("short", 3)], "k string, h int")
    fc = arima_plan.forecast(arima_plan.fit_models(df, ["k"], seasonal=False, m=1), horizons, ["k"])
    assert sorted((r.k, r.step) for r in fc.collect()) == [("walk", 1), ("walk", 2), ("walk", 3)]


def test_lstm_candidates_distinct_and_repeatable(spark):
    keys = spark.createDataFrame([(c,) for c in "abcdefgh"], "category_combined string")
    a = lstm_plan.candidates(keys, 10, 42)
    b = lstm_plan.candidates(keys.repartition(5), 10, 42)
    rows = a.collect()
    assert len(rows) == 80 and a.select("category_combined", "candidate").distinct().count() == 80
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    one = lstm_plan.candidates(keys.where(F.col("category_combined") == "a"), 10, 42)
    assert sorted(map(tuple, one.collect())) == sorted(tuple(r) for r in rows if r.category_combined == "a")


def test_category_models_are_the_backtest_models(spark, sf_small):
    from tillcast import jobs
    cols = ["category_combined", "transform", "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "m"]
    models = jobs.category_arima_models(spark, sf_small)
    assert models.select("category_combined", "transform").distinct().count() == models.count()
    got = {tuple(r[c] for c in cols): r.aic for r in models.where(F.col("status") == "ok").collect()}
    back = jobs.category_weekly_arima_backtest(spark, sf_small).where(F.col("model_status") == "ok")
    want = {tuple(r[c] for c in cols): r.aic for r in back.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 * max(1.0, abs(want[k])) for k in got)
    for r in models.where(F.col("status") == "ok").collect():
        assert len(r.terms) == len(r.coef) == len(r.std_error)


def test_interval_coverage_counts_forecast_rows(spark, sf_small):
    from tillcast import jobs
    rows = jobs.arima_forecast(spark, sf_small).collect()
    want = {}
    for r in rows:
        n, inside, width = want.get(r.transform, (0, 0, 0.0))
        want[r.transform] = (n + 1, inside + (r.lower <= r.actual <= r.upper), width + (r.upper - r.lower))
    got = {r.transform: r for r in jobs.arima_interval_coverage(spark, sf_small).collect()}
    assert got.keys() == want.keys() and want
    for t, (n, inside, width) in want.items():
        assert got[t].n_test == n
        assert abs(got[t].coverage - inside / n) < 1e-12
        assert abs(got[t].mean_width - width / n) < 1e-6 * max(1.0, width / n)
        assert got[t].mean_width > 0


def test_model_comparison_agrees_with_each_backtest(spark, sf_small):
    from tillcast import jobs
    comp = jobs.category_model_comparison(spark, sf_small).collect()
    got = {(r.category_combined, r.model): r for r in comp}
    for r in jobs.category_weekly_arima_backtest(spark, sf_small).where(F.col("n_test") > 0).collect():
        c = got[(r.category_combined, "arima_" + r.transform)]
        assert c.n_test == r.n_test and math.isclose(c.rmse, r.rmse, rel_tol=1e-9)
    for r in jobs.category_seasonal_naive_backtest(spark, sf_small).where(F.col("n_test") > 0).collect():
        c = got[(r.category_combined, "seasonal_naive")]
        assert c.n_test == r.n_test and math.isclose(c.rmse, r.rmse, rel_tol=1e-9)
    by_cat = {}
    for r in comp:
        by_cat.setdefault(r.category_combined, []).append(r)
    for rows in by_cat.values():
        ranked = sorted(rows, key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(rows) + 1))
        assert all(a.rmse <= b.rmse for a, b in zip(ranked, ranked[1:]))


def lstm_panel(spark, n_days: int):
    """A made-up daily panel of two categories whose revenue follows the previous day's promotion."""
    rng = np.random.default_rng(11)
    rows = []
    for cat, scale in (("a", 100.0), ("b", 40.0)):
        promo = rng.integers(0, 2, n_days)
        for i in range(n_days):
            sales = scale * (1.0 + (promo[i - 1] if i else 0)) + rng.normal()
            rows.append((dt.date(2017, 1, 1) + dt.timedelta(days=i), cat, float(sales), i % 7 == 0,
                         int(promo[i]), 20.0 + rng.normal(), 50.0, 0.0))
    return spark.createDataFrame(rows, "date date, category_combined string, payment_value double, "
                                       "is_holiday boolean, promotion_flag int, temp double, cloudcover double, "
                                       "precip double")


def test_lstm_backtest_end_to_end(spark):
    panel = lstm_panel(spark, 70)   # 40 samples per category: 32 training, 8 hold-out
    preds, report = lstm_plan.backtest(panel, n_iter=2, k=3, seed=7)
    got = sorted((r.category_combined, r.date, r.actual, r.prediction) for r in preds.collect())
    rep = {r.category_combined: r for r in report.collect()}
    assert set(rep) == {"a", "b"} and all(r.status == "ok" and r.n_test == 8 for r in rep.values())
    revenue = {(r.category_combined, r.date): r.payment_value for r in panel.collect()}
    for cat in ("a", "b"):
        rows = [r for r in got if r[0] == cat]
        assert [r[1] for r in rows] == [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(62, 70)]
        assert all(math.isclose(r[2], revenue[(cat, r[1])], rel_tol=1e-9) for r in rows)
        assert all(math.isfinite(r[3]) for r in rows)
        rmse = math.sqrt(sum((r[2] - r[3]) ** 2 for r in rows) / len(rows))
        assert math.isclose(rep[cat].rmse, rmse, rel_tol=1e-9)
    again, _ = lstm_plan.backtest(panel.repartition(5), n_iter=2, k=3, seed=7)
    other = sorted((r.category_combined, r.date, r.actual, r.prediction) for r in again.collect())
    assert [r[:3] for r in other] == [r[:3] for r in got]
    assert np.allclose([r[3] for r in other], [r[3] for r in got], rtol=1e-6)


def test_tuned_lstm_beats_training_mean_on_hold_out(spark):
    panel = lstm_panel(spark, 300)   # revenue doubles the day after a promotion
    _, report = lstm_plan.backtest(panel, n_iter=4, k=3, seed=7)
    rmse = {r.category_combined: r.rmse for r in report.collect()}
    for cat in ("a", "b"):
        v = [r.payment_value for r in panel.where(F.col("category_combined") == cat).orderBy("date").collect()]
        n_train = math.floor((len(v) - 30) * 0.8)
        train, test = v[30:30 + n_train], v[30 + n_train:]
        mean = sum(train) / len(train)
        baseline = math.sqrt(sum((x - mean) ** 2 for x in test) / len(test))
        assert rmse[cat] < 0.7 * baseline


def test_search_trace_marks_the_lowest_aic_fit(spark, sf_small):
    from tillcast import jobs
    groups = {}
    for r in jobs.arima_search_trace(spark, sf_small).collect():
        groups.setdefault((r.search, r.transform), []).append(r)
    assert set(groups) == {("non_seasonal", "raw"), ("non_seasonal", "log"), ("seasonal", "raw"), ("seasonal", "log")}
    chosen = {}
    for key, rows in groups.items():
        assert sorted(r.attempt for r in rows) == list(range(1, len(rows) + 1))
        best = [r for r in rows if r.is_best]
        assert len(best) == 1 and best[0].status == "ok"
        fitted = [r.aic for r in rows if r.status == "ok" and r.aic is not None]
        assert math.isclose(best[0].aic, min(fitted), rel_tol=1e-12)
        chosen[key] = best[0]
    for m in jobs.seasonal_arima_fit(spark, sf_small).collect():
        b = chosen[("seasonal", m.transform)]
        assert (b.p, b.d, b.q, b.seasonal_p, b.seasonal_d, b.seasonal_q) == \
            (m.p, m.d, m.q, m.seasonal_p, m.seasonal_d, m.seasonal_q)


def test_weekly_acf_and_pacf_match_direct_formulas(spark, sf_mid):
    from tillcast import jobs
    v = np.array([r.payment_value for r in jobs.weekly_revenue_from_cutoff(spark, sf_mid).orderBy("week_end").collect()])
    n = len(v)
    lags = min(math.ceil(10 * math.log10(n)), n // 2 - 1)
    x = v - v.mean()
    r = np.array([np.sum(x[:n - k] * x[k:]) / np.sum(x * x) for k in range(1, lags + 1)])
    acf = {row.lag: row.acf for row in jobs.acf_weekly(spark, sf_mid).collect()}
    assert sorted(acf) == list(range(1, lags + 1))
    assert np.allclose([acf[k] for k in range(1, lags + 1)], r, atol=1e-9)
    full = np.concatenate([[1.0], r])
    yule_walker = []
    for k in range(1, lags + 1):
        toeplitz = np.array([[full[abs(i - j)] for j in range(k)] for i in range(k)])
        yule_walker.append(np.linalg.solve(toeplitz, full[1:k + 1])[-1])
    pacf = {row.lag: row.pacf for row in jobs.pacf_weekly(spark, sf_mid).collect()}
    assert np.allclose([pacf[k] for k in range(1, lags + 1)], yule_walker, atol=1e-8)
    assert all(math.isclose(row.band, 1.96 / math.sqrt(n)) for row in jobs.pacf_weekly(spark, sf_mid).collect())


def test_arima_summary_lists_each_models_terms(spark, sf_small):
    from tillcast import jobs
    models = {m.transform: m for m in jobs.seasonal_arima_fit(spark, sf_small).where(F.col("status") == "ok").collect()}
    terms = {}
    for r in jobs.arima_summary(spark, sf_small).collect():
        terms.setdefault(r.transform, []).append((r.term, r.estimate, r.std_error))
    assert set(models) <= set(terms)
    for t, m in models.items():
        assert [x[0] for x in terms[t]] == list(m.terms)
        assert np.allclose([x[1] for x in terms[t]], m.coef)


def kpss_by_loops(x):
    """KPSS level statistic written out term by term: partial sums over a Bartlett long-run variance."""
    m = len(x)
    mean = sum(x) / m
    e = [v - mean for v in x]
    partial, total = 0.0, 0.0
    for v in e:
        partial += v
        total += partial * partial
    lags = int(4 * (m / 100) ** 0.25)
    s2 = sum(v * v for v in e)
    for lag in range(1, lags + 1):
        s2 += 2 * (1 - lag / (lags + 1)) * sum(e[t] * e[t - lag] for t in range(lag, m))
    return total / (m * m * (s2 / m))


def test_differencing_orders_of_weekly_revenue(spark, sf_mid):
    from tillcast import jobs
    v = [r.payment_value for r in jobs.weekly_revenue_from_cutoff(spark, sf_mid).orderBy("week_end").collect()]
    row = jobs.kpss_differencing_order(spark, sf_mid).first()
    assert row.n == len(v) and math.isclose(row.kpss_stat, kpss_by_loops(v), rel_tol=1e-9)
    d, x = 0, list(v)
    while d < 2 and kpss_by_loops(x) > 0.463:
        x = [b - a for a, b in zip(x, x[1:])]
        d += 1
    assert row.d == d
    seasonal = jobs.seasonal_differencing_order(spark, sf_mid).collect()
    assert sorted(r.transform for r in seasonal) == ["log", "raw"]
    assert all(r.m == 12 and r.seasonal_d in (0, 1) for r in seasonal)


def test_non_seasonal_fits_are_the_traced_winners(spark, sf_small):
    from tillcast import jobs
    best = {r.transform: r for r in jobs.arima_search_trace(spark, sf_small).collect()
            if r.search == "non_seasonal" and r.is_best}
    for job, transform in ((jobs.auto_arima_raw, "raw"), (jobs.auto_arima_log, "log")):
        m = job(spark, sf_small).first()
        b = best[transform]
        assert m.transform == transform and m.status == "ok"
        assert (m.p, m.d, m.q, m.intercept) == (b.p, b.d, b.q, b.intercept)
        assert (m.seasonal_p, m.seasonal_d, m.seasonal_q) == (0, 0, 0)
        assert math.isclose(m.aic, b.aic, rel_tol=1e-12)


def test_order_search_ends_only_where_no_neighbour_is_better():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=60)) + 5 * np.sin(np.arange(60) * np.pi / 6)
    best, trace = A.auto_arima(y, seasonal=True, m=12)
    tried = {t[1:8]: t[8] for t in trace}
    o = best.order
    for p, q, sp, sq in [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1)]:
        near = o.p + p, o.d, o.q + q, o.P + sp, o.D, o.Q + sq, o.intercept
        within = near[0] <= A.MAX_P and near[2] <= A.MAX_Q and near[3] <= A.MAX_SP and near[5] <= A.MAX_SQ
        if min(near[:6]) >= 0 and within and near[0] + near[2] + near[3] + near[5] <= A.MAX_ORDER:
            assert near in tried and (tried[near] is None or tried[near] >= best.aic - 1e-9)
