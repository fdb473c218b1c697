"""Per-series seasonal ARIMA fitting, stepwise order search and forecasting (numpy only).

Run inside a Spark task for one series.  Fits minimise the conditional sum
of squares with zero pre-sample values (so every candidate of a search is
scored on the same observations and their AICs compare), by damped
Gauss-Newton (Levenberg-Marquardt) steps from a zero start.  This is not the
exact Gaussian likelihood of state-space implementations, so selected orders
and coefficients can differ from those, most of all on short series.

Search (Hyndman and Khandakar 2008): the seasonal difference D comes from the
OCSB test and d from repeated KPSS tests; candidates start from
(2,d,2)(1,D,1), (0,d,0)(0,D,0), (1,d,0)(1,D,0) and (0,d,1)(0,D,1), then move to
a neighbour (one order +-1, p and q together, P and Q together, intercept
toggled) while the AIC falls.  Non-stationary or non-invertible fits are
rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from . import stats

MAX_P, MAX_Q, MAX_SP, MAX_SQ, MAX_ORDER = 5, 5, 2, 2, 5
Z95 = 1.959963984540054


@dataclass(frozen=True)
class Order:
    p: int
    d: int
    q: int
    P: int = 0
    D: int = 0
    Q: int = 0
    m: int = 1
    intercept: bool = False

    def label(self) -> str:
        s = f"({self.p},{self.d},{self.q})"
        if self.m > 1:
            s += f"({self.P},{self.D},{self.Q})[{self.m}]"
        return s + (" intercept" if self.intercept else "")


@dataclass
class Fit:
    order: Order
    params: np.ndarray
    names: list
    se: np.ndarray
    sigma2: float
    loglik: float
    aic: float
    n_obs: int
    resid: np.ndarray
    status: str = "ok"
    extra: dict = field(default_factory=dict)


def difference(y: np.ndarray, d: int, D: int, m: int) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(D):
        w = w[m:] - w[:-m]
    for _ in range(d):
        w = np.diff(w)
    return w


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def _lag_polys(order: Order, params: np.ndarray):
    """AR and MA lag polynomials (coefficient of B^0 first) in 'x[t] - sum a x[t-i]' form."""
    o, i = order, 0
    ar = np.concatenate([[1.0], -params[i:i + o.p]]); i += o.p
    ma = np.concatenate([[1.0], params[i:i + o.q]]); i += o.q
    sar = np.zeros(o.P * o.m + 1); sar[0] = 1.0
    for k in range(o.P):
        sar[(k + 1) * o.m] = -params[i + k]
    i += o.P
    sma = np.zeros(o.Q * o.m + 1); sma[0] = 1.0
    for k in range(o.Q):
        sma[(k + 1) * o.m] = params[i + k]
    i += o.Q
    mu = params[i] if o.intercept else 0.0
    return _poly_mul(ar, sar), _poly_mul(ma, sma), mu


def _residuals(w: np.ndarray, order: Order, params: np.ndarray) -> np.ndarray:
    ar, ma, mu = _lag_polys(order, params)
    x = w - mu
    n, na, nm = len(x), len(ar), len(ma)
    e = np.zeros(n)
    a = -ar[1:]
    b = ma[1:]
    ar_idx = np.nonzero(a)[0]
    ma_idx = np.nonzero(b)[0]
    for t in range(n):
        v = x[t]
        for i in ar_idx:
            if t - i - 1 >= 0:
                v -= a[i] * x[t - i - 1]
        for j in ma_idx:
            if t - j - 1 >= 0:
                v -= b[j] * e[t - j - 1]
        e[t] = v
    return e


def _roots_ok(poly: np.ndarray, margin: float = 1.001) -> bool:
    """True when all roots of the lag polynomial lie outside the unit circle."""
    c = np.trim_zeros(poly, "b")
    if len(c) <= 1:
        return True
    roots = np.roots(c[::-1])
    return bool(np.all(np.abs(roots) > margin))


def _param_names(o: Order) -> list:
    return ([f"ar.L{i + 1}" for i in range(o.p)] + [f"ma.L{i + 1}" for i in range(o.q)]
            + [f"ar.S.L{(i + 1) * o.m}" for i in range(o.P)] + [f"ma.S.L{(i + 1) * o.m}" for i in range(o.Q)]
            + (["intercept"] if o.intercept else []))


def fit(y, order: Order, max_iter: int = 60) -> Fit:
    """Fit one ARIMA order by conditional least squares."""
    with np.errstate(all="ignore"):
        return _fit(y, order, max_iter)


def _fit(y, order: Order, max_iter: int) -> Fit:
    w = difference(np.asarray(y, dtype=float), order.d, order.D, order.m)
    names = _param_names(order)
    k = len(names)
    n = len(w)
    if n < max(k + 3, 4):
        raise ValueError("series too short for this order")
    scale = float(np.std(w)) or 1.0
    ws = w / scale
    theta = np.zeros(k)
    if order.intercept:
        theta[-1] = float(ws.mean())
    lam = 1e-3
    e = _residuals(ws, order, theta)
    rss = float(e @ e)
    for _ in range(max_iter):
        J = np.empty((n, k))
        for j in range(k):
            h = 1e-6 * max(1.0, abs(theta[j]))
            tp = theta.copy(); tp[j] += h
            J[:, j] = (_residuals(ws, order, tp) - e) / h
        g = J.T @ e
        A = J.T @ J
        improved = False
        for _ in range(10):
            step = np.linalg.solve(A + lam * np.diag(np.diag(A) + 1e-12), -g)
            cand = theta + step
            e2 = _residuals(ws, order, cand)
            rss2 = float(e2 @ e2)
            if np.isfinite(rss2) and rss2 < rss:
                improved = True
                theta, e, drop = cand, e2, rss - rss2
                rss = rss2
                lam = max(lam / 10, 1e-9)
                break
            lam *= 10
        if not improved or drop < 1e-10 * max(rss, 1e-12):
            break
    ar, ma, _ = _lag_polys(order, theta)
    status = "ok" if (_roots_ok(ar) and _roots_ok(ma)) else "unstable"
    params = theta.copy()
    if order.intercept:
        params[-1] *= scale
    resid = e * scale
    rss_y = float(resid @ resid)
    sigma2 = rss_y / n
    if sigma2 <= 0:
        sigma2 = 1e-300
    loglik = -0.5 * n * (math.log(2 * math.pi * sigma2) + 1)
    aic = -2 * loglik + 2 * (k + 1)
    try:
        J = np.empty((n, k))
        for j in range(k):
            h = 1e-6 * max(1.0, abs(theta[j]))
            tp = theta.copy(); tp[j] += h
            J[:, j] = (_residuals(ws, order, tp) - e) / h
        cov = (rss / n) * np.linalg.pinv(J.T @ J)
        se = np.sqrt(np.clip(np.diag(cov), 0, None))
        if order.intercept:
            se[-1] *= scale
    except np.linalg.LinAlgError:
        se = np.full(k, np.nan)
    return Fit(order, params, names, se, sigma2, loglik, aic, n, resid, status)


def _neighbours(o: Order, seasonal: bool, allow_intercept: bool):
    steps = [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (1, 1, 0, 0), (-1, -1, 0, 0),
             (1, -1, 0, 0), (-1, 1, 0, 0)]
    if seasonal:
        steps = [(0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1), (0, 0, 1, 1), (0, 0, -1, -1)] + steps
    for dp, dq, dP, dQ in steps:
        p, q, P, Q = o.p + dp, o.q + dq, o.P + dP, o.Q + dQ
        if min(p, q, P, Q) < 0 or p > MAX_P or q > MAX_Q or P > MAX_SP or Q > MAX_SQ or p + q + P + Q > MAX_ORDER:
            continue
        yield Order(p, o.d, q, P, o.D, Q, o.m, o.intercept)
    if allow_intercept:
        yield Order(o.p, o.d, o.q, o.P, o.D, o.Q, o.m, not o.intercept)


def auto_arima(y, seasonal: bool = False, m: int = 1, d: int | None = None, D: int | None = None):
    """Stepwise order search, until no neighbour of the best order has a lower AIC.  Returns ``(best_fit or None, trace)``; trace rows are
    ``(order_label, p, d, q, P, D, Q, intercept, aic, status)`` in the order tried."""
    y = np.asarray(y, dtype=float)
    seasonal = seasonal and m > 1
    if not seasonal:
        m, D = 1, 0
    elif D is None:
        D = stats.seasonal_diffs(y, m)[0]
    if d is None:
        d = stats.kpss_diffs(difference(y, 0, D, m))[0]
    allow_int = d + D <= 1
    mm = m if seasonal else 1
    starts = [Order(2, d, 2, 1 if seasonal else 0, D, 1 if seasonal else 0, mm, allow_int),
              Order(0, d, 0, 0, D, 0, mm, allow_int),
              Order(1, d, 0, 1 if seasonal else 0, D, 0, mm, allow_int),
              Order(0, d, 1, 0, D, 1 if seasonal else 0, mm, allow_int)]
    if allow_int:
        starts.append(Order(0, d, 0, 0, D, 0, mm, False))
    tried: dict = {}
    trace = []
    best = None

    def consider(o: Order):
        nonlocal best
        if o in tried:
            return False
        try:
            f = fit(y, o)
            aic, status = (f.aic, f.status) if math.isfinite(f.aic) else (None, "failed")
        except (ValueError, np.linalg.LinAlgError, FloatingPointError, OverflowError):
            f, aic, status = None, None, "failed"
        tried[o] = f
        trace.append((o.label(), o.p, o.d, o.q, o.P, o.D, o.Q, o.intercept, aic, status))
        if f is not None and status == "ok" and aic is not None and (best is None or aic < best.aic - 1e-9):
            best = f
            return True
        return False

    for o in starts:
        consider(o)
    moved = best is not None
    while moved:
        moved = False
        for o in _neighbours(best.order, seasonal, allow_int):
            if consider(o):
                moved = True
                break
    return best, trace


def _integrated_ar(order: Order, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    ar, ma, mu = _lag_polys(order, params)
    full = ar.copy()
    for _ in range(order.d):
        full = _poly_mul(full, np.array([1.0, -1.0]))
    for _ in range(order.D):
        s = np.zeros(order.m + 1); s[0], s[-1] = 1.0, -1.0
        full = _poly_mul(full, s)
    const = mu * float(np.sum(ar))  # intercept of the differenced series times AR(1)
    return full, ma, const


def forecast(y, order: Order, params: np.ndarray, resid: np.ndarray, sigma2: float, h: int, z: float = Z95):
    """``(mean, lower, upper)`` arrays for steps 1..h from the end of ``y``."""
    y = np.asarray(y, dtype=float)
    full, ma, const = _integrated_ar(order, params)
    a, b = -full[1:], ma[1:]
    n = len(y)
    e = np.zeros(n + h)
    e[n - len(resid):n] = resid
    x = np.concatenate([y, np.zeros(h)])
    for t in range(n, n + h):
        v = const
        for i in range(len(a)):
            if t - i - 1 >= 0:
                v += a[i] * x[t - i - 1]
        for j in range(len(b)):
            if t - j - 1 >= 0:
                v += b[j] * e[t - j - 1]
        x[t] = v
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = b[j - 1] if j - 1 < len(b) else 0.0
        for i in range(1, min(j, len(a)) + 1):
            v += a[i - 1] * psi[j - i]
        psi[j] = v
    sd = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    mean = x[n:]
    return mean, mean - z * sd, mean + z * sd
