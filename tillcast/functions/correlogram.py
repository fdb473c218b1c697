"""Autocorrelation and stationarity statistics of a series held as an array, in Spark expressions.

A series has one value per period, so its array is bounded by the time span.  The recursions are folds over that
array; many series are computed side by side without leaving the engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KPSS_CRITICAL = 0.463  # level stationarity, 5%


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it occurs."""
    return F.element_at(F.transform(F.array(value), use), 1)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x)


def numbers(last: Column) -> Column:
    """1 to ``last``; empty below 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last.cast("int"))).otherwise(F.array().cast("array<int>"))


def deviations(values: Column) -> Column:
    return let(total(values) / F.size(values), lambda mean: F.transform(values, lambda x: x - mean))


def lag_product(e: Column, lag: Column) -> Column:
    """Sum of the products of values that lie ``lag`` periods apart."""
    n = F.size(e) - lag
    return total(F.zip_with(F.slice(e, lag + 1, n), F.slice(e, F.lit(1), n), lambda a, b: a * b))


def correlogram_lags(values: Column) -> Column:
    """Number of lags worth a look: min(ceil(10 log10 n), n / 2 - 1)."""
    n = F.size(values)
    return F.least(F.ceil(10 * F.log10(n)), F.floor(n / 2) - 1).cast("int")


def autocorrelations(values: Column, lags: Column) -> Column:
    """Sample autocorrelations at lags 1 to ``lags``; nulls for a constant series."""
    return let(deviations(values), lambda e: let(lag_product(e, F.lit(0)), lambda all_: F.transform(
        numbers(lags), lambda k: F.when(all_ > 0, lag_product(e, k) / all_))))


def partial_autocorrelations(r: Column) -> Column:
    """Partial autocorrelations by the Durbin-Levinson recursion on the autocorrelations r[1], r[2], ...

    The state holds the coefficients of the autoregression of the last order and the results so far.
    """
    def step(state: Column, k: Column) -> Column:
        phi, before = state["phi"], F.slice(r, F.lit(1), k - 1)
        ahead = total(F.zip_with(phi, F.reverse(before), lambda p, x: p * x))
        known = total(F.zip_with(phi, before, lambda p, x: p * x))
        last = F.try_divide(F.element_at(r, k) - ahead, 1 - known)
        return let(last, lambda a: F.struct(
            F.concat(F.zip_with(phi, F.reverse(phi), lambda p, q: p - a * q), F.array(a)).alias("phi"),
            F.concat(state["found"], F.array(a)).alias("found")))

    none = F.array().cast("array<double>")
    return F.aggregate(numbers(F.size(r)), F.struct(none.alias("phi"), none.alias("found")), step, lambda s: s["found"])


def differences(values: Column) -> Column:
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(2), n), F.slice(values, F.lit(1), n), lambda a, b: a - b)


def varies(values: Column) -> Column:
    return F.array_max(values) > F.array_min(values)


def kpss_statistic(values: Column) -> Column:
    """KPSS level-stationarity statistic with Bartlett weights; null for a constant series."""
    n = F.size(values)
    lags = F.floor(4 * F.pow(n / 100, F.lit(0.25)))

    def statistic(e: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"))
        running = F.aggregate(e, start, lambda s, x: F.struct((s["sum"] + x).alias("sum"), (s["squares"] + (s["sum"] + x) * (s["sum"] + x)).alias("squares")),
                              lambda s: s["squares"])
        near = total(F.transform(numbers(lags), lambda k: (1 - k / (lags + 1)) * lag_product(e, k)))
        return running / (n * (lag_product(e, F.lit(0)) + 2 * near))

    return F.when(varies(values), let(deviations(values), statistic))


def kpss_differences(values: Column, critical: float = KPSS_CRITICAL) -> Column:
    """``(d, kpss_stat)``: differences, two at most, until the statistic is below its critical value, and that of the series itself."""
    def tested(x: Column) -> Column:
        return let(kpss_statistic(x), lambda s: F.struct(s.alias("stat"), (F.coalesce(s > critical, F.lit(False)) & (F.size(x) > 2)).alias("more")))

    once = differences(values)
    return let(tested(values), lambda first: F.struct(
        F.when(~first["more"], 0).when(let(tested(once), lambda t: t["more"]), 2).otherwise(1).alias("d"), first["stat"].alias("kpss_stat")))
