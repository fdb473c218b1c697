"""Exponential smoothing with a damped trend, as a fold over a series held as an array.

The state is the level, the trend and the sum of squared one-step errors.  Each setting of the two smoothing weights is
one fold; the setting with the smallest errors forecasts.  All of it is Spark expressions, so many series are
smoothed side by side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .correlogram import let, total

LEVEL_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
TREND_WEIGHTS = (0.0, 0.05, 0.1, 0.3)
DAMPING = 0.9
NORMAL_95 = 1.96


def _smoothed(values: Column, setting: Column) -> Column:
    """Squared errors, weights and final state under one setting; the first value starts the level."""
    def step(s: Column, y: Column) -> Column:
        expected = s["level"] + DAMPING * s["trend"]
        level = expected + setting["level"] * (y - expected)
        return F.struct((s["errors"] + (y - expected) * (y - expected)).alias("errors"), level.alias("level"),
                        (setting["trend"] * (level - s["level"]) + (1 - setting["trend"]) * DAMPING * s["trend"]).alias("trend"))

    start = F.struct(F.lit(0.0).alias("errors"), F.element_at(values, 1).alias("level"), F.lit(0.0).alias("trend"))
    return F.aggregate(F.slice(values, F.lit(2), F.size(values) - 1), start, step, lambda s: F.struct(
        s["errors"], setting["level"].alias("level_weight"), setting["trend"].alias("trend_weight"), s["level"], s["trend"]))


def smoothed_forecast(values: Column, steps: int) -> Column:
    """``(step, forecast, lower, upper)`` for each step ahead, with 95% bounds; needs two values at least.

    Nothing falls below zero: the series are revenues.
    """
    settings = F.array(*[F.struct(F.lit(a).alias("level"), F.lit(b).alias("trend")) for a in LEVEL_WEIGHTS for b in TREND_WEIGHTS])

    def ahead(best: Column) -> Column:
        variance = best["errors"] / F.greatest(F.size(values) - 2, F.lit(1))

        def damped(h: Column) -> Column:
            return DAMPING * (1 - F.pow(F.lit(DAMPING), h)) / (1 - DAMPING)

        def step(h: Column) -> Column:
            # what an error of an earlier step still adds at this one
            carried = F.transform(F.slice(F.lit(list(range(1, steps + 1))), F.lit(1), h - 1), lambda j: F.pow(
                best["level_weight"] * (1 + best["trend_weight"] * damped(j)), F.lit(2)))
            middle = best["level"] + damped(h) * best["trend"]
            width = NORMAL_95 * F.sqrt(variance * (1 + total(carried)))
            return F.struct(h.alias("step"), *[F.greatest(x, F.lit(0.0)).alias(n) for n, x in (
                ("forecast", middle), ("lower", middle - width), ("upper", middle + width))])

        return F.transform(F.lit(list(range(1, steps + 1))), step)

    return let(F.array_min(F.transform(settings, lambda s: _smoothed(values, s))), ahead)
