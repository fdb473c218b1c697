"""Period bucketing and gap filling for keyed time series.

A series is a long table ``(keys..., period, y)``.  Gaps are filled in one
pass: after aggregating, each row looks at the next period of its key
(``lead``) and emits the missing periods between them as zeros.  The window
runs over aggregated rows (one per key and period), never over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQS = ("day", "week", "month")


def week_end(date_col: Column | str) -> Column:
    """Sunday on or after the date: weeks run Monday to Sunday, labelled by the Sunday."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.next_day(F.date_sub(d, 1), "Sun")


def month_end(date_col: Column | str) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.last_day(d)


def period_label(date_col: Column | str, freq: str) -> Column:
    if freq == "day":
        return F.col(date_col) if isinstance(date_col, str) else date_col
    if freq == "week":
        return week_end(date_col)
    if freq == "month":
        return month_end(date_col)
    raise ValueError(f"freq must be one of {FREQS}")


def _next_label(label: Column, freq: str, n: Column | int = 1) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    if freq == "day":
        return F.date_add(label, n)
    if freq == "week":
        return F.date_add(label, n * 7)
    return F.last_day(F.add_months(label, n))


def _periods_between(label: Column, nxt: Column, freq: str) -> Column:
    """Labels strictly between ``label`` and ``nxt`` (empty when adjacent or last)."""
    if freq == "day":
        gap = F.datediff(nxt, label) - 1
    elif freq == "week":
        gap = (F.datediff(nxt, label) / 7).cast("int") - 1
    else:
        gap = F.months_between(nxt, label).cast("int") - 1
    gap = F.coalesce(F.greatest(gap, F.lit(0)), F.lit(0))
    return F.transform(F.array_repeat(F.lit(0), gap), lambda _, i: _next_label(label, freq, i + 1))


def resample_sum(df: DataFrame, keys: list[str], date_col: str, value_col: str, freq: str = "week",
                 label_col: str | None = None) -> DataFrame:
    """Sum ``value_col`` per key and period; only periods with rows appear."""
    label_col = label_col or {"day": "date", "week": "week_end", "month": "month_end"}[freq]
    return df.groupBy(*keys, period_label(date_col, freq).alias(label_col)).agg(
        F.sum(value_col).alias(value_col))


def fill_periods(series: DataFrame, keys: list[str], label_col: str, value_col: str, freq: str = "week",
                 fill_value=0) -> DataFrame:
    """Add a ``fill_value`` row for every empty period between a key's first and last period."""
    w = Window.partitionBy(*keys).orderBy(label_col) if keys else Window.orderBy(label_col)
    label = F.col(label_col)
    with_next = series.withColumn("_next", F.lead(label).over(w))
    gaps = _periods_between(label, F.col("_next"), freq)
    filler = F.lit(fill_value).cast(series.schema[value_col].dataType)
    rows = F.concat(
        F.array(F.struct(label.alias("p"), F.col(value_col).alias("v"))),
        F.transform(gaps, lambda g: F.struct(g.alias("p"), filler.alias("v"))),
    )
    return with_next.select(*keys, F.explode(rows).alias("r")).select(
        *keys, F.col("r.p").alias(label_col), F.col("r.v").alias(value_col))


def revenue_series(facts: DataFrame, keys: list[str] | None = None, freq: str = "week",
                   date_col: str = "date", value_col: str = "payment_value") -> DataFrame:
    """Zero-filled revenue per key and period, summed exactly as decimal, returned as double."""
    keys = list(keys or [])
    label_col = {"day": "date", "week": "week_end", "month": "month_end"}[freq]
    sums = resample_sum(facts, keys, date_col, value_col, freq, label_col)
    sums = sums.withColumn(value_col, F.col(value_col).cast("double"))
    return fill_periods(sums, keys, label_col, value_col, freq, 0.0)
