"""Positional window operators over keyed, ordered rows.

Every window is partitioned by the series keys, so each task sees whole
series; they run on aggregated panels (one row per key and period), whose
size is bounded by the time span rather than by the raw data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: list[str], order_cols: list[str]):
    return (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(*order_cols)


def position(keys: list[str], order_cols: list[str]) -> Column:
    """1-based position of a row within its key, by ``order_cols``."""
    return F.row_number().over(_w(keys, order_cols)).cast("int")


def chronological_split(df: DataFrame, keys: list[str], order_col: str, frac: float = 0.8,
                        position_col: str = "position") -> DataFrame:
    """First ``floor(frac * n)`` rows of each key are 'train', the rest 'test'."""
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    n = F.count(F.lit(1)).over(whole)
    out = df.withColumn(position_col, position(keys, [order_col]))
    return out.withColumn("split", F.when(F.col(position_col) <= F.floor(n * F.lit(frac)), "train")
                          .otherwise("test"))


def kfold_assign(df: DataFrame, keys: list[str], order_col: str, k: int = 3) -> DataFrame:
    """Contiguous, unshuffled folds 1..k per key; larger folds first (8 rows give 3, 3, 2)."""
    return df.withColumn("fold", F.ntile(k).over(_w(keys, [order_col])).cast("int"))


def minmax_scale(df: DataFrame, keys: list[str], value_col: str, out_col: str = "scaled", fit_on: str | None = None) -> DataFrame:
    """``(v - lo) / (hi - lo)`` per key, with ``lo``/``hi`` kept; a constant key scales to 0.

    With ``fit_on`` the bounds come from the rows of that ``split`` only; other rows may then leave the range 0 to 1.
    """
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    seen = _fitted(value_col, fit_on)
    out = df.withColumn("lo", F.min(seen).over(whole)).withColumn("hi", F.max(seen).over(whole))
    return out.withColumn(out_col, between_bounds(F.col(value_col), F.col("lo"), F.col("hi")))


def _fitted(value_col: str, fit_on: str | None) -> Column:
    return F.col(value_col) if fit_on is None else F.when(F.col("split") == fit_on, F.col(value_col))


def scaling_bounds(df: DataFrame, keys: list[str], value_col: str, fit_on: str | None = None) -> DataFrame:
    """``(keys, lo, hi)`` as :func:`minmax_scale` learns them, to be stored and applied to later rows."""
    seen = _fitted(value_col, fit_on)
    return df.groupBy(*keys).agg(F.min(seen).alias("lo"), F.max(seen).alias("hi"))


def between_bounds(value: Column, lo: Column, hi: Column) -> Column:
    """A value between stored bounds; where these are equal, its distance from them."""
    return F.when(hi == lo, value - lo).otherwise(F.try_divide(value - lo, hi - lo))


def minmax_inverse(value: Column, lo: Column, hi: Column) -> Column:
    """Undo :func:`minmax_scale`: ``v * (hi - lo) + lo``, unclipped; a constant key maps back to ``lo``."""
    return F.when(hi == lo, lo).otherwise(value * (hi - lo) + lo)


def sliding_windows(df: DataFrame, keys: list[str], order_col: str, value_col: str, steps: int) -> Column:
    """The ``steps`` values of ``value_col`` on the rows before each row, oldest first.

    Rows with fewer predecessors get a shorter array; callers keep ``size == steps``.
    """
    w = _w(keys, [order_col]).rowsBetween(-steps, -1)
    return F.collect_list(value_col).over(w)
