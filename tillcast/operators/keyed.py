"""Keep-first-per-key as an aggregate.

``min(struct(order_col, ...))`` picks the whole row with the lowest ordering
value per key.  Spark combines rows of a key before the shuffle, sorting each
partition by key on both sides of it; the struct compares its
fields left to right, which makes the choice deterministic even when the
ordering column ties (remaining fields break the tie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, key: str | list[str], order_col: str, cols: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``.

    ``cols`` are the columns carried along (default: all non-key columns).
    Nulls inside carried columns are kept as they are.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in (cols or df.columns) if c not in keys and c != order_col]
    packed = F.min(F.struct(order_col, *carried)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *carried]])


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
