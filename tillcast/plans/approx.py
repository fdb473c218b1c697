"""Cheap approximate summaries for large data: sketch-based distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.series import week_end


def weekly_distinct_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase week: exact distinct orders and a HyperLogLog++ estimate of distinct customers.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps every
    week well inside a 5% error while the sketch stays a few kilobytes.
    """
    wk = week_end(F.to_date("order_purchase_timestamp")).alias("week_end")
    return purchases.groupBy(wk).agg(
        F.count_distinct("order_id").cast("bigint").alias("n_purchases"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def order_value_quantiles(facts: DataFrame, key: str = "category_combined", accuracy: int = 10_000) -> DataFrame:
    """Per group: exact order count, approximate median and 90th percentile of payment_value.

    ``percentile_approx`` returns values present in the data with a rank error
    of at most ``n / accuracy``.
    """
    q = F.percentile_approx("payment_value", [0.5, 0.9], accuracy)
    return facts.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"), q.alias("q")).select(
        key, "n_orders", F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"))
