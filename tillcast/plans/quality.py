"""Validation of the raw order inputs before the fact build.

Each rule is a DataFrame of offending rows, so the same definitions feed both
the count report and per-rule quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select("order_id").distinct()


def offending_rows(t: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """``(table_name, rule) -> offending rows``; duplicate rules hold the surplus copies."""
    purchases, lines, pays = t["purchases"], t["purchase_lines"], t["purchase_payments"]
    products, names = t["products"], t["category_names"]
    rules: dict[tuple[str, str], DataFrame] = {}
    for name in ("purchases", "purchase_lines", "purchase_payments", "products", "category_names"):
        df = t[name]
        # every copy beyond the first of an exact repeated row
        rules[(name, "duplicate_rows")] = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")) \
            .where(F.col("copies") > 1).withColumn("surplus", F.col("copies") - 1)
    rules[("purchases", "no_items")] = _distinct_ids(purchases).join(_distinct_ids(lines), "order_id", "left_anti")
    rules[("purchases", "no_payment")] = _distinct_ids(purchases).join(_distinct_ids(pays), "order_id", "left_anti")
    rules[("purchase_lines", "unknown_order")] = lines.join(_distinct_ids(purchases), "order_id", "left_anti")
    rules[("purchase_payments", "unknown_order")] = pays.join(_distinct_ids(purchases), "order_id", "left_anti")
    rules[("purchase_payments", "null_value")] = pays.where(F.col("payment_value").isNull())
    rules[("products", "null_category")] = products.where(F.col("product_category_name").isNull())
    codes = names.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    rules[("products", "untranslated")] = products.where(F.col("product_category_name").isNotNull()) \
        .join(codes, "product_category_name", "left_anti")
    rules[("category_names", "null_english")] = names.where(F.col("product_category_name_english").isNull())
    return rules


def raw_input_checks(t: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, n_rows)`` for every rule, 0 when nothing breaks it."""
    out = None
    for (table, rule), df in offending_rows(t).items():
        n = F.sum("surplus") if rule == "duplicate_rows" else F.count(F.lit(1))
        row = df.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def write_quarantine(t: dict[str, DataFrame], folder: str) -> None:
    """Write each rule's offending rows to ``folder/<table>__<rule>`` as Parquet (new paths only)."""
    for (table, rule), df in offending_rows(t).items():
        df.write.parquet(f"{folder.rstrip('/')}/{table}__{rule}")
