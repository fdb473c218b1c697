"""Where customers' money goes between the landed payments and the revenue series.

The series count an order's first payment, for its first item's category, and only if the order is complete.
These reports say what that leaves out and what it credits elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.series import week_end
from . import facts as fx


def purchase_week() -> F.Column:
    return week_end(F.to_date("order_purchase_timestamp")).alias("week_end")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once, left dealt by order so that joins on it need no further shuffle."""
    return df.repartition("order_id").distinct()


def revenue_reconciliation(t: dict[str, DataFrame]) -> DataFrame:
    """``(week_end, cause, n_payments, amount)``: every distinct payment under the first cause that holds.

    unknown_order: its order is not among the purchases (week_end is null then); no_item: the order has no line;
    untranslated: its first item has no product or no translation; incomplete: something else of the order is null;
    later_payment: the order counts, but with its first payment; counted: this payment is the order's revenue.
    """
    joined = fx.joined_orders(t)
    complete = F.lit(True)
    for c in joined.columns:
        complete = complete & F.col(c).isNotNull()
    lost = F.when(F.col("order_item_id").isNull(), "no_item").when(F.col("category_combined").isNull(), "untranslated") \
        .when(~complete, "incomplete")
    orders = joined.select("order_id", purchase_week(), lost.alias("lost"), F.col("payment_sequential").alias("first_payment"))
    paid = distinct_rows(t["purchase_payments"]).join(orders, "order_id", "left")
    cause = F.when(F.col("week_end").isNull(), "unknown_order").when(F.col("lost").isNotNull(), F.col("lost")) \
        .when(F.col("payment_sequential") > F.col("first_payment"), "later_payment").otherwise("counted")
    return paid.groupBy("week_end", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(F.coalesce("payment_value", F.lit(0).cast("decimal(12,2)"))).alias("amount"))


def item_revenue_attribution(t: dict[str, DataFrame], category_weeks: DataFrame) -> DataFrame:
    """All payments of an order divided among its lines by price, per week and category of the line.

    ``category_weeks`` is the revenue the weekly category series count, shown beside it.  Orders need a line and a
    payment; lines without a translated product count as 'untranslated'.  Prices that add up to 0 divide equally.
    """
    names = fx.translated_products(t["products"].select("product_id", "product_category_name"), t["category_names"])
    lines = distinct_rows(t["purchase_lines"]).select("order_id", "product_id", "price") \
        .join(names.select("product_id", "category_combined"), "product_id", "left")
    credited = lines.groupBy("order_id", F.coalesce("category_combined", F.lit("untranslated")).alias("category_combined")).agg(
        F.sum("price").alias("price"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("order_id")
    part = F.coalesce(F.try_divide(F.col("price").cast("double"), F.sum("price").over(order).cast("double")), F.col("n") / F.sum("n").over(order))
    totals = distinct_rows(t["purchase_payments"]).groupBy("order_id").agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("double").alias("paid"))
    purchases = fx.distinct_purchases(t["purchases"]).select("order_id", purchase_week())
    shares = credited.select("order_id", "category_combined", part.alias("part")).join(totals, "order_id").join(purchases, "order_id")
    weeks = shares.groupBy("week_end", "category_combined").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("paid") * F.col("part")).alias("attributed"))
    counted = category_weeks.select("week_end", "category_combined", F.col("payment_value").alias("counted"))
    return weeks.join(counted, ["week_end", "category_combined"], "left").withColumn("counted", F.coalesce("counted", F.lit(0.0)))


def revenue_change_explained(facts: DataFrame) -> DataFrame:
    """Each week's change in revenue per category, split into more orders and dearer orders.

    A week's sums are laid beside the week after it, so no row looks for its neighbour.  The panel has a row per week and
    category, which one task can search for its first and last week.
    """
    sums = facts.groupBy(week_end("date").alias("week_end"), "category_combined").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").cast("double").alias("v"))
    everything = Window.partitionBy()
    sums = sums.select("*", F.min("week_end").over(everything).alias("first"), F.max("week_end").over(everything).alias("last"))
    none = F.lit(0).cast("bigint"), F.lit(0.0)
    sides = F.array(
        F.struct("week_end", F.col("n").alias("n1"), F.col("v").alias("v1"), none[0].alias("n0"), none[1].alias("v0")),
        F.struct(F.date_add("week_end", 7).alias("week_end"), none[0].alias("n1"), none[1].alias("v1"), F.col("n").alias("n0"), F.col("v").alias("v0")))
    rows = sums.select("category_combined", "first", "last", F.explode(sides).alias("s")).select("category_combined", "first", "last", "s.*")
    weeks = rows.where((F.col("week_end") > F.col("first")) & (F.col("week_end") <= F.col("last"))) \
        .groupBy("week_end", "category_combined").agg(*[F.sum(c).alias(c) for c in ("n0", "v0", "n1", "v1")])
    n0, n1, v0, v1 = (F.col(c) for c in ("n0", "n1", "v0", "v1"))
    both = (n0 > 0) & (n1 > 0)
    volume = (n1 - n0) * (F.try_divide(v0, n0) + F.try_divide(v1, n1)) / 2
    value = (F.try_divide(v1, n1) - F.try_divide(v0, n0)) * (n0 + n1) / 2
    return weeks.select("week_end", "category_combined", n1.alias("n_orders"), v1.alias("payment_value"), (v1 - v0).alias("change"),
                        F.when(both, volume).otherwise(v1 - v0).alias("volume_effect"), F.when(both, value).otherwise(0.0).alias("value_effect"))
