"""The order fact table: one row per purchase with its first payment, first item's
category group, promotion flag, day weather and holiday flag.

Plan shape.  Purchases, first payments and first items are all keyed by
``order_id``; each is an aggregate by that key, so the three meet in
co-partitioned joins.  The first item is chosen *before* any join, so a later translated
item never replaces an untranslated first one.  Category translations,
weather days and holiday dates are small; Spark broadcasts them if their
measured size allows it.  Products grow with the data and are joined by a
shuffle then (adaptive execution splits the hot product's partition).

The null drop is written as explicit ``isNotNull`` predicates, which lets the
optimizer turn the left joins into inner joins and push the checks into the
scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import OTHER, category_group
from ..operators.keyed import distinct_by_key, first_by_key
from ..sources.responses import calendar_dates, weather_from_responses, WEATHER_COLUMNS

FACT_COLUMNS = ["order_id", "customer_id", "order_purchase_timestamp", "price", "payment_value",
                "category_combined", "promotion_flag", "date", "temp", "cloudcover", "precip",
                "is_holiday"]


def recode_categories(category_names: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Distinct translation rows with their category group; extra columns are kept.

    ``groups`` (label, category_combined) replaces the built-in mapping.
    """
    names = category_names.distinct()
    if groups is None:
        return names.withColumn("category_combined", category_group("product_category_name_english"))
    return regrouped(names, groups, "product_category_name_english", "category_combined")


def regrouped(df: DataFrame, groups: DataFrame, label: str, out: str) -> DataFrame:
    """Add each label's group from the mapping table ``groups``, 'other' for labels it lacks.

    Labels match exactly.  A label listed under several groups gets the first of them by name.  The mapping is
    broadcast if its measured size allows it.
    """
    mapping = groups.groupBy(F.col("label").alias("_label")).agg(F.min("category_combined").alias("_group"))
    return df.join(mapping, df[label] == F.col("_label"), "left").withColumn(out, F.coalesce("_group", F.lit(OTHER))).drop("_label", "_group")


def mapping_impact(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Facts and revenue per category label, with the group they have and the one that ``groups`` would give them."""
    labels = facts.groupBy(F.col("product_category_name_english").alias("label"), F.col("category_combined").alias("old_group")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("payment_value").alias("payment_value"))
    return regrouped(labels, groups, "label", "new_group").select("label", "old_group", "new_group", "n_orders", "payment_value")


def translated_products(products: DataFrame, category_names: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Products inner-joined to their translation; untranslated products are lost."""
    return products.join(recode_categories(category_names, groups),
                         "product_category_name", "inner")


def first_payment_per_order(payments: DataFrame) -> DataFrame:
    """Each order's payment row with the lowest ``payment_sequential``."""
    return first_by_key(payments, "order_id", "payment_sequential")


def first_line_per_order(lines: DataFrame) -> DataFrame:
    """Each order's line with the lowest ``order_item_id``."""
    return first_by_key(lines, "order_id", "order_item_id")


def first_item_per_order(lines: DataFrame, products: DataFrame, category_names: DataFrame,
                         product_columns: list[str] | None = None, groups: DataFrame | None = None) -> DataFrame:
    """First line of each order, left-joined to its product and that product's translation."""
    first = first_line_per_order(lines)
    prod = products if product_columns is None else products.select("product_id", *product_columns)
    with_product = first.join(prod, "product_id", "left")
    return with_product.join(recode_categories(category_names, groups),
                             "product_category_name", "left")


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with repeated (identical) export rows counted once."""
    return distinct_by_key(purchases, "order_id")


def orders_with_first_payment(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    return distinct_purchases(purchases).join(first_payment_per_order(payments), "order_id", "left")


def with_distinct_names(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with no column name in two of them but the join keys; a later table's copy gets its table's name in front."""
    keys, out = {"order_id", "product_id", "product_category_name"}, dict(t)
    seen = {"product_category_name_english", "category_combined"}  # the translation's own columns keep their names
    for name in ("purchases", "purchase_payments", "purchase_lines", "products", "category_names"):
        own = [c for c in t[name].columns if c.lower() not in keys and (name, c) != ("category_names", "product_category_name_english")]
        out[name] = t[name].withColumnsRenamed({c: f"{name}_{c}" for c in own if c.lower() in seen})
        seen |= {c.lower() for c in own}
    return out


def order_parts(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The per-order pieces joined to each purchase: first payment and first item (with product)."""
    pay = first_payment_per_order(t["purchase_payments"])
    item = first_item_per_order(t["purchase_lines"], t["products"], t["category_names"], groups=t.get("category_groups"))
    return pay, item


def join_parts(purchases: DataFrame, pay: DataFrame, item: DataFrame, item_cols: list[str]) -> DataFrame:
    """Distinct purchases left-joined to their first payment and first item, columns in input order."""
    purchases = distinct_purchases(purchases)
    joined = purchases.join(pay, "order_id", "left").join(item, "order_id", "left")
    return joined.select(*purchases.columns, *[c for c in pay.columns if c != "order_id"], *item_cols)


def item_columns(t: dict[str, DataFrame]) -> list[str]:
    """Columns of a first item in input order: line, product, translation, group."""
    return ([c for c in t["purchase_lines"].columns if c != "order_id"]
            + [c for c in t["products"].columns if c != "product_id"]
            + [c for c in t["category_names"].columns if c != "product_category_name"] + ["category_combined"])


def joined_orders(t: dict[str, DataFrame]) -> DataFrame:
    """Every purchase with its first payment and first item, product and translation.

    All columns of every input are kept (join keys once), in the order:
    purchase, payment, line, product, translation, group.
    """
    t = with_distinct_names(t)
    pay, item = order_parts(t)
    return join_parts(t["purchases"], pay, item, item_columns(t))


def complete_orders(joined: DataFrame) -> DataFrame:
    """Drop orders with a null in any joined column (missing payment or item included)."""
    cond = F.lit(True)
    for c in joined.columns:
        cond = cond & F.col(c).isNotNull()
    return joined.where(cond)


def holiday_dates(holiday_calendar: DataFrame) -> DataFrame:
    return calendar_dates(holiday_calendar).select("date").where(F.col("date").isNotNull()).distinct()


def flag_holidays(df: DataFrame, holiday_calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday``: true when the date is in the calendar; never null, never changes row count."""
    hol = holiday_dates(holiday_calendar).withColumn("_hol", F.lit(True))
    return df.join(hol.withColumnRenamed("date", date_col), date_col, "left") \
        .withColumn("is_holiday", F.coalesce(F.col("_hol"), F.lit(False))).drop("_hol")


def enrich_weather(df: DataFrame, weather: DataFrame, date_col: str = "date") -> DataFrame:
    """Left-join the day's weather on the exact date; uncovered days get nulls."""
    w = weather.select(*WEATHER_COLUMNS).withColumnRenamed("date", date_col)
    return df.join(w, date_col, "left")


def facts_from_complete(complete: DataFrame, weather: DataFrame, holiday_calendar: DataFrame,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns of complete joined orders, plus any ``carry`` columns of the joined table."""
    base = complete.select(
        "order_id", "customer_id", "order_purchase_timestamp", "price", "payment_value",
        "category_combined",
        F.when(F.col("payment_value") < F.col("price"), 1).otherwise(0).alias("promotion_flag"),
        F.to_date("order_purchase_timestamp").alias("date"), *carry)
    out = flag_holidays(enrich_weather(base, weather), holiday_calendar)
    return out.select(*FACT_COLUMNS, *carry)


def build_order_facts(t: dict[str, DataFrame], location: str | None = None,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """The enriched fact table from the landed shop tables (see module docstring).

    ``carry`` keeps further columns of the joined order (such as the first
    item's ``product_id`` or ``seller_id``) without a second pass over the lines.
    A table ``category_groups`` (label, category_combined) replaces the built-in mapping of categories.
    """
    weather = weather_from_responses(t["api_responses"], *([location] if location else []))
    return facts_from_complete(complete_orders(joined_orders(t)), weather, t["holiday_calendar"], carry)


def order_stage_counts(t: dict[str, DataFrame]) -> DataFrame:
    """Row counts after each dedup, join and the null drop of the fact build.

    Four aggregations, not one per stage: the first items are counted with
    and without a translation together, and the joined orders are counted in
    one pass that flags complete rows and attaches the day's weather and the
    holiday flag (both one row per date, so they never change row counts).
    """
    first_items = first_item_per_order(t["purchase_lines"], t["products"], t["category_names"])
    joined = joined_orders(t)
    complete = F.lit(True)
    for c in joined.columns:
        complete = complete & F.col(c).isNotNull()
    weather = weather_from_responses(t["api_responses"])
    days = joined.select(complete.alias("_complete"), F.to_date("order_purchase_timestamp").alias("date"))
    days = flag_holidays(enrich_weather(days, weather), t["holiday_calendar"])
    ok = F.col("_complete")
    has_weather = F.col("temp").isNotNull() & F.col("cloudcover").isNotNull() & F.col("precip").isNotNull()
    n = F.count(F.lit(1))
    passes = [
        distinct_purchases(t["purchases"]).agg(n.alias("purchases")),
        first_payment_per_order(t["purchase_payments"]).agg(n.alias("first_payments")),
        first_items.agg(n.alias("first_items"),
                        F.count(F.when(F.col("category_combined").isNotNull(), 1)).alias("translated_first_items")),
        days.agg(n.alias("joined"), F.count(F.when(ok, 1)).alias("complete"),
                 F.count(F.when(ok & has_weather, 1)).alias("with_weather"),
                 F.count(F.when(ok & F.col("is_holiday"), 1)).alias("holiday")),
    ]
    out = None
    for df in passes:
        rows = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("n_rows")) for c in df.columns])).alias("s"))
        out = rows if out is None else out.unionByName(rows)
    return out.select("s.stage", "s.n_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, non-null count and row count of every column, from one aggregation pass."""
    aggs = [F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)] + [F.count(F.lit(1)).alias("n")]
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                 F.col(f"c{i}").alias("non_null"))
        for i, c in enumerate(df.columns)]))
    return counts.select(stacked.alias("s"), F.col("n").alias("n_rows")).select(
        "s.column_name", "s.dtype", F.col("s.non_null").cast("bigint").alias("non_null"),
        F.col("n_rows").cast("bigint").alias("n_rows"))


def weather_coverage(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Facts per year with complete, partial or no weather."""
    has = weather.select("date").withColumn("_has", F.lit(True))
    f = facts.join(has, "date", "left")
    complete = F.col("temp").isNotNull() & F.col("cloudcover").isNotNull() & F.col("precip").isNotNull()
    return f.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(complete, 1)).alias("complete"),
        F.count(F.when(F.col("_has") & ~complete, 1)).alias("partial"),
        F.count(F.when(F.col("_has").isNull(), 1)).alias("missing"),
    ).select(F.col("year").cast("int"), *[F.col(c).cast("bigint") for c in
                                          ("n_orders", "complete", "partial", "missing")])


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days with the number of distinct orders bought that day."""
    return purchases.groupBy(F.to_date("order_purchase_timestamp").alias("date")).agg(
        F.count_distinct("order_id").alias("n_purchases"))


def preview_order_facts(facts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` facts by purchase time (ties by order_id), ranked 1..n."""
    top = facts.orderBy("order_purchase_timestamp", "order_id").limit(n)
    from pyspark.sql import Window
    w = Window.orderBy("order_purchase_timestamp", "order_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *FACT_COLUMNS)
