"""Edge cases of the fact build, on tiny made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from tillcast.plans import facts as fx
from tillcast.plans import daily, weekly
from tillcast.sources import responses as rs

from .shop import TS, line, order, payment, product, tables, weather_body

NAMES = [("c_art", "art"), ("c_fash", "fashio_female_clothing"), ("c_fash2", "fashion_female_clothing"),
         ("c_auto", "Auto"), ("c_null", None), ("c_art", "art")]


def base(spark, **over):
    args = dict(
        purchases=[order("o1", "2017-03-01 10:00:00"), order("o2", "2017-03-02 11:00:00")],
        lines=[line("o1", 1, "p1", 100), line("o2", 1, "p1", 50)],
        payments=[payment("o1", 1, 30), payment("o1", 2, 70), payment("o2", 1, 50)],
        products=[product("p1", "c_art"), product("p2", "c_fash"), product("p3", "c_missing")],
        names=NAMES,
        responses=[("weather", 2017, 200, TS(2019, 1, 1), weather_body([("2017-03-01", 20.0, 10.0, 0.0)])),
                   ("holidays", 2017, 200, TS(2019, 1, 1), '{"holidays": []}')],
        calendar=[("2017-03-01", "Made-up Day"), ("2017-03-01", "Another Name")],
    )
    args.update(over)
    return tables(spark, **args)


def facts_by_id(spark, t):
    return {r.order_id: r for r in fx.build_order_facts(t).collect()}


def test_first_payment_and_promotion_flag(spark):
    f = facts_by_id(spark, base(spark))
    assert float(f["o1"].payment_value) == 30.0 and f["o1"].promotion_flag == 1
    assert f["o2"].promotion_flag == 0  # payment equals price


def test_untranslated_first_item_drops_order(spark):
    t = base(spark, lines=[line("o1", 1, "p3", 100), line("o1", 2, "p1", 100), line("o2", 1, "p1", 50)])
    assert set(facts_by_id(spark, t)) == {"o2"}


def test_null_in_unused_column_drops_order(spark):
    t = base(spark, purchases=[order("o1", "2017-03-01 10:00:00", approved=False),
                               order("o2", "2017-03-02 11:00:00")])
    assert set(facts_by_id(spark, t)) == {"o2"}


def test_same_extra_column_in_several_tables(spark):
    t = base(spark)
    for name in ("purchases", "purchase_payments", "purchase_lines", "products", "category_names"):
        t[name] = t[name].withColumn("note", F.lit(name))
    joined = fx.joined_orders(t)
    assert {c: joined.first()[c] for c in joined.columns if c.endswith("note")} == {
        "note": "purchases", "purchase_payments_note": "purchase_payments",
        "purchase_lines_note": "purchase_lines", "products_note": "products", "category_names_note": "category_names"}
    assert set(facts_by_id(spark, t)) == {"o1", "o2"}
    t["purchase_payments"] = t["purchase_payments"].withColumn("note", F.when(F.col("order_id") == "o1", "seen"))
    assert set(facts_by_id(spark, t)) == {"o1"}


def test_null_in_extra_translation_column_drops_order(spark):
    t = base(spark, products=[product("p1", "c_art"), product("p2", "c_fash")],
             lines=[line("o1", 1, "p1", 100), line("o2", 1, "p2", 50)])
    t["category_names"] = t["category_names"].withColumn("reviewed", F.when(F.col("product_category_name") == "c_art", "yes"))
    assert set(facts_by_id(spark, t)) == {"o1"}
    assert "reviewed" in {r.column_name for r in fx.profile_columns(fx.joined_orders(t)).collect()}


def test_repeated_rows_count_once(spark):
    t = base(spark, purchases=[order("o1", "2017-03-01 10:00:00")] * 3 + [order("o2", "2017-03-02 11:00:00")],
             payments=[payment("o1", 1, 30)] * 2 + [payment("o1", 2, 70), payment("o2", 1, 50)])
    assert fx.build_order_facts(t).count() == 2


def test_recode_categories(spark):
    rows = {r.product_category_name: r.category_combined
            for r in fx.recode_categories(base(spark)["category_names"]).collect()}
    assert rows == {"c_art": "arts", "c_fash": "fashion", "c_fash2": "other", "c_auto": "other", "c_null": "other"}


def test_weather_and_holiday_flags(spark):
    f = facts_by_id(spark, base(spark))
    assert f["o1"].temp == 20.0 and f["o1"].is_holiday is True
    assert f["o2"].temp is None and f["o2"].is_holiday is False


def test_day_without_weather_counts_weekly_but_not_daily(spark):
    facts = fx.build_order_facts(base(spark))
    assert weekly.weekly_revenue(facts).agg({"payment_value": "sum"}).first()[0] == 80.0
    panel = daily.daily_category_sales(facts).collect()
    assert [r.date for r in panel] == [dt.date(2017, 3, 1)]


def test_weather_date_is_local_prefix_and_latest_fetch_wins(spark):
    body1 = weather_body([("2017-01-01", 1.0, 1.0, 1.0)]).replace("T00:00:00-03:00", "T23:00:00-03:00")
    body2 = weather_body([("2017-01-01", 2.0, 2.0, "null")])
    t = base(spark, responses=[("weather", 2017, 200, TS(2019, 1, 1), body1),
                               ("weather", 2017, 200, TS(2019, 1, 2), body2),
                               ("weather", 2018, 429, TS(2019, 1, 1), '{"errorCode": 429}')])
    rows = rs.weather_from_responses(t["api_responses"]).collect()
    assert [(r.date, r.temp, r.precip) for r in rows] == [(dt.date(2017, 1, 1), 2.0, None)]


def test_empty_and_failed_holiday_responses(spark):
    resp = [("holidays", 2015, 200, TS(2019, 1, 1), "{}"),
            ("holidays", 2019, 402, TS(2019, 1, 1), '{"status": 402}'),
            ("holidays", 2017, 200, TS(2019, 1, 1),
             '{"holidays": [{"name": "Dia Inventado", "date": "2017-05-01", "type": ["public", "bank"]}]}')]
    t = base(spark, responses=resp)
    hol = rs.holidays_from_responses(t["api_responses"]).collect()
    assert [(r.date, r.name, r.type, r.year) for r in hol] == [(dt.date(2017, 5, 1), "Dia Inventado", "public, bank", 2017)]
    assert [r.year for r in rs.rejected_responses(t["api_responses"]).collect()] == [2019]


def test_holiday_listed_twice_gives_one_day(spark):
    t = base(spark)
    days = fx.flag_holidays(fx.purchase_days(t["purchases"]), t["holiday_calendar"]).collect()
    assert sorted((r.date, r.is_holiday) for r in days) == [(dt.date(2017, 3, 1), True), (dt.date(2017, 3, 2), False)]


def test_profile_counts_every_columns_non_nulls(spark, odd_dir):
    from tillcast import jobs
    from tillcast.sources.tables import load_shop_tables
    joined = fx.joined_orders(load_shop_tables(spark, odd_dir))
    rows = joined.collect()
    got = {r.column_name: r for r in jobs.profile_joined_orders(spark, odd_dir).collect()}
    assert list(got) == joined.columns
    for c in joined.columns:
        assert got[c].n_rows == len(rows)
        assert got[c].non_null == sum(r[c] is not None for r in rows)
        assert got[c].dtype == joined.schema[c].dataType.simpleString()
