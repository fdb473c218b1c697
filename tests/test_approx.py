"""Sketch-based summaries against exact answers computed by brute force on the same rows."""

import collections
import datetime as dt
import math

import pytest

from tillcast import jobs
from tillcast.plans import approx
from tillcast.sources.tables import load_shop_tables


def sunday_of(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=(6 - day.weekday()))


FOLDERS = ["sf_mid", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_distinct_customers_close_to_exact(spark, request, folder):
    purchases = load_shop_tables(spark, request.getfixturevalue(folder), ["purchases"])["purchases"]
    orders, customers = collections.defaultdict(set), collections.defaultdict(set)
    for r in purchases.select("order_id", "customer_id", "order_purchase_timestamp").collect():
        if r.order_purchase_timestamp is None:
            continue
        week = sunday_of(r.order_purchase_timestamp.date())
        if r.order_id is not None:
            orders[week].add(r.order_id)
        if r.customer_id is not None:
            customers[week].add(r.customer_id)
    got = {r.week_end: r for r in approx.weekly_distinct_customers(purchases).collect() if r.week_end is not None}
    assert set(got) == set(orders) | set(customers)
    for week, r in got.items():
        assert r.n_purchases == len(orders[week])
        exact = len(customers[week])
        assert abs(r.customers - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_within_rank_error(spark, request, folder):
    facts = jobs.build_order_facts(spark, request.getfixturevalue(folder))
    values = collections.defaultdict(list)
    for r in facts.select("category_combined", "payment_value").collect():
        values[r.category_combined].append(float(r.payment_value))
    accuracy = 10_000
    got = {r.category_combined: r for r in approx.order_value_quantiles(facts, accuracy=accuracy).collect()}
    assert set(got) == set(values)
    for cat, v in values.items():
        n = len(v)
        assert got[cat].n_orders == n
        slack = n / accuracy + 1
        for p, q in ((0.5, float(got[cat].p50)), (0.9, float(got[cat].p90))):
            assert q in v
            below = sum(x < q for x in v)
            at_or_below = sum(x <= q for x in v)
            assert below - slack <= math.ceil(p * n) <= at_or_below + slack
