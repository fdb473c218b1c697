"""Tiny hand-built shop tables for unit tests.  All ids, names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillcast.sources.tables import SCHEMAS, conform

TS = dt.datetime


def order(oid, ts, status="delivered", approved=True, customer=None):
    t = ts if isinstance(ts, dt.datetime) else TS.fromisoformat(ts)
    a = t + dt.timedelta(hours=1) if approved else None
    return (oid, customer or f"c-{oid}", status, t, a, t + dt.timedelta(days=1), t + dt.timedelta(days=3),
            TS(t.year, t.month, t.day) + dt.timedelta(days=10))


def line(oid, item, product, price, seller="s1"):
    return (oid, item, product, seller, TS(2017, 1, 1), Decimal(str(price)), Decimal("1.00"))


def payment(oid, seq, value, kind="credit_card"):
    return (oid, seq, kind, 1, None if value is None else Decimal(str(value)))


def product(pid, code):
    return (pid, code, 10, 100, 1, 500, 10, 10, 10)


WEATHER_TEMPLATE = ('{"locations": {"Vale Alto": {"address": "Vale Alto", "values": [%s]}}}')


def weather_body(days):
    vals = ",".join('{"datetimeStr": "%sT00:00:00-03:00", "temp": %s, "cloudcover": %s, "precip": %s}'
                    % (d, t, c, p) for d, t, c, p in days)
    return WEATHER_TEMPLATE % vals


def tables(spark, purchases=(), lines=(), payments=(), products=(), names=(), responses=(), calendar=()):
    data = {"purchases": purchases, "purchase_lines": lines, "purchase_payments": payments,
            "products": products, "category_names": names, "api_responses": responses,
            "holiday_calendar": calendar}
    return {k: conform(spark.createDataFrame(list(v), SCHEMAS[k]), SCHEMAS[k]) for k, v in data.items()}
