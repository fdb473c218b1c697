"""Landed weather and holiday API responses, parsed with Spark's JSON functions.

Each landed response is one row ``(source, year, status, fetched_at, body)``.
Only status-200 bodies are parsed; every other response is routed to a reject
table so it can be fetched again instead of failing the ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LOCATION = "Vale Alto"

WEATHER_DAY = T.StructType([
    T.StructField("datetimeStr", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("cloudcover", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
])
WEATHER_BODY = T.StructType([
    T.StructField("locations", T.MapType(
        T.StringType(), T.StructType([T.StructField("values", T.ArrayType(WEATHER_DAY))]))),
])
HOLIDAY_BODY = T.StructType([
    T.StructField("holidays", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.ArrayType(T.StringType())),
    ]))),
])

WEATHER_COLUMNS = ["date", "temp", "cloudcover", "precip"]


def is_ok(status_col="status"):
    """True for a successful (HTTP 200) response; false, never null, otherwise."""
    return F.coalesce(F.col(status_col) == 200, F.lit(False))


def successful(responses: DataFrame, source: str) -> DataFrame:
    return responses.where((F.col("source") == source) & is_ok())


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses whose status is not 200 (or is missing), unchanged, for a retry queue."""
    return responses.where(~is_ok()).select("source", "year", "status", "fetched_at", "body")


def weather_days(responses: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """One row per day element of every successful weather response for ``location``.

    The calendar day is the first ten characters of ``datetimeStr``: the local
    date, whatever UTC offset follows it.  Keeps ``fetched_at`` so callers can
    decide which response wins.
    """
    parsed = successful(responses, "weather").select(
        "fetched_at",
        F.try_element_at(F.from_json("body", WEATHER_BODY)["locations"], F.lit(location))["values"]
        .alias("days"))
    days = parsed.select("fetched_at", F.inline("days"))
    return days.select(
        F.try_to_date(F.substring("datetimeStr", 1, 10), "yyyy-MM-dd").alias("date"),
        "temp", "cloudcover", "precip", "fetched_at",
    ).where(F.col("date").isNotNull())


def latest_per_date(days: DataFrame) -> DataFrame:
    """Keep, for every date, the values of the most recently fetched response."""
    best = F.max(F.struct("fetched_at", "temp", "cloudcover", "precip")).alias("w")
    return days.groupBy("date").agg(best).select(
        "date", "w.temp", "w.cloudcover", "w.precip")


def weather_from_responses(responses: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Daily weather ``(date, temp, cloudcover, precip)``, one row per covered date."""
    return latest_per_date(weather_days(responses, location))


def holidays_from_responses(responses: DataFrame) -> DataFrame:
    """One row per holiday listed in a successful response: ``(date, name, type, year)``.

    ``type`` joins the element's labels with ", "; ``year`` is the year the
    response was requested for.  Bodies without a ``holidays`` member add no
    rows; repeated holidays are all kept.
    """
    parsed = successful(responses, "holidays").select(
        "year", F.explode(F.from_json("body", HOLIDAY_BODY)["holidays"]).alias("h"))
    return parsed.select(
        F.try_to_date(F.col("h.date"), "yyyy-MM-dd").alias("date"),
        F.col("h.name").alias("name"),
        F.array_join("h.type", ", ").alias("type"),
        F.col("year").cast("int").alias("year"),
    )


def calendar_dates(holiday_calendar: DataFrame) -> DataFrame:
    """The holiday calendar file as ``(date, name)``, with ``Date`` parsed as yyyy-MM-dd."""
    return holiday_calendar.select(
        F.try_to_date(F.col("Date"), "yyyy-MM-dd").alias("date"), "name")


def holiday_dates_union(responses: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """All holiday batches appended, duplicates kept, with their origin."""
    from_api = holidays_from_responses(responses).select(
        F.lit("response").alias("origin"), "date", "name", "type", "year")
    from_file = calendar_dates(holiday_calendar).select(
        F.lit("calendar").alias("origin"), "date", "name",
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("int").alias("year"))
    return from_api.unionByName(from_file)
