"""Forecast API payloads: validation and flattening.

A payload row holds one HTTP response body. It is *usable* when its status is
200 and the body parses as a JSON object whose ``daily`` member is an array.
Bodies are read against the declared layout below, so only the four measures
the jobs use are materialised (the JSON reader skips every other member);
integers widen to doubles and missing members become NULL.

Each daily element at 0-based position 1 or later becomes one forecast row:
the first element (the fetch day) is skipped by position, not by date. The
forecast date is the UTC calendar day of the element's ``dt`` epoch seconds,
computed without any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the jobs use of a daily entry: its epoch time and the day, minimum and
#: maximum temperatures. Epoch seconds may be written as decimals.
DAY_LAYOUT = "dt DOUBLE, temp STRUCT<day: DOUBLE, min: DOUBLE, max: DOUBLE>"
#: JSON as the standard has it; the reader would also take single quotes.
STRICT = {"allowSingleQuotes": "false"}

SECONDS_PER_DAY = 86400
#: Epoch seconds of the last day that a DATE shows with four digits, and of the first.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _only_value(body: Column, layout: str) -> Column:
    """The body's text as one value of type ``layout``; NULL when it is none, or more.

    The reader stops after the first value it finds, so the body is read as the content
    of a list with an empty list behind it. A body that closes its list changes how many
    lists there are, or hides the empty one.
    """
    lists = F.from_json(F.concat(F.lit("[["), body, F.lit("],[]]")), f"ARRAY<ARRAY<{layout}>>", STRICT)
    return F.when((F.size(lists) == 2) & (F.size(F.get(lists, F.lit(0))) == 1)
                  & (F.size(F.get(lists, F.lit(1))) == 0), lists[0])


def json_value(body: Column) -> Column:
    """The body's text as one JSON value; NULL when it is none, or more than one."""
    value = _only_value(body, "STRING")
    return F.when(value.isNotNull() & body.rlike(r"\S"), F.coalesce(value[0], F.lit("null")))


def parsed_daily(body: Column) -> Column:
    """The body's ``daily`` array under ``DAY_LAYOUT``; NULL when the body is not
    one JSON object or has no ``daily`` array. An element that is no object, or
    has a member of another type, has NULL there."""
    days = _only_value(body, "STRUCT<daily: ARRAY<STRING>>")[0]["daily"]
    return F.transform(days, lambda day: F.from_json(day, DAY_LAYOUT, STRICT))


def is_json_value(body: Column) -> Column:
    """True when the body parses as one JSON value."""
    return json_value(body).isNotNull()


def epoch_to_utc_date(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds (independent of the session zone); NULL
    for times that no calendar shows, such as milliseconds taken for seconds."""
    days = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.floor(seconds / SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def epoch_to_local_date(seconds: Column, offset_seconds: Column) -> Column:
    """Calendar day of epoch seconds at a fixed UTC offset (for example a
    payload's ``timezone_offset`` or a location's ``tz_offset_s``)."""
    return epoch_to_utc_date(seconds + offset_seconds)


def with_daily(payloads: DataFrame) -> DataFrame:
    """Usable payloads (status 200 and a ``daily`` array) with the parsed
    array as column ``daily``; the body is dropped."""
    cols = [c for c in payloads.columns if c != "body"]
    return (payloads.where(F.col("status") == 200)
            .select(*cols, parsed_daily(F.col("body")).alias("daily"))
            .where(F.col("daily").isNotNull()))


def forecast_rows(usable: DataFrame, keep: tuple[str, ...] = (
        "payload_id", "location_id", "fetched_at")) -> DataFrame:
    """One row per daily element at position >= 1 of each usable payload."""
    exploded = usable.select(*keep, F.posexplode("daily").alias("pos", "d"))
    return (exploded.where(F.col("pos") >= 1)
            .withColumn("dt", F.floor("d.dt").cast("long"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    F.col("dt"),
                    epoch_to_utc_date(F.col("dt")).alias("date"),
                    F.col("d.temp.day").alias("temp"),
                    F.col("d.temp.min").alias("min_temp"),
                    F.col("d.temp.max").alias("max_temp")))


def distinct_payload_meta(payloads: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Payload rows reduced to ``cols`` and made distinct on payload_id.

    Copies of a payload are identical, so dropping duplicates on the id
    keeps exactly one; the body is left behind before the shuffle.
    """
    return payloads.select(*cols).dropDuplicates(["payload_id"])
