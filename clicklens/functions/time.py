"""UTC time parts of an instant, independent of the session time zone.

Spark's ``hour``/``dayofmonth`` read a timestamp in the session time zone.
The click tables store instants and all features are defined in UTC, so the
parts are derived from the epoch second instead: integer arithmetic for the
clock parts and ``date_from_unix_date`` for the calendar date.  Everything
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def second_of_minute(ts: str | Column) -> Column:
    return F.pmod(epoch_seconds(ts), F.lit(60)).cast("int")


def minute_of_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / 60), F.lit(60)).cast("int")


def hour_of_day(ts: str | Column) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / 3600), F.lit(24)).cast("int")


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(utc_date(ts)).cast("int")


def hour_start(ts: str | Column) -> Column:
    """The instant truncated to its UTC clock hour."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def day_index(ts: str | Column, origin: Column) -> Column:
    """Whole calendar days (UTC) from the date of ``origin`` to the date of ``ts``."""
    return F.datediff(utc_date(ts), utc_date(origin)).cast("int")


def time_parts(ts: str | Column, origin: Column) -> dict[str, Column]:
    """The five time features of a click, keyed by output column name."""
    return {
        "time_index": day_index(ts, origin),
        "second_of_minute": second_of_minute(ts),
        "minute_of_hour": minute_of_hour(ts),
        "hour_of_day": hour_of_day(ts),
        "day_of_month": day_of_month(ts),
    }
