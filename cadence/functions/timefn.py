"""Time expressions over epoch-millisecond columns.

Every result is a zone-less (``TIMESTAMP_NTZ``) UTC wall-clock value or a
date derived from one, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds floored to whole seconds, as UTC wall-clock time."""
    ms = _c(ms)
    whole_seconds = F.floor(ms.cast("long") / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", whole_seconds, F.expr(_EPOCH))


def epoch_ms_to_timestamp_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC wall-clock time, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _c(ms).cast("long"), F.expr(_EPOCH))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def hour_start(ms: Column | str) -> Column:
    """Epoch milliseconds floored to the UTC hour, as ``TIMESTAMP_NTZ``.

    Pure arithmetic: ``date_trunc`` would round-trip through the session
    time zone and shift wall-clock hours around daylight-saving changes.
    """
    hours = F.floor(_c(ms).cast("long") / F.lit(3_600_000)).cast("long")
    return F.timestamp_add("HOUR", hours, F.expr(_EPOCH))


def monday_of(day: Column | str) -> Column:
    """Monday of the ISO week holding a date."""
    d = _c(day)
    return F.date_sub(d, F.weekday(d))


def week_start(ms: Column | str) -> Column:
    """Monday (date) of the ISO week holding the UTC time of ``ms``."""
    return monday_of(utc_date(ms))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number of a timestamp."""
    return F.weekofyear(_c(ts)).cast("int")


def iso_dow(ts: Column | str) -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_c(ts)) + F.lit(1)).cast("int")


def weekday_flag(ts: Column | str) -> Column:
    """1 for Monday to Friday, 0 for Saturday and Sunday."""
    return F.when(F.weekday(_c(ts)) < 5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def calendar_parts(ts: Column | str) -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday flag."""
    ts = _c(ts)
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        iso_week(ts).alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday_flag(ts).alias("weekday"),
    ]
