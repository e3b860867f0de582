"""Text expressions: UTF-8 byte widths, byte-safe truncation, normalizing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import ship_package


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_length(col: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_c(col)).cast("int")


def truncate_utf8(col: Column | str, width: int) -> Column:
    """Cut a string to the longest prefix of at most ``width`` UTF-8 bytes.

    A UTF-8 character is at most four bytes, so one of the prefixes of
    ``width``, ``width - 1``, ``width - 2`` or ``width - 3`` bytes ends on a
    character boundary; the first that decodes cleanly wins.
    """
    c = _c(col)
    raw = F.encode(c, "UTF-8")
    prefixes = [
        F.try_validate_utf8(F.substring(raw, 1, width - cut).cast("string"))
        for cut in range(4)
        if width - cut >= 0
    ]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*prefixes))


def _normalize_one(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).lower().strip()


@F.pandas_udf(T.StringType())
def _normalize_batch(s: pd.Series) -> pd.Series:
    return s.map(_normalize_one, na_action="ignore")


def normalize_text(col: Column | str) -> Column:
    """Unicode NFC form, lower-cased, leading and trailing white space removed.

    Spark has no built-in Unicode normal-form function, so this runs as an
    Arrow-batched pandas UDF.  Callers apply it only to the few rows that
    need it (unmatched plays, distinct catalog keys), never to whole logs.
    """
    ship_package()
    return _normalize_batch(_c(col))


def platform_of(user_agent: Column | str) -> Column:
    """Client platform from a user-agent string; first matching rule wins."""
    ua = _c(user_agent)
    return (
        F.when(
            ua.contains("iPhone") | ua.contains("iPad") | ua.contains("iOS"), F.lit("ios")
        )
        .when(ua.contains("Android"), F.lit("android"))
        .when(ua.contains("Windows"), F.lit("windows"))
        .when(ua.contains("Macintosh"), F.lit("mac"))
        .when(ua.contains("Linux"), F.lit("linux"))
        .otherwise(F.lit("other"))
    )


def region_of(location: Column | str) -> Column:
    """Text after the last ', ' of a location, trimmed; NULL without one."""
    loc = _c(location)
    region = F.trim(F.element_at(F.split(loc, ", "), -1))
    return F.when(loc.contains(", "), region).otherwise(F.lit(None).cast("string"))
