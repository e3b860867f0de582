"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from cadence.functions.textfn import (
    normalize_text,
    platform_of,
    region_of,
    truncate_utf8,
    utf8_length,
)
from cadence.functions.timefn import (
    calendar_parts,
    epoch_ms_to_timestamp,
    hour_start,
    iso_dow,
    iso_week,
    utc_date,
    week_start,
    weekday_flag,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "hour_start",
    "iso_dow",
    "iso_week",
    "normalize_text",
    "platform_of",
    "region_of",
    "truncate_utf8",
    "utc_date",
    "utf8_length",
    "week_start",
    "weekday_flag",
]
