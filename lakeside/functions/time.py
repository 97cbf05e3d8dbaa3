"""Time arithmetic in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second boundaries crossed from `start` to `end` (00.9 to 01.1 is 1)."""
    return _floor_div(F.unix_micros(_col(end)), MICROS_PER_SECOND) - _floor_div(
        F.unix_micros(_col(start)), MICROS_PER_SECOND
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_timestamp(text: str) -> Column:
    """Literal instant from `yyyy-MM-dd HH:mm:ss` read as UTC."""
    return F.to_timestamp(F.lit(f"{text}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def utc_date_text(ts: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """UTC calendar date of an instant, formatted."""
    return F.date_format(utc_date(ts), fmt)


def utc_hhmmss(ts: Column | str) -> Column:
    """UTC time of day of an instant as HHmmss."""
    secs = _floor_div(F.unix_micros(_col(ts)), MICROS_PER_SECOND)
    day = F.pmod(secs, F.lit(86_400))
    return F.format_string("%02d%02d%02d", (day / 3600).cast("int"), (F.pmod(day, F.lit(3600)) / 60).cast("int"), F.pmod(day, F.lit(60)))


def utc_text(ts: Column | str) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone."""
    secs = _floor_div(F.unix_micros(_col(ts)), MICROS_PER_SECOND)
    day = F.pmod(secs, F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d", (day / 3600).cast("int"), (F.pmod(day, F.lit(3600)) / 60).cast("int"), F.pmod(day, F.lit(60))
    )
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), clock)
