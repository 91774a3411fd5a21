"""Timestamp expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS = 1_000_000


def floor_time(moment: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * _MICROS)))


def ceil_time(moment: Column, seconds: int) -> Column:
    """Round a timestamp up to a multiple of `seconds`."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(seconds * _MICROS)))


def add_seconds(moment: Column, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(moment) + seconds * _MICROS)


def iso_utc(moment: Column) -> Column:
    """Text like 2026-01-31T08:05:09.120000Z. `date_format` would follow the session's zone."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return F.when(moment.isNotNull(), F.to_csv(F.struct(moment), options))
