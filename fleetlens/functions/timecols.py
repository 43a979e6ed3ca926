"""Time helpers that do not depend on the session time zone.

Calendar dates and hours are computed from epoch microseconds, so they are
UTC whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def bucket_start(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` microseconds holding ``ts``."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))
