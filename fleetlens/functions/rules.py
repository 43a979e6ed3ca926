"""Alert rules and the expected gear.

A reading is an alert when any rule holds: speed above the limit, gear other
than the expected gear, or engine speed above the limit.  Limits are strict.
Under SQL's three-valued logic a rule with a null side is unknown; unknown
does not alert on its own but does not stop another rule from alerting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SPEED = 120          # km/h, strict
MAX_RPM = 6000           # engine revolutions per minute, strict
SPEED_PER_GEAR = 30      # km/h of speed per gear step


def expected_gear(speed: Column, speed_per_gear: int | Column = SPEED_PER_GEAR) -> Column:
    """``speed / speed_per_gear`` rounded half away from zero, not clamped.

    75 gives 3.0 and 14 gives 0.0; a null speed gives null.
    """
    divisor = speed_per_gear if isinstance(speed_per_gear, Column) else F.lit(speed_per_gear)
    return F.round(speed / divisor)


def overspeed(speed: Column, max_speed: int = MAX_SPEED) -> Column:
    return speed > F.lit(max_speed)


def gear_mismatch(expected: Column, gear: Column) -> Column:
    return expected != gear


def over_rev(rpm: Column, max_rpm: int = MAX_RPM) -> Column:
    return rpm > F.lit(max_rpm)


def is_alert(speed: Column, rpm: Column, gear: Column, expected: Column,
             max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> Column:
    """True when any rule is true; null or false otherwise (three-valued OR)."""
    return overspeed(speed, max_speed) | gear_mismatch(expected, gear) | over_rev(rpm, max_rpm)


def flag(rule: Column) -> Column:
    """A rule as a definite boolean: an unknown comparison counts as false."""
    return F.coalesce(rule, F.lit(False))
