"""Alert detection and per-rule views of enriched readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rules import (MAX_RPM, MAX_SPEED, flag, gear_mismatch, is_alert,
                                       over_rev, overspeed)
from fleetlens.schemas import ALERT_COLUMNS


def as_alert_layout(enriched: DataFrame, *extra: str) -> DataFrame:
    """The published alert layout: ids dropped, expected gear as float."""
    return enriched.select(
        *[F.col(c).cast("float").alias(c) if c == "expected_gear" else F.col(c)
          for c in ALERT_COLUMNS], *extra)


def alert_condition(max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM):
    return is_alert(F.col("speed"), F.col("rpm"), F.col("gear"), F.col("expected_gear"),
                    max_speed, max_rpm)


def detect_alerts(enriched: DataFrame, max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched rows that break at least one rule, in the alert layout."""
    return as_alert_layout(enriched.where(alert_condition(max_speed, max_rpm)), *keep)


def with_rule_flags(df: DataFrame, max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> DataFrame:
    """Add definite ``overspeed``, ``gear_mismatch``, ``over_rev`` flags,
    ``rules_fired`` (their count) and ``is_alert``."""
    flags = {
        "overspeed": flag(overspeed(F.col("speed"), max_speed)),
        "gear_mismatch": flag(gear_mismatch(F.col("expected_gear"), F.col("gear"))),
        "over_rev": flag(over_rev(F.col("rpm"), max_rpm)),
    }
    df = df.withColumns(flags)
    fired = sum(F.col(name).cast("int") for name in flags)
    return df.withColumns({"rules_fired": fired.cast("int"),
                           "is_alert": F.col("overspeed") | F.col("gear_mismatch") | F.col("over_rev")})


def single_rule(enriched: DataFrame, rule: str, max_speed: int = MAX_SPEED,
                max_rpm: int = MAX_RPM) -> DataFrame:
    """Enriched rows for which one rule alone is true, in the alert layout."""
    cond = {
        "overspeed": overspeed(F.col("speed"), max_speed),
        "gear_mismatch": gear_mismatch(F.col("expected_gear"), F.col("gear")),
        "over_rev": over_rev(F.col("rpm"), max_rpm),
    }[rule]
    return as_alert_layout(enriched.where(cond))
