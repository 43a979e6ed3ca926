"""Alert notifications and what happened around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import flag
from fleetlens.functions.timecols import MICROS_PER_SECOND, seconds_between
from fleetlens.operators.alerts import alert_condition
from fleetlens.operators.notifications import around, notifications
from fleetlens.plans import base
from fleetlens.session import scratch_root

CONTEXT_SECONDS = 120


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notification per car that breaks the rules, then 15 minutes of quiet about it.

    Alerts are added up per car and event time before they meet the fleet; a car listed twice counts twice.
    """
    scratch_root(spark)
    timed = base.flagged(spark, data_dir).where(F.col("is_alert") & F.col("event_time").isNotNull())
    counted = timed.groupBy("car_id", F.unix_micros("event_time").alias("at")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("speed").alias("max_speed"))
    listed = base.fleet(spark, data_dir).groupBy("car_id").agg(F.count(F.lit(1)).alias("listed"))
    alerts = counted.join(listed, "car_id").select("car_id", "at", (F.col("alerts") * F.col("listed")).alias("alerts"),
                                                   "max_speed")
    return notifications(alerts.checkpoint())


def notification_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """A car's enriched readings from two minutes before to two minutes after each notification."""
    rows = base.enriched(spark, data_dir).where(F.col("event_time").isNotNull())
    near = around(alert_notifications(spark, data_dir), rows, CONTEXT_SECONDS * MICROS_PER_SECOND)
    return near.select("car_id", "notified_at", "driver_id", "event_id", "event_time",
                       seconds_between(F.col("event_time"), F.col("notified_at")).alias("seconds_after"),
                       "speed", "rpm", "gear", "expected_gear", flag(alert_condition()).alias("is_alert"))
