"""The core telemetry jobs: decode, enrich, detect alerts, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts as alert_ops
from fleetlens.operators.enrich import unmatched
from fleetlens.operators.windows import alert_summary_rollup, sort_by_window
from fleetlens.plans import base
from fleetlens.sources.tables import FleetTables


def decode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor message as a typed reading, with its topic position."""
    return base.readings(spark, data_dir)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with driver, brand, model, colour and expected gear; unmatched dropped."""
    return base.enriched(spark, data_dir)


def enrich_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """As enrich_readings, keeping unmatched readings with null attributes."""
    return base.enriched(spark, data_dir, keep_unmatched=True)


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that enrichment drops, with the reason."""
    t = FleetTables(spark, data_dir)
    out = unmatched(base.readings(spark, data_dir), t.cars, t.models, t.colors)
    return out.select("topic_partition", "topic_offset", "event_id", "car_id", "reason")


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings breaking any rule, in the published alert layout."""
    return base.alerts(spark, data_dir)


def overspeed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.single_rule(base.enriched(spark, data_dir), "overspeed")


def gear_mismatch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.single_rule(base.enriched(spark, data_dir), "gear_mismatch")


def over_rev_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.single_rule(base.enriched(spark, data_dir), "over_rev")


def alert_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert tagged with the rules it broke."""
    flagged = alert_ops.with_rule_flags(base.enriched(spark, data_dir))
    return flagged.where("is_alert").select(
        "event_id", "event_time", "car_id", "driver_id", "speed", "rpm", "gear",
        F.col("expected_gear").cast("float").alias("expected_gear"),
        "overspeed", "gear_mismatch", "over_rev", "rules_fired")


def summarize_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute alert summary, sorted by window start.

    Alerts are counted per car and window before the fleet join; the result
    equals summarising the enriched alerts row by row.
    """
    return sort_by_window(alert_summary_rollup(base.flagged(spark, data_dir),
                                               base.fleet(spark, data_dir)))


def rolling_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert summary over 15-minute windows sliding every 5 minutes."""
    return sort_by_window(alert_summary_rollup(base.flagged(spark, data_dir),
                                               base.fleet(spark, data_dir), slide="5 minutes"))
