"""Shared building blocks of the named jobs: readings, enriched rows, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.decode import decode_messages
from fleetlens.operators.alerts import detect_alerts
from fleetlens.operators.enrich import enrich, lookup_fleet
from fleetlens.operators.rollups import flagged_readings
from fleetlens.sources.tables import FleetTables


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings, one per sensor message, with topic position."""
    return decode_messages(FleetTables(spark, data_dir).messages)


def enriched(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (),
             keep_unmatched: bool = False, source: DataFrame | None = None) -> DataFrame:
    """Enriched rows of all readings (or of ``source`` readings)."""
    t = FleetTables(spark, data_dir)
    r = readings(spark, data_dir) if source is None else source
    return enrich(r, t.cars, t.models, t.colors, keep=keep, keep_unmatched=keep_unmatched)


def alerts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return detect_alerts(enriched(spark, data_dir, keep=keep), keep=keep)


def flagged(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Readings with a car id, expected gear and rule flags (no fleet join)."""
    return flagged_readings(readings(spark, data_dir) if source is None else source)


def fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars with model and colour names, hinted for broadcast when small."""
    t = FleetTables(spark, data_dir)
    return lookup_fleet(t.cars, t.models, t.colors)
