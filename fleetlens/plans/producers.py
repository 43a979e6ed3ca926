"""Jobs that build the fleet dimensions and produce sensor readings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.decode import decode_payload_columns
from fleetlens.functions.encode import encode_rows
from fleetlens.operators.generate import (DEFAULT_SEED, DEFAULT_START, fleet_car_ids,
                                          generate_cars as generate_fleet,
                                          generate_readings as generate)
from fleetlens.operators.rollups import flagged_readings
from fleetlens.operators.windows import alert_summary_rollup, sort_by_window
from fleetlens.plans import base
from fleetlens.session import new_run_dir, scratch_root, use_utc
from fleetlens.sources import dimensions
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.topics import Topic

CHECK_TICKS = 60


def build_car_models(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the model rows of ``data_dir`` as the model dimension and read it back.

    The stored copy lives under the shared scratch folder unless ``target``
    names another; each run replaces the previous version whole.
    """
    target = target or os.path.join(scratch_root(spark), "dims", "car_models")
    return dimensions.build_car_models(spark, target, FleetTables(spark, data_dir).models)


def build_car_colors(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the colour rows of ``data_dir`` as the colour dimension and read it back."""
    target = target or os.path.join(scratch_root(spark), "dims", "car_colors")
    return dimensions.build_car_colors(spark, target, FleetTables(spark, data_dir).colors)


def generate_cars(spark: SparkSession, data_dir: str, n: int | None = None,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """A synthetic fleet of ``n`` cars (default: as many as the stored fleet
    has distinct car ids), with ids from 1,000,000 up and hashed drivers,
    models and colours."""
    use_utc(spark)
    count = n if n is not None else fleet_car_ids(FleetTables(spark, data_dir).cars).count()
    return generate_fleet(spark, count, seed)


def generate_readings(spark: SparkSession, data_dir: str, ticks: int = CHECK_TICKS,
                      seed: int = DEFAULT_SEED, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """One reading per fleet car and one-second tick, drawn from a keyed hash."""
    use_utc(spark)
    return generate(FleetTables(spark, data_dir).cars, ticks, seed, start)


def publish_readings(spark: SparkSession, data_dir: str, topic: Topic | None = None,
                     ticks: int = CHECK_TICKS, seed: int = DEFAULT_SEED,
                     start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Publish each generated reading as one JSON message and return the
    topic's messages (``value``).  Offline the topic is a fresh folder of JSON
    lines under the scratch folder."""
    topic = topic or Topic("sensors-sample", path=new_run_dir(spark, "sensor-topic"))
    readings = generate_readings(spark, data_dir, ticks, seed, start)
    topic.write_batch(encode_rows(readings.select(
        "car_id", "event_id", "event_time", "speed", "rpm", "gear")))
    return topic.read_batch(spark)


def decode_published(values: DataFrame) -> DataFrame:
    """Readings decoded from published messages, by the sensor decoding rules."""
    return decode_payload_columns(values, payload="value")


SIMULATED_TICKS = 900
SIMULATION_START = dt.datetime(2024, 3, 4, 0, 10, tzinfo=dt.timezone.utc)


def simulate_alert_summary(spark: SparkSession, data_dir: str, ticks: int = SIMULATED_TICKS, seed: int = DEFAULT_SEED,
                           start: dt.datetime = SIMULATION_START) -> DataFrame:
    """The alert summary that a fleet gives on generated readings, to rehearse the flow before real cars send any.

    The readings are published on a sensor topic of their own, and everything after reads that topic.
    """
    readings = decode_published(publish_readings(spark, data_dir, ticks=ticks, seed=seed, start=start))
    return sort_by_window(alert_summary_rollup(flagged_readings(readings), base.fleet(spark, data_dir)))
