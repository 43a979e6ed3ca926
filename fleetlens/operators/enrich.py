"""Enrich readings with driver, brand, model, colour and expected gear.

The three dimension joins are done on the fleet first (cars with their model
and colour names), which is about a hundred times smaller than the readings;
the readings then take a single lookup join on ``car_id``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rules import SPEED_PER_GEAR, expected_gear
from fleetlens.operators.joins import (DIMENSION_BROADCAST_MAX_ROWS,
                                       FLEET_BROADCAST_MAX_ROWS, has_at_most, maybe_broadcast)
from fleetlens.schemas import ENRICHED_COLUMNS

SALTS = 8

FLEET_COLUMNS = ("car_id", "driver_id", "model_id", "color_id",
                 "brand_name", "model_name", "color_name")


def fleet_view(cars: DataFrame, models: DataFrame, colors: DataFrame,
               keep_unmatched: bool = False) -> DataFrame:
    """Cars with brand, model and colour names.

    By default a car whose model or colour is null or unknown is left out,
    since its readings cannot be enriched.  With ``keep_unmatched`` every cars
    row stays and the missing names are null.  Repeated cars rows stay
    repeated; the dimensions are keyed, so they never multiply rows.
    """
    how = "left" if keep_unmatched else "inner"
    names = models.select("model_id", F.col("car_brand").alias("brand_name"),
                          F.col("car_model").alias("model_name"))
    names = maybe_broadcast(names, DIMENSION_BROADCAST_MAX_ROWS)
    colors = maybe_broadcast(colors.select("color_id", "color_name"), DIMENSION_BROADCAST_MAX_ROWS)
    fleet = (cars.select("car_id", "driver_id", "model_id", "color_id")
             .join(names, "model_id", how)
             .join(colors, "color_id", how))
    return fleet.select(*FLEET_COLUMNS)


def enrich(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame,
           speed_per_gear: int = SPEED_PER_GEAR, keep_unmatched: bool = False,
           keep: tuple[str, ...] = (),
           fleet_broadcast_max_rows: int = FLEET_BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per reading and matching fleet row, in the enriched layout.

    Readings with a null or unknown car, or whose car has an unknown model or
    colour, give no row unless ``keep_unmatched`` is set, in which case they
    give one row with the missing attributes null.  ``keep`` lists extra
    reading columns (such as the topic position) to carry after the
    enriched columns.
    """
    fleet = lookup_fleet(cars, models, colors, keep_unmatched, fleet_broadcast_max_rows)
    return enrich_with_fleet(readings, fleet, speed_per_gear, keep_unmatched, keep)


def lookup_fleet(cars: DataFrame, models: DataFrame, colors: DataFrame,
                 keep_unmatched: bool = False,
                 fleet_broadcast_max_rows: int = FLEET_BROADCAST_MAX_ROWS) -> DataFrame:
    """The fleet view, hinted for broadcast when the fleet is small enough.

    Build it once and pass it to :func:`enrich_with_fleet` when enriching
    several slices of readings against the same fleet.
    """
    fleet = fleet_view(cars, models, colors, keep_unmatched)
    return maybe_broadcast(fleet, fleet_broadcast_max_rows, size_probe=cars)


def streaming_fleet(cars: DataFrame, models: DataFrame, colors: DataFrame,
                    keep_unmatched: bool = False,
                    fleet_broadcast_max_rows: int = FLEET_BROADCAST_MAX_ROWS) -> DataFrame:
    """The fleet view as the static side of a stream-static join.

    A stream re-plans its static side on every micro-batch.  A small fleet is
    broadcast; a large one is hash-partitioned once, with the
    session's shuffle partition count, and kept (memory, spilling to disk), so
    each micro-batch shuffles only its own readings to meet it.  Each car stands there under
    ``SALTS`` numbers, over which its readings are dealt, so a busy car's readings spread over as many tasks.  A
    lost cached partition is rebuilt from the stored tables.
    """
    fleet = fleet_view(cars, models, colors, keep_unmatched)
    if has_at_most(cars, fleet_broadcast_max_rows):
        return F.broadcast(fleet)
    partitions = int(cars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = fleet.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>")))
    return salted.repartition(partitions, "car_id", "salt").persist(StorageLevel.MEMORY_AND_DISK)


def enrich_with_fleet(readings: DataFrame, fleet: DataFrame, speed_per_gear: int = SPEED_PER_GEAR,
                      keep_unmatched: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enrich readings against a prepared fleet view (see :func:`enrich`), salted or not."""
    keys = ["car_id"]
    if "salt" in fleet.columns:
        readings = readings.withColumn("salt", F.pmod(F.xxhash64("event_id", "event_time", "speed", "rpm"), F.lit(SALTS)))
        keys.append("salt")
    joined = readings.join(fleet, keys, "left" if keep_unmatched else "inner")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c != "expected_gear"],
        expected_gear(F.col("speed"), speed_per_gear).alias("expected_gear"),
        *keep)


def car_match_status(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Per car id: whether any of its rows has a known model, and a known model and colour."""
    known_models = maybe_broadcast(models.select("model_id", F.lit(True).alias("model_known")),
                                   DIMENSION_BROADCAST_MAX_ROWS)
    known_colors = maybe_broadcast(colors.select("color_id", F.lit(True).alias("color_known")),
                                   DIMENSION_BROADCAST_MAX_ROWS)
    flagged = (cars.select("car_id", "model_id", "color_id")
               .join(known_models, "model_id", "left")
               .join(known_colors, "color_id", "left"))
    model_ok = F.coalesce(F.col("model_known"), F.lit(False))
    full_ok = model_ok & F.coalesce(F.col("color_known"), F.lit(False))
    return (flagged.where(F.col("car_id").isNotNull()).groupBy("car_id")
            .agg(F.max(model_ok).alias("any_known_model"), F.max(full_ok).alias("any_full_match")))


def unmatched(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame,
              fleet_broadcast_max_rows: int = FLEET_BROADCAST_MAX_ROWS) -> DataFrame:
    """Readings that enrichment drops, with the first reason that applies.

    ``null_car``, ``unknown_car`` (no cars row has the id), ``unknown_model``
    (none of its cars rows has a known model), else ``unknown_color``.
    """
    status = car_match_status(cars, models, colors)
    status = maybe_broadcast(status, fleet_broadcast_max_rows, size_probe=cars)
    joined = readings.join(status, "car_id", "left")
    reason = (F.when(F.col("car_id").isNull(), F.lit("null_car"))
              .when(F.col("any_known_model").isNull(), F.lit("unknown_car"))
              .when(~F.col("any_known_model"), F.lit("unknown_model"))
              .when(~F.col("any_full_match"), F.lit("unknown_color")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
