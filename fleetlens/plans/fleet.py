"""Jobs over the fleet tables themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import utc_date
from fleetlens.operators.joins import DIMENSION_BROADCAST_MAX_ROWS, maybe_broadcast
from fleetlens.plans import base
from fleetlens.sources.tables import FleetTables


def fleet_composition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cars by brand and model, with brand subtotals and a grand total."""
    t = FleetTables(spark, data_dir)
    models = maybe_broadcast(t.models, DIMENSION_BROADCAST_MAX_ROWS)
    named = t.cars.select("car_id", "model_id").join(models, "model_id", "left")
    agg = (named.rollup("car_brand", "car_model")
           .agg(F.count_distinct("car_id").alias("cars"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("model"))
             .when(F.col("gid") == 1, F.lit("brand")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "car_brand", "car_model", "cars")


def silent_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet car ids with no reading at all."""
    t = FleetTables(spark, data_dir)
    reporting = base.readings(spark, data_dir).where(F.col("car_id").isNotNull()).select(
        "car_id").distinct()
    return t.cars.select("car_id").distinct().join(reporting, "car_id", "left_anti")


def car_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting car id: first and last event time, readings, active days."""
    r = base.readings(spark, data_dir).where(
        F.col("car_id").isNotNull() & F.col("event_time").isNotNull())
    return (r.groupBy("car_id")
            .agg(F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_distinct(utc_date(F.col("event_time"))).alias("active_days")))


def fleet_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars whose entries differ between the current and the next version of the fleet, and in what.

    Entries are compared as sets in which a null equals a null, so repeated rows and their order change nothing.
    """
    t = FleetTables(spark, data_dir)
    entries = (t.cars.withColumn("new", F.lit(False)).union(t.next_cars.withColumn("new", F.lit(True))).distinct())

    def differs(*columns: str) -> Column:
        """Whether the versions' sets of values differ; a row of a set is never null itself."""
        old, new = (F.array_sort(F.collect_set(F.when(side, F.struct(*columns)))) for side in (~F.col("new"), F.col("new")))
        return ~old.eqNullSafe(new)

    compared = entries.groupBy("car_id").agg(
        F.every("new").alias("added"), F.every(~F.col("new")).alias("removed"),
        differs("driver_id", "model_id", "color_id").alias("differs"), differs("driver_id").alias("driver_changed"),
        differs("model_id").alias("model_changed"), differs("color_id").alias("color_changed"))
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").otherwise("changed")
    return compared.where("differs").select("car_id", change.alias("change"), "driver_changed", "model_changed",
                                            "color_changed")
