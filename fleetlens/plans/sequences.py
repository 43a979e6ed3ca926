"""Per-car sequence jobs: silences, trips, alert streaks, trailing averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from fleetlens.operators.alerts import with_rule_flags
from fleetlens.operators.dedup import first_delivered
from fleetlens.operators.sequences import gaps, runs_of_flag, sessions, trailing_mean, with_next
from fleetlens.plans import base

SILENCE_SECONDS = 600
TRIP_GAP_SECONDS = 600
MIN_STREAK = 3
TRAILING_SECONDS = 300


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, silences longer than 10 minutes between consecutive readings."""
    g = gaps(base.readings(spark, data_dir), "car_id", "event_time",
             SILENCE_SECONDS * MICROS_PER_SECOND)
    return g.select("car_id", "gap_start", "gap_end",
                    (F.col("gap_micros") / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"))


def trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, trips separated by 10 minutes or more without readings."""
    s = sessions(base.readings(spark, data_dir), "car_id", "event_time",
                 TRIP_GAP_SECONDS * MICROS_PER_SECOND, value_col="speed")
    return s.select("car_id", F.col("first_time").alias("trip_start"),
                    F.col("last_time").alias("trip_end"), F.col("rows").alias("readings"),
                    F.col("max_value").cast("int").alias("max_speed"),
                    (F.col("sum_value") / F.col("n_value")).alias("avg_speed"))


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive alerting readings of one car."""
    f = with_rule_flags(base.enriched(spark, data_dir, keep=("topic_partition", "topic_offset")))
    # Rows are ordered by event time, then message position; a position names
    # one message, so the event id would never break a remaining tie.
    runs = runs_of_flag(f, "car_id", ["event_time", "topic_partition", "topic_offset"],
                        "is_alert", "event_time")
    return (runs.where(F.col("length") >= MIN_STREAK)
            .select("car_id", F.col("run_start").alias("streak_start"),
                    F.col("run_end").alias("streak_end"), "length"))


def rolling_car_speed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched reading with its car's readings and mean speed over the
    preceding five minutes (ends included)."""
    rows = base.enriched(spark, data_dir).select("car_id", "event_id", "event_time", "speed")
    return trailing_mean(rows, "car_id", "event_time", TRAILING_SECONDS * MICROS_PER_SECOND,
                         "speed", "readings_5m", "avg_speed_5m")


MILEAGE_GAP_SECONDS = 600
DRIVEN_SPEEDS = (0, 199)


def daily_car_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each car drove per day, from its speeds at consecutive event times less than 10 minutes apart.

    Redelivered readings count once, and speeds outside the sensor's range not at all.  A step belongs to the day on
    which it begins.
    """
    rows = first_delivered(base.readings(spark, data_dir)).where(
        F.col("car_id").isNotNull() & F.col("event_time").isNotNull() & F.col("speed").between(*DRIVEN_SPEEDS))
    moments = rows.groupBy("car_id", "event_time").agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("speed"))
    steps = with_next(moments, "car_id", "event_time", "speed", MILEAGE_GAP_SECONDS * MICROS_PER_SECOND)
    hours = F.col("micros_to_next") / F.lit(float(MICROS_PER_HOUR))
    distance = F.coalesce((F.col("speed") + F.col("next_speed")) / 2 * hours, F.lit(0.0))
    return steps.groupBy("car_id", utc_date(F.col("event_time")).alias("drive_date")).agg(
        F.sum("readings").alias("readings"), F.sum(distance).alias("distance_km"))
