"""Data-quality jobs over the raw sensor topic: unusable messages, glitching
sensors, clock problems, lateness, redelivery and chatty senders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.decode import any_field_null, decode_payload_columns, quarantine_reason
from fleetlens.functions.rules import expected_gear
from fleetlens.functions.timecols import seconds_between, utc_date
from fleetlens.operators.alerts import with_rule_flags
from fleetlens.operators.dedup import duplicate_report, first_delivered
from fleetlens.operators.enrich import car_match_status
from fleetlens.plans import base
from fleetlens.schemas import READING_FIELDS
from fleetlens.session import scratch_root
from fleetlens.sources.tables import FleetTables

POSITION = ("topic_partition", "topic_offset", "arrival_time")

# Sensor ranges, inclusive.
SPEED_RANGE = (0, 199)
RPM_RANGE = (0, 7999)
GEAR_RANGE = (0, 6)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose reading has any null field, with the reason."""
    decoded = decode_payload_columns(messages, keep=(*POSITION, "payload"))
    return (decoded.where(any_field_null())
            .select(*POSITION, "payload", quarantine_reason(F.col("payload")).alias("reason")))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor messages that do not yield a complete reading, with the reason."""
    return quarantined(FleetTables(spark, data_dir).messages)


def validate_reading_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a non-null speed, rpm or gear outside the sensor ranges."""
    def outside(col: str, bounds: tuple[int, int]):
        c = F.col(col)
        return F.coalesce((c < bounds[0]) | (c > bounds[1]), F.lit(False))
    r = base.readings(spark, data_dir).withColumns({
        "bad_speed": outside("speed", SPEED_RANGE),
        "bad_rpm": outside("rpm", RPM_RANGE),
        "bad_gear": outside("gear", GEAR_RANGE)})
    return (r.where(F.col("bad_speed") | F.col("bad_rpm") | F.col("bad_gear"))
            .select("topic_partition", "topic_offset", "event_id", "car_id", "speed", "rpm",
                    "gear", "bad_speed", "bad_rpm", "bad_gear"))


MAX_SKEW_SECONDS = 86_400


def clock_skew_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stamped after their arrival or more than a day before it."""
    r = base.readings(spark, data_dir).where(F.col("event_time").isNotNull())
    skew = seconds_between(F.col("arrival_time"), F.col("event_time"))
    return (r.select("topic_partition", "topic_offset", "car_id", "event_id", "event_time",
                     "arrival_time", skew.alias("skew_seconds"))
            .where((F.col("skew_seconds") < 0) | (F.col("skew_seconds") > MAX_SKEW_SECONDS)))


ALLOWED_LATENESS_SECONDS = 900


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: readings, readings later than the allowed lateness,
    and the greatest delay between event and arrival."""
    r = base.readings(spark, data_dir).where(F.col("event_time").isNotNull())
    delay = seconds_between(F.col("arrival_time"), F.col("event_time"))
    return (r.groupBy(utc_date(F.col("event_time")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(delay > ALLOWED_LATENESS_SECONDS).alias("late_readings"),
                 F.max(delay).alias("max_delay_seconds")))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset and arrival range, unusable messages."""
    decoded = base.readings(spark, data_dir)
    return (decoded.groupBy("topic_partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("topic_offset").alias("min_offset"), F.max("topic_offset").alias("max_offset"),
                 F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"),
                 F.count_if(any_field_null()).alias("bad_messages")))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered in more than one message, and whether copies differ."""
    return duplicate_report(base.readings(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per event id, the first delivered; null ids all kept."""
    return first_delivered(base.readings(spark, data_dir))


HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_cars(spark: SparkSession, data_dir: str,
                      share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Car ids sending at least ``share`` of all readings with a car id.

    Counts are aggregated partially on every task, so a hot sender adds one
    row per task to the shuffle.  The per-car counts (one row per car) are
    checkpointed to the shared folder, so the total and the filter both read
    them instead of decoding the topic twice.
    """
    scratch_root(spark)
    per_car = (base.readings(spark, data_dir).where(F.col("car_id").isNotNull())
               .groupBy("car_id").agg(F.count(F.lit(1)).alias("approx_readings"))).checkpoint()
    total = per_car.agg(F.sum("approx_readings")).scalar()
    return per_car.where(F.col("approx_readings") >= F.lit(share) * total)


def sender_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car id that appears in readings: whether the fleet knows it, how many
    readings it sent, and how many were incomplete, out of sensor range,
    stamped with an impossible clock, or later than the allowed lateness;
    ``suspect_share`` is the share with any of the first three problems.

    Counting is partial on every task; the fleet lookup joins one row per car.
    """
    r = base.readings(spark, data_dir).where(F.col("car_id").isNotNull())
    incomplete = (F.col("event_id").isNull() | F.col("event_time").isNull() | F.col("speed").isNull()
                  | F.col("rpm").isNull() | F.col("gear").isNull())

    def outside(col: str, bounds: tuple[int, int]):
        return F.coalesce((F.col(col) < bounds[0]) | (F.col(col) > bounds[1]), F.lit(False))

    out_of_range = outside("speed", SPEED_RANGE) | outside("rpm", RPM_RANGE) | outside("gear", GEAR_RANGE)
    delay = seconds_between(F.col("arrival_time"), F.col("event_time"))
    skewed = F.coalesce((delay < 0) | (delay > MAX_SKEW_SECONDS), F.lit(False))
    late = F.coalesce(delay > ALLOWED_LATENESS_SECONDS, F.lit(False))
    per_car = r.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(incomplete).alias("incomplete"),
        F.count_if(out_of_range).alias("out_of_range"), F.count_if(skewed).alias("clock_skewed"),
        F.count_if(late).alias("late"),
        F.count_if(incomplete | out_of_range | skewed).alias("suspect"))
    known = (FleetTables(spark, data_dir).cars.where(F.col("car_id").isNotNull())
             .select("car_id").distinct().withColumn("known_car", F.lit(True)))
    return (per_car.join(known, "car_id", "left")
            .select("car_id", F.coalesce(F.col("known_car"), F.lit(False)).alias("known_car"),
                    "messages", "incomplete", "out_of_range", "clock_skewed", "late",
                    (F.col("suspect") / F.col("messages")).alias("suspect_share")))


def message_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, where its messages ended up; the five columns add up to ``messages``.

    ``unreadable`` messages give no field, ``unmatched`` ones no enriched row and ``normal`` ones no alert.  The alerts of
    ``untimed_alerts`` belong to no window, those of ``counted_alerts`` to the summary.

    Messages are counted per day and car before they meet the fleet, which has one row per car here.
    """
    t = FleetTables(spark, data_dir)
    r = with_rule_flags(base.readings(spark, data_dir).withColumn("expected_gear", expected_gear(F.col("speed"))))
    unreadable = F.coalesce(*[F.col(c).cast("string") for c in READING_FIELDS]).isNull()
    per_car = r.groupBy(utc_date(F.col("arrival_time")).alias("arrival_date"), "car_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(unreadable).alias("unreadable"),
        F.count_if(~unreadable & ~F.col("is_alert")).alias("normal"),
        F.count_if(F.col("is_alert") & F.col("event_time").isNull()).alias("untimed_alerts"),
        F.count_if(F.col("is_alert") & F.col("event_time").isNotNull()).alias("counted_alerts"))
    matched = car_match_status(t.cars, t.models, t.colors).where("any_full_match").select(
        "car_id", F.lit(True).alias("matched"))
    fates = per_car.join(matched, "car_id", "left")

    def total_of(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("matched"), F.col(name))), F.lit(0)).alias(name)

    return fates.groupBy("arrival_date").agg(
        F.sum("messages").alias("messages"), F.sum("unreadable").alias("unreadable"),
        F.coalesce(F.sum(F.when(F.col("matched").isNull(), F.col("messages") - F.col("unreadable"))), F.lit(0))
        .alias("unmatched"),
        total_of("normal"), total_of("untimed_alerts"), total_of("counted_alerts"))
