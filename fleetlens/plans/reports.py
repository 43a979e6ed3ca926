"""Fleet reports over enriched readings: per car, driver, model, brand,
colour, day and hour, plus speed and gear distributions.

All measures are counts, conditional counts, maxima or sketches, so Spark
aggregates partially before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.rules import expected_gear
from fleetlens.functions.timecols import utc_date, utc_hour
from fleetlens.operators.joins import DIMENSION_BROADCAST_MAX_ROWS, maybe_broadcast
from fleetlens.operators.rollups import counted_if, fleet_rollup, greatest_of, total
from fleetlens.plans import base
from fleetlens.session import new_run_dir


def _rollup(spark: SparkSession, data_dir: str, reading_keys: dict, partial: dict,
            final_keys: list, final: list) -> DataFrame:
    return fleet_rollup(base.flagged(spark, data_dir), base.fleet(spark, data_dir),
                        reading_keys, partial, final_keys, final)


# Partial measures per car (and reading key) over flagged readings.
def counts() -> dict[str, Column]:
    return {"readings": F.count(F.lit(1)), "alerts": F.count_if("is_alert")}


def rule_counts() -> dict[str, Column]:
    return {"overspeed": F.count_if("overspeed"), "gear_mismatch": F.count_if("gear_mismatch"),
            "over_rev": F.count_if("over_rev")}


def peak_speed() -> dict[str, Column]:
    return {"max_speed": F.max("speed")}


COUNTS = ("readings", "alerts")
RULE_COUNTS = ("overspeed", "gear_mismatch", "over_rev")


def _share(df: DataFrame) -> DataFrame:
    return df.withColumn("alert_share", F.col("alerts") / F.col("readings"))


def alerts_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: readings, alerts, per-rule counts and peak speed."""
    return _rollup(spark, data_dir, {}, {**counts(), **rule_counts(), **peak_speed()}, ["car_id"],
                   [total(c) for c in (*COUNTS, *RULE_COUNTS)] + [greatest_of("max_speed")])


def alerts_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, across all their cars: cars, readings, alerts and alert share."""
    return _share(_rollup(spark, data_dir, {}, counts(), ["driver_id"],
                          [F.count_distinct("car_id").alias("cars"), total("readings"),
                           total("alerts")]))


def alert_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model id (names unchanged): cars, readings, alerts and alert share."""
    return _share(_rollup(spark, data_dir, {}, counts(), ["model_id", "brand_name", "model_name"],
                          [F.count_distinct("car_id").alias("cars"), total("readings"),
                           total("alerts")]))


def brand_key(brand: Column) -> Column:
    """A brand name with case and surrounding blanks ignored."""
    return F.lower(F.trim(brand))


def alert_rate_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, spellings differing only in case or surrounding blanks merged."""
    return _share(_rollup(spark, data_dir, {}, counts(),
                          [brand_key(F.col("brand_name")).alias("brand_key")],
                          [F.count_distinct("model_id").alias("models"),
                           F.count_distinct("car_id").alias("cars"), total("readings"),
                           total("alerts")]))


def alert_rate_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered colour id (names unchanged): cars, readings, alerts, share."""
    return _share(_rollup(spark, data_dir, {}, counts(), ["color_id", "color_name"],
                          [F.count_distinct("car_id").alias("cars"), total("readings"),
                           total("alerts")]))


def top_speeding_cars(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` cars with the most readings above the speed limit."""
    per_car = _rollup(spark, data_dir, {}, {"overspeed_count": F.count_if("overspeed"), **peak_speed()},
                      ["car_id"], [total("overspeed_count"), greatest_of("max_speed")])
    per_car = per_car.where(F.col("overspeed_count") > 0)
    ranked = per_car.orderBy(F.col("overspeed_count").desc(), F.col("car_id")).limit(top)
    order = Window.orderBy(F.col("overspeed_count").desc(), F.col("car_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "car_id", "overspeed_count", "max_speed")


def daily_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: readings, active cars, alerts and peak speed."""
    f = base.flagged(spark, data_dir).where(F.col("event_time").isNotNull())
    return fleet_rollup(f, base.fleet(spark, data_dir),
                        {"event_date": utc_date(F.col("event_time"))}, {**counts(), **peak_speed()},
                        ["event_date"],
                        [total("readings"), F.count_distinct("car_id").alias("active_cars"),
                         total("alerts"), greatest_of("max_speed")])


def hourly_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of day: readings, alerts and per-rule counts."""
    f = base.flagged(spark, data_dir).where(F.col("event_time").isNotNull())
    return fleet_rollup(f, base.fleet(spark, data_dir), {"hour": utc_hour(F.col("event_time"))},
                        {**counts(), **rule_counts()}, ["hour"],
                        [total(c) for c in (*COUNTS, *RULE_COUNTS)])


EXPECTED_GEAR_RANGE = range(0, 8)


def gear_speed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual gear against expected gear 0..7 (and null), as counts."""
    e = F.col("expected_gear")
    return _rollup(spark, data_dir, {"gear": F.col("gear"), "expected_gear": e},
                   {"n": F.count(F.lit(1))}, ["gear"],
                   [counted_if("n", e == F.lit(float(k))).alias(f"exp_{k}") for k in EXPECTED_GEAR_RANGE]
                   + [counted_if("n", e.isNull()).alias("exp_null")])


def speed_histogram_by_model(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Readings per model and ``width`` km/h speed bucket (bucket_low rounded down)."""
    bucket = (F.floor(F.col("speed") / F.lit(width)) * F.lit(width)).cast("int")
    f = base.flagged(spark, data_dir).where(F.col("speed").isNotNull())
    return fleet_rollup(f, base.fleet(spark, data_dir), {"bucket_low": bucket},
                        {"readings": F.count(F.lit(1))}, ["model_id", "bucket_low"],
                        [total("readings")])


# Rank accuracy of the percentile sketch: 1 / 10_000 of a model's rows.
PERCENTILE_ACCURACY = 10_000


def speed_percentiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact reading count and sketched median and 95th percentile speed per model."""
    pct = F.percentile_approx("speed", [0.5, 0.95], PERCENTILE_ACCURACY)
    agg = (base.enriched(spark, data_dir).where(F.col("speed").isNotNull())
           .groupBy("model_id").agg(F.count(F.lit(1)).alias("readings"), pct.alias("p")))
    return agg.select("model_id", "readings", F.col("p")[0].cast("int").alias("p50_speed"),
                      F.col("p")[1].cast("int").alias("p95_speed"))


DIVISOR_RANGE = range(20, 41)


def learn_speed_per_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the whole speed-per-gear divisor (20..40) whose expected gear
    matches the used gear most often; ties go to the smaller divisor.

    Readings are first counted per car, speed and gear (a small domain), then
    one conditional sum per candidate divisor is taken per model and the best
    candidate is picked with ``greatest`` over (matches, -divisor).
    """
    f = base.flagged(spark, data_dir).where(F.col("speed").isNotNull() & F.col("gear").isNotNull())
    matches = [counted_if("n", expected_gear(F.col("speed"), d) == F.col("gear")).alias(f"m{d}")
               for d in DIVISOR_RANGE]
    agg = fleet_rollup(f, base.fleet(spark, data_dir), {"speed": F.col("speed"), "gear": F.col("gear")},
                       {"n": F.count(F.lit(1))}, ["model_id"],
                       [F.sum("n").alias("readings"), *matches])
    best = F.greatest(*[F.struct(F.col(f"m{d}").alias("m"), F.lit(-d).alias("neg_d"))
                        for d in DIVISOR_RANGE])
    return agg.select("model_id", (-best["neg_d"]).cast("int").alias("speed_per_gear"),
                      (best["m"] / F.col("readings")).alias("match_share"), "readings")


def rpm_zscore_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Readings whose rpm lies more than ``limit`` population standard
    deviations from the mean rpm of their gear.

    The per-gear statistics come from per-car partial sums (count, sum and sum
    of squares, as doubles) joined to the fleet for row multiplicity, so only
    the final listing joins readings row by row.
    """
    usable = F.col("gear").isNotNull() & F.col("rpm").isNotNull()
    rpm = F.col("rpm").cast("double")
    parts = fleet_rollup(base.flagged(spark, data_dir).where(usable), base.fleet(spark, data_dir),
                         {"gear": F.col("gear")},
                         {"n": F.count(F.lit(1)).cast("double"), "s1": F.sum(rpm), "s2": F.sum(rpm * rpm)},
                         ["gear"], [F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2")])
    mean = F.col("s1") / F.col("n")
    variance = F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0))
    stats = parts.select("gear", mean.alias("rpm_mean"), F.sqrt(variance).alias("rpm_std"))
    # Stored first, so that their real size decides whether every task gets a
    # copy; readings are then not shuffled by gear, which has few values.
    path = new_run_dir(spark, "rpm-per-gear")
    stats.write.parquet(path)
    stats = maybe_broadcast(spark.read.schema(stats.schema).parquet(path), DIMENSION_BROADCAST_MAX_ROWS)
    rows = base.enriched(spark, data_dir).where(usable)
    z = (F.col("rpm") - F.col("rpm_mean")) / F.col("rpm_std")
    return (rows.join(stats, "gear").where(F.col("rpm_std") > 0)
            .select("event_id", "car_id", "event_time", "gear", "rpm", "rpm_mean", "rpm_std",
                    z.alias("zscore"))
            .where(F.abs("zscore") > F.lit(limit)))


SWEPT_SPEEDS = tuple(range(100, 161, 10))
SWEPT_RPMS = tuple(range(5000, 7501, 500))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many enriched readings would be alerts under other speed and rpm limits.

    One pass counts readings by how many limits of each kind they exceed.  A limit is exceeded if enough limits are, so
    these few counts give every pair of limits.
    """
    def exceeded(column: str, limits: tuple[int, ...]) -> Column:
        return sum(F.coalesce((F.col(column) > limit).cast("int"), F.lit(0)) for limit in limits)

    counts = fleet_rollup(
        base.flagged(spark, data_dir), base.fleet(spark, data_dir),
        {"gear_off": F.col("gear_mismatch"), "speeds": exceeded("speed", SWEPT_SPEEDS), "rpms": exceeded("rpm", SWEPT_RPMS)},
        {"readings": F.count(F.lit(1))}, ["gear_off", "speeds", "rpms"], [total("readings")])
    # At most one entry per combination of exceeded limits.
    together = counts.agg(F.collect_list(F.struct("*")).alias("counts"), F.sum("readings").alias("readings"))
    limits = F.array(*[F.struct(F.lit(s).alias("max_speed"), F.lit(r).alias("max_rpm"), F.lit(i).alias("speed_place"),
                                F.lit(j).alias("rpm_place"))
                       for i, s in enumerate(SWEPT_SPEEDS) for j, r in enumerate(SWEPT_RPMS)])
    alerts = F.aggregate("counts", F.lit(0).cast("long"), lambda so_far, c: so_far + F.when(
        c["gear_off"] | (c["speeds"] > F.col("speed_place")) | (c["rpms"] > F.col("rpm_place")), c["readings"]).otherwise(0))
    return (together.select("*", F.inline(limits)).withColumn("alerts", alerts)
            .select("max_speed", "max_rpm", "alerts", (F.col("alerts") / F.col("readings")).alias("alert_share")))
