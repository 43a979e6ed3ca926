"""Reports per 15-minute event-time window beyond the standard summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.dedup import first_delivered
from fleetlens.operators.rollups import fleet_rollup, total
from fleetlens.operators.windows import (alert_summary_rollup, event_window, flatten_window,
                                         sort_by_window)
from fleetlens.plans import base

# Relative standard deviation of the distinct-count sketch; five of them stay
# inside a 5% error bound.
APPROX_DISTINCT_RSD = 0.01


def _windows(spark: SparkSession, data_dir: str, alerts_only: bool, partial: dict,
             final_keys: list, final: list, source: DataFrame | None = None) -> DataFrame:
    f = base.flagged(spark, data_dir, source).where(F.col("event_time").isNotNull())
    if alerts_only:
        f = f.where("is_alert")
    agg = fleet_rollup(f, base.fleet(spark, data_dir), {"window": event_window("event_time")},
                       partial, ["window", *final_keys], final)
    return flatten_window(agg, *[c for c in agg.columns if c != "window"])


def window_alerts_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per window and lower-cased, untrimmed colour name."""
    return _windows(spark, data_dir, True, {"num_of_rows": F.count(F.lit(1))},
                    [F.lower(F.col("color_name")).alias("color_key")], [total("num_of_rows")])


def window_alert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: enriched readings, alerts among them and the alert share."""
    out = _windows(spark, data_dir, False,
                   {"readings": F.count(F.lit(1)), "alerts": F.count_if("is_alert")}, [],
                   [total("readings"), total("alerts")])
    return out.withColumn("alert_share", F.col("alerts") / F.col("readings"))


def alert_rule_mix_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: alerts, alerts per rule, and alerts breaking several rules."""
    names = ("alerts", "overspeed", "gear_mismatch", "over_rev", "multi_rule")
    return _windows(spark, data_dir, True,
                    {"alerts": F.count(F.lit(1)), "overspeed": F.count_if("overspeed"),
                     "gear_mismatch": F.count_if("gear_mismatch"), "over_rev": F.count_if("over_rev"),
                     "multi_rule": F.count_if(F.col("rules_fired") >= 2)}, [],
                    [total(n) for n in names])


def distinct_cars_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: enriched readings and exact distinct cars."""
    return _windows(spark, data_dir, False, {"readings": F.count(F.lit(1))}, [],
                    [total("readings"), F.count_distinct("car_id").alias("distinct_cars")])


def distinct_cars_per_window_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: exact readings and a HyperLogLog estimate of distinct cars.

    The sketch is fixed-size per window, so estimating needs no shuffle of
    distinct car ids however many cars are active.
    """
    est = F.approx_count_distinct("car_id", APPROX_DISTINCT_RSD)
    out = _windows(spark, data_dir, False, {"readings": F.count(F.lit(1))}, [],
                   [total("readings"), est.alias("approx_distinct_cars")])
    return out.withColumn("approx_distinct_cars", F.greatest("approx_distinct_cars", F.lit(1)))


def top_alert_windows(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` windows with the most alerts, ties to the earlier window."""
    summary = alert_summary_rollup(base.flagged(spark, data_dir), base.fleet(spark, data_dir))
    order = [F.col("num_of_rows").desc(), F.col("window_start")]
    best = summary.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "window_start", "window_end", "num_of_rows", "maximum_speed")


def summarize_alerts_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert summary with each event id counted through its first delivery."""
    readings = first_delivered(base.readings(spark, data_dir))
    return sort_by_window(alert_summary_rollup(base.flagged(spark, data_dir, readings),
                                               base.fleet(spark, data_dir)))
