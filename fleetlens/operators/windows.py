"""Event-time window summaries of alerts and readings.

Windows are epoch-aligned in UTC and half open, ``[start, end)``.  Rows with
a null event time belong to no window.  All measures are mergeable (counts,
conditional counts and maxima), so Spark aggregates partially before the
shuffle and a window holding most rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "15 minutes"
LATENESS = "15 minutes"
SUMMARY_COLORS = ("black", "white", "silver")


def event_window(time_col: str = "event_time", size: str = WINDOW,
                 slide: str | None = None) -> Column:
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def flatten_window(df: DataFrame, *rest: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def color_count(color: str) -> Column:
    """Rows whose lower-cased, untrimmed colour name equals ``color``."""
    return F.count_if(F.lower(F.col("color_name")) == F.lit(color)).alias(f"num_of_{color}")


def summary_measures(colors: tuple[str, ...] = SUMMARY_COLORS) -> list[Column]:
    return [F.count(F.lit(1)).alias("num_of_rows"),
            *[color_count(c) for c in colors],
            F.max("speed").alias("maximum_speed"),
            F.max("gear").alias("maximum_gear"),
            F.max("rpm").alias("maximum_rpm")]


def summarize_alerts(alerts: DataFrame, size: str = WINDOW, slide: str | None = None,
                     lateness: str | None = None,
                     colors: tuple[str, ...] = SUMMARY_COLORS) -> DataFrame:
    """Per window: alert count, black/white/silver counts, peak speed, gear, rpm.

    ``lateness`` declares a watermark on ``event_time`` (streaming only; in
    complete output mode it bounds nothing).  ``slide`` turns the tumbling
    windows into sliding ones.
    """
    df = alerts.withWatermark("event_time", lateness) if lateness else alerts
    agg = df.groupBy(event_window("event_time", size, slide).alias("window")).agg(
        *summary_measures(colors))
    names = ["num_of_rows", *[f"num_of_{c}" for c in colors],
             "maximum_speed", "maximum_gear", "maximum_rpm"]
    return flatten_window(agg, *names)


def dropped_as_late(summary: DataFrame, watermarked: DataFrame) -> DataFrame:
    """Per window, all alerts and those that a stream with a watermark left out of its own summary."""
    counted = watermarked.select("window_start", F.col("num_of_rows").alias("in_time"))
    return summary.join(counted, "window_start", "left").select(
        "window_start", "window_end", F.col("num_of_rows").alias("alerts"),
        (F.col("num_of_rows") - F.coalesce("in_time", F.lit(0))).alias("late_alerts"))


def sort_by_window(summary: DataFrame) -> DataFrame:
    return summary.orderBy("window_start")


def alert_summary_rollup(flagged: DataFrame, fleet: DataFrame, size: str = WINDOW,
                         slide: str | None = None,
                         colors: tuple[str, ...] = SUMMARY_COLORS) -> DataFrame:
    """The alert summary from flagged readings and the fleet, aggregating
    alerts per car and window before the fleet join (see ``rollups``)."""
    from fleetlens.operators.rollups import counted_if, fleet_rollup, greatest_of, total

    alerts = flagged.where(F.col("is_alert") & F.col("event_time").isNotNull())
    agg = fleet_rollup(
        alerts, fleet, {"window": event_window("event_time", size, slide)},
        {"num_of_rows": F.count(F.lit(1)), "maximum_speed": F.max("speed"),
         "maximum_gear": F.max("gear"), "maximum_rpm": F.max("rpm")},
        ["window"],
        [total("num_of_rows"),
         *[counted_if("num_of_rows", F.lower(F.col("color_name")) == F.lit(c)).alias(f"num_of_{c}")
           for c in colors],
         greatest_of("maximum_speed"), greatest_of("maximum_gear"), greatest_of("maximum_rpm")])
    names = ["num_of_rows", *[f"num_of_{c}" for c in colors],
             "maximum_speed", "maximum_gear", "maximum_rpm"]
    return flatten_window(agg, *names)
