"""Redelivery handling: first-delivered deduplication and duplicate reports.

Both group by ``event_id`` with aggregates that Spark computes partially on
every task, so even an event id repeated across a large share of messages
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ("arrival_time", "topic_partition", "topic_offset")


def first_delivered(readings: DataFrame, key: str = "event_id",
                    order: tuple[str, ...] = DELIVERY_ORDER,
                    position: tuple[str, ...] = ("topic_partition", "topic_offset")) -> DataFrame:
    """Keep, per non-null ``key``, the row that sorts first on ``order``;
    rows with a null key are all kept.  Columns are unchanged.

    A row with a null key is grouped by its own message ``position`` instead,
    so one aggregation over one pass of the input keeps it alone.
    """
    cols = readings.columns
    rest = [c for c in cols if c not in order and c != key]
    unkeyed = F.col(key).isNull()
    group = F.struct(F.col(key).alias("k"),
                     *[F.when(unkeyed, F.col(c)).alias(c) for c in position]).alias("_group")
    return (readings.groupBy(group)
            .agg(F.min(F.struct(*[F.col(c) for c in (key, *order, *rest)])).alias("first"))
            .select("first.*").select(*cols))


def duplicate_report(readings: DataFrame, key: str = "event_id") -> DataFrame:
    """Per ``key`` carried by two or more messages: copies, distinct reading
    contents (null equal to null) and first and last arrival."""
    content = F.struct("event_time", "car_id", "speed", "rpm", "gear")
    return (readings.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(content).alias("distinct_readings"),
                 F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"))
            .where(F.col("copies") >= 2))
