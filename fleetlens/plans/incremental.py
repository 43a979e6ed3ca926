"""Jobs that maintain stored results incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.decode import decode_messages
from fleetlens.functions.timecols import utc_date
from fleetlens.operators.alerts import detect_alerts
from fleetlens.operators.enrich import enrich_with_fleet, lookup_fleet
from fleetlens.operators.windows import sort_by_window, summarize_alerts
from fleetlens.session import new_run_dir
from fleetlens.sources.summary_store import SummaryStore
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.topics import from_offsets


def arrival_days(messages: DataFrame) -> list[dt.date]:
    """The UTC arrival dates present, oldest first (one small row per day)."""
    days = messages.select(utc_date(F.col("arrival_time")).alias("d")).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


def merge_arrival_day(store: SummaryStore, tables: FleetTables, day: dt.date,
                      fleet: DataFrame | None = None) -> bool:
    """Merge the alerts of the messages that arrived on ``day`` into ``store``.

    Messages merged before are skipped by their topic offsets, so a day can be
    merged while it is still going on and again later.  Returns whether there
    was anything new.  The arrival-time filter reaches the Parquet scan, so only that day's row
    groups are read when the topic export is laid out by arrival.
    """
    lo = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    messages = tables.messages.where((F.col("arrival_time") >= F.lit(lo))
                                     & (F.col("arrival_time") < F.lit(hi)))
    merged = store.merged_offsets(day.isoformat())
    if merged:
        messages = from_offsets(messages, {p: last + 1 for p, last in merged.items()})
    ends = {r["topic_partition"]: r["last"] for r in
            messages.groupBy("topic_partition").agg(F.max("topic_offset").alias("last")).collect()}
    if not ends:
        return False
    fleet = fleet if fleet is not None else lookup_fleet(tables.cars, tables.models, tables.colors)
    alerts = detect_alerts(enrich_with_fleet(decode_messages(messages), fleet))
    store.merge(day.isoformat(), summarize_alerts(alerts), ends)
    return True


def summary_incremental_merge(spark: SparkSession, data_dir: str,
                              store_root: str | None = None) -> DataFrame:
    """Maintain the stored 15-minute summary by merging one arrival day at a
    time, oldest first; already merged messages are skipped.  Returns the stored
    summary after the last merge."""
    tables = FleetTables(spark, data_dir)
    store = SummaryStore(spark, store_root or new_run_dir(spark, "summary-store"))
    fleet = lookup_fleet(tables.cars, tables.models, tables.colors)
    for day in arrival_days(tables.messages):
        merge_arrival_day(store, tables, day, fleet)
    current = store.current()
    return sort_by_window(current) if current is not None else current
