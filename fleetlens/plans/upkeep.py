"""Jobs that correct what is already stored: erasure of people's numbers, and recovery of dropped readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.alerts import detect_alerts
from fleetlens.operators.enrich import enrich, unmatched
from fleetlens.operators.joins import FLEET_BROADCAST_MAX_ROWS, maybe_broadcast
from fleetlens.operators.windows import summarize_alerts
from fleetlens.plans import base
from fleetlens.session import new_run_dir
from fleetlens.sources.summary_store import SummaryStore
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.versioned import VersionedTable


def erase_drivers(stored: VersionedTable, former: DataFrame) -> None:
    """Set ``driver_id`` to null in the stored rows of ``former`` drivers, and leave their numbers in no file.

    The cleaned rows become the current version before earlier ones are emptied, so a failed run leaves a whole
    table; running again finishes it, and changes nothing once it is done.
    """
    rows = stored.read(former.sparkSession)
    former = maybe_broadcast(former.select("driver_id", F.lit(True).alias("former")), FLEET_BROADCAST_MAX_ROWS)
    marked = rows.join(former, "driver_id", "left")
    if not marked.where("former").isEmpty():
        kept = F.when(F.col("former").isNull(), F.col("driver_id")).alias("driver_id")
        stored.replace(marked.select(*[kept if c == "driver_id" else c for c in rows.columns]))
    stored.empty_earlier(former.sparkSession)


def former_drivers(cars: DataFrame, next_cars: DataFrame) -> DataFrame:
    """Drivers of the current fleet who drive no car of the next one."""
    drivers = cars.select("driver_id").where("driver_id is not null").distinct()
    return drivers.join(next_cars.select("driver_id"), "driver_id", "left_anti")


def erase_former_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched readings, erase the numbers of former drivers from them, and read them back."""
    t = FleetTables(spark, data_dir)
    stored = VersionedTable(new_run_dir(spark, "enriched-readings"))
    stored.replace(base.enriched(spark, data_dir))
    erase_drivers(stored, former_drivers(t.cars, t.next_cars))
    return stored.read(spark)


class EnrichedHistory:
    """Stored enriched readings, one folder per origin, with the alert summary over all of them.

    An origin is stored first and counts once its alerts are merged into the summary, which happens once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows_path = spark, os.path.join(root, "readings")
        self.summary = SummaryStore(spark, os.path.join(root, "summary"))

    def rows_of(self, origin: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.rows_path, f"origin={origin}"))

    def add(self, origin: str, enriched: DataFrame) -> None:
        """Add the rows of an origin, unless it was added before."""
        if origin not in {name for name, _, _ in self.summary.ledger()}:
            enriched.write.mode("overwrite").parquet(os.path.join(self.rows_path, f"origin={origin}"))
            self.summary.merge(origin, summarize_alerts(detect_alerts(self.rows_of(origin)))
                               .where("window_start is not null"), {})


def recovered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the current fleet cannot enrich, enriched with the next one where it can."""
    t = FleetTables(spark, data_dir)
    dropped = unmatched(base.readings(spark, data_dir), t.cars, t.models, t.colors)
    return enrich(dropped.drop("reason", "any_known_model", "any_full_match"), t.next_cars, t.models, t.colors)


def backfill_unmatched_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add readings that enrichment dropped to the stored history, once the next fleet supplies what they lacked.

    The history and its alert summary live under ``root``, by default a folder of this run.  Returns the rows added.
    """
    history = EnrichedHistory(spark, root or new_run_dir(spark, "enriched-history"))
    history.add("current-fleet", base.enriched(spark, data_dir))
    history.add("next-fleet", recovered_readings(spark, data_dir))
    return history.rows_of("next-fleet")
