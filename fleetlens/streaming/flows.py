"""End-to-end streaming flows over a sensor topic.

Each flow works in its own run folder under the shared scratch folder, with
one subfolder per topic, result table and checkpoint.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.encode import decode_rows
from fleetlens.operators.windows import sort_by_window
from fleetlens.session import new_run_dir, use_utc
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.topics import SensorTopic, Topic, export_topic
from fleetlens.streaming import stages
from fleetlens.streaming.sinks import ResultTable
from fleetlens.streaming.stages import DRAIN, FleetDimensions, Trigger


def dimensions_of(spark: SparkSession, data_dir: str) -> FleetDimensions:
    t = FleetTables(spark, data_dir)
    return FleetDimensions(t.cars, t.models, t.colors)


@dataclass(frozen=True)
class StagedFlow:
    """Folders of the three-stage flow: two topics, a result table and one
    checkpoint per stage."""

    root: str

    @property
    def enriched_topic(self) -> Topic:
        return Topic("samples-enriched", path=os.path.join(self.root, "topics", "samples-enriched"))

    @property
    def alert_topic(self) -> Topic:
        return Topic("alert-data", path=os.path.join(self.root, "topics", "alert-data"))

    @property
    def summary(self) -> ResultTable:
        return ResultTable(os.path.join(self.root, "summary"))

    def checkpoint(self, stage: str) -> str:
        return os.path.join(self.root, "checkpoints", stage)

    def run_enrichment(self, spark: SparkSession, source: SensorTopic, dims: FleetDimensions,
                       trigger: Trigger = DRAIN, starting_offsets: str | dict = "earliest"):
        return stages.start_enrichment(spark, source, dims, self.enriched_topic,
                                       self.checkpoint("enrich"), trigger, starting_offsets)

    def run_alerts(self, spark: SparkSession, trigger: Trigger = DRAIN):
        return stages.start_alert_detection(spark, self.enriched_topic, self.alert_topic,
                                            self.checkpoint("alerts"), trigger)

    def run_counter(self, spark: SparkSession, trigger: Trigger = DRAIN, mode: str = "complete"):
        return stages.start_counter(spark, self.alert_topic, self.summary,
                                    self.checkpoint("counter"), mode, trigger)

    def run_all(self, spark: SparkSession, source: SensorTopic, dims: FleetDimensions,
                trigger: Trigger = DRAIN) -> None:
        """Start the three stages in order.  When draining, each stage
        finishes before the next starts; otherwise all three keep running."""
        starts = (lambda: self.run_enrichment(spark, source, dims, trigger),
                  lambda: self.run_alerts(spark, trigger),
                  lambda: self.run_counter(spark, trigger))
        for start in starts:
            query = start()
            if trigger.available_now and not trigger.processing_time:
                stages.run(query)

    def enriched_rows(self, spark: SparkSession) -> DataFrame:
        return decode_rows(self.enriched_topic.read_batch(spark), schemas.ENRICHED)

    def alert_rows(self, spark: SparkSession) -> DataFrame:
        return decode_rows(self.alert_topic.read_batch(spark), schemas.ALERT)

    def summary_rows(self, spark: SparkSession) -> DataFrame:
        return sort_by_window(self.summary.read(spark))


def alert_flow_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three chained stages over the sensor topic of ``data_dir`` and
    return the final window summary."""
    use_utc(spark)
    flow = StagedFlow(new_run_dir(spark, "alert-flow-staged"))
    flow.run_all(spark, export_topic(spark, data_dir), dimensions_of(spark, data_dir))
    return flow.summary_rows(spark)


def alert_flow_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, enrich, detect and count in one streaming query; return the summary."""
    use_utc(spark)
    root = new_run_dir(spark, "alert-flow-fused")
    result = ResultTable(os.path.join(root, "summary"))
    stages.run(stages.start_fused(spark, export_topic(spark, data_dir), dimensions_of(spark, data_dir),
                                  result, os.path.join(root, "checkpoint")))
    return sort_by_window(result.read(spark))


REPLAY_CHECK_OFFSETS = {0: 1000, 1: 1000, 2: 1000, 3: 1000}


def replay_from_offsets(spark: SparkSession, data_dir: str,
                        starting_offsets: dict | None = None) -> DataFrame:
    """Re-run enrichment from per-partition starting offsets (unnamed
    partitions start at 0) on a fresh checkpoint; return the enriched rows."""
    use_utc(spark)
    offsets = REPLAY_CHECK_OFFSETS if starting_offsets is None else starting_offsets
    flow = StagedFlow(new_run_dir(spark, "replay"))
    stages.run(flow.run_enrichment(spark, export_topic(spark, data_dir), dimensions_of(spark, data_dir),
                                   starting_offsets=offsets))
    return flow.enriched_rows(spark)
