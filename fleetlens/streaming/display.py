"""Display of the alert summary for people who monitor the fleet."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.alerts import detect_alerts
from fleetlens.session import read_if_present
from fleetlens.sources.topics import SensorTopic
from fleetlens.streaming.stages import DRAIN, FleetDimensions, Trigger, counted, enriched_stream


@dataclass(frozen=True)
class SummaryDisplay:
    """Prints the whole summary, sorted and uncut, after each batch of messages, and keeps what it showed.

    ``root`` holds the query's checkpoint and the displays, one per arrival date.
    """

    root: str

    def start(self, spark: SparkSession, source: SensorTopic, dims: FleetDimensions, arrival_date: dt.date,
              trigger: Trigger = DRAIN) -> StreamingQuery:
        """Process new messages of ``source``, which arrived on ``arrival_date``, and display the summary so far."""
        alerts = detect_alerts(enriched_stream(source.read_stream(spark), dims))
        # Without a watermark, late alerts count too and every batch brings messages.
        summary = counted(alerts.where(F.col("event_time").isNotNull()), "complete", lateness=None)
        path = os.path.join(self.root, "displays", f"arrival_date={arrival_date}")

        def show(batch: DataFrame, batch_id: int) -> None:
            # One row per window, so a single task can number them.
            position = F.row_number().over(Window.orderBy("window_start"))
            batch.select(position.alias("position"), "*").coalesce(1).write.mode("overwrite").parquet(path)
            shown = batch.sparkSession.read.parquet(path).orderBy("position")
            print(f"Alerts after the messages of {arrival_date}")
            shown.drop("position").show(max(1, shown.count()), truncate=False)

        writer = (summary.writeStream.outputMode("complete").foreachBatch(show)
                  .option("checkpointLocation", os.path.join(self.root, "checkpoint")))
        return trigger.apply(writer).start()

    def shown(self, spark: SparkSession) -> DataFrame:
        """All displays, as rows with their arrival date and position; None before the first one."""
        displays = read_if_present(spark, os.path.join(self.root, "displays"))
        return displays if displays is None else displays.select(
            F.col("arrival_date").cast("date").alias("arrival_date"), "position",
            *[c for c in displays.columns if c not in ("arrival_date", "position")])
