"""The three streaming stages of the alert flow and the fused single query.

1. **Enrichment** reads the sensor topic, decodes each message against the
   fixed reading schema, joins the static fleet dimensions and publishes each
   enriched row as JSON on the enriched topic.
2. **Alert detection** reads the enriched topic, keeps the rows breaking a
   rule and publishes them as JSON on the alert topic.
3. **Counting** reads the alert topic and keeps the 15-minute window summary.

Each stage has its own checkpoint, so a stop and restart resumes from the
saved offsets.  File sinks commit each micro-batch once; the Kafka sink may repeat messages after a failure.  The fused
query runs decode, enrichment, detection and counting as one plan, with no
intermediate topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.decode import decode_messages
from fleetlens.functions.encode import decode_rows, encode_rows
from fleetlens.operators.alerts import detect_alerts
from fleetlens.operators.enrich import enrich_with_fleet, streaming_fleet
from fleetlens.operators.windows import LATENESS, WINDOW, sort_by_window, summarize_alerts
from fleetlens.sources.topics import SensorTopic, Topic
from fleetlens.streaming.sinks import ResultTable, console_writer

# The counter needs only these alert fields.
COUNTER_SCHEMA = T.StructType([f for f in schemas.ALERT.fields
                               if f.name in ("event_time", "speed", "rpm", "gear", "color_name")])


@dataclass(frozen=True)
class Trigger:
    """How a stage runs: drain what is available and stop, or poll forever."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


DRAIN = Trigger()


@dataclass(frozen=True)
class FleetDimensions:
    """Static dimension tables read once when a stage starts."""

    cars: DataFrame
    models: DataFrame
    colors: DataFrame


def enriched_stream(messages: DataFrame, dims: FleetDimensions, keep_unmatched: bool = False
                    ) -> DataFrame:
    fleet = streaming_fleet(dims.cars, dims.models, dims.colors, keep_unmatched)
    return enrich_with_fleet(decode_messages(messages), fleet, keep_unmatched=keep_unmatched)


def start_enrichment(spark: SparkSession, source: SensorTopic, dims: FleetDimensions,
                     sink: Topic, checkpoint: str, trigger: Trigger = DRAIN,
                     starting_offsets: str | dict = "earliest",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage 1: sensor topic -> enriched topic."""
    messages = source.read_stream(spark, starting_offsets, max_files_per_trigger)
    values = encode_rows(enriched_stream(messages, dims))
    return trigger.apply(sink.write_stream(values, checkpoint)).start()


def decode_enriched(values: DataFrame, schema: T.StructType = schemas.ALERT) -> DataFrame:
    """Enriched messages read back with the fields (and types) ``schema`` names."""
    return decode_rows(values, schema)


def start_alert_detection(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str,
                          trigger: Trigger = DRAIN, max_speed: int = 120, max_rpm: int = 6000,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage 2: enriched topic -> alert topic (alert layout, expected gear as float)."""
    enriched = decode_enriched(source.read_stream(spark, max_files_per_trigger))
    alerts = detect_alerts(enriched, max_speed, max_rpm)
    return trigger.apply(sink.write_stream(encode_rows(alerts), checkpoint)).start()


def counted(alerts: DataFrame, mode: str, lateness: str | None = LATENESS,
            size: str = WINDOW, slide: str | None = None) -> DataFrame:
    summary = summarize_alerts(alerts, size=size, slide=slide, lateness=lateness)
    # Sorting a streaming aggregate is allowed only in complete mode.
    return sort_by_window(summary) if mode == "complete" else summary


def start_counter(spark: SparkSession, source: Topic, result: ResultTable | None,
                  checkpoint: str, mode: str = "complete", trigger: Trigger = DRAIN,
                  lateness: str | None = LATENESS, size: str = WINDOW,
                  slide: str | None = None, max_files_per_trigger: int | None = None
                  ) -> StreamingQuery:
    """Stage 3: alert topic -> window summary.

    ``complete`` keeps every window and re-emits the sorted result on each
    trigger (the watermark then bounds nothing); ``update`` and ``append``
    let the watermark drop late alerts and evict closed windows.  With no
    ``result`` table the summary is printed in full on the console.
    """
    alerts = decode_rows(source.read_stream(spark, max_files_per_trigger), COUNTER_SCHEMA)
    summary = counted(alerts, mode, lateness, size, slide)
    writer = (result.writer(summary, mode, checkpoint) if result is not None
              else console_writer(summary, mode, checkpoint))
    return trigger.apply(writer).start()


def start_fused(spark: SparkSession, source: SensorTopic, dims: FleetDimensions,
                result: ResultTable, checkpoint: str, mode: str = "complete",
                trigger: Trigger = DRAIN, lateness: str | None = LATENESS,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode, enrich, detect and count in one streaming query."""
    messages = source.read_stream(spark, "earliest", max_files_per_trigger)
    alerts = detect_alerts(enriched_stream(messages, dims))
    summary = counted(alerts, mode, lateness)
    return trigger.apply(result.writer(summary, mode, checkpoint)).start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a draining query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
