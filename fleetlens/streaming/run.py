"""Command-line entry point for the streaming alert flow.

    spark-submit -m fleetlens.streaming.run staged --dims /data/fleet --work /shared/flow \\
        --brokers broker:9092 --poll "10 seconds"

``staged`` starts enrichment, alert detection and counting in that order, each
with its own checkpoint under ``--work``; ``fused`` runs them as one query.
With ``--poll`` the stages keep running and pick up new messages every
interval; without it each drains what is available and stops, and a later run
resumes from the checkpoints.  Without ``--brokers`` the sensor topic is read
from ``--sensor-path`` (Parquet exports) and the intermediate topics are
folders of JSON lines under ``--work``.  ``--console`` prints the summary,
untruncated, instead of storing it.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetlens.session import RECOMMENDED_CONF
from fleetlens.sources.topics import SensorTopic, Topic
from fleetlens.streaming import stages
from fleetlens.streaming.flows import StagedFlow, dimensions_of
from fleetlens.streaming.sinks import ResultTable
from fleetlens.streaming.stages import Trigger


def session(app_name: str) -> SparkSession:
    """The session of the submitting environment, with the runtime settings
    the jobs expect."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="fleetlens.streaming.run", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("flow", choices=["staged", "fused"])
    p.add_argument("--dims", required=True, help="folder with cars, car_models, car_colors")
    p.add_argument("--work", required=True, help="shared folder for topics, results, checkpoints")
    p.add_argument("--brokers", help="Kafka bootstrap servers; omit to use folders")
    p.add_argument("--sensor-topic", default="sensors-sample")
    p.add_argument("--sensor-path", help="folder of sensor topic exports when not on Kafka")
    p.add_argument("--poll", help="processing-time trigger, e.g. '10 seconds'")
    p.add_argument("--console", action="store_true", help="print the summary instead of storing it")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse(argv)
    spark = session(f"fleetlens-{args.flow}")
    trigger = Trigger(available_now=args.poll is None, processing_time=args.poll)
    if args.brokers:
        source = SensorTopic(args.sensor_topic, bootstrap_servers=args.brokers)
    else:
        source = SensorTopic(args.sensor_topic, path=args.sensor_path or os.path.join(args.work, "topics",
                                                                                     args.sensor_topic))
    dims = dimensions_of(spark, args.dims)
    flow = StagedFlow(args.work)
    if args.brokers:
        flow = KafkaFlow(args.work, brokers=args.brokers)
    if args.flow == "fused":
        result = None if args.console else flow.summary
        query = (stages.start_fused(spark, source, dims, result, flow.checkpoint("fused"), trigger=trigger)
                 if result is not None else
                 _fused_console(spark, source, dims, flow, trigger))
        queries = [query]
    else:
        queries = [flow.run_enrichment(spark, source, dims, trigger)]
        if trigger.available_now:
            stages.run(queries.pop())
        queries.append(flow.run_alerts(spark, trigger))
        if trigger.available_now:
            stages.run(queries.pop())
        queries.append(stages.start_counter(spark, flow.alert_topic, None if args.console else flow.summary,
                                            flow.checkpoint("counter"), trigger=trigger))
    if trigger.available_now:
        for q in queries:
            stages.run(q)
    else:
        # The first stage to end, which none should, ends the program and names its failure.
        spark.streams.awaitAnyTermination()


def _fused_console(spark, source, dims, flow, trigger):
    from fleetlens.operators.alerts import detect_alerts
    from fleetlens.streaming.sinks import console_writer
    messages = source.read_stream(spark)
    summary = stages.counted(detect_alerts(stages.enriched_stream(messages, dims)), "complete")
    return trigger.apply(console_writer(summary, "complete", flow.checkpoint("fused"))).start()


@dataclass(frozen=True)
class KafkaFlow(StagedFlow):
    """The staged flow with its two intermediate topics on Kafka."""

    brokers: str = ""

    @property
    def enriched_topic(self) -> Topic:
        return Topic("samples-enriched", bootstrap_servers=self.brokers)

    @property
    def alert_topic(self) -> Topic:
        return Topic("alert-data", bootstrap_servers=self.brokers)

    @property
    def summary(self) -> ResultTable:
        return ResultTable(os.path.join(self.root, "summary"))


if __name__ == "__main__":
    main()
