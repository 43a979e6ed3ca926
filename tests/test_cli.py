"""The streaming command line runs the staged and fused flows over folders."""

import os
import shutil

from fleetlens.plans import pipeline
from fleetlens.session import new_run_dir
from fleetlens.streaming import run
from fleetlens.streaming.flows import StagedFlow
from fleetlens.streaming.sinks import ResultTable
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def test_staged_and_fused_runs_from_the_command_line(spark):
    d = data_dir("sf0.001")
    work = new_run_dir(spark, "cli")
    sensor = os.path.join(work, "topics", "sensors-sample")
    os.makedirs(sensor)
    shutil.copy(os.path.join(d, "sensor_messages.parquet"), sensor)
    expected = rows_of_spark(pipeline.summarize_alerts(spark, d))
    run.main(["staged", "--dims", d, "--work", work])
    assert_same_rows(rows_of_spark(StagedFlow(work).summary_rows(spark)), expected, ordered=True)
    fused_work = new_run_dir(spark, "cli-fused")
    run.main(["fused", "--dims", d, "--work", fused_work, "--sensor-path", sensor])
    got = ResultTable(os.path.join(fused_work, "summary")).read(spark).orderBy("window_start")
    assert_same_rows(rows_of_spark(got), expected, ordered=True)


def test_kafka_flow_names_its_topics():
    flow = run.KafkaFlow("/shared/flow", brokers="b:9092")
    assert flow.enriched_topic.on_kafka and flow.alert_topic.name == "alert-data"
    assert flow.checkpoint("alerts") == "/shared/flow/checkpoints/alerts"
