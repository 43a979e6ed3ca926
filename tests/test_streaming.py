"""Streaming stages: equivalence with batch, restarts, late data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.encode import encode_rows
from fleetlens.operators.enrich import enrich_with_fleet, streaming_fleet
from fleetlens.operators.windows import dropped_as_late, summarize_alerts
from fleetlens.plans import base, pipeline
from fleetlens.session import new_run_dir
from fleetlens.sources.fleet_versions import load_fleet_version, publish_fleet_version, versions
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.topics import SensorTopic, Topic, export_topic, from_offsets
from fleetlens.streaming import flows, stages
from fleetlens.streaming.display import SummaryDisplay
from fleetlens.streaming.sinks import ResultTable
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def split_by_arrival(df, lots):
    lo, hi = df.agg(F.min(F.unix_micros("arrival_time")), F.max(F.unix_micros("arrival_time"))).first()
    width = (hi - lo) // lots + 1
    idx = F.floor((F.unix_micros("arrival_time") - F.lit(lo)) / F.lit(width))
    return [df.where(idx == i) for i in range(lots)]


def files_in(path):
    return sorted(f for _, _, fs in os.walk(path) for f in fs if not f.startswith((".", "_")))


def test_fused_and_staged_flows_equal_batch_summary(spark):
    d = data_dir("odd")
    expected = rows_of_spark(pipeline.summarize_alerts(spark, d))
    assert_same_rows(rows_of_spark(flows.alert_flow_fused(spark, d)), expected, ordered=True)
    assert_same_rows(rows_of_spark(flows.alert_flow_staged(spark, d)), expected, ordered=True)


def test_staged_topics_hold_enriched_rows_and_alerts_once(spark):
    d = data_dir("sf0.001")
    flow = flows.StagedFlow(new_run_dir(spark, "staged-test"))
    flow.run_all(spark, export_topic(spark, d), flows.dimensions_of(spark, d))
    assert_same_rows(rows_of_spark(flow.enriched_rows(spark)), rows_of_spark(pipeline.enrich_readings(spark, d)))
    assert_same_rows(rows_of_spark(flow.alert_rows(spark)), rows_of_spark(pipeline.detect_alerts(spark, d)))
    # Event times keep their microseconds in the topics.
    assert any('.000000"' not in r.value for r in flow.enriched_topic.read_batch(spark).limit(20).collect())


def test_enrichment_restarts_lose_and_repeat_nothing(spark):
    d = data_dir("sf0.001")
    root = new_run_dir(spark, "restart-test")
    topic = SensorTopic(path=os.path.join(root, "sensor"))
    os.makedirs(topic.path)
    flow = flows.StagedFlow(root)
    dims = flows.dimensions_of(spark, d)
    stages.run(flow.run_enrichment(spark, topic, dims))          # nothing to read yet
    for lot in split_by_arrival(FleetTables(spark, d).messages, 3):
        lot.write.mode("append").parquet(topic.path)
        stages.run(flow.run_enrichment(spark, topic, dims))
    before = files_in(flow.enriched_topic.path)
    stages.run(flow.run_enrichment(spark, topic, dims))          # nothing new
    assert files_in(flow.enriched_topic.path) == before
    assert_same_rows(rows_of_spark(flow.enriched_rows(spark)), rows_of_spark(pipeline.enrich_readings(spark, d)))


def late_data_batches():
    """Made-up alert times for the late-data cases, one list per micro-batch."""
    day = dt.datetime(2024, 1, 1)
    at = lambda h, m, s=0, us=0: day.replace(hour=h, minute=m, second=s, microsecond=us)
    return [[at(10, 1), at(10, 14, 59, 999000), at(10, 15), None], [at(11, 0)], [at(11, 1)], [at(10, 2)]]


@pytest.mark.parametrize("mode,expected", [
    ("complete", {"10:00": 3, "10:15": 1, "11:00": 2}),
    ("update", {"10:00": 2, "10:15": 1, "11:00": 2}),
    ("append", {"10:00": 2, "10:15": 1}),
])
def test_late_alerts_per_output_mode(spark, mode, expected):
    root = new_run_dir(spark, f"late-{mode}")
    topic = Topic("alert-data", path=os.path.join(root, "alerts"))
    os.makedirs(topic.path)
    result = ResultTable(os.path.join(root, "summary"))
    for batch in late_data_batches():
        rows = [(f"e{i}", t, 1, 100, 3000, 3, "B", "M", "Black", 3.0) for i, t in enumerate(batch)]
        encode_rows(spark.createDataFrame(rows, schemas.ALERT)).coalesce(1).write.mode("append").text(topic.path)
        stages.run(stages.start_counter(spark, topic, result, os.path.join(root, "ckpt"), mode))
    got = {r.window_start.strftime("%H:%M"): r.num_of_rows for r in result.read(spark).collect()}
    assert got == expected


def test_late_alerts_are_those_that_the_stream_left_out(spark):
    alerts = [t for batch in late_data_batches() for t in batch if t is not None]
    rows = spark.createDataFrame([(t, 100, 3, 3000, "Black") for t in alerts],
                                 "event_time timestamp, speed int, gear int, rpm int, color_name string")
    everything = summarize_alerts(rows)
    in_time = everything.where("num_of_rows <> 1").withColumn("num_of_rows", F.col("num_of_rows") - 1)
    got = {r.window_start.strftime("%H:%M"): (r.alerts, r.late_alerts) for r in dropped_as_late(everything, in_time).collect()}
    assert got == {"10:00": (3, 1), "10:15": (1, 1), "11:00": (2, 1)}


def test_replay_starts_from_given_offsets(spark):
    d = data_dir("sf0.001")
    offsets = {0: 100, 2: 50}
    got = flows.replay_from_offsets(spark, d, offsets)
    keep = (F.col("topic_offset") >= F.when(F.col("topic_partition") == 0, 100)
            .when(F.col("topic_partition") == 2, 50).otherwise(0))
    expected = base.enriched(spark, d, keep=("topic_partition", "topic_offset")).where(keep).drop(
        "topic_partition", "topic_offset")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_large_fleet_spreads_a_busy_car(spark):
    d = data_dir("odd")
    t = FleetTables(spark, d)
    fleet = streaming_fleet(t.cars, t.models, t.colors, fleet_broadcast_max_rows=1)
    readings = base.readings(spark, d)
    assert_same_rows(rows_of_spark(enrich_with_fleet(readings, fleet)), rows_of_spark(base.enriched(spark, d)))
    busy = fleet.where("car_id = 1000000").select(F.spark_partition_id()).distinct().count()
    fleet.unpersist()
    assert busy > 1


def test_fleet_reload_applies_to_later_readings_only(spark):
    d = data_dir("sf0.001")
    t = FleetTables(spark, d)
    root = new_run_dir(spark, "reload-test")
    fleet_root = os.path.join(root, "fleet")
    topic = SensorTopic(path=os.path.join(root, "sensor"))
    os.makedirs(topic.path)
    flow = flows.StagedFlow(root)
    first, second = split_by_arrival(t.messages, 2)
    v1 = publish_fleet_version(spark, fleet_root, t.cars, t.models, t.colors)
    first.write.mode("append").parquet(topic.path)
    stages.run(flow.run_enrichment(spark, topic, load_fleet_version(spark, fleet_root, v1)))
    # A made-up registry change: every car is re-registered as driver 1.
    v2 = publish_fleet_version(spark, fleet_root, t.cars.withColumn("driver_id", F.lit(1).cast("long")),
                               t.models, t.colors)
    assert versions(spark, fleet_root) == [1, 2]
    second.write.mode("append").parquet(topic.path)
    stages.run(flow.run_enrichment(spark, topic, load_fleet_version(spark, fleet_root)))
    rows = flow.enriched_rows(spark)

    def ids(lot):
        return (lot.select(F.get_json_object("payload", "$.event_id").alias("event_id"))
                .where(F.col("event_id").isNotNull()).distinct())

    # Event ids delivered in only one of the two lots tell which fleet they met.
    only_first = ids(first).subtract(ids(second))
    only_second = ids(second).subtract(ids(first))
    later = rows.join(only_second, "event_id", "left_semi")
    earlier = rows.join(only_first, "event_id", "left_semi")
    assert later.count() > 0 and later.where(F.col("driver_id") != 1).count() == 0
    assert earlier.count() > 0 and earlier.where(F.col("driver_id") == 1).count() == 0


def test_offsets_filter_keeps_unnamed_partitions_whole(spark):
    df = spark.createDataFrame([(0, 5), (0, 15), (1, 0), (3, 2)], "topic_partition int, topic_offset long")
    got = sorted(map(tuple, from_offsets(df, {0: 10}).collect()))
    assert got == [(0, 15), (1, 0), (3, 2)]


def test_kafka_binding_builds_options_without_a_broker():
    t = Topic("alert-data", bootstrap_servers="broker:9092")
    assert t.kafka_read_options() == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "alert-data",
                                      "startingOffsets": "earliest"}
    assert t.kafka_read_options({0: 5})["startingOffsets"] == '{"alert-data": {"0": 5}}'
    assert t.kafka_write_options()["topic"] == "alert-data"
    with pytest.raises(ValueError):
        Topic("x")


def test_large_fleet_is_cached_by_car_for_streams(spark):
    from fleetlens.operators.enrich import streaming_fleet
    from tests.planview import plan_text
    t = FleetTables(spark, data_dir("sf0.001"))
    fleet = streaming_fleet(t.cars, t.models, t.colors, fleet_broadcast_max_rows=1)
    try:
        assert fleet.is_cached
        assert "hashpartitioning(car_id" in plan_text(fleet, "simple")
    finally:
        fleet.unpersist()


def test_display_prints_every_window_sorted_and_uncut(spark, capsys):
    d = data_dir("sf0.001")
    root = new_run_dir(spark, "display-test")
    topic, display = SensorTopic(path=os.path.join(root, "topic")), SummaryDisplay(root)
    os.makedirs(topic.path)
    messages = FleetTables(spark, d).messages
    for day, lot in enumerate(split_by_arrival(messages, 2), 1):
        lot.write.mode("append").parquet(topic.path)
        capsys.readouterr()
        stages.run(display.start(spark, topic, flows.dimensions_of(spark, d), dt.date(2024, 3, day)))
    printed = [line.split("|")[1:-1] for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    expected = rows_of_spark(pipeline.summarize_alerts(spark, d))
    assert len(expected) > 20 and len(printed) == len(expected) + 1
    assert [int(row[2]) for row in printed[1:]] == [row[2] for row in expected]
    assert [row[0].strip() for row in printed[1:]] == [str(row[0]) for row in expected]
    last = display.shown(spark).where("arrival_date = '2024-03-02'").orderBy("position").drop("arrival_date", "position")
    assert rows_of_spark(last) == expected


def test_tasks_grow_in_number_with_the_topic(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("0 AS topic_partition", "id AS topic_offset", "timestamp_seconds(id) AS arrival_time",
                                          "sha2(string(id), 256) AS payload")
    rows.coalesce(1).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    cores = spark.sparkContext.defaultParallelism
    assert export_topic(spark, str(tmp_path)).min_partitions == cores
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert export_topic(spark, str(tmp_path)).min_partitions > 2 * cores
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_task_takes_only_a_part_of_a_split(spark, tmp_path):
    """Messages of a compressed export take several times its room, so a whole split would be much for one task."""
    rows = spark.range(40_000).selectExpr("0 AS topic_partition", "id AS topic_offset", "timestamp_seconds(id) AS arrival_time",
                                          "sha2(string(id), 256) AS payload")
    rows.coalesce(1).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        splits = spark.read.parquet(str(tmp_path / "sensor_messages.parquet")).rdd.getNumPartitions()
        assert export_topic(spark, str(tmp_path)).min_partitions >= 3 * splits > spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
