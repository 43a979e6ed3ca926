"""Plan shape: pruning and pushdown reach the scan, small dimensions are
broadcast, and no Python runs per row."""

from fleetlens.plans import base, incremental, pipeline, reports, sequences
from tests.compare import data_dir
from tests.planview import plan_text


def test_enrichment_broadcasts_dimensions_and_fleet(spark):
    plan = plan_text(pipeline.enrich_readings(spark, data_dir("sf0.01")), "simple")
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_rpm_outliers_do_not_shuffle_readings_by_gear(spark):
    plan = plan_text(reports.rpm_zscore_outliers(spark, data_dir("sf0.01")), "simple")
    assert "BroadcastHashJoin [gear" in plan
    assert "hashpartitioning(gear" not in plan


def test_large_fleet_falls_back_to_a_shuffled_join(spark):
    from fleetlens.operators.enrich import enrich
    from fleetlens.sources.tables import FleetTables
    t = FleetTables(spark, data_dir("sf0.01"))
    # Catalyst also broadcasts anything under its own size threshold; switch
    # that off to see the plan a fleet too large for the bound gets.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich(base.readings(spark, data_dir("sf0.01")), t.cars, t.models, t.colors,
                    fleet_broadcast_max_rows=10)
        plan = plan_text(df, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange hashpartitioning(car_id" in plan
    assert "SortMergeJoin" in plan


def test_only_scans_with_few_splits_are_dealt_over_the_cores(spark):
    from fleetlens.sources.tables import sensor_messages
    assert "RoundRobinPartitioning" in plan_text(sensor_messages(spark, data_dir("sf0.01")), "simple")
    # Small splits make the same single file look like a large one.
    small = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1k"}
    previous = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        plan = plan_text(sensor_messages(spark, data_dir("sf0.01")), "simple")
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(sequences.reading_gaps(spark, data_dir("sf0.01")), "formatted")
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "sensor_messages" not in line]
    assert any("struct<payload:string>" in line for line in scan)


def test_arrival_slice_filter_is_pushed_to_the_scan(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from fleetlens.sources.tables import FleetTables
    msgs = FleetTables(spark, data_dir("sf0.01")).messages
    lo = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    plan = plan_text(msgs.where(F.col("arrival_time") >= F.lit(lo)), "formatted")
    assert "PushedFilters: [IsNotNull(arrival_time), GreaterThanOrEqual(arrival_time" in plan


def test_no_python_in_the_hot_path(spark):
    d = data_dir("sf0.001")
    for df in (pipeline.summarize_alerts(spark, d), reports.learn_speed_per_gear(spark, d),
               sequences.trip_sessions(spark, d), sequences.alert_streaks(spark, d)):
        plan = plan_text(df, "simple")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


SINGLE_PASS = ["decode_sensor_messages", "enrich_readings", "summarize_alerts", "alerts_per_car",
               "window_alert_share", "trip_sessions", "reading_gaps", "alert_streaks",
               "rolling_car_speed_average", "dedup_readings", "duplicate_event_report",
               "heavy_hitter_cars", "summarize_alerts_distinct_events",
               "sender_quality_report", "daily_car_mileage", "message_flow_audit", "alert_threshold_sweep"]


def test_jobs_read_the_topic_once(spark):
    from fleetlens.plans import quality, window_reports
    jobs = {
        "decode_sensor_messages": pipeline.decode_sensor_messages,
        "enrich_readings": pipeline.enrich_readings,
        "summarize_alerts": pipeline.summarize_alerts,
        "alerts_per_car": reports.alerts_per_car,
        "window_alert_share": window_reports.window_alert_share,
        "trip_sessions": sequences.trip_sessions,
        "reading_gaps": sequences.reading_gaps,
        "alert_streaks": sequences.alert_streaks,
        "rolling_car_speed_average": sequences.rolling_car_speed_average,
        "dedup_readings": quality.dedup_readings,
        "duplicate_event_report": quality.duplicate_event_report,
        "heavy_hitter_cars": quality.heavy_hitter_cars,
        "daily_car_mileage": sequences.daily_car_mileage,
        "message_flow_audit": quality.message_flow_audit,
        "alert_threshold_sweep": reports.alert_threshold_sweep,
        "summarize_alerts_distinct_events": window_reports.summarize_alerts_distinct_events,
        "sender_quality_report": quality.sender_quality_report,
    }
    assert sorted(jobs) == sorted(SINGLE_PASS)
    for name, job in jobs.items():
        df = job(spark, data_dir("sf0.001"))
        df.write.format("noop").mode("overwrite").save()
        final = plan_text(df, "simple").split("== Initial Plan ==")[0]
        assert final.count("sensor_messages.parquet") <= 1, name
