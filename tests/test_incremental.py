"""Incremental summary maintenance."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from fleetlens.plans import incremental, pipeline
from fleetlens.session import new_run_dir
from fleetlens.sources.summary_store import SummaryStore
from fleetlens.sources.tables import FleetTables
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def test_merged_summary_equals_batch_and_reruns_change_nothing(spark):
    d = data_dir("sf0.001")
    root = new_run_dir(spark, "store-test")
    merged = incremental.summary_incremental_merge(spark, d, store_root=root)
    expected = rows_of_spark(pipeline.summarize_alerts(spark, d))
    assert_same_rows(rows_of_spark(merged), expected, ordered=True)
    store = SummaryStore(spark, root)
    version = store.current_version()
    tables = FleetTables(spark, d)
    days = incremental.arrival_days(tables.messages)
    assert not incremental.merge_arrival_day(store, tables, days[0])
    assert SummaryStore(spark, root).current_version() == version
    assert len(store.ledger()) == len(days)


def test_day_merged_before_its_end_equals_batch(spark, tmp_path):
    d = data_dir("sf0.001")
    tables = FleetTables(spark, d)
    day = incremental.arrival_days(tables.messages)[0]
    arrived = tables.messages.where(F.to_date("arrival_time") == F.lit(day))
    part = tmp_path / "messages"
    store = SummaryStore(spark, new_run_dir(spark, "half-day"))
    halves = [arrived.where(F.hour("arrival_time") < 12), arrived.where(F.hour("arrival_time") >= 12)]
    for half in halves:
        half.write.mode("append").parquet(str(part))
        growing = SimpleNamespace(messages=spark.read.parquet(str(part)), cars=tables.cars,
                                  models=tables.models, colors=tables.colors)
        assert incremental.merge_arrival_day(store, growing, day) == (half.count() > 0)
    assert not incremental.merge_arrival_day(store, growing, day)
    whole = SummaryStore(spark, new_run_dir(spark, "whole-day"))
    incremental.merge_arrival_day(whole, tables, day)
    assert_same_rows(rows_of_spark(store.current()), rows_of_spark(whole.current()))
