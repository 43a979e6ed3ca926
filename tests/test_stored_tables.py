"""Tables replaced by version, and the jobs that correct stored readings."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import base, upkeep
from fleetlens.operators.alerts import detect_alerts
from fleetlens.operators.windows import summarize_alerts
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.versioned import SLOTS, VersionedTable
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def numbers_in_files(path, column):
    """All values of a column in any file below a folder, whichever version it belongs to."""
    found = set()
    for folder, _, files in os.walk(path):
        for name in files:
            if name.endswith(".parquet") and column in pq.read_schema(os.path.join(folder, name)).names:
                found |= set(pq.read_table(os.path.join(folder, name), columns=[column])[column].to_pylist())
    return found


def test_a_version_counts_from_its_commit(spark, monkeypatch):
    table = VersionedTable(new_run_dir(spark, "versioned"))
    with pytest.raises(LookupError):
        table.read(spark)
    for n in range(2 * SLOTS):
        table.replace(spark.range(n + 1))
        assert table.version(spark) == n + 1 and table.read(spark).count() == n + 1
    reading = table.read(spark)
    with pytest.raises(Exception, match="broken source"):
        table.replace(spark.range(9).select(F.raise_error(F.lit("broken source")).cast("long").alias("id")))
    assert table.read(spark).count() == 2 * SLOTS

    # A run that stops after the data is written, but before the commit, changes nothing either.
    with monkeypatch.context() as stop:
        stop.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(spark.range(99))
    assert table.read(spark).count() == 2 * SLOTS
    table.replace(table.read(spark).union(table.read(spark)))
    assert table.read(spark).count() == 4 * SLOTS and reading.count() == 2 * SLOTS


def test_erased_numbers_are_in_no_file(spark):
    t = FleetTables(spark, data_dir("odd"))
    stored = VersionedTable(new_run_dir(spark, "erasure"))
    stored.replace(base.enriched(spark, data_dir("odd")))
    former = upkeep.former_drivers(t.cars, t.next_cars)
    numbers = {r.driver_id for r in former.collect()}
    assert numbers & numbers_in_files(stored.path, "driver_id")
    with pytest.MonkeyPatch.context() as stop:
        stop.setattr(VersionedTable, "empty_earlier", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_drivers(stored, former)
    for _ in range(2):
        upkeep.erase_drivers(stored, former)
        assert stored.version(spark) == 2
        assert not numbers & numbers_in_files(stored.path, "driver_id")
        assert stored.read(spark).count() == base.enriched(spark, data_dir("odd")).count()


def test_backfill_corrects_the_summary_once(spark):
    root = new_run_dir(spark, "backfill")
    for _ in range(2):
        added = upkeep.backfill_unmatched_readings(spark, data_dir("odd"), root)
        history = upkeep.EnrichedHistory(spark, root)
        together = history.rows_of("current-fleet").union(added)
        assert added.count() > 0 and spark.read.parquet(history.rows_path).count() == together.count()
        expected = summarize_alerts(detect_alerts(together)).where("window_start is not null")
        assert_same_rows(rows_of_spark(history.summary.current().select(*expected.columns)), rows_of_spark(expected))
