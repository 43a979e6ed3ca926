"""Dimension builds and the reading generator."""

import datetime as dt
import os
import re

import pytest
from fleetlens.plans import producers
from fleetlens.session import new_run_dir
from fleetlens.sources import dimensions
from fleetlens.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def test_dimension_build_replaces_previous_version(spark):
    target = os.path.join(new_run_dir(spark, "dims-test"), "car_models")
    producers.build_car_models(spark, data_dir("odd"), target)
    again = producers.build_car_models(spark, data_dir("odd"), target)
    src = producers.FleetTables(spark, data_dir("odd")).models
    assert_same_rows(rows_of_spark(again), rows_of_spark(src))


def test_dimension_values_are_stored_unchanged(spark):
    target = os.path.join(new_run_dir(spark, "dims-test"), "car_colors")
    names = {r.color_name for r in producers.build_car_colors(spark, data_dir("odd"), target).collect()}
    assert {"White", "White ", "SILVER", "Silver", "black", "Black"} <= names


def test_dimension_with_null_field_fails_the_job(spark):
    target = os.path.join(new_run_dir(spark, "dims-test"), "car_colors")
    with pytest.raises(Exception, match="null value in required column color_name"):
        dimensions.build_car_colors(spark, target, [(1, "Black"), (2, None)])


def test_default_literal_dimensions(spark):
    target = os.path.join(new_run_dir(spark, "dims-test"), "m")
    models = dimensions.build_car_models(spark, target)
    assert models.count() == 7 and dict(models.dtypes)["car_model"] == "string"


def test_published_messages_decode_back_to_readings(spark):
    d = data_dir("sf0.001")
    values = producers.publish_readings(spark, d, ticks=5)
    assert re.search(r'"event_time":"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}"', values.first().value)
    assert_same_rows(rows_of_spark(producers.decode_published(values)),
                     rows_of_spark(producers.generate_readings(spark, d, ticks=5)))


def test_failed_build_keeps_the_stored_dimension(spark, tmp_path):
    path = str(tmp_path / "colors")
    before = dimensions.build_car_colors(spark, path).count()
    with pytest.raises(Exception, match="null value"):
        dimensions.build_car_colors(spark, path, [(1, "Black"), (2, None)])
    assert VersionedTable(path).read(spark).count() == before
