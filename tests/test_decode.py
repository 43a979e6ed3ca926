"""Message decoding: typed fields, permissive failures, quarantine reasons."""

import datetime as dt

import pytest

from fleetlens.functions.decode import decode_payload_columns, quarantine_reason
from pyspark.sql import functions as F

BASE = ('{"car_id": 1000000, "event_id": "e02", "event_time": "2024-01-01 10:01:00.179575", '
        '"speed": 121, "rpm": 3000, "gear": 4}')


def decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    out = decode_payload_columns(df, keep=("i", "payload")).withColumn(
        "reason", F.when(F.col("event_id").isNull() | F.col("event_time").isNull()
                         | F.col("car_id").isNull() | F.col("speed").isNull()
                         | F.col("rpm").isNull() | F.col("gear").isNull(),
                         quarantine_reason(F.col("payload"))))
    return {r["i"]: r for r in out.collect()}


def test_complete_reading_keeps_microseconds(spark):
    r = decode(spark, [BASE])[0]
    assert (r.event_id, r.car_id, r.speed, r.rpm, r.gear) == ("e02", 1000000, 121, 3000, 4)
    assert r.event_time == dt.datetime(2024, 1, 1, 10, 1, 0, 179575)
    assert r.reason is None


def test_iso_time_with_zone_letter_parses_to_milliseconds(spark):
    r = decode(spark, [BASE.replace("2024-01-01 10:01:00.179575", "2024-01-01T10:01:00.179Z")])[0]
    assert r.event_time == dt.datetime(2024, 1, 1, 10, 1, 0, 179000)


@pytest.mark.parametrize("field,bad", [
    ("speed", '"121"'), ("speed", "121.5"), ("speed", "121.0"), ("rpm", '"3,000"'),
    ("gear", '"R"'), ("car_id", '"1000000"'), ("gear", "99999999999"), ("event_id", "7"),
    ("event_time", '"nope"'), ("event_time", '"31/03/2024 10:00"'),
    ("event_time", '"2024-02-30 10:00:00"'), ("event_time", '""'), ("speed", "true"),
])
def test_wrong_type_nulls_only_that_field(spark, field, bad):
    import json
    doc = json.loads(BASE)
    text = BASE.replace(f'"{field}": {json.dumps(doc[field])}', f'"{field}": {bad}')
    assert text != BASE
    r = decode(spark, [text])[0]
    assert r[field] is None
    others = [f for f in ("event_id", "event_time", "car_id", "speed", "rpm", "gear") if f != field]
    assert all(r[f] is not None for f in others)
    assert r.reason == "bad_type"


def test_missing_and_null_fields(spark):
    rows = decode(spark, [BASE.replace('"speed": 121, ', ""), BASE.replace('"rpm": 3000', '"rpm": null'),
                          BASE.replace("}", ', "fw": "2.1", "lat": 1.5}')])
    assert rows[0].speed is None and rows[0].reason == "missing_field"
    assert rows[1].rpm is None and rows[1].reason == "missing_field"
    assert rows[2].reason is None and rows[2].gear == 4


@pytest.mark.parametrize("payload,reason", [
    (None, "null_payload"), ("not json", "not_object"), ("", "not_object"), ("[1, 2, 3]", "not_object"),
    ("null", "not_object"), ('{"car_id": , "speed": 80}', "not_object"), (BASE[:40], "not_object"),
    ("{}", "missing_field"), (BASE + " xyz", "not_object"), (BASE.replace('"', "'"), "not_object"),
    (BASE.replace("3000", "NaN"), "not_object"), (BASE + BASE, "not_object"), (BASE + " }", "not_object"),
])
def test_unusable_payloads_give_all_null_fields(spark, payload, reason):
    r = decode(spark, [payload])[0]
    assert all(r[f] is None for f in ("event_id", "event_time", "car_id", "speed", "rpm", "gear"))
    assert r.reason == reason


def test_escapes_are_decoded_and_field_names_are_case_sensitive(spark):
    rows = decode(spark, [BASE.replace('"e02"', '"caf\\u00e9"'), BASE.replace('"car_id"', '"Car_ID"')])
    assert rows[0].event_id == "café"
    assert rows[1].car_id is None and rows[1].reason == "missing_field"


def test_nested_objects_and_braces_in_text_decode(spark):
    rows = decode(spark, [BASE.replace("}", ', "diag": {"a": {"b": 1}}}'), BASE.replace('"e02"', '"e}2"')])
    assert (rows[0].speed, rows[1].speed, rows[1].event_id) == (121, 121, "e}2")


def test_out_of_range_values_are_kept(spark):
    r = decode(spark, [BASE.replace('"speed": 121', '"speed": -1').replace('"rpm": 3000', '"rpm": 65535')])[0]
    assert (r.speed, r.rpm) == (-1, 65535)


def test_decode_is_one_parse_per_message(spark, data_root):
    from fleetlens.plans.base import readings
    from tests.planview import plan_text
    physical = plan_text(readings(spark, f"{data_root}/sf0.001"), "simple")
    assert physical.count("from_json(") == 1
