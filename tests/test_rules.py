"""Hand-computed enrichment, alert and window cases.

The fleet, readings and expected windows below are small made-up inputs
whose results follow from the rules by hand.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.alerts import detect_alerts, with_rule_flags
from fleetlens.operators.enrich import enrich, unmatched
from fleetlens.operators.windows import sort_by_window, summarize_alerts
from fleetlens.sources.dimensions import DEFAULT_CAR_COLORS, DEFAULT_CAR_MODELS

CARS = [
    (1000000, 100000000, 1, 1),   # black
    (1000001, 100000001, 3, 4),   # white
    (1000002, 100000002, 5, 2),   # red
    (1000003, 100000003, 99, 1),  # unknown model
    (1000004, 100000004, 1, 99),  # unknown colour
    (1000005, 100000005, 2, 8),   # upper-case silver
]


def t(hms: str):
    h, m, s = hms.split(":")
    sec = float(s)
    return dt.datetime(2024, 1, 1, int(h), int(m), int(sec), int(round((sec % 1) * 1e6)))


READINGS = [
    ("e01", t("10:00:00"), 1000000, 120, 6000, 4),   # quiet: limits are strict
    ("e02", t("10:01:00"), 1000000, 121, 3000, 4),   # alert: speed only
    ("e02", t("10:01:00"), 1000000, 121, 3000, 4),   # a duplicate counts again
    ("e03", t("10:02:00"), 1000001, 60, 6001, 2),    # alert: rpm only
    ("e04", t("10:03:00"), 1000001, 75, 3000, 2),    # alert: 2.5 rounds to 3
    ("e05", t("10:04:00"), 1000002, 75, 3000, 3),    # quiet: half-even would alert
    ("e06", t("10:05:00"), 1000002, 14, 800, 0),     # quiet: expected gear 0
    ("e07", t("10:14:59.999"), 1000002, 199, 7999, 6),  # three rules, one row
    ("e08", t("10:15:00"), 1000005, 15, 1000, 0),    # second window; colour ignores case
    ("e09", t("10:16:00"), 1000000, None, 7000, 3),  # null OR true
    ("e10", t("10:17:00"), 1000000, None, 3000, 3),  # null OR false
    ("e11", t("10:18:00"), 9999999, 150, 7000, 1),   # unknown car
    ("e12", t("10:19:00"), 1000003, 150, 7000, 1),   # unknown model
    ("e13", t("10:20:00"), 1000004, 150, 7000, 1),   # unknown colour
    ("e14", None, 1000000, 150, 3000, 5),            # no window
]


@pytest.fixture(scope="module")
def fleet(spark):
    cars = spark.createDataFrame(CARS, schemas.CARS)
    models = spark.createDataFrame(DEFAULT_CAR_MODELS, "model_id long, car_brand string, car_model string")
    colors = spark.createDataFrame(DEFAULT_CAR_COLORS + [(8, "SILVER")], "color_id long, color_name string")
    readings = spark.createDataFrame(READINGS, schemas.READING)
    return readings, cars, models, colors


def test_enrichment_drops_unknown_car_model_and_colour(spark, fleet):
    readings, cars, models, colors = fleet
    ids = sorted(r.event_id for r in enrich(readings, cars, models, colors).collect())
    assert ids == ["e01", "e02", "e02", "e03", "e04", "e05", "e06", "e07", "e08", "e09", "e10", "e14"]


def test_unmatched_reasons(spark, fleet):
    readings, cars, models, colors = fleet
    got = {r.event_id: r.reason for r in unmatched(readings, cars, models, colors).collect()}
    assert got == {"e11": "unknown_car", "e12": "unknown_model", "e13": "unknown_color"}


def test_alert_rules(spark, fleet):
    readings, cars, models, colors = fleet
    alerts = detect_alerts(enrich(readings, cars, models, colors))
    assert sorted(r.event_id for r in alerts.collect()) == [
        "e02", "e02", "e03", "e04", "e07", "e08", "e09", "e14"]
    assert dict(alerts.dtypes)["expected_gear"] == "float"


def test_rule_flags_are_never_null(spark, fleet):
    readings, cars, models, colors = fleet
    f = {r.event_id: r for r in with_rule_flags(enrich(readings, cars, models, colors)).collect()}
    assert (f["e09"].overspeed, f["e09"].gear_mismatch, f["e09"].over_rev) == (False, False, True)
    assert f["e07"].rules_fired == 3 and f["e10"].is_alert is False


def test_window_summary(spark, fleet):
    readings, cars, models, colors = fleet
    summary = sort_by_window(summarize_alerts(detect_alerts(enrich(readings, cars, models, colors))))
    rows = [tuple(r) for r in summary.collect()]
    assert rows == [
        (t("10:00:00"), t("10:15:00"), 5, 2, 2, 0, 199, 6, 7999),
        (t("10:15:00"), t("10:30:00"), 2, 1, 0, 1, 15, 3, 7000),
    ]


def test_keep_unmatched_adds_one_row_per_unmatched_reading(spark, fleet):
    readings, cars, models, colors = fleet
    kept = {r.event_id: r for r in enrich(readings, cars, models, colors, keep_unmatched=True).collect()}
    assert kept["e11"].driver_id is None and kept["e11"].model_id is None
    assert kept["e12"].model_id == 99 and kept["e12"].brand_name is None
    assert kept["e13"].color_id == 99 and kept["e13"].color_name is None


def test_shuffled_fleet_join_equals_broadcast_join(spark, fleet):
    readings, cars, models, colors = fleet
    small = sorted(map(tuple, enrich(readings, cars, models, colors).collect()), key=str)
    big = sorted(map(tuple, enrich(readings, cars, models, colors,
                                   fleet_broadcast_max_rows=1).collect()), key=str)
    assert small == big


def test_expected_gear_rounds_half_away_from_zero(spark):
    from fleetlens.functions.rules import expected_gear
    df = spark.createDataFrame([(75,), (14,), (-1,), (-15,), (195,), (None,)], "speed int")
    got = [r[0] for r in df.select(expected_gear(F.col("speed"))).collect()]
    assert got[:2] == [3.0, 0.0] and abs(got[2]) == 0.0 and got[3:5] == [-1.0, 7.0] and got[5] is None
