"""Learned profiles and the gear classifier, measured on held-out rows."""

from pyspark.sql import functions as F

from fleetlens.plans import learning
from tests.compare import data_dir
from tests.planview import plan_text


def test_gear_classifier_held_out_accuracy(spark):
    scored = learning.gear_classifier(spark, data_dir("sf0.01"))
    acc = {r.split: r.acc for r in scored.groupBy("split").agg(
        F.avg((F.col("gear") == F.col("predicted_gear")).cast("double")).alias("acc")).collect()}
    assert set(acc) == {"train", "test"}
    # The fixed rule round(speed / 30) explains about 87% of gears; the model must do better.
    assert acc["test"] > 0.9


def test_driving_profiles_cover_every_car_once(spark):
    prof = learning.cluster_driving_profiles(spark, data_dir("sf0.01"))
    assert prof.count() == prof.select("car_id").distinct().count()
    assert prof.select("profile").distinct().count() == learning.PROFILES
    assert prof.where((F.col("alert_share") < 0) | (F.col("alert_share") > 1)).count() == 0


def test_driving_profiles_decode_messages_once(spark, monkeypatch):
    """Fitting reads stored features, in which a car that is registered twice counts twice."""
    seen = []
    fit = learning.Pipeline.fit
    monkeypatch.setattr(learning.Pipeline, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    learning.cluster_driving_profiles(spark, data_dir("sf0.001"), k=2)
    assert "FileScan" not in plan_text(seen[0])
    flagged = spark.sql("""SELECT * FROM VALUES (1L, 100, 7000, true, false), (1L, null, 10, false, false), (2L, null, 1, false, false)
                        AS t(car_id, speed, rpm, is_alert, overspeed)""")
    fleet = spark.createDataFrame([(1,), (1,), (2,), (3,)], "car_id long")
    assert [tuple(r) for r in learning.car_features(flagged, fleet).collect()] == [(1, 100.0, 0.5, 0.5, 0.0, 4)]
