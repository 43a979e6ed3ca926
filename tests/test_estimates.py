"""Jobs whose result is an estimate hold their stated error bounds."""

from pyspark.sql import functions as F

from fleetlens.plans import base, quality, reports, window_reports
from tests.compare import data_dir


def test_distinct_cars_estimate_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {r.window_start: (r.readings, r.distinct_cars)
             for r in window_reports.distinct_cars_per_window(spark, d).collect()}
    approx = {r.window_start: (r.readings, r.approx_distinct_cars)
              for r in window_reports.distinct_cars_per_window_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for w, (n, cars) in exact.items():
        assert approx[w][0] == n
        assert approx[w][1] >= 1 and abs(approx[w][1] - cars) <= max(round(0.05 * cars), 0)


def test_speed_percentiles_rank_within_one_percent(spark):
    d = data_dir("sf0.01")
    rows = base.enriched(spark, d).where(F.col("speed").isNotNull())
    speeds = {}
    for r in rows.select("model_id", "speed").collect():
        speeds.setdefault(r.model_id, []).append(r.speed)
    for r in reports.speed_percentiles_by_model(spark, d).collect():
        values = speeds[r.model_id]
        n = len(values)
        assert r.readings == n
        for q, answer in ((0.5, r.p50_speed), (0.95, r.p95_speed)):
            assert answer in values
            assert sum(v < answer for v in values) / n <= q + 0.01
            assert sum(v <= answer for v in values) / n >= q - 0.01


def test_heavy_hitters_bounds(spark):
    d = data_dir("odd")
    readings = base.readings(spark, d).where(F.col("car_id").isNotNull())
    counts = {r.car_id: r["count"] for r in readings.groupBy("car_id").count().collect()}
    n = sum(counts.values())
    got = {r.car_id: r.approx_readings for r in quality.heavy_hitter_cars(spark, d).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)
