"""Notifications with a quiet time, against a plain loop over each car's alerts."""

import random

import pytest

from fleetlens.operators import notifications as n

SCHEMA = "car_id long, at long, alerts long, max_speed int"


def one_by_one(rows, quiet):
    found, latest = {}, {}
    for car, at, alerts, speed in sorted(rows, key=lambda r: r[:2]):
        if car not in latest or at >= latest[car] + quiet:
            latest[car] = at
        count, most = found.get((car, latest[car]), (0, None))
        found[car, latest[car]] = (count + alerts, max((s for s in (most, speed) if s is not None), default=None))
    return found


def picked(alerts, quiet, block):
    return {(r.car_id, r.at): (r.alerts, r.max_speed) for r in
            n.notifications(alerts, quiet, block).selectExpr("*", "unix_micros(notified_at) as at").collect()}


@pytest.mark.parametrize("block", [40, 100, 1000])
def test_equals_a_loop_over_each_car(spark, block):
    rng = random.Random(block)
    # One car alerts all the time, some now and then, and one only before 1970.
    times = [(1, t) for t in rng.sample(range(-500, 8000), 3000)] + [(2, t) for t in range(0, 4000, 40)]
    times += [(car, t) for car in range(3, 40) for t in rng.sample(range(9000), rng.randrange(1, 60))] + [(99, -777)]
    rows = [(car, t, rng.randrange(1, 4), rng.choice([None, 50, 150])) for car, t in times]
    assert picked(spark.createDataFrame(rows, SCHEMA), 40, block) == one_by_one(rows, 40)


def test_a_busy_car_has_few_steps_in_many_blocks():
    rng = random.Random(1)
    rows = n.pd.DataFrame({"car_id": 1, "at": sorted(rng.sample(range(100_000), 20_000))})
    rows["block"] = rows["at"] // 1000
    steps = n.pd.concat(n.steps_of_blocks(iter([rows.iloc[:7777], rows.iloc[7777:]]), 40, 1000))
    assert steps["block"].nunique() == 100 and len(steps) < len(rows) / 20


def test_no_alerts(spark):
    assert n.notifications(spark.createDataFrame([], SCHEMA)).collect() == []
