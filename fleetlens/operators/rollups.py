"""Fleet roll-ups that aggregate readings before joining the fleet.

Every alert rule reads only reading fields (speed, rpm, gear and the
expected gear derived from speed), and the fleet adds only names and the
number of cars rows a car id has.  A report grouped by fleet attributes or by
window can therefore:

1. aggregate flagged readings per ``car_id`` and reading key (window, date,
   gear ...), partially on every task;
2. join those partial rows, about one per car and key, to the fleet;
3. finish the aggregation by the report's own keys.

A repeated cars row joins twice, so its readings count twice, exactly as in the
enriched rows.  Only step 1 touches every reading, and it shuffles partial
aggregates instead of readings, which keeps the join small when the fleet is
too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rules import SPEED_PER_GEAR, expected_gear
from fleetlens.operators.alerts import with_rule_flags


def flagged_readings(readings: DataFrame, speed_per_gear: int = SPEED_PER_GEAR) -> DataFrame:
    """Readings that can match a car, with expected gear and rule flags."""
    r = readings.where(F.col("car_id").isNotNull()).withColumn(
        "expected_gear", expected_gear(F.col("speed"), speed_per_gear))
    return with_rule_flags(r)


def fleet_rollup(flagged: DataFrame, fleet: DataFrame, reading_keys: dict[str, Column],
                 partial: dict[str, Column], final_keys: list[str | Column],
                 final: list[Column]) -> DataFrame:
    """Aggregate ``flagged`` by car and ``reading_keys`` into ``partial``
    measures, join the fleet, then aggregate by ``final_keys`` into ``final``."""
    parts = (flagged.groupBy("car_id", *[c.alias(k) for k, c in reading_keys.items()])
             .agg(*[c.alias(k) for k, c in partial.items()]))
    return parts.join(fleet, "car_id").groupBy(*final_keys).agg(*final)


def total(name: str) -> Column:
    return F.sum(name).alias(name)


def greatest_of(name: str) -> Column:
    return F.max(name).alias(name)


def counted_if(name: str, cond: Column) -> Column:
    """Sum of partial counts ``name`` over rows meeting ``cond``, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, F.col(name))), F.lit(0)).cast("long")
