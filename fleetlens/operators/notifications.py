"""Notifications with a quiet time, for cars of any activity.

A car's earliest alert notifies; the next notification comes from the earliest alert after the quiet time, and
so on.  Each pick depends on the one before it, yet a busy car must spread over many tasks.  So a car's alerts are cut into
blocks of time.  What a block does to a car is a step function: quiet until some time on entry, quiet until a later
time on exit.  Blocks work these steps out on their own, each car runs through its few steps, and
then every block knows its entry and picks its notifications.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND

QUIET_MICROS = 15 * 60 * MICROS_PER_SECOND
BLOCK_MICROS = 6 * MICROS_PER_HOUR
NEVER = -2**62     # quiet until long before any reading


class Blocks:
    """Rows of (car, block, at), sorted, with all rows of each block."""

    def __init__(self, rows: pd.DataFrame, quiet: int, length: int):
        self.at = rows["at"].to_numpy()
        new = np.append(True, (rows["car_id"].to_numpy()[1:] != rows["car_id"].to_numpy()[:-1])
                        | (rows["block"].to_numpy()[1:] != rows["block"].to_numpy()[:-1]))
        self.starts = np.flatnonzero(new)
        self.ends = np.append(self.starts[1:], len(rows))
        self.of = np.cumsum(new) - 1
        self.inside = self.at - rows["block"].to_numpy() * length
        # One rising axis for all blocks, on which a block's quiet times end before the next block starts.
        self.width = length + quiet + 1
        self.axis = self.of * self.width + self.inside
        self.quiet = quiet

    def after_quiet(self, rows: np.ndarray) -> np.ndarray:
        """For each row, the first row of its block after its quiet time, or the block's end."""
        return np.searchsorted(self.axis, self.axis[rows] + self.quiet)


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows, regrouped so that no block is cut."""
    rest = None
    for batch in chain(batches, [None]):
        rows = pd.concat([b for b in (rest, batch) if b is not None], ignore_index=True)
        if not len(rows):
            continue
        last = (rows["car_id"] == rows["car_id"].iat[-1]) & (rows["block"] == rows["block"].iat[-1])
        whole = len(rows) if batch is None else int(np.argmax(last.to_numpy()))
        rest = rows.iloc[whole:] if batch is not None else None
        if whole:
            yield rows.iloc[:whole]


def steps_of_blocks(batches: Iterator[pd.DataFrame], quiet: int, length: int) -> Iterator[pd.DataFrame]:
    """Steps (upto, exit) of each block: a car quiet until ``upto`` or earlier leaves it quiet until ``exit``.

    A quiet time reaches at most its own length into a block, so only the alerts up to there can be the first pick.
    """
    for rows in whole_blocks(batches):
        b = Blocks(rows, quiet, length)
        before = np.append(-1, b.inside[:-1])
        before[b.starts] = -1
        first = np.flatnonzero(before < quiet)
        last = first.copy()
        while True:
            following = b.after_quiet(last)
            more = following < b.ends[b.of[last]]
            if not more.any():
                break
            last[more] = following[more]
        # Of picks that end alike, the latest stands for all.
        same = np.append(last[1:] == last[:-1], False)
        kept, last = first[~same], last[~same]
        yield pd.DataFrame({"car_id": rows["car_id"].to_numpy()[kept], "block": rows["block"].to_numpy()[kept],
                            "upto": b.at[kept], "exit": b.at[last] + quiet})


def entries_of_blocks(steps: DataFrame) -> DataFrame:
    """(car_id, block, quiet_until) on entry of each block, by running through each car's steps in order."""
    start = F.struct(F.lit(NEVER).alias("quiet_until"), F.lit(NEVER).alias("block"),
                     F.array().cast("array<struct<block: bigint, quiet_until: bigint>>").alias("entries"))

    def run(state, step):
        entries = F.when(step["block"] != state["block"], F.array_append(state["entries"], F.struct(
            step["block"].alias("block"), state["quiet_until"].alias("quiet_until")))).otherwise(state["entries"])
        return F.struct(F.when(step["upto"] >= state["quiet_until"], step["exit"]).otherwise(state["quiet_until"])
                        .alias("quiet_until"), step["block"].alias("block"), entries.alias("entries"))

    cars = steps.groupBy("car_id").agg(F.array_sort(F.collect_list(F.struct("upto", "exit", "block"))).alias("steps"))
    return cars.select("car_id", F.inline(F.aggregate("steps", start, run, lambda state: state["entries"])))


def pick(batches: Iterator[pd.DataFrame], quiet: int, length: int) -> Iterator[pd.DataFrame]:
    """Alerts added up per notification that each block's rows belong to."""
    for rows in whole_blocks(batches):
        b = Blocks(rows, quiet, length)
        entry = rows["quiet_until"].to_numpy()[b.starts]
        reached = np.arange(len(b.starts)) * b.width + np.maximum(entry - (b.at - b.inside)[b.starts], 0)
        picked = np.searchsorted(b.axis, reached)
        picked = picked[picked < b.ends]
        notified = np.full(len(rows), -1)
        while len(picked):
            notified[picked] = picked
            following = b.after_quiet(picked)
            picked = following[following < b.ends[b.of[picked]]]
        latest = np.maximum.accumulate(notified)
        own = latest >= b.starts[b.of]
        at = np.where(own, b.at[latest], entry[b.of] - quiet)
        yield (pd.DataFrame({"car_id": rows["car_id"].to_numpy(), "notified": at, "alerts": rows["alerts"].to_numpy(),
                             "max_speed": rows["max_speed"].to_numpy()})
               .groupby(["car_id", "notified"], as_index=False).agg({"alerts": "sum", "max_speed": "max"}))


def notifications(alerts: DataFrame, quiet: int = QUIET_MICROS, length: int = BLOCK_MICROS) -> DataFrame:
    """(car_id, notified_at, alerts, max_speed) from stored rows (car_id, at, alerts, max_speed).

    ``at`` is the event time in microseconds, once per car; ``alerts`` says how many alerts have it.
    A task holds a car's alerts of ``length`` microseconds at most.
    """
    if quiet > length:
        raise ValueError("the quiet time must not exceed a block")
    blocked = alerts.withColumn("block", F.floor(F.col("at") / F.lit(length)))
    keys = ["car_id", "block"]
    steps = (blocked.select(*keys, "at").repartition(*keys).sortWithinPartitions(*keys, "at")
             .mapInPandas(partial(steps_of_blocks, quiet=quiet, length=length), "car_id long, block long, upto long, exit long"))
    found = (blocked.join(entries_of_blocks(steps), keys).repartition(*keys).sortWithinPartitions(*keys, "at")
             .select("car_id", "block", "at", "quiet_until", "alerts", F.col("max_speed").cast("double").alias("max_speed"))
             .mapInPandas(partial(pick, quiet=quiet, length=length), "car_id long, notified long, alerts long, max_speed double"))
    return (found.groupBy("car_id", "notified").agg(
        F.sum("alerts").alias("alerts"), F.max(F.when(~F.isnan("max_speed"), F.col("max_speed"))).cast("int").alias("max_speed"))
        .select("car_id", F.timestamp_micros("notified").alias("notified_at"), "alerts", "max_speed"))


def around(events: DataFrame, rows: DataFrame, span: int) -> DataFrame:
    """Pairs of an event (car_id, notified_at) and a row of the same car at most ``span`` microseconds away.

    Rows meet events in buckets twice as long as the span.  A row has one bucket and an event at most two,
    so each pair meets once and a busy car's buckets spread over the tasks.
    """
    at, width = F.unix_micros("notified_at"), F.lit(2 * span)
    reach = F.sequence(F.floor((at - span) / width), F.floor((at + span) / width))
    events = events.select("car_id", "notified_at", F.explode(reach).alias("bucket"))
    rows = rows.withColumn("bucket", F.floor(F.unix_micros("event_time") / width))
    away = F.abs(F.unix_micros("event_time") - at)
    return rows.join(events, ["car_id", "bucket"]).where(away <= span).drop("bucket")
