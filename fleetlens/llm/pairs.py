"""Comparison of all members of groups, however large a group is, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def blocks(members: DataFrame, key: str, member: str, rows: int, weight: str | None = None,
           most_weight: int = 1) -> DataFrame:
    """Deal each group's members over cells so that any two members meet in one cell.

    A group of up to ``rows`` members (and ``most_weight`` in all) is one cell.  A larger one is cut
    into blocks, and each pair of blocks is a cell of its own, so no task holds a
    whole group.  Groups of one are left out.  Adds ``cell_a`` and ``cell_b`` (the pair of blocks) and
    ``own`` (the member's block).
    """
    parts = F.ceil(F.count("*") / rows)
    if weight:
        parts = F.greatest(parts, F.ceil(F.sum(weight) / most_weight))
    sizes = members.groupBy(key).agg(F.count("*").alias("size"), parts.alias("parts")).where("size > 1")
    dealt = (members.join(sizes.select(key, "parts"), key)
             .withColumn("own", F.pmod(F.xxhash64(member), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    return (dealt.withColumn("cell_a", F.least("own", "other")).withColumn("cell_b", F.greatest("own", "other"))
            .drop("other", "parts"))


def whole_cells(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The cells of rows that are sorted by ``keys``, one at a time, also where a cell spans several batches."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield batch.iloc[start:end]
        rest = batch.iloc[starts[-1]:]
    if rest is not None:
        yield rest


class Joined:
    """Union-find over positions 0 to n - 1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.root(i)] = self.root(j)


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id reachable from it, as (id, component).

    Alternates two steps until nothing changes: every node links first its larger,
    then its smaller neighbours to the smallest node that it knows.  Every state is a stored table.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
