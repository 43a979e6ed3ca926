"""Hard negatives for embedding training by a vertical scan of the vectors.

Vectors are stored in blocks, dimension by dimension.  For an anchor, a block's dimensions are read from the anchor's
largest component to its smallest.  After each few dimensions, the least and greatest values of the
others bound every vector's final score, and vectors that cannot reach the answer are left out from
there on.  What remains at the end has exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, stored

SCALE = 256
LARGEST = 2**26                  # scaled components are held within this, so that scores fit 64 bits
BLOCK_ROWS = 4096
ANCHORS_AT_ONCE = 20_000         # anchors that one pass over the blocks brings to every task
READ_SHARES = (0.375, 0.5, 0.625, 0.75, 0.875, 1.0)   # shares of the dimensions after which vectors are ruled out

BLOCKS = "ids binary, labels binary, columns binary, dimensions int"
FOUND = "anchor_id long, positive_id long, id long, score long"
SCORES = "anchor_id long, positive_id long, positive_score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
NONE = (np.empty(0, np.int64), np.empty(0, np.int64))


def usable(vectors: DataFrame) -> DataFrame:
    """(id, label, parts): components as whole numbers, rows with a null or non-finite value left out."""
    scaled = F.transform(field("embedding"), lambda x: F.floor(F.least(F.lit(float(LARGEST)), F.greatest(
        F.lit(-float(LARGEST)), x.cast("double") * SCALE))))
    finite = F.forall(field("embedding"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return packed(vectors).where(field("vec_id").isNotNull() & field("label").isNotNull() & finite).select(
        field("vec_id").cast("long").alias("id"), field("label").cast("long").alias("label"), scaled.alias("parts"))


def as_columns(parts: list[np.ndarray]) -> np.ndarray:
    """Vectors as the columns of a matrix; shorter ones go on with zeros."""
    matrix = np.zeros((max(map(len, parts), default=0), len(parts)), np.int64)
    for i, vector in enumerate(parts):
        matrix[:len(vector), i] = vector
    return matrix


def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.iloc[at:at + BLOCK_ROWS]
            columns = as_columns(list(part["parts"]))
            yield pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()],
                                "labels": [part["label"].to_numpy(np.int64).tobytes()],
                                "columns": [columns.tobytes()], "dimensions": [len(columns)]})


class Block:
    """Vectors by dimension, with each dimension's least and greatest value."""

    def __init__(self, row):
        self.ids, self.labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        self.columns = np.frombuffer(row.columns, np.int64).reshape(row.dimensions, len(self.ids))
        self.least, self.greatest = self.columns.min(axis=1, initial=0), self.columns.max(axis=1, initial=0)
        self.largest = int(max(-self.least.min(initial=0), self.greatest.max(initial=0)))
        self.floats = self.columns.astype(np.float64)

    def scan(self, anchor: np.ndarray, left: np.ndarray, narrowed) -> tuple[np.ndarray, np.ndarray]:
        """Positions out of ``left`` that can be in the answer, and their exact scores.

        ``narrowed(low, high)`` says which vectors with scores between these bounds stay.
        """
        anchor = anchor[:len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        anchor = anchor[order]
        ends = np.stack([anchor * self.least[order], anchor * self.greatest[order]])
        rest = np.zeros((2, len(anchor) + 1), np.int64)
        rest[:, :-1] = np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1].cumsum(axis=1)[:, ::-1]
        # Whole numbers below 2^53 are exact as floating-point numbers, which multiply faster.
        exact = self.largest * int(np.abs(anchor).max(initial=0)) * max(1, len(anchor)) < 2**53
        columns = self.floats if exact else self.columns
        anchor = anchor.astype(columns.dtype)
        scores, read = np.zeros(len(left), columns.dtype), 0
        for share in READ_SHARES:
            to = round(share * len(anchor))
            rows = order[read:to]
            part = columns[rows] if len(left) == len(self.ids) else columns[rows[:, None], left]
            scores, read = scores + anchor[read:to] @ part, to
            stay = narrowed(scores + rest[0, to], scores + rest[1, to])
            left, scores = left[stay], scores[stay]
        return left, scores.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores, ties by smaller id."""
    first = np.lexsort((ids, -scores))[:most]
    return ids[first], scores[first]


def least_sure(low: np.ndarray, most: int) -> float:
    """A score that at least ``most`` vectors reach for sure."""
    return np.partition(low, len(low) - most)[len(low) - most] if len(low) >= most else -np.inf


def as_rows(known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row per vector found for each (anchor, positive)."""
    keys = np.repeat(np.array(list(known), np.int64).reshape(-1, 2), [len(ids) for ids, _ in known.values()], axis=0)
    ids, scores = (np.concatenate([NONE[0], *column]) for column in (zip(*known.values()) if known else ((), ())))
    return pd.DataFrame({"anchor_id": keys[:, 0], "positive_id": keys[:, 1], "id": ids, "score": scores})


def find_positives(batches: Iterator[pd.DataFrame], anchors: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
    """The task's best vectors of each anchor's own label; ``positive_id`` is 0."""
    known = {}
    for batch in batches:
        for block in map(Block, batch.itertuples()):
            places = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
            for a in anchors.itertuples():
                same = places.get(a.label)
                if same is None:
                    continue
                ids, scores = known.get((a.id, 0), NONE)
                reached = scores[-1] if len(scores) == most else -np.inf
                same = same[block.ids[same] != a.id]
                left, found = block.scan(a.parts, same, lambda low, high: high >= max(reached, least_sure(low, most)))
                known[a.id, 0] = best(np.append(ids, block.ids[left]), np.append(scores, found), most)
    yield as_rows(known)


def find_negatives(batches: Iterator[pd.DataFrame], anchors: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
    """The task's best vectors of other labels within each score window of each anchor."""
    known = {}
    for batch in batches:
        for block in map(Block, batch.itertuples()):
            for a in anchors.itertuples():
                windows = []
                for positive, floor, ceiling in a.windows:
                    ids, scores = known.get((a.id, positive), NONE)
                    windows.append((scores[-1] if len(scores) == most else floor, ceiling))

                def narrowed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    stay = np.zeros(len(low), bool)
                    for floor, ceiling in windows:
                        sure = low[(low >= floor) & (high <= ceiling)]
                        stay |= (high >= max(floor, least_sure(sure, most))) & (low <= ceiling)
                    return stay

                left, found = block.scan(a.parts, np.flatnonzero(block.labels != a.label), narrowed)
                for (positive, _, _), (floor, ceiling) in zip(a.windows, windows):
                    inside = (found >= floor) & (found <= ceiling)
                    if inside.any():
                        ids, scores = known.get((a.id, positive), NONE)
                        known[a.id, positive] = best(np.append(ids, block.ids[left[inside]]),
                                                     np.append(scores, found[inside]), most)
    yield as_rows(known)


def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The best of what the tasks found, at most ``most`` rows a task and key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest_percent: int = 30, highest_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives: the best vectors of other labels in a score window.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  Scores are inner
    products of whole components, floor(256 * x).  An anchor's positives are the first rows of its label; a negative scores
    from ``lowest_percent`` to ``highest_percent`` of the positive.  Higher scores come first, ties by id.

    Rows with a null id, label, vector or component, or with a non-finite one, take no part.  A shorter
    vector counts as going on with zeros.  A repeated row is found as often as it occurs, but is one anchor.  A positive
    without negatives gives no rows, and an empty table an empty result.
    """
    ready = usable(vectors)
    blocks = stored(ready.mapInPandas(to_blocks, BLOCKS), "vector-blocks")
    anchors = stored(ready.withColumnRenamed("id", "vec_id").where(is_anchor).groupBy(F.col("vec_id").alias("id"))
                     .agg(F.min(F.struct("label", "parts")).alias("first")).select("id", "first.*"), "anchors")
    passes = -(-anchors.count() // ANCHORS_AT_ONCE)
    result = vectors.sparkSession.createDataFrame([], RESULT)
    for number in range(passes):
        # An equal share by hash, so about ANCHORS_AT_ONCE vectors, goes to every task.
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toPandas()
        some["parts"] = [np.asarray(p, np.int64) for p in some["parts"]]
        found = blocks.mapInPandas(partial(find_positives, anchors=some, most=positives), FOUND)
        pairs = ranked(found, ["anchor_id"], positives).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).distinct().toPandas()
        pairs["windows"] = [(i, -(-lowest_percent * score // 100), highest_percent * score // 100)
                            for i, score in zip(pairs["positive_id"], pairs["positive_score"])]
        some = some.merge(pairs.groupby("anchor_id")["windows"].agg(list), left_on="id", right_index=True)
        found = blocks.mapInPandas(partial(find_negatives, anchors=some, most=negatives), FOUND)
        scores = vectors.sparkSession.createDataFrame(pairs.drop(columns="windows"), SCORES)
        result = result.union(ranked(found, ["anchor_id", "positive_id"], negatives)
                              .join(F.broadcast(scores), ["anchor_id", "positive_id"])
                              .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                      "positive_score", F.col("score").alias("negative_score")))
    return result
