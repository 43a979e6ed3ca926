"""Document quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per text figure, and one per chosen pair of figures.  Training
visits the figures in turn, over and over, and each time adds a small step of a shallow tree that sees
only that figure.  Such a tree is constant between cuts, so all of them together are one table of bins.
Scoring a document is a few lookups and additions, done for whole columns at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field as attribute
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, stored
from fleetlens.llm.quality_rules import UPPER_BOUNDS, text_figures

TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, PAIR_ROUNDS, STEP, LEAST_ROWS = 300, 100, 0.1, 10

FIGURES = [*UPPER_BOUNDS, "n_words", "n_symbols", "n_dup_lines"]


@dataclass
class AdditiveModel:
    """Log-odds: a base, a table per figure, and a table per pair of figures."""

    cuts: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = attribute(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = attribute(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, values[:, k], "right") for k, c in enumerate(self.cuts)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for a, b, table in self.pairs:
            total += table[coarse(bins[:, a]), coarse(bins[:, b])]
        return total


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def tree_step(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over the bins of one figure: the best cut, then the best cut of each side."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth and len(gradient) > 1:
        g, h, n = gradient.cumsum(), weight.cumsum(), count.cumsum()
        gain = g**2 / (h + 1) + (g[-1] - g)**2 / (h[-1] - h + 1)
        gain[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = -1
        at = int(gain[:-1].argmax()) + 1
        if gain[at - 1] > g[-1]**2 / (h[-1] + 1) + 1e-9:
            value = np.concatenate([tree_step(x[0], x[1], x[2], depth - 1) for x in (
                (gradient[:at], weight[:at], count[:at]), (gradient[at:], weight[at:], count[at:]))])
    return value


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the single figures in turn, then the pairs that explain most of what is left."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(v, quantiles)) if len(v) else np.empty(0) for v in values.T])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base, model.tables = float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in model.cuts]
    bins = model.bins(values)
    odds = model.log_odds(bins)
    counts = [np.bincount(b, minlength=BINS) for b in bins.T]
    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            p = chance(odds)
            step = STEP * tree_step(np.bincount(bins[:, k], labels - p, BINS),
                                    np.bincount(bins[:, k], p * (1 - p), BINS), counts[k])
            table += step
            odds += step[bins[:, k]]

    def cells(a: int, b: int) -> np.ndarray:
        return coarse(bins[:, a]) * PAIR_BINS + coarse(bins[:, b])

    def leaf_values(at: np.ndarray) -> tuple[np.ndarray, float]:
        p = chance(odds)
        g, h = np.bincount(at, labels - p, PAIR_BINS**2), np.bincount(at, p * (1 - p), PAIR_BINS**2)
        g = np.where(np.bincount(at, minlength=PAIR_BINS**2) >= LEAST_ROWS, g, 0.0)
        return g / (h + 1), float((g**2 / (h + 1)).sum())

    best = sorted(combinations(range(len(model.cuts)), 2), key=lambda ab: -leaf_values(cells(*ab))[1])[:PAIRS]
    model.pairs = [(a, b, np.zeros((PAIR_BINS, PAIR_BINS))) for a, b in best]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            step = STEP * leaf_values(cells(a, b))[0]
            table += step.reshape(table.shape)
            odds += step[cells(a, b)]
    return model


def remainder(modulus: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def scored(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher for better text) and predicted.

    Every fifth document by checksum of its id is held out.  The model is fitted on at most
    ``training_rows`` labelled others, those with the smallest hashes; all documents are scored.  The score
    reads the text alone.  Without usable labels every score is one half.  Null text counts as empty.
    """
    figures = packed(docs).select(field("doc_id").alias("doc_id"), text_figures(field("text")).alias("f"))
    figures = stored(figures.select("doc_id", *[F.col("f")[k].cast("double").alias(k) for k in FIGURES]), "text-figures")
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label")).dropna()
    rows = (figures.where(remainder(5) != 0).join(known, F.col("doc_id") == F.col("labelled"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows).select("label", *FIGURES).collect())
    sample = np.array([tuple(r) for r in rows], float).reshape(-1, len(FIGURES) + 1)
    model = fit(sample[:, 1:], sample[:, 0])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            odds = model.log_odds(model.bins(batch[FIGURES].to_numpy(float)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": chance(odds)})

    return (figures.withColumn("held_out", F.coalesce(remainder(5) == 0, F.lit(False)))
            .mapInPandas(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
