import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import hard_negatives as h

SCHEMA = "vec_id long, label int, embedding array<float>, id string"


def brute_force(rows, every):
    rows = [(i, label, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, label, v in rows]
    found = []
    for anchor, own, a in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows)
        for positive, i, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            fits = [s for s in scored if s[2] != own and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found += [(anchor, i, rank + 1, n, -positive, -s) for rank, (s, n, _) in enumerate(fits[:10])]
    return sorted(found)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(24)] for _ in range(4)]
    rows = [(i, label, [c + rng.gauss(0, 0.2) for c in centres[label]]) for i in range(600) for label in [rng.randrange(4)]]
    rows += [(600 + i, 1, rows[7][2]) for i in range(20)] + [(620 + i, 2, rows[7][2][:9]) for i in range(20)]   # ties, short vectors
    odd = [(700, None, [0.5]), (800, 1, None), (900, 1, [0.1, None]), (1000, 1, [float("nan")]), (1100, 1, [float("inf")]),
           (None, 1, [0.5])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    want = brute_force(rows, 20)
    assert len(want) > 500
    for at_once in (20_000, 7):
        monkeypatch.setattr(h, "ANCHORS_AT_ONCE", at_once)
        assert sorted(map(tuple, h.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())) == want


def test_very_large_components_keep_exact_order(spark):
    rows = [(0, 1, [9000.0, 1.0]), (1, 1, [9000.0, 3.0]), (2, 1, [9000.0, 2.0]), (3, 2, [5000.0, 1.0]), (4, 2, [5000.0, 1.5])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, h.hard_negatives(vectors, F.col("vec_id") == 0).collect())) == brute_force(rows, 5)


def test_scan_leaves_vectors_out_early():
    rng = np.random.default_rng(1)
    block = next(h.to_blocks([h.pd.DataFrame({"id": range(2000), "label": 1,
                                              "parts": list(rng.integers(-99, 99, (2000, 64)))})]))
    kept = []

    def narrowed(low, high):
        stay = high >= h.least_sure(low, 5)
        kept.append(stay.sum())
        return stay

    anchor = (rng.integers(-99, 99, 64) * 0.8 ** np.arange(64)).astype(np.int64)
    found, _ = h.Block(next(block.itertuples())).scan(anchor, np.arange(2000), narrowed)
    assert kept[0] < 200 and len(found) >= 5


def test_empty_table(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
