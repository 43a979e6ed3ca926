import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import mixing as m
from tests.llm.corpus import SCHEMA, sentence


def corpus(spark, sizes, source_of):
    rng = random.Random(6)
    return spark.createDataFrame([(i, sentence(rng, n), "en", source_of(i), 0) for i, n in enumerate(sizes)], SCHEMA)


def shares(sizes, weights, most):
    """Targets found by handing out what stopped sources leave, one round after another."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / open_ for s in sizes}
        over = {s for s in sizes if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_every_source_meets_its_target(spark):
    rng = random.Random(3)
    # One source holds most documents, one is far smaller than its share, one has no name.
    docs = corpus(spark, [rng.choice([1, 5, 40, 400]) for _ in range(3000)],
                  lambda i: None if i % 50 == 0 else "tiny" if i % 500 == 1 else "Ä" if i % 7 == 2 else "hot")
    rows = m.mixture(docs).collect()
    assert len(rows) == 3000
    again = {r.doc_id: r for r in m.mixture(docs.repartition(5)).collect()}
    assert all(again[r.doc_id] == r for r in rows)
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 3
    order = sorted(filter(None, sizes), key=str) + [None]
    want = shares(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 41 for s in sizes)


def test_chances_follow_the_grade(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"),
        F.when(F.col("id") % 2 == 0, F.lit("a " * 64)).otherwise(F.concat_ws(" ", F.sequence(F.lit(1), F.lit(64)))).alias("text"))
    plan = m.mixture(docs.where("doc_id % 4 < 2").union(docs.where("doc_id % 4 > 1").withColumn("source", F.lit("t"))))
    by = {(r.source, r.varied): r.copies for r in plan.groupBy("source", (F.col("doc_id") % 2 == 1).alias("varied"))
          .agg(F.avg("copies").alias("copies")).collect()}
    assert by["s", True] / by["s", False] == pytest.approx(2, rel=0.05)
    assert by["t", True] <= 3 and by["s", True] + by["s", False] == pytest.approx(4 / 3, rel=0.01)


def test_mixed_rows_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "a", "x"), (2, "", "a", "x"), (3, " \t", None, "x"), (4, "ka lo", "b", "x"),
                                  (4, "ka lo", "b", "x"), (None, "mi", "c", "x")],
                                 "doc_id long, text string, source string, copies string")
    plan = m.mixture(docs)
    assert plan.count() == 6 and plan.where("size = 0").count() == 3
    mixed = m.mixed(docs)
    assert mixed.columns == docs.columns and mixed.where("text is null").count() <= 3
    assert plan.agg(F.sum("copies")).first()[0] == mixed.count()
    assert m.mixture(docs.limit(0)).count() == 0
    assert {r.copies for r in m.mixture(docs.where("doc_id < 4")).collect()} == {0}
