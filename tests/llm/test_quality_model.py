import random
import zlib

import numpy as np

from fleetlens.llm import quality_model as m
from tests.llm.corpus import CLASHING, documents, sentence


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    texts, labels = [], []
    for i in range(600):
        text, good = sentence(rng, rng.randrange(15, 60)), rng.random() < 0.6
        texts.append((i, text.capitalize() + "." if good else text.replace(" ", rng.choice(["$$ ", "!! ", " | "]))))
        labels.append((i, int(good), 0))
    texts += [(600, None), (601, ""), (602, "x " * 50_000), (5, texts[5][1])]
    docs = documents(spark, texts, CLASHING)
    marked = spark.createDataFrame([*labels, (7000, 1, 0), (601, None, 0)], "doc_id long, quality int, toxic int")
    rows = m.scored(docs, marked).collect()
    assert len(rows) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    unseen = [(r.predicted, labels[r.doc_id][1]) for r in rows if r.held_out and r.doc_id < 600]
    assert np.mean([a == b for a, b in unseen]) > 0.95


def test_interaction_is_learned():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = m.fit(values[:3000], labels[:3000])
    right = (model.log_odds(model.bins(values[3000:])) > 0) == labels[3000:]
    assert right.mean() > 0.9 and (0, 1) in [p[:2] for p in model.pairs]


def test_without_labels_or_documents(spark):
    docs = documents(spark, [(1, "ka lo")])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in m.scored(docs, labels).collect()] == [0.5]
    assert m.scored(docs.limit(0), labels).count() == 0
