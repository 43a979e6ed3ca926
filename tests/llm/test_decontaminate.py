import random

from fleetlens.llm import decontaminate as d
from tests.llm.corpus import CLASHING, documents, sentence


def runs(text, n=5):
    tokens = (text or "").lower().split()
    return {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} or ({tuple(tokens)} if tokens else set())


def test_pairs_equal_brute_force(spark):
    rng = random.Random(1)
    items = [(i, sentence(rng, n)) for i, n in enumerate([3, 5, 6, 12, 30, 60, 200])] + [(7, None), (8, " "), (None, "x y z a b c")]
    items.append((9, items[4][1]))  # two items with one text
    texts = [None, "", items[0][1], items[0][1] + " more", f"{sentence(rng, 40)} {items[0][1].upper()} {sentence(rng, 40)}",
             " ".join(items[0][1].split()[:2])]
    for _, text in items[1:7]:
        tokens = text.split()
        for changed in (0, 1, 3, 12):
            copy = [f"new{rng.random()}" if i < changed and i % 2 == 0 else w for i, w in enumerate(tokens)]
            texts.append(f"{sentence(rng, 2000)} {' '.join(copy).upper()} {sentence(rng, 900)}")
    docs = documents(spark, list(enumerate(texts)) + [(5, texts[5])], CLASHING)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, k) for i, t in enumerate(texts) for k, x in items if k is not None and runs(x)
            and len(runs(t, min(5, len(x.split()))) & runs(x)) >= 0.8 * len(runs(x))}
    assert {(i, 0) for i in (2, 3, 4)} <= want
    got = [(r.doc_id, r.item_id) for r in d.find_items(docs, benchmark).collect()]
    assert sorted(got) == sorted(want)
    clean = d.without_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in want}


def test_empty_tables(spark):
    docs, items = documents(spark, [(1, "a b c d e f")]), spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert d.find_items(docs.limit(0), items).count() == 0
    assert d.without_items(docs, items.limit(0)).count() == 1
