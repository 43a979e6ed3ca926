import random

import numpy as np
import pytest

from fleetlens.llm import near_dedup as n
from tests.llm.corpus import CLASHING, documents, sentence


def runs(text, size):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} or ({tuple(tokens)} if tokens else set())


def brute_force(texts, size, percent):
    """Components by comparing every pair."""
    sets, label = {i: runs(t, size) for i, t in texts}, {i: i for i, _ in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def near_copies(rng):
    texts = [None, "", " \n", "One two", "one TWO", "É a b c", "é a b c"]
    for length in (8, 40, 150, 3000):
        base = sentence(rng, length).split()
        for changes in (0, 0, 1, 2, length // 60, length // 30):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(length)] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("size, percent, cell", [(3, 85, 1000), (5, 80, 1000), (3, 85, 3)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent, cell):
    monkeypatch.setattr(n, "CELL_ROWS", cell)  # a tiny cell makes groups spread over several tasks
    texts = near_copies(random.Random(size))
    docs = documents(spark, texts, CLASHING)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicates(docs, size, percent).collect()}
    want = brute_force(texts, size, percent)
    assert got == want
    kept = n.without_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_signatures_of_unrelated_long_texts_differ():
    sets = np.random.default_rng(1).integers(0, 2**63, (2, 3000), dtype=np.uint64)
    a, b = (np.frombuffer(n.signature_bytes(n.minimum_hashes(s)), np.uint8) for s in sets)
    assert (a == b).sum() < n.least_matches(80, n.MISS_CHANCE)[-1][1] / 4


def test_empty_table(spark):
    assert n.near_duplicates(documents(spark, [(1, "a")]).limit(0)).count() == 0
