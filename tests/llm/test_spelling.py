import random
from collections import Counter
from itertools import combinations

import pytest

from fleetlens.llm import spelling as s
from tests.llm.corpus import CLASHING, documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, counts[word], len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return rows


@pytest.mark.parametrize("least_letters, frequent, cell", [(6, 20, 1000), (6, 2, 7), (2, 3, 1000)])
def test_equals_comparing_all_words(spark, monkeypatch, least_letters, frequent, cell):
    monkeypatch.setattr(s, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(s, "CELL_WORDS", cell)
    rng = random.Random(least_letters)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([2, 3, 6, 7, 8, 9]))) for _ in range(300)}
    words |= {"x" * 300, "x" * 299 + "y", "x" * 301}
    texts = [" ".join([w] * rng.choice([1, 2, 3, 10, 60, 400])) for w in sorted(words)]
    counts = {w: n for w, n in Counter(" ".join(texts).split()).items() if len(w) >= least_letters and n >= 2}
    found = s.spelling_variants(documents(spark, list(enumerate(texts)), CLASHING), least_letters, 2, 5)
    rows = found.select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(counts) and set(map(tuple, rows)) == brute_force(counts, 5)


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "Été-ÉTÉ été2ΣΑΣ", "ßtraße×ÿ 12_ab"]
    counts = s.word_counts(documents(spark, list(enumerate(texts))), 1, 1)
    assert {r.word: r.n for r in counts.collect()} == {"Été": 1, "ÉtÉ": 1, "été": 1, "ßtraße×ÿ": 1, "ab": 1}


def test_empty_table(spark):
    assert s.spelling_variants(documents(spark, [(1, "a")]).limit(0)).collect() == []
