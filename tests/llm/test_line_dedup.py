import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import line_dedup as m
from tests.llm.corpus import CLASHING, documents, sentence


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(0, 3))
def test_banded_distance(a, b, most):
    assert m.edits_within(a, b, most) == (distance(a, b) <= most)


def brute_force(texts, edits, min_chars):
    lines = [(i, k, x) for i, t in texts if t for k, x in enumerate(t.split("\n")) if x.strip()]
    label = {(i, k): (i, k) for i, k, _ in lines}
    for a in lines:
        for b in lines:
            if a < b and (a[2] == b[2] or min(len(a[2]), len(b[2])) >= min_chars and distance(a[2], b[2]) <= edits):
                low, high = sorted((label[a[:2]], label[b[:2]]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("cell", [500, 2])
def test_classes_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(m, "CELL_ROWS", cell)  # a tiny cell makes classes spread over several tasks
    rng = random.Random(3)
    base = [sentence(rng, k) for k in (3, 4, 5, 9)] + ["é" * 30, " " * 40]
    texts = [(0, None), (1, ""), (2, base[0])]
    for i in range(3, 18):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(line))
                line[at:at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            lines.append("".join(line))
        texts.append((i, "\n".join(lines + ["short", f"short{i % 5}", ""])))
    docs = documents(spark, texts, CLASHING)
    want = brute_force(texts, m.EDITS, m.MIN_CHARS)
    rows = m.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in rows} == want
    cleaned = m.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    left = {}
    for i, text in texts:
        if text is not None:
            kept = "\n".join(x for k, x in enumerate(text.split("\n")) if want.get((i, k), (i, k)) == (i, k))
            left[i] = kept
    got = {r.doc_id: r for r in cleaned.collect()}
    assert {i: r.text for i, r in got.items() if i} == {i: t for i, t in left.items() if t.strip() or not texts[i][1].strip()}
    assert all(r.n_chars == len(r.text) for i, r in got.items() if i)


def test_empty_table(spark):
    docs = documents(spark, [(1, "a")]).limit(0)
    assert m.repeated_lines(docs).count() == 0 and m.without_repeated_lines(docs).count() == 0


def test_texts_do_not_travel_with_each_key(spark, monkeypatch):
    """Also where too many keys are shared to be shipped to every executor."""
    steps = {}

    def noted(df, purpose):
        steps[purpose] = df.columns
        return keep(df, purpose)

    keep = m.stored
    monkeypatch.setattr(m, "stored", noted)
    monkeypatch.setattr(m, "SHIPPED_IDS", 0, raising=False)
    line = "ka loen mi ru te kaben dor"
    rows = m.repeated_lines(documents(spark, [(1, line), (2, line + "s"), (3, "something else entirely")])).collect()
    assert {r.doc_id: r.first_doc_id for r in rows} == {1: 1, 2: 1, 3: 3}
    assert [step for step, columns in steps.items() if {"key", "line"} <= set(columns)] == []
