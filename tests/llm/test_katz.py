import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import katz as k
from tests.llm.corpus import CLASHING, documents, sentence


class Plain:
    """The same model on dictionaries."""

    def __init__(self, texts):
        self.counts = [Counter(), Counter(), Counter()]
        for tokens in texts:
            for order, counts in enumerate(self.counts):
                counts.update(zip(*[["<start>", "<start>", *tokens][2 - k:] for k in range(order, 0, -1)], tokens))
        self.single = Counter({w: n for (w,), n in self.counts[0].items()})
        self.total = sum(self.single.values())
        self.factors = [k.discounts(Counter(c.values())) for c in self.counts]
        self.unseen = (Counter(self.single.values())[1] + 1) / (self.total + 2)
        self.following = {}
        for counts in self.counts[1:]:
            for gram, n in counts.items():
                self.following.setdefault(gram[:-1], {})[gram[-1]] = n

    def after(self, context, word):
        if not context:
            return self.single[word] / self.total * (1 - self.unseen) if word in self.single else self.unseen
        seen = self.following.get(context)
        if not seen:
            return self.after(context[1:], word)
        followed, factors = sum(seen.values()), self.factors[len(context)]
        known = {w: factors.get(n, 1) * n / followed for w, n in seen.items()}
        scale = min(1, followed / (followed + 1) / sum(known.values()))
        if word in known:
            return known[word] * scale
        rest = 1 - sum(self.after(context[1:], w) for w in known)
        return self.after(context[1:], word) * (1 - sum(known.values()) * scale) / rest


@pytest.mark.parametrize("rounds, bucket_tokens", [(1, k.BUCKET_TOKENS), (3, 40)])
def test_scores_equal_a_plain_model_that_sums_to_one(spark, rounds, bucket_tokens):
    """With small buckets, many words are frequent enough to be spread over several."""
    rng = random.Random(9)
    texts = [None, "", " \n", "É é A a", *[sentence(rng, rng.randrange(1, 60)) for _ in range(80)],
             *["ka loen mi ru " * 9] * 4, "never seen ka LOEN mi"]
    docs = documents(spark, list(enumerate(texts)), CLASHING)
    tokens = [[*(t or "").encode().lower().split(), "<end>"] for t in texts]
    model = Plain([t for i, t in enumerate(tokens) if i % 7 != 5])
    for context in [("<start>", "<start>"), ("<start>", b"ka"), (b"ka", b"loen"), (b"never", b"ka"), tuple(tokens[10][:2])]:
        assert math.isclose(sum(model.after(context, w) for w in [*model.single, "<unseen>"]), 1, rel_tol=1e-9)
    rows = {r.doc_id: r for r in k.scored(docs, F.col("doc_id") % 7 == 5, rounds, bucket_tokens).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(tokens):
        r = rows[i]
        base = sum(math.log10((model.single[w] + 1) / (model.total + len(model.single) + 1)) for w in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 5, len(t), sum(w in model.single for w in t), model.total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        contexts = zip(["<start>", "<start>", *t], ["<start>", *t])
        assert math.isclose(r.score, sum(math.log10(model.after(c, w)) for c, w in zip(contexts, t)), rel_tol=1e-9), i


def test_words_and_pairs_seen_once_count(spark):
    docs = documents(spark, [(1, "ka lo mi ru te"), (2, "te ru mi lo ka"), (3, "ka lo mi ru te"), (4, "lo mi te ru ka")])
    score = {r.doc_id: r.score for r in k.scored(docs, F.col("doc_id") > 2).collect()}
    assert score[3] > score[4] + 1  # the same words, in an order seen once and in a new one


def test_empty_table(spark):
    assert k.scored(documents(spark, [(1, "a")]).limit(0), F.lit(False)).count() == 0


def test_words_are_told_apart_whatever_their_length():
    """Also by null bytes at their end, and from the marks of a text's start and end."""
    rng = random.Random(7)
    made_up = [bytes(rng.choice(b"aAb\0\x85\xc3\xa9 \t\n\v\f\r") for _ in range(n)) for n in range(90)]
    texts = [b"", b" ", *made_up, *[b"x" * n + b" " + b"x" * n + b"\0" for n in range(20)]]
    code, n = k.codes(texts)
    plain = [w for t in texts for w in ["start", "start", *t.lower().split(), "end"]]
    assert n.tolist() == [len(t.split()) for t in texts]
    assert len(code) == len(plain) and len(set(plain)) == len(set(code.tolist())) == len(set(zip(plain, code.tolist())))


def test_keys_that_differ_at_their_end_only_are_put_in_order():
    key = np.random.default_rng(1).permutation(np.arange(5000, dtype=np.uint64)) // np.uint64(2)
    assert (key[k.in_order(key)] == np.sort(key)).all()


def test_a_large_bucket_is_scored_in_parts(monkeypatch):
    """With the same sums, and never more than some words at a time."""
    rng = random.Random(3)
    docs = pd.DataFrame({"doc_id": range(300), "held_out": [i % 5 == 0 for i in range(300)],
                         "text": [sentence(rng, 40).encode() for _ in range(300)]})
    frequent, model = k.Frequent({}, 10**9), k.Model([Counter({1: 9, 2: 5, 3: 2})] * 3, 50, 12_000, 240)
    follow = k.Followers(pd.DataFrame({c: [] for c in ("gram", "context", "n", "kept", "covered")}))
    pairs = pd.concat([k.count_pairs(rows, 1, frequent, model) for rows in k.deal_pairs(iter([docs]), 1, frequent)])
    found = pd.concat(k.deal_triples(iter([docs]), 1, frequent, 0, 1))
    sizes, score_part = [], k.score_part

    def sums():
        scores = k.score_bucket(pairs, found, model, frequent, follow, 1)
        return pd.DataFrame({c: k.gathered(scores, c, kind) for c, kind in
                             (("doc_id", np.int64), ("n_tokens", np.int64), ("n_known", np.int64), ("score", float))})

    whole = sums()
    monkeypatch.setattr(k, "PART_TOKENS", 2000)
    monkeypatch.setattr(k, "score_part", lambda known, met, *more: sizes.append(len(met[0])) or score_part(known, met, *more))
    pd.testing.assert_frame_equal(whole.set_index("doc_id").sort_index(), sums().set_index("doc_id").sort_index())
    assert len(sizes) > 3 and max(sizes) < sum(sizes) / 2


def test_no_bucket_fills_up_with_a_frequent_word_pair_or_triple():
    """Neither with the places where it stands, nor with copies of all that follows it."""
    rng = random.Random(4)
    texts = [f"{sentence(rng, 20)} ka loen mi w{i} ka loen x{i} ka y{i}" for i in range(2000)]
    docs = pd.DataFrame({"doc_id": range(2000), "held_out": False, "text": [t.encode() for t in texts]})
    buckets, limit = 100, 500
    _, _, before, context, word = next(k.triples(iter([docs])))
    grams = np.concatenate([word, k.gram(context, word), k.gram(before, context, word)])
    counts = {g: n for g, n in zip(*[v.tolist() for v in np.unique(grams, return_counts=True)]) if n >= limit}
    frequent = k.Frequent(counts, limit)
    met = pd.concat(k.deal_triples(iter([docs]), buckets, frequent, 0, 1)).groupby("bucket")["word"].sum().str.len() // 8
    assert met.sum() == len(word) and met.max() < 8 * len(word) / buckets
    model = k.Model([Counter({1: 1})] * 3, len(counts), len(word), 2000)
    pairs = pd.concat(k.deal_pairs(iter([docs]), buckets, frequent)).groupby("bucket")
    sent = pd.concat([k.count_pairs(rows, buckets, frequent, model) for _, rows in pairs]).dropna(subset="bucket")
    assert sent["word"].str.len().sum() // 8 <= len(word)
