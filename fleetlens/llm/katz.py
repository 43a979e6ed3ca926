"""Katz back-off language model over words: trained and scored where all n-grams of a middle word meet.

A word's probability after the two words before it comes from the counts of the three together, discounted
after Good-Turing, where they were seen; otherwise from the last two alone, and then from the word alone,
each time with a back-off weight that makes the probabilities after each context sum to one exactly.
All words never seen in training count as one more word, which has the share of tokens seen once.

Three passes over the texts:

1. how many words, pairs and triples have each small count, for the discounts, and which of them are very frequent;
2. the pairs' counts, with the count of their second word;
3. every three words in a row go to a bucket of their middle word, with the pairs that occur in it.  All else that
   their value needs is counted there.  The buckets are worked off in some rounds, which bounds the disk that the
   shuffle holds.

A very frequent middle word is spread over several buckets by the word before it, a very frequent pair by the word
after it, and a very frequent triple by the document.  No bucket sees all that follows such a word or pair, so the
second pass also sums up what follows them.

Words travel as 64-bit hashes, many to a row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, shuffles_removed, small_batches, stored

END, START = 0, 1       # codes of the end of a text and of its start; two starts stand before each text
ROUNDS = 3
DISCOUNT_UP_TO = 5      # larger counts are taken as they are

BUCKET_TOKENS = 400_000     # tokens that meet in one task, on average
CHUNK = 400_000             # tokens that a task reads before it deals them out
TOKEN_BYTES = 6
MANY_KEYS = 5_000
PART_TOKENS = 500_000       # tokens of a bucket that are scored at a time, on average

FACTOR, SHIFT, LEADING = np.uint64(0x9E3779B97F4A7C15), np.uint64(29), np.uint64(48)
ONE = np.uint64(1)
LEADING_BYTES = np.array([2**(8 * n) - 1 for n in range(9)], np.uint64)  # masks of a little-endian number

GRAMS = "bucket long, words long, gram binary, n binary"
SPREAD = "words long, n long, types long, tokens long, hot long"
PAIRS = "bucket long, pair binary, context binary, word binary, share binary, n binary"
# Rows without a bucket hold sums over what follows frequent words and pairs.
COUNTED_PAIRS = ("bucket long, context binary, word binary, n binary, word_n binary, gram binary, kept binary, "
                 "covered binary")
FOLLOWERS = "gram long, context long, n double, kept double, covered double"
TRIPLES = "bucket long, doc_id binary, held_out binary, before binary, context binary, word binary"
PARTIAL_SCORES = "block long, doc_id binary, n_tokens binary, n_known binary, base_score binary, score binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text two starts, 64-bit hashes of its words, A-Z taken as a-z, and the end; each text's number of words.

    Words of up to 15 bytes are hashed all at once, as two numbers of which the second also holds the length.
    """
    joined = b" ".join([b"", *texts, bytes(16)]).lower()
    byte = np.frombuffer(joined, np.uint8)
    blank = (byte - np.uint8(9) < 5) | (byte == 32)
    edges = np.flatnonzero(blank[1:] != blank[:-1])[:-1] + 1  # the last one starts the padding
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))  # the eight bytes from each place on
    first = eight[starts] & LEADING_BYTES[np.minimum(length, 8)]
    rest = eight[starts + 8] & LEADING_BYTES[np.clip(length - 8, 0, 7)] | length.astype(np.uint64) << np.uint64(56)
    word = gram(gram(gram(first)), rest)
    long = np.flatnonzero(length > 15)
    word[long] = [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist())]

    n = np.diff(np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]])))
    code = np.full(len(word) + 3 * len(texts), START, np.uint64)
    code[np.arange(len(word)) + np.repeat(3 * np.arange(len(texts)) + 2, n)] = word
    code[np.cumsum(n + 3) - 1] = END
    return code, n


def gram(*words: np.ndarray) -> np.ndarray:
    """One key for several words in this order."""
    key = np.zeros(len(words[0]), np.uint64)
    for word in words:
        key = (key ^ word) * FACTOR
        key ^= key >> SHIFT
    return key


def triples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """Every word and end with its document's id and mark and the two words before, many texts at a time."""
    def joined_up(texts: list) -> Iterator[tuple[np.ndarray, ...]]:
        code, n = codes([t[2] for t in texts])
        real = np.flatnonzero(code[2:] != START)
        doc_id = np.repeat(np.array([t[0] for t in texts], np.int64), n + 1)
        held_out = np.repeat(np.array([t[1] for t in texts], bool), n + 1)
        size = math.ceil(len(real) / max(1, round(len(real) / CHUNK)))
        for at in range(0, len(real), size):
            own = real[at:at + size]
            yield doc_id[at:at + size], held_out[at:at + size], code[own], code[own + 1], code[own + 2]

    texts, size = [], 0
    for batch in batches:
        for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
            texts.append((doc_id, held_out, bytes(text)))
            size += len(text) + TOKEN_BYTES
            if size >= CHUNK * TOKEN_BYTES:
                yield from joined_up(texts)
                texts, size = [], 0
    if texts:
        yield from joined_up(texts)


def dealt(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket, with its values of each column as bytes."""
    # Short integers are sorted several times faster.
    order = np.argsort(bucket.astype(np.uint16) if bucket.max(initial=0) < 2**16 else bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = [*starts[1:], len(bucket)]
    rows = {"bucket": bucket[starts]}
    for name, values in columns.items():
        values = values[order]
        rows[name] = [values[a:b].tobytes() for a, b in zip(starts, ends)]
    return pd.DataFrame(rows)


def gathered(rows: pd.DataFrame, name: str, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def in_order(key: np.ndarray) -> np.ndarray:
    """Where the keys stand in ascending order.

    Plain numbers are sorted several times faster than places are by their keys, so the keys' leading bits are sorted
    with the places behind them.  Different keys seldom share these bits.
    """
    bits = np.uint64(len(key).bit_length())
    order = np.sort(key >> bits << bits | np.arange(len(key), dtype=np.uint64))
    order = (order & ((ONE << bits) - ONE)).astype(np.int64)
    ordered = key[order]
    return np.argsort(key) if (ordered[1:] < ordered[:-1]).any() else order


def distinct(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, a place of each, and every place's key by number."""
    order = in_order(key)
    ordered = key[order]
    new = np.ones(len(key), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    at = np.empty(len(key), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], order[new], at


def places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    if len(keys) > MANY_KEYS:  # found faster in order
        order, at = in_order(wanted), np.empty(len(wanted), np.int64)
        at[order] = np.searchsorted(keys, wanted[order])
    else:
        at = np.searchsorted(keys, wanted)
    at = np.minimum(at, len(keys) - 1)
    return at, keys[at] == wanted


def values_at(values: np.ndarray, at: np.ndarray, known: np.ndarray, otherwise: float | np.ndarray) -> np.ndarray:
    return np.where(known, values[at], otherwise) if len(values) else np.broadcast_to(otherwise, len(at))


class Frequent:
    """Words, pairs and triples that would fill much of a bucket alone, with their counts."""

    def __init__(self, counts: dict[int, int], limit: int):
        self.gram = np.array(sorted(counts), np.uint64)
        self.n = np.array([counts[g] for g in sorted(counts)], np.int64)
        self.limit = limit
        self.leading = np.zeros(2**16, bool)
        self.leading[self.gram >> LEADING] = True

    def has(self, key: np.ndarray) -> np.ndarray:
        found = self.leading[key >> LEADING]  # rules out most others without a search
        own = np.flatnonzero(found)
        found[own] = places(self.gram, key[own])[1]
        return found

    def count(self, key: np.ndarray, otherwise: np.ndarray | int) -> np.ndarray:
        return values_at(self.n, *places(self.gram, key), otherwise)

    def shares(self, doc_id: np.ndarray, before: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which of its middle word's buckets each triple goes to."""
        share = np.zeros(len(word), np.uint64)
        own = np.flatnonzero(self.has(context))
        doc_id, before, context, word = doc_id[own], before[own], context[own], word[own]
        by = np.where(self.has(gram(before, context)), word, before)
        by = np.where(self.has(gram(before, context, word)), doc_id.view(np.uint64), by)
        share[own] = gram(by) % (self.count(context, 0) // self.limit + 1).astype(np.uint64)
        return share


def bucket_of(key: np.ndarray, buckets: int) -> np.ndarray:
    return (key % np.uint64(buckets)).astype(np.int64)


def deal_grams(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """Keys and counts of words, pairs and triples."""
    for _, _, before, context, word in triples(batches):
        for words, key in enumerate([word, gram(context, word), gram(before, context, word)], 1):
            key, n = np.unique(key, return_counts=True)
            yield dealt(bucket_of(key, buckets), gram=key, n=n).assign(words=words)[["bucket", "words", "gram", "n"]]


def count_of_counts(rows: pd.DataFrame, limit: int) -> pd.DataFrame:
    """How many n-grams have each small count, larger ones together; frequent ones have rows of their own."""
    found = []
    for words, own in rows.groupby("words"):
        key, _, at = distinct(gathered(own, "gram"))
        n = np.bincount(at, gathered(own, "n", np.int64)).astype(np.int64)
        often = n >= limit
        small = np.minimum(n[~often], DISCOUNT_UP_TO + 2)
        types, tokens = np.bincount(small), np.bincount(small, n[~often]).astype(np.int64)
        found += [(words, c, types[c], tokens[c], None) for c in np.flatnonzero(types)]
        found += [(words, DISCOUNT_UP_TO + 2, 1, c, w) for w, c in zip(key[often].view(np.int64), n[often])]
    return pd.DataFrame(found, columns=["words", "n", "types", "tokens", "hot"]).astype({"hot": "Int64"})


def deal_pairs(batches: Iterator[pd.DataFrame], buckets: int, frequent: Frequent) -> Iterator[pd.DataFrame]:
    """Pairs with counts by their second word, or by both words where the count of the second is known.

    They come apart by the bucket that will need them, and by the frequent pair that they continue.  Held-out texts
    count nothing, but their frequent words need pairs too.
    """
    for doc_id, held_out, before, context, word in triples(batches):
        own = np.flatnonzero(~held_out | frequent.has(context))
        doc_id, held_out, before, context, word = (v[own] for v in (doc_id, held_out, before, context, word))
        key, pair = gram(context, word), gram(before, context)
        pair[~frequent.has(pair)] = 0
        share = frequent.shares(doc_id, before, context, word)
        share[frequent.has(key)] = 0  # known everywhere
        _, first, at = distinct(gram(key, pair, share))
        n = np.bincount(at, ~held_out).astype(np.int64)
        key, pair, context, word, share = (v[first] for v in (key, pair, context, word, share))
        meet = np.where(frequent.has(word), key, gram(word))
        yield dealt(bucket_of(meet, buckets), pair=pair, context=context, word=word, share=share, n=n)


def count_pairs(rows: pd.DataFrame, buckets: int, frequent: Frequent, model: Model) -> pd.DataFrame:
    """Each pair's count and that of its second word, dealt to the buckets that need them; sums of what follows."""
    pair, context, word, share = (gathered(rows, c) for c in ("pair", "context", "word", "share"))
    part = gathered(rows, "n", np.int64)
    key, first, at = distinct(gram(context, word))
    n = np.bincount(at, part).astype(np.int64)
    _, _, word_at = distinct(word[first])
    word_n = frequent.count(word[first], np.bincount(word_at, n).astype(np.int64)[word_at])

    kept = discounted(n, model.of_pairs)
    one = np.flatnonzero(frequent.has(context[first]) & (n > 0))
    two = np.flatnonzero((pair != 0) & (part > 0))
    _, two_first, two_at = distinct(gram(pair[two], key[at[two]]))
    two_n, two = np.bincount(two_at, part[two]).astype(np.int64), two[two_first]
    followed, gram_first, gram_at = distinct(np.concatenate([context[first[one]], pair[two]]))
    sums = {"n": [n[one], two_n], "kept": [kept[one], discounted(two_n, model.of_triples)],
            "covered": [model.chance(word_n[one]), kept[at[two]]]}
    follow = dealt(np.zeros(len(followed), np.int64), gram=followed,
                   context=np.concatenate([context[first[one]], context[two]])[gram_first],
                   **{c: np.bincount(gram_at, np.concatenate(v)) for c, v in sums.items()}).assign(bucket=None)

    sent = np.flatnonzero(((n > 0) & ~frequent.has(key))[at])
    sent = sent[distinct(gram(key[at[sent]], share[sent]))[1]]
    known = dealt(bucket_of(gram(context[sent], share[sent]), buckets), context=context[sent], word=word[sent],
                  n=n[at[sent]], word_n=word_n[at[sent]])
    columns = [c.split()[0] for c in COUNTED_PAIRS.split(", ")]
    return pd.concat([f.reindex(columns=columns).astype(object) for f in (known, follow)]).astype({"bucket": "Int64"})


def deal_triples(batches: Iterator[pd.DataFrame], buckets: int, frequent: Frequent, turn: int,
                 rounds: int) -> Iterator[pd.DataFrame]:
    """All words with the two before them, for one round's buckets."""
    now = np.arange(buckets) % rounds == turn
    for doc_id, held_out, before, context, word in triples(batches):
        bucket = bucket_of(gram(context, frequent.shares(doc_id, before, context, word)), buckets)
        own = np.flatnonzero(now[bucket])
        yield dealt(bucket[own], doc_id=doc_id[own], held_out=held_out[own], before=before[own], context=context[own],
                    word=word[own])


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing factors for small counts, from how many n-grams have each count.

    Katz's formula keeps counts over ``DISCOUNT_UP_TO`` whole.  Where too few n-grams make a factor
    fall outside 0 to 1, that count is not discounted.
    """
    top, found = DISCOUNT_UP_TO, {}
    rest = (top + 1) * counts.get(top + 1, 0) / counts[1] if counts.get(1) else 1.0
    for r in range(1, top + 1):
        if counts.get(r) and rest < 1:
            factor = ((r + 1) * counts.get(r + 1, 0) / (r * counts[r]) - rest) / (1 - rest)
            found[r] = factor if 0 < factor < 1 else 1.0
    return found


def discounted(n: np.ndarray, factors: dict[int, float]) -> np.ndarray:
    kept = n.astype(float)
    for r, factor in factors.items():
        kept[n == r] = r * factor
    return kept


def weights(followed: np.ndarray, mass: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What contexts' discounted counts are multiplied by, and the logarithms of the contexts' back-off weights.

    Of a context's known n-grams, these are the sums of counts, of discounted counts, and of their words' chances after
    a context that is one word shorter.  Known n-grams leave the rest of the words at least the mass of one more token.
    """
    scale = np.minimum(1 / followed, followed / (followed + 1) / mass)
    return scale, np.log10((1 - mass * scale) / (1 - covered))


class Followers:
    """The weights of frequent words and pairs, whose followers stand in several buckets."""

    def __init__(self, sums: pd.DataFrame):
        sums = sums.astype({"gram": np.int64, "context": np.int64}).astype({"gram": np.uint64, "context": np.uint64})
        word = sums["gram"] == sums["context"]
        self.gram, self.scale, self.weight = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        for own in (sums[word], sums[~word]):
            # A pair's followers were summed up before the scale of its second word was known.
            shorter = values_at(self.scale, *places(self.gram, own["context"].to_numpy()), 1.0)
            scale, weight = weights(own["n"].to_numpy(), own["kept"].to_numpy(), own["covered"].to_numpy() * shorter)
            key = np.concatenate([self.gram, own["gram"].to_numpy()])
            order = np.argsort(key)
            self.gram, self.scale = key[order], np.concatenate([self.scale, scale])[order]
            self.weight = np.concatenate([self.weight, weight])[order]

    def backed_off(self, n: np.ndarray, shorter: np.ndarray, context: np.ndarray,
                   factors: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chances of n-grams after their contexts; the contexts, sorted, with their back-off weights."""
        contexts, _, at = distinct(context)
        kept = discounted(n, factors)
        scale, weight = weights(*(np.bincount(at, v) for v in (n, kept, shorter)))
        return kept * values_at(self.scale, *places(self.gram, contexts), scale)[at], contexts, weight

    def weight_of(self, wanted: np.ndarray, contexts: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return values_at(self.weight, *places(self.gram, wanted), values_at(weight, *places(contexts, wanted), 0.0))


def followers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({c: gathered(rows, c, np.int64 if c in ("gram", "context") else np.float64)
                            for c in ("gram", "context", "n", "kept", "covered")})


class Model:
    """What a bucket needs to know of the whole corpus."""

    def __init__(self, counts: list[Counter], types: int, tokens: int, ends: int):
        self.types, self.tokens, self.ends = types, tokens, ends
        # One unseen word holds the mass of the words seen once; all others shrink alike.
        self.unseen = (counts[0][1] + 1) / (tokens + 2)
        self.of_pairs, self.of_triples = discounts(counts[1]), discounts(counts[2])

    def chance(self, n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, n / max(1, self.tokens) * (1 - self.unseen), self.unseen)


def sums_by_document(doc_id: np.ndarray, n_tokens: np.ndarray, n_known: np.ndarray, base_score: np.ndarray,
                     score: np.ndarray) -> dict[str, np.ndarray]:
    _, first, at = distinct(gram(doc_id.view(np.uint64)))
    return {"doc_id": doc_id[first], "n_tokens": np.bincount(at, n_tokens).astype(np.int64),
            "n_known": np.bincount(at, n_known).astype(np.int64),
            "base_score": np.bincount(at, base_score), "score": np.bincount(at, score)}


def sum_scores(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums per document over all buckets that its words stand in."""
    return pd.DataFrame(sums_by_document(*[gathered(rows, c, np.int64) for c in ("doc_id", "n_tokens", "n_known")],
                                         *[gathered(rows, c, np.float64) for c in ("base_score", "score")]))


def score_part(pairs: list[np.ndarray], found: list[np.ndarray], model: Model, frequent: Frequent,
               follow: Followers) -> dict[str, np.ndarray]:
    """Per document, the sums over its words that stand here.

    A word's own value is added where it is the middle one; as the last one it adds what the words before it change.
    """
    doc_id, held_out, one, two, three = found
    key, first, at = distinct(gram(one, two, three))
    one, two, three = one[first], two[first], three[first]
    triple_n = frequent.count(key, np.bincount(at, ~held_out).astype(np.int64))
    last = gram(two, three)

    often = np.flatnonzero(frequent.has(last))
    often = often[distinct(last[often])[1]]
    context, word, n, word_n = (np.concatenate(v) for v in zip(pairs, (
        two[often], three[often], frequent.count(last[often], 0), frequent.count(three[often], 0))))
    pair_key = gram(context, word)
    order = in_order(pair_key)
    pair_key, context, n, single = pair_key[order], context[order], n[order], model.chance(word_n[order])
    after_one, contexts, weight = follow.backed_off(n, single, context, model.of_pairs)
    pair_at, known = places(pair_key, last)
    score = np.array(values_at(np.log10(after_one / single), pair_at, known, 0.0))
    score[~known] = follow.weight_of(two[~known], contexts, weight)
    context_n = np.bincount(np.searchsorted(contexts, context), n)
    context_n = frequent.count(two, values_at(context_n, *places(contexts, two), 0))

    # Triples of the training texts; the others back off.
    known = triple_n > 0
    shorter, context = after_one[pair_at[known]], gram(one, two)
    after_two, contexts, weight = follow.backed_off(triple_n[known], shorter, context[known], model.of_triples)
    score[known] += np.log10(after_two / shorter)
    score[~known] += follow.weight_of(context[~known], contexts, weight)

    n_known, base, n_tokens = np.zeros(len(score)), np.zeros(len(score)), np.zeros(len(score))
    for own, count in [(two != START, context_n),
                       (three == END, np.full(len(score), model.ends))]:
        n_tokens += own
        n_known += own & (count > 0)
        base += own * np.log10((count + 1) / (model.tokens + model.types + 1))
        score += own * np.log10(model.chance(count))
    return sums_by_document(doc_id, n_tokens[at], n_known[at], base[at], score[at])


def score_bucket(pairs: pd.DataFrame, found: pd.DataFrame, model: Model, frequent: Frequent, follow: Followers,
                 blocks: int) -> pd.DataFrame:
    """Per document, the sums over its words that stand in this bucket, dealt to blocks of documents.

    Middle words do not need each other, so a large bucket is scored in parts, which bounds the memory.
    """
    known = [gathered(pairs, c, kind) for c, kind in
             (("context", np.uint64), ("word", np.uint64), ("n", np.int64), ("word_n", np.int64))]
    met = [gathered(found, c, kind) for c, kind in
           (("doc_id", np.int64), ("held_out", bool), ("before", np.uint64), ("context", np.uint64), ("word", np.uint64))]
    parts = len(met[0]) // PART_TOKENS + 1
    if parts == 1:
        sums = [score_part(known, met, model, frequent, follow)]
    else:
        known_part, met_part = bucket_of(gram(known[0]), parts), bucket_of(gram(met[3]), parts)
        sums = [score_part([v[known_part == part] for v in known], [v[met_part == part] for v in met], model, frequent,
                           follow) for part in range(parts)]
    total = sums[0] if parts == 1 else sums_by_document(*[np.concatenate([s[c] for s in sums]) for c in sums[0]])
    block = bucket_of(gram(total["doc_id"].view(np.uint64)), blocks)
    return dealt(block, **total).rename(columns={"bucket": "block"})


def scored(docs: DataFrame, held_out: Column, rounds: int = ROUNDS, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``held_out`` marks, by ``doc_id``, the documents that the counts leave out.  Null text is empty and has the end
    token alone.  Rows that repeat an id are scored as one text of all their tokens.  Rows without an id are left out.
    """
    texts = packed(docs).select(field("doc_id").cast("long").alias("doc_id"),
                                F.coalesce(field("text"), F.lit("")).cast("binary").alias("text"))
    texts = texts.where("doc_id is not null").withColumn("held_out", held_out)
    training = texts.where("not held_out")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    buckets, limit = size[0] // (TOKEN_BYTES * bucket_tokens) + 1, max(1, bucket_tokens // 2)

    with shuffles_removed(docs.sparkSession), small_batches(docs.sparkSession):
        spread = (training.mapInPandas(partial(deal_grams, buckets=buckets), GRAMS).groupBy("bucket")
                  .applyInPandas(lambda rows: count_of_counts(rows, limit), SPREAD)
                  .groupBy("words", "n", "hot").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).collect())
        counts = [Counter(), Counter(), Counter()]
        for r in spread:
            counts[r["words"] - 1][r["n"]] += r["types"]
        single = [r for r in spread if r["words"] == 1]
        model = Model(counts, sum(r["types"] for r in single), sum(r["tokens"] for r in single), size[1])
        often = {r["hot"] % 2**64: r["tokens"] for r in spread if r["hot"] is not None}
        if END in often:
            start = np.array([START], np.uint64)
            often[START] = often[int(gram(start, start)[0])] = often[END]
        frequent = Frequent(often, limit)

        pairs = stored(texts.mapInPandas(partial(deal_pairs, buckets=buckets, frequent=frequent), PAIRS).groupBy("bucket")
                       .applyInPandas(lambda rows: count_pairs(rows, buckets, frequent, model), COUNTED_PAIRS), "pair-counts")
        # One row for each frequent word and pair.
        follow = Followers(pairs.where("bucket is null").mapInPandas(followers, FOLLOWERS).groupBy("gram", "context")
                           .agg(*[F.sum(c).alias(c) for c in ("n", "kept", "covered")]).toPandas())
        sums = []
        for turn in range(rounds):
            found = texts.mapInPandas(partial(deal_triples, buckets=buckets, frequent=frequent, turn=turn, rounds=rounds),
                                      TRIPLES)
            own = pairs.where(F.col("bucket") % rounds == turn)
            values = own.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInPandas(
                lambda known, met: score_bucket(known, met, model, frequent, follow, buckets // rounds + 1), PARTIAL_SCORES)
            sums.append(stored(values.groupBy("block").applyInPandas(sum_scores, SCORES), "text-scores"))
    total = reduce(DataFrame.union, sums)
    return (total.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in total.columns[1:]])
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
