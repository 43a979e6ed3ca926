import os
import random
import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from fleetlens.llm import packing as p
from tests.llm.corpus import CLASHING, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "it's <|endoftext|> Ünïcode ΣΑΣ　x 😀 á 12 1,5", "A\x0bB\x1cC D",
             *[sentence(rng, n) for n in (1, 30, 63, 64, 65, 500, 900)], *[sentence(rng, rng.randrange(1, 70)) for _ in range(60)]]
    docs = documents(spark, list(enumerate(texts)) + [(6, texts[6])], CLASHING)
    rows = p.pack(docs, PATH, tokens=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        if i == 6:
            assert len(own) == 2 * -(-len(want) // 64)
            continue
        assert b"".join(r.ids for r in own) == want.tobytes()
        assert [r.start for r in own] == list(range(0, len(want), 64))
        assert all(r.length == 64 for r in own[:-1]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1


def test_pipeline_result_holds_the_tokens_of_every_document(spark):
    texts = ["ka loen mi", sentence(random.Random(2), 5000)]
    rows = pack_sequences(spark, documents(spark, list(enumerate(texts))), "").orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(r.ids for r in rows if r.doc_id == i) == want.tobytes()


def test_plan_is_as_tight_as_best_fit_piece_by_piece():
    rng = random.Random(8)
    for _ in range(30):
        histogram = {length: rng.randrange(1, 50) for length in rng.sample(range(1, 101), 25)}
        free = []
        for length in sorted(histogram, reverse=True):
            for _ in range(histogram[length]):
                fits = [f for f in free if f >= length]
                if fits:
                    free.remove(min(fits))
                    free.append(min(fits) - length)
                else:
                    free.append(100 - length)
        slots = p.plan_slots(histogram, 100)
        assert max(first + after - rank for _, rank, after, first, _ in slots) <= 1.01 * len(free) + 1
        for length, count in histogram.items():
            own = sorted(s[1:3] for s in slots if s[0] == length)
            assert own[0][0] == 0 and own[-1][1] == count and all(a[1] == b[0] for a, b in zip(own, own[1:]))


def test_plan_stays_small_for_any_number_of_documents():
    assert len(p.plan_slots({n: 10**9 + n for n in range(1, 4097)}, 4096)) < 40_000


def test_empty_table(spark):
    assert p.pack(documents(spark, [(1, "a")]).limit(0), PATH).count() == 0


def test_long_texts_reach_python_a_few_at_a_time(spark, monkeypatch):
    """Thousands of long texts at once would fill a worker's memory."""
    def measure(batches, **_):
        for batch in batches:
            size = sum(map(len, batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "piece": 0, "start": size, "length": 1, "ids_crc32": 0, "ids": None})

    monkeypatch.setattr(p, "cut_pieces", measure)
    docs = documents(spark, [(i, "ka ") for i in range(1000)]).selectExpr("doc_id", "repeat(text, 10000) AS text").coalesce(1)
    starts = [r.start for r in p.pack(docs, PATH).collect()]
    assert len(starts) == 1000 and max(starts) < 10_000_000
