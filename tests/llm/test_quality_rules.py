import random
import re

from fleetlens.llm import quality_rules as q
from tests.llm.corpus import CLASHING, documents, sentence


def figures(text):
    """The report's figures by their definition, word by word."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(tokens) < 10 or 100 * len(hit) > 20 * len(tokens)
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(hit), failed)


def test_figures_follow_their_definition(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "é" * 5000, "a b c d e a b c d e", "a a a a a a a a a a a a",
             "x y\n \nx y\nx y\n", "# a*b $5 <b>|</b> & % c d e f", "w " * 3000,
             *[sentence(rng, n) for n in (9, 10, 40, 400)],
             *["\n".join(rng.choice(["ka lo mi ru te", "ben dor", "fal gim s"]) for _ in range(9)) for _ in range(6)]]
    got = {r["doc_id"]: r for r in q.rule_report(documents(spark, list(enumerate(texts)), CLASHING)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == figures(text), i
        assert not (r.base_failed and r.kept)


def test_rules_together_tell_junk_from_text(spark):
    rng = random.Random(6)
    good = [(i, "\n".join(sentence(rng, 15).capitalize() + "." for _ in range(4))) for i in range(150)]
    shouting = [(i, sentence(rng, 50).upper().replace(" ", "!! ")) for i in range(150, 170)]
    symbols = [(i, sentence(rng, 50).replace(" ", "$$$ ")) for i in range(170, 190)]
    docs = documents(spark, good + shouting + symbols, CLASHING)
    kept = q.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in good}


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(1, "ka lo mi ru te ben dor fal gim s en or.")] * 3)
    assert q.rule_report(docs).count() == 3
    assert q.rule_report(docs.limit(0)).count() == 0
