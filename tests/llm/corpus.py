"""Small tables for the corpus tests, and a source of plain random sentences."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("ben", "dor", "fal", "gim") for c in ("", "s", "en", "or")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, extra: dict | None = None):
    """A documents table of (doc_id, text) pairs; ``extra`` adds constant columns."""
    rows = [(i, t, "en", "s", None if t is None else len(t), *(extra or {}).values()) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in extra or {}))


# Names that the operators use inside; a table that already has them must pass through unharmed.
CLASHING = dict.fromkeys(("row", "tokens", "component", "line", "key", "id", "rank", "kept", "left", "gone"), "x")
