"""Quality rules combined by weak supervision.

Each rule votes that a document is good, votes that it is bad, or abstains.  No
rule is trusted by itself: expectation-maximisation finds, from the votes over the
whole corpus alone, how often each rule is right about good and about bad documents.
A document is kept when the posterior probability that it is good is at least one half.
Most bad texts have a single fault, so the accuracies are bounded such that one bad vote can reject a text.

The statistics that the estimation needs are the counts of the vote patterns.  Seven rules with
three outcomes have at most 3^7 patterns, however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import bound, field, packed, runs, stored, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]+"

# Rule: (figure, good up to, bad from).  Between the two the rule abstains.
UPPER_BOUNDS = {
    "symbols": (0.01, 0.05),           # symbols per character
    "capitals": (0.10, 0.30),          # capital letters per character
    "exclamations": (0.005, 0.03),     # exclamation marks per character
    "repeated_words": (0.02, 0.10),    # share of words in repeated five-word runs
    "repeated_lines": (0.05, 0.30),    # share of lines seen earlier in the text
    "word_length": (9.0, 14.0),        # mean characters per word
    "same_word": (0.15, 0.30),         # share of words equal to the one before
}


# Least and greatest accuracy of a rule's votes on good and on bad documents.  No rule can
# find most bad documents, because each looks for one kind of fault.
RIGHT_ON_GOOD, RIGHT_ON_BAD = (0.998, 0.9999), (0.02, 0.6)


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and each rule's chance to be right about either kind."""

    good_share: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]


def text_figures(text: Column) -> Column:
    """The figures that the rules read, as one struct; null text counts as empty."""
    def parts(text: Column) -> Column:
        return F.struct(
            words(text).alias("tokens"),
            F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_exclamations"))

    def counts(p: Column) -> Column:
        tokens, lines = p["tokens"], p["lines"]
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            p["n_symbols"].cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.when(F.size(tokens) < WINDOW, F.lit(0).cast("long")).otherwise(
                bound(runs(tokens, WINDOW), words_in_repeated_runs)).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w, i: w == F.get(tokens, i - 1))).alias("n_same_word"),
            F.size(lines).alias("n_lines"), p["n_capitals"], p["n_exclamations"])

    def shares(c: Column) -> Column:
        chars, count = F.greatest(c["word_chars"], F.lit(1)), F.greatest(c["n_words"], F.lit(1))
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            ((c["n_words"] < MIN_WORDS)
             | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])).alias("base_failed"),
            (c["n_symbols"] / chars).alias("symbols"),
            (c["n_capitals"] / chars).alias("capitals"),
            (c["n_exclamations"] / chars).alias("exclamations"),
            (c["n_repeat_words"] / count).alias("repeated_words"),
            (c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1))).alias("repeated_lines"),
            (c["word_chars"] / count).alias("word_length"),
            (c["n_same_word"] / count).alias("same_word"))

    return bound(bound(bound(F.coalesce(text, F.lit("")), parts), counts), shares)


def words_in_repeated_runs(found: Column) -> Column:
    """Words covered by five-word runs that occur twice or more in the text.

    Sorting (hash, position) pairs brings equal runs together; most texts repeat
    nothing and skip the sort.
    """
    pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, k: x["h"].eqNullSafe(F.get(ordered, k - 1)["h"])
                            | x["h"].eqNullSafe(F.get(ordered, k + 1)["h"]))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"),
                                                 i.alias("last")),
                           lambda s: s["n"])

    return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
        bound(pairs, lambda ordered: covered(starts(ordered)))).cast("long")


def vote(figures: Column, rule: str) -> Column:
    good_to, bad_from = UPPER_BOUNDS[rule]
    return F.when(figures[rule] <= good_to, 1).when(figures[rule] >= bad_from, -1).otherwise(0)


def fit_rules(figures: DataFrame, rounds: int = 200) -> RuleModel:
    """Estimate the rules' accuracies by expectation-maximisation over all vote patterns.

    Each rule looks for one kind of fault, so it may well call a text with another fault
    good, but its limits are set so that it hardly ever calls a good text bad.  That is what the bounds say;
    they also settle which of the two classes is the good one.
    """
    rules = list(UPPER_BOUNDS)
    patterns = [(tuple(r[k] for k in rules), r["count"]) for r in
                figures.groupBy(*[vote(F.col("f"), k).alias(k) for k in rules]).count().collect()]
    share, on_good, on_bad = 0.8, dict.fromkeys(rules, RIGHT_ON_GOOD[0]), dict.fromkeys(rules, 0.3)
    for _ in range(rounds):
        model = RuleModel(share, on_good, on_bad)
        weighted = [(votes, n, _posterior(model, rules, votes)) for votes, n in patterns]
        total = sum(n for _, n, _ in weighted)
        new_share = (1 + sum(n * p for _, n, p in weighted)) / (2 + total)
        on_good = {k: _accuracy([(v[i], n * p) for v, n, p in weighted], 1, RIGHT_ON_GOOD) for i, k in enumerate(rules)}
        on_bad = {k: _accuracy([(v[i], n * (1 - p)) for v, n, p in weighted], -1, RIGHT_ON_BAD)
                  for i, k in enumerate(rules)}
        done, share = abs(new_share - share) < 1e-9, new_share
        if done:
            break
    return RuleModel(share, on_good, on_bad)


def _accuracy(votes: list[tuple[int, float]], right: int, bounds: tuple[float, float]) -> float:
    hit = 1 + sum(w for v, w in votes if v == right)
    return min(bounds[1], max(bounds[0], hit / (2 + sum(w for v, w in votes if v))))


def _weights(model: RuleModel, rule: str) -> tuple[float, float]:
    """Log-odds that a good and a bad vote of the rule add."""
    good, bad = model.right_on_good[rule], model.right_on_bad[rule]
    return math.log(good / (1 - bad)), math.log((1 - good) / bad)


def _posterior(model: RuleModel, rules: list[str], votes: tuple[int, ...]) -> float:
    odds = math.log(model.good_share / (1 - model.good_share))
    for rule, v in zip(rules, votes):
        odds += (_weights(model, rule)[0] if v == 1 else _weights(model, rule)[1]) if v else 0.0
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def verdict(figures: Column, model: RuleModel) -> Column:
    """Posterior probability that a document with these figures is good, and whether it is kept."""
    odds = F.lit(math.log(model.good_share / (1 - model.good_share)))
    for rule in UPPER_BOUNDS:
        good, bad = _weights(model, rule)
        odds = odds + F.when(vote(figures, rule) == 1, good).when(vote(figures, rule) == -1, bad).otherwise(0.0)
    return F.struct((1 / (1 + F.exp(-odds))).alias("quality"), (~figures["base_failed"] & (odds >= 0)).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns.

    Repeated rows are judged alike and all returned; an empty table gives an empty result.  Documents with under
    ten words, or with over a fifth of their words in repeated runs, are never kept.
    """
    figures = packed(docs).select("row", text_figures(field("text")).alias("f"))
    model = fit_rules(figures)
    return figures.where(bound(F.col("f"), lambda f: verdict(f, model))["kept"]).select("row.*")


def rule_report(docs: DataFrame) -> DataFrame:
    """One row per document: its figures, whether a base limit failed, and the verdict as in ``keep_good``."""
    figures = stored(packed(docs).select(field("doc_id").alias("doc_id"), text_figures(field("text")).alias("f")),
                     "text-figures")
    return figures.select(
        "doc_id", "f.n_words", "f.word_chars", "f.n_symbols", "f.n_dup_lines", "f.n_repeat_words", "f.base_failed",
        verdict(F.col("f"), fit_rules(figures)).alias("v")).select("*", "v.kept", "v.quality").drop("v")
