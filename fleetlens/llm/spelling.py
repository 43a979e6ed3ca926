"""Spelling variants of frequent words, found through grams of variable length.

Words one edit apart share most of their grams.  A gram starts at every letter of a word and grows while it
is frequent in the vocabulary, so that every gram leads to few words.  One edit changes only grams that hold the
edited place; each word knows how many that can be at most.  It is therefore enough to look up one gram
more than that, the rarest ones, to meet every word that is one edit away.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, shipped_if_small, stored
from fleetlens.llm.pairs import blocks

LETTERS = "[A-Za-zÀ-ÿ]+"        # all of them are single bytes in Latin-1
START, END = "^", "$"            # never in a word
SHORTEST, LONGEST = 2, 6         # letters in a gram, marks included
FREQUENT_GRAMS = 100_000         # most frequent grams that every task may hold
FREQUENT_WORDS = 20              # a gram in fewer words never grows
CELL_WORDS = 1000
COUNTED_WORDS = 500_000          # different words that a task counts before it hands them on

INDEX = "key long, word string, n long, letters long"
LINKS = "word string, near string, near_n long"


def count_words(batches: Iterator[pd.DataFrame], least_letters: int) -> Iterator[pd.DataFrame]:
    """Occurrences of words in a task's texts, in parts of bounded size."""
    find, counts = re.compile(LETTERS).findall, Counter()

    def part() -> Iterator[pd.DataFrame]:
        long = {word: n for word, n in counts.items() if len(word) >= least_letters}
        if long:
            yield pd.DataFrame({"word": list(long), "n": list(long.values())})

    for batch in batches:
        for text in batch["text"]:
            # Lower-casing bytes changes A-Z alone.
            counts.update(find(bytes(text).lower().decode(errors="replace")))
            if len(counts) > COUNTED_WORDS:
                yield from part()
                counts.clear()
    yield from part()


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z taken as a-z, with their occurrences in all texts."""
    texts = packed(docs).select(F.coalesce(field("text"), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInPandas(partial(count_words, least_letters=least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that are too frequent to lead to few words, with their counts.

    The count that makes a gram frequent grows with the vocabulary, so there are never more than ``FREQUENT_GRAMS``.
    """
    marked = F.concat(F.lit(START), "word", F.lit(END))
    sizes = F.array(*map(F.lit, range(SHORTEST, longest))).cast("array<int>")
    spots = words.select(marked.alias("marked"), F.explode(sizes).alias("size")).where("length(marked) >= size")
    grams = spots.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("marked") - F.col("size") + 1),
        lambda i: F.substring("marked", i, F.col("size")))).alias("gram"))
    total = spots.agg(F.sum(F.length("marked") - F.col("size") + 1)).first()[0] or 0
    least = max(FREQUENT_WORDS, total // FREQUENT_GRAMS + 1)
    return {r["gram"]: r["count"] for r in grams.groupBy("gram").count().where(F.col("count") >= least).collect()}


def grams_of(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each place of a word: it grows while it is frequent, up to the word's end.

    Whether a gram ends depends on the gram alone, so an edit elsewhere leaves it as it is.
    """
    marked, grams = START + word + END, []
    for at in range(len(marked) - SHORTEST + 1):
        to = at + SHORTEST
        while to < len(marked) and to < at + longest and marked[at:to] in frequent:
            to += 1
        grams.append(marked[at:to])
    return grams


def most_affected(grams: list[str]) -> int:
    """The most grams that one edit can change: the most that hold one place."""
    holding = [0] * (len(grams) + SHORTEST - 1)
    for at, gram in enumerate(grams):
        for place in range(at, at + len(gram)):
            holding[place] += 1
    return max(holding)


def index_words(batches: Iterator[pd.DataFrame], frequent: dict[str, int], longest: int) -> Iterator[pd.DataFrame]:
    """The lists that each word stands in: its rarest grams, with their place from either end.

    One edit moves a gram from one end only.
    """
    for batch in batches:
        keys, owners, letters = [], [], []
        for row, word in enumerate(batch["word"]):
            grams = grams_of(word, frequent, longest)
            rarest = sorted(range(len(grams)), key=lambda at: (frequent.get(grams[at], 0), grams[at], at))
            found = set()
            for at in rarest[:most_affected(grams) + 1]:
                gram = grams[at].encode()
                found.add(zlib.crc32(gram) << 16 | at << 1)
                found.add(zlib.crc32(gram) << 16 | (len(grams) - at) << 1 | 1)
            keys.extend(found)
            owners.extend([row] * len(found))
            held = 0
            for letter in word:
                held ^= 1 << (ord(letter) * 37 & 63)
            letters.append(held - 2**63)
        yield pd.DataFrame({"key": keys, "word": batch["word"].to_numpy()[owners], "n": batch["n"].to_numpy()[owners],
                            "letters": np.array(letters, np.int64)[owners]})


class Spellings:
    """Words as rows of letters, from the left and from the right, for comparison of many pairs at once."""

    def __init__(self, words: np.ndarray):
        self.sizes = np.fromiter(map(len, words), int, len(words))
        self.width = max(1, self.sizes.max(initial=0))
        letters = [word.encode("latin-1") for word in words]
        self.left = self.rows([word.ljust(self.width, b" ") for word in letters])
        self.right = self.rows([word[::-1].ljust(self.width, b" ") for word in letters])

    def rows(self, letters: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(letters), np.uint8).reshape(-1, self.width)

    def one_edit_apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether words of nearly equal length differ by exactly one inserted, deleted or replaced letter.

        They do if their common start and common end leave at most one letter of the longer word.
        """
        def common(rows: np.ndarray) -> np.ndarray:
            differ = rows[i] != rows[j]
            return np.where(differ.any(axis=1), differ.argmax(axis=1), self.width)

        longer = np.maximum(self.sizes[i], self.sizes[j])
        start = common(self.left)
        return (start < self.width) & (start + common(self.right) >= longer - 1)


def whole_lists(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by ``keys`` in batches that end with a list, and the end of each row's list."""
    rest = None
    for batch in chain(batches, [None]):
        last = batch is None
        batch = rest if last else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if batch is None or not len(batch):
            continue
        values = batch[keys].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1))), len(batch))
        whole = len(batch) if last else starts[-2]
        rest = batch.iloc[whole:]
        yield batch.iloc[:whole], np.repeat(starts[1:], np.diff(starts))[:whole]


def merge_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words of each list; report both directions of every pair one edit apart.

    Words of equal length that share a gram's place from the right share it from the left, and meet there.
    """
    for lists, ends in whole_lists(batches, ["key", "cell_a", "cell_b"]):
        words, n, letters = lists["word"].to_numpy(), lists["n"].to_numpy(), lists["letters"].to_numpy().view(np.uint64)
        spelt, from_right = Spellings(words), (lists["key"].to_numpy() & 1).astype(bool)
        apart, own = (lists["cell_a"] != lists["cell_b"]).to_numpy(), lists["own"].to_numpy()
        here, step = np.arange(len(words)), 1
        found = [(here[:0], here[:0])]
        while len(here := here[here + step < ends[here]]):
            other = here + step
            longer = np.abs(spelt.sizes[here] - spelt.sizes[other])
            close = ((longer < 2) & ~((longer == 0) & from_right[here]) & ~(apart[here] & (own[here] == own[other]))
                     & (np.bitwise_count(letters[here] ^ letters[other]) < 3))
            i, j = here[close], other[close]
            near = spelt.one_edit_apart(i, j)
            found.append((i[near], j[near]))
            step += 1
        i, j = map(np.concatenate, zip(*found))
        pairs = pd.DataFrame({"word": np.append(words[i], words[j]), "near": np.append(words[j], words[i]),
                              "near_n": np.append(n[j], n[i])})
        if len(pairs):
            yield pairs.drop_duplicates()


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """(word, near, near_n) for stored words one edit apart, in both directions; pairs may repeat.

    A word has one gram more than letters, so with no gram longer than the shortest word, an edit always leaves one.
    """
    longest = max(SHORTEST, min(LONGEST, least_letters))
    work = partial(index_words, frequent=frequent_grams(words, longest), longest=longest)
    index = stored(words.mapInPandas(work, INDEX), "gram-lists")
    cells = blocks(index, "key", "word", CELL_WORDS)
    keys = ["key", "cell_a", "cell_b"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge_lists, LINKS)


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for stored (word, form): follow forms to the last.

    Each round doubles the length of the path that is known.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = shipped_if_small(ahead.select(F.col("word").alias("via"), F.col("root").alias("further")))
        step = ahead.join(on, F.col("root") == F.col("via"), "left")
        longer = stored(step.select("word", F.coalesce("further", "root").alias("root"),
                                    F.col("further").isNotNull().alias("moved")), "spelling-roots")
        ahead = longer.select("word", "root")
        if not longer.where("moved").take(1):
            return ahead


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per frequent word: word, n, n_near, form, form_n and root.

    Two words are near if one inserted, deleted or replaced letter tells them apart.  A word's form is its
    most frequent near word (ties: the first by code point), if that has ``ratio`` times its occurrences or more;
    its root is the last word that forms lead to.  Null and empty texts have no words.  Repeated rows count as often as
    they occur.  An empty table gives an empty result.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    near = stored(near_words(words, least_letters).groupBy("word").agg(
        F.size(F.collect_set("near")).cast("long").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")), "near-words")
    best_n = -F.col("best.less")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(best_n >= ratio * F.col("n"), F.col("best.near")).alias("form"),
        F.when(best_n >= ratio * F.col("n"), best_n).alias("form_n")), "word-forms")
    roots = with_roots(found.where("form is not null").select("word", "form"))
    return found.join(shipped_if_small(roots), "word", "left").withColumn("root", F.coalesce("root", "word"))
