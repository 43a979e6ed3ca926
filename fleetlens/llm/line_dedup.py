"""Removal of repeated lines, exact or a few edits apart, across the whole corpus.

Two lines within ``edits`` edits of each other are found by segments: cut into one
segment more than there are edits, the shorter line must leave at least one segment untouched,
and that segment then stands in the longer line near its old place.  Segments and the few
possible substrings are hashed together with the length and the segment's number, so only lines that share
such a key are compared, with a banded bit-parallel edit distance.  In a short line a few edits can
change all that it says, so short lines repeat only where they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, shipped_if_small, stored
from fleetlens.llm.pairs import Joined, blocks, components, whole_cells

EDITS = 2
MIN_CHARS = 20  # shorter lines must be equal
CELL_ROWS = 500
SHIPPED_IDS = 1_000_000  # single hashes, up to so many of which are shipped to every executor
NO_CHARACTER = "\ud800"  # half a surrogate pair, which no text holds


def match_keys(line: Column, length: Column, edits: int) -> Column:
    """Keys under which a line is found, as an array of hashes.

    First come the line's own ``edits + 1`` segments, then the substrings that may be segments of a line shorter by
    up to ``edits``.  A segment with ``number`` segments before it moves by ``number`` places at most, counted
    from the left end, and by ``edits - number`` counted from the right end.
    """
    def key(less: int, number: int, move: int) -> Column:
        start, end = (F.call_function("div", (length - less) * k, F.lit(edits + 1)).cast("int")
                      for k in (number, number + 1))
        return F.xxhash64(length - less, F.lit(number), F.substring(line, start + (1 + move), end - start))

    own = [(0, number, 0) for number in range(edits + 1)]
    others = [(less, number, move) for less in range(edits + 1) for number in range(edits + 1)
              for move in range(max(-number, less - (edits - number)), min(number, less + edits - number) + 1)
              if less or move]
    return F.array(*[key(*place) for place in own + others])


def shared_start(a: str, b: str) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edits_within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits turn ``a`` into ``b``.

    Bit d of ``reach[e]`` says that e edits lead to the cell d - most columns right of the
    diagonal.  All cells of the band advance by one character of ``a`` at once.
    """
    if abs(len(a) - len(b)) > most:
        return False
    head = shared_start(a, b)
    a, b = a[head:][::-1], b[head:][::-1]
    tail = shared_start(a, b)
    a, b = a[tail:], b[tail:]
    band = (1 << 2 * most + 1) - 1
    reach = [((1 << e + 1) - 1) << most for e in range(most + 1)]
    padded = NO_CHARACTER * most + b + NO_CHARACTER * (len(a) + most)
    for i, char in enumerate(a):
        window = padded[i:i + 2 * most + 1]
        equal = sum(1 << d for d, other in enumerate(window) if other == char) if char in window else 0
        fresh = [reach[0] & equal]
        for e in range(1, most + 1):
            fresh.append((reach[e] & equal | reach[e - 1] | reach[e - 1] >> 1 | fresh[e - 1] << 1) & band)
        reach = fresh
        if not reach[most]:
            return False
    return bool(reach[most] >> len(b) - len(a) + most & 1)


def letter_counts(lines: list[str]) -> np.ndarray:
    """How often each line has characters of each of 32 kinds (code point modulo 32)."""
    points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32) % 32
    rows = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    counts = np.bincount(rows * 32 + points, minlength=len(lines) * 32).reshape(-1, 32)
    return np.minimum(counts, 2**14).astype(np.int16)


def link_lines(cell: pd.DataFrame, edits: int) -> list[tuple[int, int]]:
    """Links that connect the cell's similar lines; pairs already connected are not compared.

    One edit changes the letter counts by two at most, which rules out most other pairs at once.
    """
    ids, lines, own, segments = (cell[c].to_numpy() for c in ("line_id", "line", "own", "own_segment"))
    across = cell["cell_a"].iat[0] != cell["cell_b"].iat[0]
    letters = letter_counts(lines.tolist())
    joined, links = Joined(len(ids)), []
    for i in range(1, len(ids)):
        near = (segments[:i] | segments[i]) & (np.abs(letters[:i] - letters[i]).sum(axis=1) <= 2 * edits)
        if across:
            near &= own[:i] != own[i]
        for j in np.flatnonzero(near).tolist():
            if joined.root(i) != joined.root(j) and edits_within(lines[i], lines[j], edits):
                joined.join(i, j)
                links.append((ids[i], ids[j]))
    return links


def lines_of(docs: DataFrame) -> DataFrame:
    """All lines but blank ones, with their document and place.

    A line's id is a 64-bit hash of its text.
    """
    return (packed(docs).select(field("doc_id").alias("doc_id"), F.posexplode(F.split(field("text"), "\n"))
                                .alias("line_no", "line"))
            .where(F.col("doc_id").isNotNull() & F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .withColumns({"line_id": F.xxhash64("line"), "n_chars": F.length("line")}))


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line: doc_id, line_no, and the first line of its class (first_doc_id, first_line_no).

    A class is everything that chains of similar lines connect; its first line is the one
    with the smallest document id and place, and is the only one ``kept``.  Lines under ``min_chars``
    characters are similar only to equal ones.  Null texts have no lines, and blank lines are left out; rows that
    repeat a document id count as one document.
    """
    lines = lines_of(docs)
    long = lines.where(F.col("n_chars") >= min_chars)
    keyed = long.select("line_id", F.posexplode(match_keys(F.col("line"), F.col("n_chars"), edits)).alias(
        "place", "key")).select("line_id", "key", (F.col("place") <= edits).alias("own_segment"))
    shared = stored(keyed.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"),
                                             F.max("own_segment").alias("found"))
                    .where("found and low <> high").select("key"), "shared-segments")
    # A line has a dozen keys and can be long, so only ids meet the keys; the texts of the lines found follow once each.
    members = stored(keyed.join(shipped_if_small(shared, SHIPPED_IDS), "key").groupBy("key", "line_id").agg(
        F.max("own_segment").alias("own_segment")), "segment-members")
    found = stored(members.select("line_id").distinct(), "lines-found")
    texts = stored(long.select("line_id", "line").join(shipped_if_small(found, SHIPPED_IDS), "line_id", "left_semi")
                   .dropDuplicates(["line_id"]), "texts-found")

    cell = ["key", "cell_a", "cell_b"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_cells(batches, cell):
            if found := link_lines(rows, edits):
                yield pd.DataFrame(found, columns=["a", "b"])

    # Most cells have two or three lines, too few for a call of their own from Spark.
    links = (blocks(members, "key", "line_id", CELL_ROWS).join(texts, "line_id").repartition(*cell).sortWithinPartitions(*cell)
             .mapInPandas(link, "a long, b long"))
    linked = shipped_if_small(stored(components(links), "line-classes"))
    placed = lines.select("line_id", "doc_id", "line_no").join(linked, F.col("line_id") == linked["id"], "left")
    placed = stored(placed.select(F.coalesce("component", "line_id").alias("class_id"), "doc_id", "line_no"),
                    "placed-lines")
    firsts = placed.groupBy("class_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return placed.join(firsts, "class_id").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every repeated line taken out but the first; documents with nothing left are dropped.

    Other columns stay as they are, except that ``n_chars``, where present, is counted anew for changed texts.
    """
    gone = stored(repeated_lines(docs, edits, min_chars).where("not kept").groupBy(F.col("doc_id").alias("gone_id"))
                  .agg(F.collect_set("line_no").alias("gone")), "repeated-lines")
    left = F.when(F.col("gone").isNull(), field("text")).otherwise(F.array_join(F.filter(
        F.split(field("text"), "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n"))
    cleaned = (packed(docs).join(shipped_if_small(gone), field("doc_id") == F.col("gone_id"), "left")
               .select("row", "gone", left.alias("left"))
               .where("gone is null or trim(BOTH ' \n\t\r' FROM left) <> ''"))
    changed = {"text": F.col("left"), "n_chars": F.when(F.col("gone").isNull(), field("n_chars")).otherwise(
        F.length("left")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return cleaned.select(*[(changed[c] if c in changed else field(c)).alias(c) for c in docs.columns])
