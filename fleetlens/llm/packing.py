"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest; nothing else
is cut.  Which pieces share a sequence is planned by best fit on the histogram of
piece lengths, not on the pieces: the plan has a few thousand steps however many documents
there are.  It hands out ranges of slots per length, and the k-th piece of a length takes the k-th slot.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from fleetlens.llm.common import field, packed, small_batches, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
RANK_BUCKETS = 64
KNOWN_WORDS, KNOWN_PIECES = 400_000, 600_000

# Bytes that are no visible Latin-1 letter are written as the letters from 256 on, in order.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
# Lower-case words of Latin letters, digits and symbols, but for "<", with which special tokens start.
PLAIN = re.compile("[!-;=-~\u00a1-\u024f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]+").fullmatch
# The tokenizer's own pieces of such words: endings, runs of letters, single digits, runs of symbols.
LETTER, DIGIT = "a-zA-Z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PIECES_OF_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^{LETTER}{DIGIT}]+").findall

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
SLOTS = "length long, first_rank long, next_rank long, first_sequence long, offset long"


class PieceIds(dict):
    """Token ids of the tokenizer's pieces, as little-endian 32-bit bytes, looked up once each."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        # The model reads bytes written as letters.
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self[piece] = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        return ids


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The vocabulary never joins text across white space, so a text's ids are its
    words' ids in a row.  Inside a word it never joins letters, digits and symbols, so a new word's ids are those of its
    pieces, most of which are known.  Words with other than ``PLAIN`` characters are left to the tokenizer as they are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = PieceIds(self.tokenizer.model)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        lower = text.lower()
        if PLAIN(lower):
            ids = b"".join(map(self.pieces.__getitem__, PIECES_OF_WORD(lower)))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def of(self, text: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, text))

    def forget(self) -> None:
        """Keep the memory bounded; what is forgotten is found again."""
        for known, most in ((self, KNOWN_WORDS), (self.pieces, KNOWN_PIECES)):
            if len(known) > most:
                known.clear()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return WordIds(path)


def cut_pieces(batches: Iterator[pd.DataFrame], path: str, tokens: int, keep_ids: bool) -> Iterator[pd.DataFrame]:
    ids_of, end = word_ids(path), END_ID.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            texts = [bytes(t).split() for t in part["text"]]
            ids_of.forget()
            rows = []
            for doc_id, text in zip(part["doc_id"], texts):
                ids = ids_of.of(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                    cut = ids[start:start + 4 * tokens]
                    rows.append((doc_id, piece, start // 4, len(cut) // 4, zlib.crc32(cut), cut if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def tokenised(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document; null text is empty and gives the end id alone.

    ``ids`` holds the token ids as little-endian 32-bit integers when ``keep_ids`` is set, else null.
    """
    texts = packed(docs).select(field("doc_id").cast("long").alias("doc_id"),
                                F.coalesce(field("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(partial(cut_pieces, path=tokenizer, tokens=tokens, keep_ids=keep_ids), PIECES)


def plan_slots(histogram: dict[int, int], tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit over counts: rows of (length, first rank, next rank, first sequence, offset).

    Lengths are placed from long to short, each into the open sequences with the least room that still
    suffices.  Sequences with equal contents are handled as one range, so every length adds
    a handful of ranges at most.
    """
    room: dict[int, list[tuple[int, int]]] = {}   # free tokens -> ranges (first sequence, next sequence)
    sizes: list[int] = []                         # keys of room, ascending
    slots, opened = [], 0

    def add(free: int, first: int, after: int) -> None:
        if free and after > first:
            if free not in room:
                room[free] = []
                bisect.insort(sizes, free)
            room[free].append((first, after))

    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                need = -(-(count - rank) // (tokens // length))
                add(tokens, opened, opened + need)
                opened += need
                continue
            free = sizes[at]
            first, after = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            used = min(after - first, count - rank)
            slots.append((length, rank, rank + used, first, tokens - free))
            rank += used
            add(free, first + used, after)
            add(free - length, first, first + used)
    return slots


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without bringing one length into one task.

    Pieces are dealt over buckets; a bucket's numbers start after those of the buckets before it.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_BUCKETS)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "bucket").count()
              .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    # At most one row per length and bucket.
    return (dealt.withColumn("inside", inside).join(F.broadcast(starts), ["length", "bucket"])
            .withColumn("rank", F.col("earlier") + F.col("inside") - 1).drop("bucket", "earlier", "inside"))


def pack(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Every piece with the sequence that it goes to and its offset there.

    Repeated rows are packed as often as they occur.  An empty table gives an empty result.
    """
    with small_batches(docs.sparkSession):
        pieces = stored(tokenised(docs, tokenizer, tokens, keep_ids), "token-pieces")
    # One entry per length, so at most ``tokens`` rows reach the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(plan_slots(histogram, tokens), SLOTS)
    placed = ranked(pieces).alias("p").join(
        F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length"))
        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("next_rank")))
    return placed.select("doc_id", "piece", "start", "p.length", "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                         F.col("offset"), *(["ids"] if keep_ids else []))
