"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of word shingles are similar enough, and a
component is everything that links reach.  Minimum hashes of each set are cut into bands;
documents that share a band are candidates.  A candidate pair's signatures are compared batch
by batch, and the pair is dropped as soon as the posterior chance that it reaches the threshold
falls below a chosen miss probability.  Survivors are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, shipped_if_small, small_batches, stored
from fleetlens.llm.pairs import Joined, blocks, components

BANDS, BAND_ROWS, BATCH = 32, 5, 32
HASHES = BANDS * BAND_ROWS
MISS_CHANCE = 1e-6
CELL_ROWS = 1000
CELL_SHINGLES = 4_000_000
CHUNK = 20_000

SIGNATURES = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"
SETS = "doc_id long, shingles binary"


def _odd_factors(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


FACTORS, SHIFTS, PLACES = _odd_factors(HASHES, 1), _odd_factors(HASHES, 2), _odd_factors(64, 3)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``size`` words, A-Z taken as a-z.

    ``bytes.lower`` and ``bytes.split`` change and split on ASCII alone.  Fewer words count as one run.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if len(codes) < size:
        return np.array([xxhash.xxh3_64_intdigest(codes.tobytes())], np.uint64)
    last = len(codes) - size + 1
    runs = np.zeros(last, np.uint64)
    for k in range(size):
        runs = (runs ^ (codes[k:k + last] * PLACES[k])) * PLACES[k + 32]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minimum_hashes(found: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 2048):
        part = found[at:at + 2048]
        lowest = np.minimum(lowest, ((part ^ SHIFTS[:, None]) * FACTORS[:, None]).min(axis=1))
    return lowest


def signature_bytes(lowest: np.ndarray) -> bytes:
    """One byte of each minimum hash, mixed first: the leading bits of a minimum are nearly always 0."""
    return ((lowest ^ lowest >> np.uint64(29)) * PLACES[0] >> np.uint64(56)).astype(np.uint8).tobytes()


def sign(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(bytes(text), size)
            if not len(found):
                continue
            lowest = minimum_hashes(found)
            bands = [xxhash.xxh3_64_intdigest(b.tobytes(), i) - 2**63
                     for i, b in enumerate(lowest.reshape(BANDS, BAND_ROWS))]
            rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bands,
                         signature_bytes(lowest)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "signature"])


def full_sets(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "shingles": [shingle_set(bytes(t), size).tobytes() for t in batch["text"]]})


def least_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """After so many compared hashes, the matches below which a pair is dropped.

    With a flat prior, the chance that similarity is at least t after m matches in n
    is the chance of at most m successes in n + 1 draws of chance t.
    """
    t, bounds = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss and m < n:
            m += 1
            chance += math.comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        bounds.append((n, m))
    return bounds


def link_cell(cell: pd.DataFrame, percent: int, miss: float) -> pd.DataFrame:
    """Links that connect the cell's similar documents; pairs already connected are not compared."""
    cell = cell.sort_values("doc_id", ignore_index=True)
    ids, own = cell["doc_id"].to_numpy(), cell["own"].to_numpy()
    across = cell["cell_a"].iat[0] != cell["cell_b"].iat[0]
    bands = np.array(cell["bands"].tolist(), np.int64)
    signatures = np.frombuffer(b"".join(cell["signature"]), np.uint8).reshape(len(cell), HASHES)
    sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
    sizes = np.array([len(s) for s in sets])
    joined, links, bounds = Joined(len(cell)), [], least_matches(percent, miss)
    for i in range(len(cell) - 1):
        rest = np.arange(i + 1, len(cell))
        fits = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        near = rest[fits & (own[rest] != own[i] if across else True)]
        near = near[(bands[near] == bands[i]).any(axis=1)]
        matches = np.zeros(len(near), int)
        for n, least in bounds:
            matches = matches + (signatures[near, n - BATCH:n] == signatures[i, n - BATCH:n]).sum(axis=1)
            near, matches = near[matches >= least], matches[matches >= least]
        for j in near[np.argsort(-matches, kind="stable")]:
            if joined.root(i) != joined.root(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    joined.join(i, j)
                    links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _per_text(docs: DataFrame, work: Callable, size: int, schema: str) -> DataFrame:
    texts = packed(docs).select(field("doc_id").cast("long").alias("doc_id"),
                                F.coalesce(field("text"), F.lit("")).cast("binary").alias("text"))
    return texts.where("doc_id is not null").mapInPandas(partial(work, size=size), schema)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    miss: float = MISS_CHANCE) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable) and kept.

    Blank and null texts have no shingles and link with nothing.  Repeated rows of one id
    come out as often as they occur.  Rows without an id are left out.
    """
    with small_batches(docs.sparkSession):
        signed = stored(_per_text(docs, sign, shingle_words, SIGNATURES), "signatures")
    # Equal sets are linked by their first document; only that one is compared further.
    firsts = stored(signed.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    distinct = signed.join(firsts, [signed["set_key"] == firsts["set_key"], signed["doc_id"] == firsts["first_id"]],
                           "left_semi").dropDuplicates(["doc_id"])
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    lowest = (banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
              .where("a <> last"))
    groups = stored(components(banded.join(lowest, "band").select("a", F.col("doc_id").alias("b"))), "candidates")
    near = shipped_if_small(groups)
    suspects = packed(docs).join(near, field("doc_id") == near["id"], "left_semi").select("row.*")
    sets = _per_text(suspects, full_sets, shingle_words, SETS).dropDuplicates(["doc_id"])
    with small_batches(docs.sparkSession):
        members = stored(distinct.join(near, distinct["doc_id"] == near["id"]).select(
            "doc_id", "component", "n_shingles", "bands", "signature").join(sets, "doc_id"), "candidate-sets")
    cells = blocks(members, "component", "doc_id", CELL_ROWS, "n_shingles", CELL_SHINGLES)

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        return link_cell(cell, percent, miss)

    links = cells.groupBy("component", "cell_a", "cell_b").applyInPandas(link, "a long, b long")
    linked = shipped_if_small(stored(components(links), "components"))
    first_of = firsts.join(linked, firsts["first_id"] == linked["id"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    texts = packed(docs).select(field("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    blank = texts.join(signed.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (signed.join(first_of, "set_key").select("doc_id", "n_shingles", "component_id").union(blank)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id, with its own columns."""
    gone = stored(near_duplicates(docs, shingle_words, percent).where("not kept")
                  .select(F.col("doc_id").alias("gone_id")), "near-duplicates")
    return packed(docs).join(shipped_if_small(gone), field("doc_id") == F.col("gone_id"), "left_anti").select("row.*")
