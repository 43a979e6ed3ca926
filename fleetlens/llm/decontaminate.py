"""Removal of documents that hold benchmark items.

Items are short and documents long, so their Jaccard similarity says little; what
counts is containment, the share of an item's five-word shingles found in the
document.  The smallest hashes of an item's shingles are a uniform sample of
them, so each lies in a document with a chance equal to the containment.  Items are
partitioned by size, and each size class keeps as many minimum hashes as it needs to
meet the containment threshold in every case, or with a miss chance below one in a
billion.  Documents that hold any of these hashes are checked exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import bound, field, packed, runs, shipped_if_small, stored, words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_CHANCE = 1e-9


def shingle_set(sizes: list[int]) -> Column:
    """The distinct hashes of a text's runs of so many words, case ignored."""
    return F.array_distinct(bound(words(F.lower(field("text"))), lambda tokens: F.concat(
        *[runs(tokens, size) for size in sizes])))


def short_sizes(items: DataFrame) -> list[int]:
    """The lengths below ``SHINGLE_WORDS`` that items have; such an item is one run of its own length."""
    sizes = packed(items).select(F.size(words(field("text"))).alias("size")).where(f"size between 1 and {SHINGLE_WORDS - 1}")
    return [r["size"] for r in sizes.distinct().collect()]


def sketch_size(items: Column, containment: float, miss: float) -> Column:
    """Minimum hashes for an item of so many shingles.

    The size class is the next power of two.  More hashes than may be absent
    cannot all be absent; larger classes stop where the miss chance is small enough.
    """
    ceiling = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(items, F.lit(1)))))
    enough = math.ceil(math.log(miss) / math.log(1 - containment)) if containment < 1 else 1
    return F.least(F.floor(ceiling * (1 - containment)) + 1, F.lit(enough)).cast("int")


def find_items(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT,
               miss: float = MISS_CHANCE) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``containment`` of the item.

    An item under five words is looked for as a run of its own length.  Null and blank texts match
    nothing.  Repeated rows count once, rows without an id never.
    """
    sizes = [SHINGLE_WORDS, *short_sizes(items)]
    known = (packed(items).select(field("item_id").alias("item_id"), shingle_set([SHINGLE_WORDS]).alias("found")).where("item_id is not null and size(found) > 0")
             .withColumn("n_shingles", F.size("found")).distinct())
    known = stored(known, "benchmark-shingles")
    sketch = stored(known.select("item_id", F.explode(F.slice(
        F.sort_array("found"), F.lit(1), sketch_size(F.col("n_shingles"), containment, miss))).alias("shingle")),
        "benchmark-sketch")
    texts = packed(docs).select(field("doc_id").alias("doc_id"), shingle_set(sizes).alias("found")).where(
        "doc_id is not null")
    near = (texts.select("doc_id", F.explode_outer("found").alias("shingle"))
            .join(shipped_if_small(sketch), "shingle").select("doc_id", "item_id").distinct())
    near = stored(near, "benchmark-candidates")
    held = F.size(F.array_intersect(F.col("d.found"), F.col("i.found")))
    suspects = packed(docs).join(
        shipped_if_small(near.withColumnRenamed("doc_id", "near_id")), field("doc_id") == F.col("near_id"))
    suspects = suspects.select("near_id", "item_id", shingle_set(sizes).alias("found"))
    return (suspects.alias("d").join(shipped_if_small(known, 20_000).alias("i"), "item_id")
            .select(F.col("near_id").alias("doc_id"), "item_id", F.col("n_shingles").cast("long").alias("n_shingles"),
                    held.cast("long").alias("n_found"))
            .distinct().withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= containment))


def without_items(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaked = stored(find_items(docs, items, containment).select(F.col("doc_id").alias("leaked_id")).distinct(),
                    "leaked-documents")
    return (packed(docs).join(shipped_if_small(leaked), field("doc_id") == F.col("leaked_id"), "left_anti")
            .select("row.*"))
