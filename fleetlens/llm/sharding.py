"""Shards of limited size by extendible hashing.

A document's hash decides its shard.  The directory is indexed by the first bits of the hash; a bucket over
the byte limit splits on one more bit, others stay whole, until every shard fits.  New
documents go to the same shards unless those overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, shipped_if_small, stored

SHARD_BYTES = 8 * 1024 * 1024
SPARE_BITS = 5


def prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of ``hash`` as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, 0).otherwise(F.call_function(
        "shiftrightunsigned", F.col("hash"), (64 - depth).cast("int"))).cast("long")


def hashed(docs: DataFrame) -> DataFrame:
    """Packed rows with the hash of their id and their size: UTF-8 bytes of the text, null counting 0."""
    return packed(docs).select("row", F.xxhash64(field("doc_id")).alias("hash"),
                               F.coalesce(F.octet_length(field("text")), F.lit(0)).cast("long").alias("n_bytes"))


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Tables (cell, shard_id, depth) by the number of hash bits in ``cell``.

    One pass sums bytes per cell, a few bits finer than shards should need, and rolls the
    sums up to every shorter prefix.  A cell's bucket is the shortest prefix that fits.  Only cells
    that are still too large go through another pass with more bits.  Rows of one id share all
    bits and stay together even over the limit.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    low, high, tables, left = 0, max(1, math.ceil(math.log2(max(1, total / limit))) + SPARE_BITS), [], sizes
    while True:
        cells = left.groupBy(prefix(high).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        cells = stored(cells, "shard-cells")
        depths = F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")
        up = F.call_function("shiftrightunsigned", F.col("cell"), (high - F.col("depth")).cast("int"))
        levels = cells.select("*", depths).withColumn("bits", up)
        fitting = levels.groupBy("depth", "bits").agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("first").alias("first"), F.max("last").alias("last")
        ).where((F.col("n_bytes") <= limit) | (F.col("first") == F.col("last"))).select("depth", "bits")
        buckets = levels.select("cell", "depth", "bits").join(fitting, ["depth", "bits"]).groupBy("cell").agg(
            F.min(F.struct("depth", "bits")).alias("b"))
        name = F.when(F.col("b.depth") == 0, "").otherwise(F.lpad(F.bin("b.bits"), F.col("b.depth"), F.lit("0")))
        found = stored(buckets.select("cell", name.alias("shard_id"), F.col("b.depth").alias("depth")), "shards")
        tables.append((high, found))
        if high == 63 or cells.count() == found.count():
            return tables
        left = left.withColumn("cell", prefix(high)).join(
            shipped_if_small(cells.join(found, "cell", "left_anti").select("cell")), "cell").drop("cell")
        low, high = high + 1, min(63, high + 8)


def sharded(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The packed rows with ``shard_id`` (the shard's hash bits), ``depth`` and ``n_bytes``.

    Null ids share one hash.  A text over the limit has a shard of its own.  An empty table gives an empty result.
    """
    rows = hashed(docs)
    tables = directory(stored(rows.select("hash", "n_bytes"), "document-sizes"), limit)
    names, depths = [], []
    for bits, table in tables:
        table = table.select(F.col("cell").alias(f"cell{bits}"), F.col("shard_id").alias(f"shard{bits}"),
                             F.col("depth").alias(f"depth{bits}"))
        rows = rows.join(shipped_if_small(table), prefix(bits) == F.col(f"cell{bits}"), "left")
        names.append(F.col(f"shard{bits}"))
        depths.append(F.col(f"depth{bits}"))
    return rows.select("row", "n_bytes", F.coalesce(*names).alias("shard_id"), F.coalesce(*depths).alias("depth"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder ``shard=<bits>`` with one file per shard."""
    rows = sharded(docs, limit)
    names = [c for c in docs.columns if c.lower() != "shard"]
    (rows.repartition("shard_id").select(*[field(c).alias(c) for c in names],
                                         F.concat(F.lit("b"), "shard_id").alias("shard"))
     .write.partitionBy("shard").parquet(path))


def shard_report(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """One row per document: its shard, the shard's depth in the directory, and the text's bytes."""
    return sharded(docs, limit).select(field("doc_id").alias("doc_id"), "shard_id", "depth", "n_bytes")
