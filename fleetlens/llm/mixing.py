"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, up to a few times its own size.  A document's
expected number of copies follows from its source's target and from how varied its wording is.  The
whole part of that number is taken for certain.  For the rest, documents are ranked by random odds divided by
inclusion odds, and the first ones are taken until the source's target is full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import bound, field, packed, shipped_if_small, stored, words

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 17
# Variety of wording, in grades; a document of the lowest grade is taken half as often as one of the highest.
LOWEST_GRADE, HIGHEST_GRADE = 4, 8
BUCKET_DOCUMENTS = 1000


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """``row`` (the document), its source, size in words, grade of variety, and a random number from 0 to 1.

    The number depends on the seed and the document alone, so reruns agree.
    """
    figures = bound(words(field("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("size"), F.size(F.array_distinct(w)).alias("distinct")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), field("doc_id"), field("text")), 11)
    return (packed(docs).select("row", field("source").alias("source"), figures.alias("figures"),
                                ((draw + 0.5) / 2.0**53).alias("draw"))
            .select("row", "source", F.col("figures.size").alias("size"), "draw",
                    F.least(F.lit(HIGHEST_GRADE), F.greatest(F.lit(LOWEST_GRADE), F.coalesce(F.round(
                        F.try_divide("figures.distinct", F.sqrt("figures.size"))).cast("int"), F.lit(0)))).alias("grade")))


def ordered_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn.

    Sources are ranked within ranges of names; a range's ranks start after those of the ranges before it.
    """
    name = F.col("source").asc_nulls_last()
    dealt = stored(sources.repartitionByRange(name).withColumn("part", F.spark_partition_id()), "mix-sources")
    # One row per partition.
    earlier = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(name))
    place = F.pmod(F.col("earlier") + F.col("inside") - 1, F.lit(len(weights)))
    return (dealt.withColumn("inside", inside).join(F.broadcast(earlier), "part")
            .select("source", "source_size", "documents",
                    F.get(F.array(*map(F.lit, weights)), place.cast("int")).alias("weight")))


def targets(sources: DataFrame, most: int) -> DataFrame:
    """Add each source's ``target``: its share by weight, stopped at ``most`` times its size.

    What stopped sources leave is shared again by weight.  All open sources get the same number of words per unit of
    weight, so the state of this search is one number.
    """
    limit, rate = most * F.col("source_size"), 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while total:
        stopped = F.col("weight") * F.lit(rate) > limit
        full, still_open = sources.agg(F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, F.col("weight")))).first()
        after = (total - (full or 0)) / still_open if still_open else rate
        if after <= rate:
            break
        rate = after
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(rate), limit.cast("double")))


def copy_rates(sizes: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add ``per_grade``, the expected copies per grade that fill the target, and ``rest``, the words left to chance.

    With the k highest grades at ``most`` copies, the others must fill what is left; the right k is the one
    that asks for the most copies.
    """
    falling = Window.partitionBy("source").orderBy(F.desc("grade"))
    steps = (sizes.withColumn("full", F.coalesce(F.sum("words").over(
                falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most)
             .withColumn("graded", F.sum(F.col("words") * F.col("grade")).over(
                 falling.rowsBetween(0, Window.unboundedFollowing)))
             .withColumnRenamed("source", "of").drop("documents"))
    rates = (sources.join(steps, F.col("source").eqNullSafe(F.col("of")))
             .groupBy("source", "source_size", "documents", "target").agg(
        F.coalesce(F.max(F.when(F.col("graded") > 0, (F.col("target") - F.col("full")) / F.col("graded"))),
                   F.lit(0.0)).alias("per_grade"),
        F.collect_list(F.struct("grade", "words")).alias("grades")))
    certain = F.aggregate("grades", F.lit(0).cast("long"), lambda total, g: total + g["words"] * F.floor(
        F.least(F.lit(float(most)), F.col("per_grade") * g["grade"])))
    return rates.withColumn("rest", F.round(F.col("target") - certain, 3)).drop("grades")


def in_order(documents: DataFrame, rates: DataFrame, most: int) -> DataFrame:
    """Add each document's ``certain`` copies, and its place and bucket in the source's order of chance.

    The order is that of random odds over inclusion odds, brought to the range from 0 to 1.  The sample ends near the
    middle of it, where a bucket holds about ``BUCKET_DOCUMENTS`` at most.
    """
    expected = F.least(F.lit(float(most)), F.col("per_grade") * F.col("grade"))
    chance = expected - F.floor(expected)
    ahead, behind = F.col("draw") * (1 - chance), (1 - F.col("draw")) * chance
    rates = shipped_if_small(rates.withColumnRenamed("source", "of"))
    return (documents.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("certain", F.floor(expected))
            .withColumn("place", F.when((chance > 0) & (F.col("size") > 0), ahead / (ahead + behind)))
            .withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("documents") / BUCKET_DOCUMENTS))))


def sample_ends(ordered: DataFrame) -> DataFrame:
    """Per source, the bucket in which the sample fills up, and the places taken from that bucket.

    There, documents are taken in order as long as they fit, so a long one is passed over near the end.
    """
    before = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ordered.where("bucket is not null")
            .groupBy(F.col("source").alias("of"), "rest", "bucket")
            .agg(F.sum("size").alias("words"))
            .withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .where("earlier <= rest and earlier + words > rest")
            .select("of", F.col("bucket").alias("last_bucket"), (F.col("rest") - F.col("earlier")).alias("room")))
    inside = ordered.join(shipped_if_small(stored(ends, "mix-ends")),
                          F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last_bucket")))
    filled = inside.groupBy("of", "last_bucket", "room").agg(
        F.array_sort(F.collect_list(F.struct("place", "size"))).alias("found"))
    start = F.struct(F.col("room"), F.array().cast("array<double>").alias("taken"))
    return filled.select("of", "last_bucket", F.aggregate(
        "found", start,
        lambda state, d: F.when(d["size"] <= state["room"], F.struct(
            (state["room"] - d["size"]).alias("room"), F.array_append(state["taken"], d["place"]).alias("taken")))
        .otherwise(state),
        lambda state: state["taken"]).alias("last_taken"))


def with_copies(documents: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to stored rows of (source, size, grade, draw)."""
    sizes = stored(documents.groupBy("source", "grade").agg(F.sum("size").alias("words"), F.count("*").alias("documents")),
                   "mix-sizes")
    sources = stored(ordered_weights(sizes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum("documents").alias("documents")), weights), "mix-weights")
    rates = stored(copy_rates(sizes, targets(sources, most), most), "mix-rates")
    ordered = in_order(documents, rates, most)
    ends = shipped_if_small(stored(sample_ends(ordered), "mix-samples"))
    by_chance = (F.col("last_bucket").isNull() | (F.col("bucket") < F.col("last_bucket"))
                 | ((F.col("bucket") == F.col("last_bucket")) & F.array_contains("last_taken", F.col("place"))))
    return ordered.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "copies", F.col("certain") + F.when(F.col("place").isNotNull() & by_chance, 1).otherwise(0))


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
            seed: int = SEED) -> DataFrame:
    """Per document: doc_id, source, size (words), source_size, target (of its source) and copies.

    Null and blank texts have size 0.  Documents without a source form one source of their own.  Rows
    that repeat an id and its text are taken alike.  An empty table gives an empty result.
    """
    slim = measured(docs, seed).withColumn("doc_id", field("doc_id")).drop("row")
    return with_copies(stored(slim, "mix-documents"), weights, most).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
          seed: int = SEED) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mixture takes it.

    The rows are stored once with their figures.
    """
    return (with_copies(stored(measured(docs, seed), "mix-rows"), weights, most).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))
