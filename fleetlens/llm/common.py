"""Helpers shared by the corpus operators: row packing, words, shingles, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir

# ASCII white space; a word is a run of anything else.
SPACE = r"[\x20\x09-\x0D]+"

# Rows up to which a stored side table is shipped to every executor.  Side
# tables hold ids and hashes, at most some 50 bytes a row.
BROADCAST_ROWS = 200_000

BATCH_BYTES = 4 << 20


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row``, so that working columns cannot clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def field(name: str) -> Column:
    """A column of the packed input row."""
    return F.col("row").getField(name)


def words(text: Column) -> Column:
    """The words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    The optimizer may copy a column's expression to each place that reads it, also into a loop over
    an array; a lambda variable stays one value.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def runs(tokens: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words, in order.

    Fewer words count as one run; no words give no runs.  ``tokens`` is read once
    per position and should be bound.
    """
    return (F.when(F.size(tokens) >= size, F.transform(
                F.sequence(F.lit(0), F.size(tokens) - size),
                lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)])))
            .when(F.size(tokens) > 0, F.array(F.xxhash64(tokens)))
            .otherwise(F.array().cast("array<bigint>")))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that every executor can read, also after
    executors were lost.  The shuffle files behind them are not needed any more and go at once.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a stored table when a count shows that it is small, else leave it to the join."""
    return F.broadcast(table) if table.count() <= most else table


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it ends, not when the session happens to collect garbage."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand texts to Python a few megabytes at a time: 10,000 long ones at once would fill a worker's memory."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
