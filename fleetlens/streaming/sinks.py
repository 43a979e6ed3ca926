"""Result sinks for streaming summaries.

A result is small (one row per window or car), so each micro-batch replaces it by a new version: readers find a whole
table while a batch is written.  A replayed batch gives the same rows again, so it changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens.sources.versioned import VersionedTable


@dataclass(frozen=True)
class ResultTable:
    """A result table fed by a streaming query.

    ``complete`` output replaces the table by the whole result.  ``update`` and ``append`` output replaces or
    adds the rows of the batch's keys.
    """

    path: str
    key: tuple[str, ...] = ("window_start",)

    def writer(self, stream: DataFrame, mode: str, checkpoint: str) -> DataStreamWriter:
        table = VersionedTable(self.path)

        def write(batch: DataFrame, batch_id: int) -> None:
            if mode != "complete" and table.version(batch.sparkSession) is not None:
                batch = merged(table.read(batch.sparkSession), batch, self.key)
            table.replace(batch)

        return (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(write))

    def read(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(self.path).read(spark)


def merged(stored: DataFrame, changed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``stored`` with the rows of ``changed`` in place of its own rows of the same keys."""
    rows = stored.select(F.lit(0).alias("turn"), F.struct("*").alias("row")).union(
        changed.select(*stored.columns).select(F.lit(1), F.struct("*")))
    latest = rows.groupBy(*[F.col(f"row.{k}").alias(k) for k in key]).agg(F.max_by("row", "turn").alias("row"))
    return latest.select("row.*")


def console_writer(stream: DataFrame, mode: str, checkpoint: str | None = None) -> DataStreamWriter:
    """Print the whole result, untruncated, on every trigger."""
    w = (stream.writeStream.outputMode(mode).format("console")
         .option("truncate", False).option("numRows", 2**31 - 1))
    return w.option("checkpointLocation", checkpoint) if checkpoint else w
