"""Stored tables that are replaced whole by committing a new version.

A version is written beside the current one and counts from the moment its number is committed.  A run
that fails before leaves the current version as it was, and readers find a whole table at any
time.  Versions take turns in a few slots, so a slot's files are replaced when its turn comes again: a reader may take as
long as the next ``SLOTS - 2`` replacements.  One writer at a time may replace a table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import read_if_present

SLOTS = 4


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table at ``path`` with one current version."""

    path: str
    partition_by: tuple[str, ...] = ()

    def _slot(self, kind: str, version: int) -> str:
        return os.path.join(self.path, kind, f"slot={version % SLOTS}")

    def version(self, spark: SparkSession) -> int | None:
        """The number of the current version, or None before the first one."""
        # A commit replaces the oldest number, which a reader may just have listed.
        commits = read_if_present(spark, os.path.join(self.path, "commits"), "version long, slot int",
                                  ignoreMissingFiles=True)
        return None if commits is None else commits.agg({"version": "max"}).first()[0]

    def read(self, spark: SparkSession) -> DataFrame:
        current = self.version(spark)
        if current is None:
            raise LookupError(f"no version of {self.path} has been committed")
        return spark.read.parquet(self._slot("data", current))

    def _write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._slot("data", version))

    def replace(self, rows: DataFrame) -> int:
        """Store ``rows``, which may derive from the current version, as the new version."""
        spark = rows.sparkSession
        version = (self.version(spark) or 0) + 1
        self._write(rows, version)
        (spark.createDataFrame([(version,)], "version long").coalesce(1)
         .write.mode("overwrite").parquet(self._slot("commits", version)))
        return version

    def empty_earlier(self, spark: SparkSession) -> None:
        """Replace all versions but the current one by empty ones, so that no file keeps rows that are gone."""
        current = self.version(spark)
        nothing = self.read(spark).limit(0)
        for version in range(max(1, current - SLOTS + 1), current):
            self._write(nothing, version)
