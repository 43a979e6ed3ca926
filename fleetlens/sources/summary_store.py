"""A stored window summary maintained by merging slices of new alerts.

Layout under the store's root:

* ``versions/v=<n>/`` - one complete summary per merge, as Parquet;
* ``ledger/merge=<n>/`` - one small record per merge: the slice, the version
  that it produced, and the last topic offset merged of each partition.
  Writing the record is the commit: a merge that stops before it leaves the
  previous version current, and rerunning it writes the same version again.

Merging adds counts and takes the greater of maxima, so a late alert simply
updates its older window.  Each version is read back from files, so no lineage
builds up across merges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import read_if_present

COUNT_COLUMNS = ("num_of_rows", "num_of_black", "num_of_white", "num_of_silver")
MAX_COLUMNS = ("maximum_speed", "maximum_gear", "maximum_rpm")
KEY = ("window_start", "window_end")

LEDGER_SCHEMA = T.StructType([T.StructField("slice", T.StringType()),
                              T.StructField("version", T.LongType()),
                              T.StructField("offsets", T.MapType(T.IntegerType(), T.LongType()))])


def merge_summaries(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two summaries window by window: counts add, maxima take the greater."""
    a, b = stored.alias("a"), update.alias("b")
    joined = a.join(b, list(KEY), "full_outer")
    return joined.select(
        *KEY,
        *[(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)
          for c in COUNT_COLUMNS],
        *[F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in MAX_COLUMNS])


class SummaryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._entries: list[tuple[str, int, dict[int, int]]] | None = None

    @property
    def _ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    def _version_path(self, version: int) -> str:
        return os.path.join(self.root, "versions", f"v={version:06d}")

    def ledger(self) -> list[tuple[str, int, dict[int, int]]]:
        """Merged slices, the versions they produced and the offsets they reached
        (one small row per merge), read once and then kept up to date by :meth:`merge`."""
        if self._entries is None:
            stored = read_if_present(self.spark, self._ledger, LEDGER_SCHEMA)
            rows = [] if stored is None else stored.collect()
            self._entries = sorted(((r["slice"], r["version"], r["offsets"] or {}) for r in rows),
                                   key=lambda r: r[1])
        return list(self._entries)

    def merged_offsets(self, slice_key: str) -> dict[int, int]:
        """The last merged offset of each topic partition in a slice; empty before its first merge."""
        reached: dict[int, int] = {}
        for key, _, offsets in self.ledger():
            if key == slice_key:
                reached.update(offsets)
        return reached

    def current_version(self) -> int:
        versions = [v for _, v, _ in self.ledger()]
        return max(versions) if versions else 0

    def current(self) -> DataFrame | None:
        v = self.current_version()
        return self.spark.read.parquet(self._version_path(v)) if v else None

    def merge(self, slice_key: str, update: DataFrame, offsets: dict[int, int]) -> None:
        """Merge the summary of a slice's new messages, which end at ``offsets``."""
        stored = self.current()
        merged = update if stored is None else merge_summaries(stored, update)
        version = self.current_version() + 1
        merged.write.mode("overwrite").parquet(self._version_path(version))
        record = self.spark.createDataFrame([(slice_key, version, offsets)], LEDGER_SCHEMA)
        record.write.mode("overwrite").parquet(os.path.join(self._ledger, f"merge={version:06d}"))
        self._entries = [*self.ledger(), (slice_key, version, offsets)]
