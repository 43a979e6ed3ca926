"""Versioned fleet dimensions for running streams.

The versions written so far are recorded in a small ``_versions`` table next
to them, so the latest one can be found on any file system.

A running stream-static join lists its static files when the query starts,
and overwriting them underneath it fails the query.  So a new fleet is
written as a new version folder, ``v=<n>/{cars,car_models,car_colors}``,
and the enrichment stage is restarted from its checkpoint on that version:
readings processed after the restart use the new fleet, earlier ones keep
the old.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.session import read_if_present
from fleetlens.streaming.stages import FleetDimensions

VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:06d}")


def versions(spark: SparkSession, root: str) -> list[int]:
    stored = read_if_present(spark, os.path.join(root, "_versions"), VERSION_SCHEMA)
    return [] if stored is None else sorted(r["version"] for r in stored.collect())


def publish_fleet_version(spark: SparkSession, root: str, cars: DataFrame, models: DataFrame,
                          colors: DataFrame) -> int:
    """Write the three dimensions as the next version and return its number.

    The version is recorded only after all three tables are written.
    """
    version = (versions(spark, root) or [0])[-1] + 1
    path = version_path(root, version)
    for name, df in (("cars", cars), ("car_models", models), ("car_colors", colors)):
        df.write.mode("errorifexists").parquet(os.path.join(path, name))
    spark.createDataFrame([(version,)], VERSION_SCHEMA).write.mode("append").parquet(
        os.path.join(root, "_versions"))
    return version


def load_fleet_version(spark: SparkSession, root: str, version: int | None = None) -> FleetDimensions:
    """The dimensions of ``version`` (default: the latest)."""
    version = version or versions(spark, root)[-1]
    path = version_path(root, version)

    def read(name, schema):
        return spark.read.parquet(os.path.join(path, name)).select(*[f.name for f in schema.fields])

    return FleetDimensions(read("cars", schemas.CARS), read("car_models", schemas.CAR_MODELS),
                           read("car_colors", schemas.CAR_COLORS))
