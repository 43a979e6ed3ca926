"""Read the stored fleet tables.

Tables live as Parquet datasets named ``<name>.parquet`` inside one data
folder.  Reads take their schema from the files; the scan prunes columns and
receives pushed filters, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread_few_files(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a scan of fewer files than the default parallelism over all cores.

    A Parquet row group is read by one task, so a table stored as a handful of
    files with one row group each would be decoded by a handful of tasks.
    When the scan has fewer files and no more splits than ``defaultParallelism``, the rows are
    dealt round-robin to that many partitions.  Spark cuts a large file into splits of
    ``spark.sql.files.maxPartitionBytes``, so large tables have more splits than cores
    however few their files are; they are left alone and pay no extra shuffle.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism)
    return df


def sensor_messages(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Raw sensor topic messages: position, arrival time and payload text."""
    use_utc(spark)
    df = read_table(spark, data_dir, "sensor_messages").select(
        *[f.name for f in schemas.SENSOR_MESSAGES.fields])
    return spread_few_files(df, spark) if spread else df


def cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars").select(*[f.name for f in schemas.CARS.fields])


def car_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_models").select(
        *[f.name for f in schemas.CAR_MODELS.fields])


def car_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_colors").select(
        *[f.name for f in schemas.CAR_COLORS.fields])


class FleetTables:
    """The four fleet tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        use_utc(spark)

    @property
    def messages(self) -> DataFrame:
        return sensor_messages(self.spark, self.data_dir)

    @property
    def cars(self) -> DataFrame:
        return cars(self.spark, self.data_dir)

    @property
    def next_cars(self) -> DataFrame:
        """The registry's next version of the fleet."""
        return read_table(self.spark, self.data_dir, "cars_next").select(*[f.name for f in schemas.CARS.fields])

    @property
    def models(self) -> DataFrame:
        return car_models(self.spark, self.data_dir)

    @property
    def colors(self) -> DataFrame:
        return car_colors(self.spark, self.data_dir)
