"""Build and store the literal fleet dimensions.

A dimension is written as a new version that replaces the earlier one whole, so
running a build twice leaves one copy.  Values are stored exactly as given:
no trimming, case change or Unicode normalisation.  A null field fails the
write (the check runs inside the write's own pass) rather than being stored,
and a failed write raises instead of being logged and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.sources.versioned import VersionedTable

# Default model rows of the literal model dimension: (model_id, car_brand, car_model).
DEFAULT_CAR_MODELS = [
    (1, "Mazda", "3"), (2, "Mazda", "6"), (3, "Toyota", "Corolla"), (4, "Hyundai", "i20"),
    (5, "Kia", "Sportage"), (6, "Kia", "Rio"), (7, "Kia", "Picanto"),
]

# Default colour rows of the literal colour dimension: (color_id, color_name).
DEFAULT_CAR_COLORS = [
    (1, "Black"), (2, "Red"), (3, "Gray"), (4, "White"), (5, "Green"), (6, "Blue"), (7, "Pink"),
]


def literal_table(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A typed table from literal rows (nullability is checked when stored)."""
    relaxed = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame(rows, relaxed)


def reject_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fail the job that evaluates ``df`` if any of ``columns`` is null."""
    cols = columns or df.columns
    return df.select(*[
        (F.coalesce(F.col(c), F.raise_error(F.lit(f"null value in required column {c}")))
         .cast(df.schema[c].dataType).alias(c)) if c in cols else F.col(c)
        for c in df.columns])


def store_dimension(df: DataFrame, path: str, required: list[str] | None = None) -> None:
    """Store ``df`` as the new version of the dimension at ``path``.

    A null or a failing source leaves the previous version current.
    """
    VersionedTable(path).replace(reject_nulls(df, required))


def read_dimension(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return VersionedTable(path).read(spark).select(*[f.name for f in schema.fields])


def build_dimension(spark: SparkSession, rows_or_df, schema: T.StructType, path: str) -> DataFrame:
    """Store a dimension from literal rows (or a DataFrame) and read it back."""
    df = rows_or_df if isinstance(rows_or_df, DataFrame) else literal_table(spark, rows_or_df, schema)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    store_dimension(df, path, [f.name for f in schema.fields])
    return read_dimension(spark, path, schema)


def build_car_models(spark: SparkSession, path: str, rows=None) -> DataFrame:
    return build_dimension(spark, DEFAULT_CAR_MODELS if rows is None else rows,
                           schemas.CAR_MODELS, path)


def build_car_colors(spark: SparkSession, path: str, rows=None) -> DataFrame:
    return build_dimension(spark, DEFAULT_CAR_COLORS if rows is None else rows,
                           schemas.CAR_COLORS, path)
