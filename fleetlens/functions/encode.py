"""Encode rows as JSON message text and decode them back.

Times are written as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, with all six
fraction digits, so a trip through a topic loses no precision.  Null fields
are left out of the JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"}


def to_message(*cols: str | Column) -> Column:
    """One JSON object holding the given columns, as the ``value`` text."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value")


def encode_rows(df: DataFrame) -> DataFrame:
    """Each row as one JSON message in a ``value`` column."""
    return df.select(to_message(*df.columns))


def decode_rows(values: DataFrame, schema: T.StructType, value_col: str = "value") -> DataFrame:
    """Parse JSON messages written by :func:`encode_rows` against ``schema``.

    The parse runs inside a generator so it happens once per message, however
    many fields later steps reference.
    """
    return values.select(F.inline(F.array(F.from_json(F.col(value_col), schema, JSON_OPTIONS))))
