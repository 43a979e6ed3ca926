"""Decode sensor message payloads into typed readings.

A payload is one JSON object with six fields.  Decoding is permissive: a field
keeps its value only when it has the right JSON type, and anything else makes
that field null without failing the row.

* ``car_id`` must be a JSON integer literal in the 64-bit range and ``speed``,
  ``rpm`` and ``gear`` JSON integer literals in the 32-bit range (``87.0``,
  ``"87"`` and ``"3,200"`` are all wrong);
* ``event_id`` and ``event_time`` must be JSON strings; ``event_time`` is either
  ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits, or
  ``yyyy-MM-ddTHH:mm:ss.fffZ``, both meaning UTC, on a real calendar date.

The payload is parsed once per message: ``from_json`` with a fixed schema skips
unknown fields (such as long diagnostic blobs) while tokenising, and the two
string fields are read as variants so their JSON type can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import READING_FIELDS

# Integer fields are typed in the parse schema: Spark's JSON reader accepts only
# integer tokens that fit the type and nulls the field otherwise.
PARSE_SCHEMA = ("event_id variant, event_time variant, car_id bigint, "
                "speed int, rpm int, gear int")

# Without these, Spark's reader also takes 'single quotes' and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted event-time spellings.
SPACE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def json_string(variant: Column) -> Column:
    """The text of a variant that holds a JSON string, else null."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"),
                  F.variant_get(variant, "$", "string"))


def parse_event_time(text: Column) -> Column:
    """Parse event-time text as a UTC instant, independent of the session zone."""
    return (F.when(text.rlike(SPACE_TIME_PATTERN),
                   F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                      F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")))
            .when(text.rlike(ISO_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))))


def ends_object(payload: Column) -> Column:
    """Whether nothing but white space follows the last closing brace."""
    return F.rtrim(payload, F.lit(" \t\r\n")).endswith("}")


def one_object(payload: Column) -> Column:
    """The payload if it can be one JSON object, else null.

    The parser stops at the end of the first object.  Text after it is ruled out beforehand, and a payload with an earlier
    closing brace, which few have, is checked whole, as the only entry of a list.
    """
    closes_once = F.instr(payload, "}") == F.length(F.rtrim(payload, F.lit(" \t\r\n")))
    return F.when(ends_object(payload) & (closes_once | F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()), payload)


def decode_payload_columns(df: DataFrame, payload: str = "payload",
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace the payload column by the six reading fields.

    ``keep`` lists the columns carried through unchanged (such as the topic
    position).  The parse runs inside a generator so the optimizer cannot copy
    it once per field reference.
    """
    parsed = df.select(*keep, F.inline(F.array(
        F.from_json(one_object(F.col(payload)), PARSE_SCHEMA, STRICT_JSON))))
    return parsed.select(
        *keep,
        json_string(F.col("event_id")).alias("event_id"),
        parse_event_time(json_string(F.col("event_time"))).alias("event_time"),
        "car_id", "speed", "rpm", "gear")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed readings with their topic position, one row per message."""
    return decode_payload_columns(
        messages, keep=("topic_partition", "topic_offset", "arrival_time"))


def any_field_null(prefix: str = "") -> Column:
    cond = None
    for name in READING_FIELDS:
        c = F.col(prefix + name).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def quarantine_reason(payload: Column) -> Column:
    """Why a message whose reading has a null field is unusable.

    ``null_payload``, then ``not_object`` (not one complete JSON object),
    then ``missing_field`` (a field absent or JSON null), else ``bad_type``
    (a field present with the wrong type or unparsable time text).
    Evaluate it only for rows that have a null field.
    """
    doc = F.try_parse_json(one_object(payload))
    missing = None
    for name in READING_FIELDS:
        field = F.try_variant_get(doc, f"$.{name}", "variant")
        c = field.isNull() | F.is_variant_null(field)
        missing = c if missing is None else (missing | c)
    return (F.when(payload.isNull(), F.lit("null_payload"))
            .when(doc.isNull() | ~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("not_object"))
            .when(missing, F.lit("missing_field"))
            .otherwise(F.lit("bad_type")))
