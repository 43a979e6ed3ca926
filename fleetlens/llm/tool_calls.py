"""Tool calls in chats: linked to their results, ordered, checked and written as canonical JSON.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``; an assistant's ``tool_calls`` is a JSON array
of objects with ``id``, ``name`` and ``arguments`` (an object), and a tool's answer names its call
in ``tool_call_id``.  An argument {"$result": "<call id>"} stands for another call's result, so that call comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import field, packed, shipped_if_small, stored

CALLS = "array<struct<id string, name string, arguments string>>"
PARAMETERS = ("struct<properties map<string, struct<type string, enum array<string>>>, required array<string>, "
              "additionalProperties string>")
REFERENCE = r'"\$result"\s*:\s*"([^"]*)"'

# JSON Schema type: the SQL types that its values have when parsed.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def calls_of(messages: DataFrame) -> DataFrame:
    """One row per tool call; calls without an id cannot be answered and have no result."""
    return (packed(messages).where(field("role") == "assistant").select(
        field("conv_id").alias("conv_id"), field("turn").alias("turn"),
        F.posexplode(F.from_json(field("tool_calls"), CALLS)).alias("place", "call"))
        .where("call is not null")
        .select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
                F.col("call.arguments").alias("arguments")))


def results_of(messages: DataFrame) -> DataFrame:
    """The first answer to each call; ``answers`` counts them all."""
    return (packed(messages).where((field("role") == "tool") & field("tool_call_id").isNotNull())
            .groupBy(field("conv_id").alias("conv_id"), field("tool_call_id").alias("call_id"))
            .agg(F.min(F.struct(field("turn").alias("turn"), field("text").alias("text"))).alias("result"),
                 F.count("*").alias("answers")))


def steps(calls: DataFrame) -> DataFrame:
    """The step of each referring call, (conv_id, call_id, step): one more than the latest call that it refers to.

    Each round settles the calls whose references are all settled, so rounds follow the longest chain, not
    the number of calls.  Calls in a cycle, or behind one, are never settled and get no step.
    """
    waits = stored(calls.select("conv_id", "call_id", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("needs")).distinct(), "call-references")
    plain = waits.select("conv_id", F.col("needs").alias("call_id")).distinct().join(
        waits.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
    settled, settled_count = plain.withColumn("step", F.lit(0)), -1
    while True:
        settled = stored(settled, "settled-calls")
        if settled.count() == settled_count:
            return settled.where("step > 0")
        settled_count = settled.count()
        known = settled.select("conv_id", F.col("call_id").alias("needs"), "step")
        ready = (waits.join(shipped_if_small(known), ["conv_id", "needs"], "left").groupBy("conv_id", "call_id")
                 .agg((F.max("step") + 1).alias("step"), F.count("step").alias("met"), F.count("*").alias("all"))
                 .where("met = all").select("conv_id", "call_id", "step"))
        settled = plain.withColumn("step", F.lit(0)).union(ready)


def problems(arguments: Column, known: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments under its tool's schema, as a sorted list; empty when nothing is.

    Further arguments are faults only where the schema rules them out.  Inside objects and arrays nothing is checked.
    """
    given = F.try_parse_json(arguments).try_cast("map<string, variant>")
    types = F.transform_values(given, lambda _, v: F.schema_of_variant(v))
    missing = F.transform(F.filter(F.coalesce(parameters["required"], F.array().cast("array<string>")),
                                   lambda k: ~F.map_contains_key(types, k)),
                          lambda k: F.concat(F.lit("missing "), k))
    allowed = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def wrong_type(entry: Column) -> Column:
        expected = allowed[parameters["properties"][entry["key"]]["type"]]
        return (expected.isNotNull() & ~F.rlike(entry["value"], F.concat(F.lit("^("), expected, F.lit(")$")))
                & ~entry["value"].startswith("OBJECT<`$result`") & ~entry["value"].startswith("OBJECT<$result"))

    entries = F.map_entries(types)
    closed = F.coalesce(parameters["additionalProperties"] == "false", F.lit(False))
    unknown = F.transform(F.filter(entries, lambda e: closed & ~F.coalesce(F.map_contains_key(
        parameters["properties"], e["key"]), F.lit(False))), lambda e: F.concat(F.lit("unknown "), e["key"]))
    texts = F.map_entries(F.transform_values(given, lambda _, v: v.try_cast("string")))
    unlisted = F.transform(F.filter(texts, lambda e: F.coalesce(
        ~F.array_contains(parameters["properties"][e["key"]]["enum"], e["value"]) & ~e["value"].startswith('{"$result"'),
        F.lit(False))), lambda e: F.concat(F.lit("value of "), e["key"]))
    wrong = F.transform(F.filter(entries, lambda e: F.coalesce(wrong_type(e), F.lit(False))),
                        lambda e: F.concat(F.lit("type of "), e["key"]))
    return (F.when(known.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.sort_array(F.concat(missing, unknown, wrong, unlisted))))


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, with its result, its place in the order, its faults and its JSON.

    ``tools`` has ``name`` and ``parameters``, a JSON Schema object.  Sorted by step, turn and place,
    every call follows the calls that it refers to; ``step`` is null in a cycle.  ``json`` has sorted keys
    and no spare white space; arguments that do not parse are kept there as a string.  Repeated calls
    stay separate rows; answers without a call are left out.
    """
    calls = calls_of(messages)
    schemas = packed(tools).groupBy(field("name").alias("tool")).agg(F.first(field("parameters")).alias("schema"))
    schemas = stored(schemas.select("tool", F.from_json("schema", PARAMETERS).alias("parameters")), "tool-schemas")
    found = (calls.join(results_of(messages), ["conv_id", "call_id"], "left")
             .join(shipped_if_small(steps(calls)), ["conv_id", "call_id"], "left")
             .join(shipped_if_small(schemas), F.col("name") == F.col("tool"), "left"))
    refers = F.coalesce(F.col("arguments").rlike(REFERENCE), F.lit(False))
    parsed = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.array("arguments")))
    quoted = {c: F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1) for c in ("call_id", "name", "result.text")}
    text = F.concat(F.lit('{"arguments":'), F.coalesce(parsed, F.lit("null")),
                    F.lit(',"id":'), quoted["call_id"], F.lit(',"name":'), quoted["name"],
                    F.lit(',"result":'), quoted["result.text"], F.lit("}"))
    return found.select("conv_id", "turn", "place", "call_id", "name",
                        F.when(refers, F.col("step")).otherwise(0).alias("step"),
                        F.col("result.turn").alias("result_turn"), F.coalesce("answers", F.lit(0)).alias("answers"),
                        problems(F.col("arguments"), F.col("tool"), F.col("parameters")).alias("problems"),
                        text.alias("json"))
