"""Tool calls of chat transcripts, linked to their results.

Calls and results are joined by identifier, ordered so that a call comes after
those it builds on, checked against the tools' schemas, and written as
canonical JSON: no white space, keys in order, numbers in one form. Built-in SQL
functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofold.session import checkpointed

# Type names of JSON schemas, by the start of Spark's name for a value's type.
JSON_TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"),
    "boolean": ("BOOLEAN",),
    "object": ("OBJECT",),
    "array": ("ARRAY",),
    "null": ("VOID",),
}


def steps(calls: DataFrame) -> DataFrame:
    """(call_id, step) of distinct calls (call_id, after): 0 for a call that
    builds on no other one, else one more than the step of the call it names
    in ``after``. Null for calls that wait for each other in a circle.

    Each round doubles the distance that every call looks back, so that a chain
    of n calls takes log2(n) joins."""
    ids = calls.select("call_id", "after")
    known = ids.select(F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = checkpointed(
        ids.join(known, "after", "left").select(
            "call_id",
            F.when(F.col("known"), F.col("after")).alias("back"),
            F.coalesce(F.col("known").cast("long"), F.lit(0)).alias("step"),
        )
    )
    for _ in range(math.ceil(math.log2(max(2, state.count()))) + 1):
        if state.where("back is not null").isEmpty():
            break
        further = state.select(
            F.col("call_id").alias("back"), F.col("back").alias("_back"), F.col("step").alias("_step")
        )
        waiting = state.where("back is not null").join(further, "back")
        state = checkpointed(
            state.where("back is null").union(
                waiting.select("call_id", F.col("_back").alias("back"), F.col("step") + F.col("_step"))
            )
        )
    return state.select("call_id", F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def argument_problems(arguments: Column, parameters: Column, required: Column) -> Column:
    """What is wrong with parsed ``arguments`` (a variant): an array of texts.
    ``parameters`` maps names to JSON schema types."""
    given = F.coalesce(arguments.try_cast("map<string,variant>"), F.expr("map()").cast("map<string,variant>"))
    fits = lambda value, wanted: F.exists(
        F.array(*[F.struct(F.lit(k).alias("name"), F.lit(start).alias("start")) for k, v in JSON_TYPES.items() for start in v]),
        lambda t: (t["name"] == wanted) & F.schema_of_variant(value).startswith(t["start"]),
    )
    missing = F.transform(
        F.filter(required, lambda name: ~F.map_contains_key(given, name)),
        lambda name: F.concat(F.lit("missing "), name),
    )
    unknown = F.transform(
        F.filter(F.map_keys(given), lambda name: ~F.map_contains_key(parameters, name)),
        lambda name: F.concat(F.lit("unknown "), name),
    )
    mistyped = F.transform(
        F.filter(
            F.map_entries(given),
            lambda e: F.map_contains_key(parameters, e["key"]) & ~fits(e["value"], F.element_at(parameters, e["key"])),
        ),
        lambda e: F.concat(F.lit("wrong type "), e["key"]),
    )
    whole = F.schema_of_variant(arguments).startswith("OBJECT")
    return F.when(F.coalesce(whole, F.lit(False)), F.array_sort(F.concat(missing, unknown, mistyped))).otherwise(
        F.array(F.lit("arguments are no JSON object"))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per identifier in ``calls`` (call_id, after, tool, arguments) or
    ``results`` (call_id, content).

    Returns call_id, tool, step (see ``steps``), problems (an array of texts,
    empty for a valid exchange) and record, the exchange as canonical JSON (arguments that are no JSON stay text).
    ``schemas`` has one row per tool (tool, parameters, required). Where an
    identifier repeats with different content, the least call and the least
    result stand, and ``problems`` says so. Rows with a null identifier are
    returned one by one, as calls or results without a partner."""

    def one_each(rows: DataFrame, columns: list[str], repeated: str) -> DataFrame:
        same = rows.select("call_id", F.struct(*columns).alias("row")).where("call_id is not null").distinct()
        return same.groupBy("call_id").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("n")).select(
            "call_id", "row.*", (F.col("n") > 1).alias(repeated)
        )

    call = one_each(calls, ["after", "tool", "arguments"], "call_repeats").withColumn("called", F.lit(True))
    result = one_each(results, ["content"], "result_repeats").withColumn("answered", F.lit(True))
    linked = call.join(result, "call_id", "full").join(steps(call), "call_id", "left")
    nameless = (
        calls.where("call_id is null")
        .select("call_id", "after", "tool", "arguments", F.lit(True).alias("called"))
        .unionByName(
            results.where("call_id is null").select("call_id", "content", F.lit(True).alias("answered")),
            allowMissingColumns=True,
        )
    )
    known = schemas.select("tool", "parameters", "required").dropDuplicates(["tool"]).withColumn("defined", F.lit(True))
    parsed = (
        linked.unionByName(nameless, allowMissingColumns=True)
        .join(known, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    is_set = lambda name: F.coalesce(F.col(name), F.lit(False))
    found = [
        (F.col("call_id").isNull(), "no identifier"),
        (~is_set("called"), "no call"),
        (~is_set("answered"), "no result"),
        (is_set("call_repeats"), "call repeats"),
        (is_set("result_repeats"), "result repeats"),
        (is_set("called") & F.col("call_id").isNotNull() & F.col("step").isNull(), "calls wait for each other"),
        (F.col("after").isNotNull() & (F.col("step") == 0), "builds on an unknown call"),
        (is_set("called") & ~is_set("defined"), "unknown tool"),
    ]
    general = F.array_compact(F.array(*[F.when(test, F.lit(text)) for test, text in found]))
    wrong = F.when(
        is_set("called") & is_set("defined"), argument_problems(F.col("parsed"), F.col("parameters"), F.col("required"))
    ).otherwise(F.array().cast("array<string>"))
    exchange = F.to_json(
        F.struct(
            F.col("parsed").alias("arguments"),
            F.col("call_id").alias("id"),
            F.when(F.col("parsed").isNull(), F.col("arguments")).alias("raw_arguments"),
            F.col("content").alias("result"),
            F.col("tool").alias("tool"),
        )
    )
    return parsed.select("call_id", "tool", "step", F.concat(general, wrong).alias("problems"), exchange.alias("record"))
