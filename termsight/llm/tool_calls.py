"""Linking tool calls of conversations to their results, as SQL expressions only.

Calls and results meet by identifier, arguments are checked against the tools'
schemas, and every linked call becomes one line of canonical JSON. A call may
build on an earlier one; its depth is the length of that chain, so sorting by
depth puts every call after those that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.session import materialize

# Names that schemas use for types, and what a JSON value of each type is called by Spark.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def call_depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and depth: 0 for a call that needs no other, null in a cycle.

    Each pass doubles the length of the chains that are known, so a chain of n calls takes log2(n) passes.
    """
    known = calls.select("conv_id", "call_id").distinct()
    parents = known.select("conv_id", F.col("call_id").alias("next"), F.lit(True).alias("there"))
    steps = (
        calls.groupBy("conv_id", "call_id").agg(F.min("after_call_id").alias("next"))
        .join(parents, ["conv_id", "next"], "left")
        .select("conv_id", "call_id", F.when(F.col("there"), F.col("next")).alias("next"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth"))
    )
    steps = materialize(steps, "call-depths")
    open_calls = steps.where("next IS NOT NULL").count()
    longest, total = 1, steps.count()
    while open_calls and longest <= total:
        ahead = steps.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("after"), F.col("depth").alias("more"))
        steps = materialize(
            steps.join(ahead, ["conv_id", "next"], "left").select(
                "conv_id", "call_id", F.col("after").alias("next"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "call-depths",
        )
        open_calls = steps.where("next IS NOT NULL").count()
        longest *= 2
    return steps.select("conv_id", "call_id", F.when(F.col("next").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call or unmatched result, sorted so that each follows the calls it builds on.

    ``messages`` has conv_id, turn, role, call_id, after_call_id, tool, arguments
    (JSON) and text; roles other than ``call`` and ``result`` are left out.
    ``schemas`` has tool, parameter, type and required. ``status`` is linked,
    no_result, no_call or invalid; ``problems`` says what is wrong with the
    arguments: not_an_object, unknown_tool, or unknown:, missing: and type: with
    the parameter's name. ``message`` is canonical JSON (sorted keys, no spaces).
    Rows without conversation or call id can't be linked and are reported as
    they are; of repeated rows, the one with the earliest turn counts.
    """
    first = F.min(F.struct("turn", "after_call_id", "tool", "arguments", "text")).alias("m")
    tied = messages.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    loose = messages.where("conv_id IS NULL OR call_id IS NULL")
    calls = tied.where("role = 'call'").groupBy("conv_id", "call_id").agg(first).select("conv_id", "call_id", "m.*").drop("text")
    results = tied.where("role = 'result'").groupBy("conv_id", "call_id").agg(first).select(
        "conv_id", "call_id", F.col("m.turn").alias("result_turn"), F.coalesce("m.text", F.lit("")).alias("result")
    )
    linked = calls.withColumn("called", F.lit(True)).join(results, ["conv_id", "call_id"], "full_outer")
    linked = linked.join(call_depths(calls), ["conv_id", "call_id"], "left")
    odd = loose.where("role IN ('call', 'result')").select(
        "conv_id", "call_id", F.when(F.col("role") == "call", F.col("turn")).alias("turn"), "after_call_id", "tool", "arguments",
        F.when(F.col("role") == "call", True).alias("called"),
        F.when(F.col("role") == "result", F.col("turn")).alias("result_turn"),
        F.when(F.col("role") == "result", F.coalesce("text", F.lit(""))).alias("result"),
        F.lit(0).cast("long").alias("depth"),
    )
    tools = schemas.where("tool IS NOT NULL AND parameter IS NOT NULL").groupBy("tool").agg(
        F.collect_set(F.struct("parameter", "type", "required")).alias("parameters")
    )
    types = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in JSON_TYPES.items()) + ")"
    given = (
        linked.unionByName(odd).join(tools, "tool", "left")
        .withColumn("parsed", F.try_parse_json(F.coalesce("arguments", F.lit("{}"))))
        .withColumn("given", F.expr("IF(schema_of_variant(parsed) LIKE 'OBJECT%', from_json(to_json(parsed), 'map<string,variant>'), NULL)"))
    )
    problems = F.expr(f"""
        CASE WHEN called IS NULL THEN array()
             WHEN given IS NULL THEN array('not_an_object')
             WHEN parameters IS NULL THEN array('unknown_tool')
             ELSE array_sort(
                 transform(filter(map_keys(given), k -> NOT exists(parameters, p -> p.parameter = k)), k -> 'unknown:' || k)
                 || transform(filter(parameters, p -> p.required AND NOT map_contains_key(given, p.parameter)), p -> 'missing:' || p.parameter)
                 || transform(filter(parameters, p -> map_contains_key(given, p.parameter) AND NOT coalesce(
                        schema_of_variant(given[p.parameter]) RLIKE ('^(' || {types}[p.type] || ')$'), false)), p -> 'type:' || p.parameter))
        END""")
    checked = given.withColumn("problems", problems)
    status = (
        F.when(F.col("called").isNull(), "no_call").when(F.size("problems") > 0, "invalid")
        .when(F.col("result").isNull() | F.col("call_id").isNull(), "no_result").otherwise("linked")
    )
    # Keys stand in alphabetical order, as they do within parsed JSON.
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "result", "tool"))
    return checked.select(
        "conv_id", "depth", F.coalesce("turn", "result_turn").alias("turn"), "call_id", "tool", status.alias("status"), "problems",
        message.alias("message"),
    ).orderBy("conv_id", F.col("depth").asc_nulls_last(), "turn", "call_id")
