"""Tool calls of conversations, linked to their results and put in order.

Calls and results meet by identifier.  A call whose arguments mention the
result of another, as ``${identifier}``, comes after it.  Arguments are checked
against the tools' parameters, and every call becomes one line of canonical
JSON: keys in order, no spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.storage import save

REFERENCE = r"\$\{([^}]+)\}"

# The types of parsed JSON values that each declared parameter type accepts.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}


def steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, step and circular of calls that their turns alone don't put in order.

    Most conversations only use results from before: their turns are in order
    as they are, however long their chains.  In the others, ``step`` is the length
    of the longest chain of calls before this one; ``circular`` calls wait for
    themselves, directly or through others, or for calls that do.
    """
    found = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1)))
    needs = calls.select("conv_id", "call_id", "turn", found.alias("need"))
    known = calls.groupBy("conv_id", F.col("call_id").alias("need")).agg(F.max("turn").alias("needed_turn"))
    links = save(needs.join(known, ["conv_id", "need"]), "call-links")
    in_order = F.coalesce(F.col("needed_turn") < F.col("turn"), F.lit(False))
    tangled = links.filter(~in_order).select("conv_id").distinct()
    waiting = save(
        links.join(tangled, "conv_id", "left_semi").select("conv_id", "call_id", "need").distinct(), "waiting-calls"
    )
    left, rounds = waiting.count(), []
    # Each round lets go of the links to calls that no longer wait, so a call
    # stays for as many rounds as its longest chain has calls.
    while left:
        rounds.append(waiting.select("conv_id", "call_id", F.lit(False).alias("circular")).distinct())
        still = waiting.select("conv_id", F.col("call_id").alias("need"))
        waiting = save(waiting.join(still, ["conv_id", "need"], "left_semi"), "waiting-calls")
        before, left = left, waiting.count()
        if left == before:
            rounds.append(waiting.select("conv_id", "call_id", F.lit(True).alias("circular")).distinct())
            break
    if not rounds:
        rounds = [waiting.select("conv_id", "call_id", F.lit(False).alias("circular"))]
    return reduce(DataFrame.union, rounds).groupBy("conv_id", "call_id").agg(
        F.count_if(~F.col("circular")).alias("step"), F.max("circular").alias("circular")
    )


def argument_errors(given: Column, parameters: Column) -> Column:
    """What is wrong with the arguments (map of parsed values), parameter by parameter."""

    def check(p: Column) -> Column:
        kind = F.schema_of_variant(given[p["name"]])
        missing = F.coalesce(kind, F.lit("VOID")) == "VOID"
        fits = reduce(
            lambda rest, t: F.when(p["type"] == t, kind.rlike(f"^({TYPES[t]})$")).otherwise(rest), TYPES, F.lit(True)
        )
        return (
            F.when(missing & p["required"], F.concat(F.lit("missing "), p["name"]))
            .when(~missing & ~fits, F.concat(p["name"], F.lit(" is no "), p["type"]))
        )

    unknown = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))
    return F.concat(
        F.filter(F.transform(parameters, check), lambda e: e.isNotNull()),
        F.transform(F.array_sort(unknown), lambda name: F.concat(F.lit("unknown "), name)),
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, turn, call_id, step, errors, message.

    calls: conv_id, turn, call_id, name, arguments (JSON text).
    results: conv_id, turn, call_id, content.
    tools: name, parameters (array of name, type, required), each tool once.

    A conversation in order of step, then turn, has every call after those it
    needs.  The first result of an identifier counts; calls that repeat an
    identifier share it.  Calls without an identifier have no result.  Unknown
    tools, missing results and arguments that are no JSON object are errors;
    results that no call asked for are left out.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments")
    first = results.groupBy("conv_id", "call_id").agg(F.min_by("content", F.struct("turn", "content")).alias("result"))
    # Parsing to a variant orders the keys of all objects.
    parsed = calls.withColumn("parsed", F.try_parse_json("arguments")).withColumn(
        "given", F.try_variant_get("parsed", "$", "map<string,variant>")
    )
    linked = (
        parsed.join(first.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
        .join(steps(calls), ["conv_id", "call_id"], "left")
        .join(tools.select("name", "parameters"), "name", "left")
    )
    problems = F.array(
        F.when(F.col("parameters").isNull(), F.lit("unknown tool")),
        F.when(F.col("given").isNull(), F.lit("arguments are no object")),
        F.when(F.col("result").isNull(), F.lit("no result")),
        F.when(F.col("circular"), F.lit("circular reference")),
    )
    errors = F.concat(
        F.filter(problems, lambda e: e.isNotNull()),
        F.coalesce(argument_errors(F.col("given"), F.col("parameters")), F.array().cast("array<string>")),
    )
    message = F.to_json(
        F.struct(
            F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("result")
        ),
        {"ignoreNullFields": "false"},
    )
    return linked.select(
        "conv_id", "turn", "call_id", F.coalesce("step", F.lit(0)).alias("step"), errors.alias("errors"),
        message.alias("message"),
    )
