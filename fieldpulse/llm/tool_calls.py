"""Links tool calls of conversations to their results and writes both as chat messages.

Calls and results are joined by identifier. A call may name the call whose result it follows;
its level is its distance from the first call of that chain, so sorting a conversation by
level puts every call after those it depends on.
"""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.session import checkpoint_reliably

KEY = ["conv_id", "call_id"]
TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
    "null": type(None),
}


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per distinct call, and per distinct result that is not linked to a call.

    `calls` has `conv_id`, `call_id`, `after_id` (the call it follows, or null), `name` and `arguments`
    (JSON text). `results` has `conv_id`, `call_id` and `content`. `tools` gives the JSON schema of
    each tool's arguments; `type`, `enum`, `required`, `properties`, `additionalProperties` and
    `items` are checked.

    Returns the key, `level`, `call_message` and `result_message` as canonical JSON, and `problems`,
    an array of what is wrong with a call. Calls that name each other in a circle have no level. A
    call that follows an unknown one is a first call. Identical rows become one. Of different rows that
    share an identifier the smallest is linked and followed, each other one has a row of its own, and all
    are marked. Rows without an identifier are returned unlinked.
    Extra columns are ignored and empty tables give no rows.
    """
    calls = calls.select(*KEY, "after_id", "name", "arguments")
    results = results.select(*KEY, "content")
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    call = F.struct("after_id", "name", "arguments")
    asked = _numbered(calls.where(known), "calls", call).select(*KEY, call.alias("call"), "calls", F.col("nth").alias("nth_call"))
    given = _numbered(results.where(known), "results", F.col("content").asc_nulls_last())
    given = given.select(*(F.col(k).alias(f"given_{k}") for k in KEY), "content", "results", F.col("nth").alias("nth_result"))
    same = [F.col(k) == F.col(f"given_{k}") for k in KEY]
    linked = asked.join(given, [*same, F.col("nth_call") == F.lit(1), F.col("nth_result") == F.lit(1)], "full")
    linked = linked.withColumns({k: F.coalesce(k, f"given_{k}") for k in KEY}).drop(*(f"given_{k}" for k in KEY))
    above = call_levels(calls.where(known)).select(
        F.col("conv_id").alias("above_conv"), F.col("call_id").alias("above_call"), F.col("level").alias("above")
    )
    linked = linked.join(above, [F.col("conv_id") == F.col("above_conv"), F.col("call.after_id") == F.col("above_call")], "left")
    level = F.when(F.col("above_call").isNull(), 0).otherwise(F.col("above") + 1).cast("long")
    linked = linked.withColumn("level", F.when(F.col("calls").isNotNull(), level)).drop("above_conv", "above_call", "above")
    loose = calls.where(~known).select(*KEY, call.alias("call"), F.lit(1).alias("calls"))
    loose = loose.unionByName(
        results.where(~known).select(*KEY, "content", F.lit(1).alias("results")), allowMissingColumns=True
    )

    @F.pandas_udf("call_message string, problems array<string>")
    def written(call_ids: pd.Series, names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = [call_message(*row, tools) for row in zip(call_ids, names, arguments)]
        return pd.DataFrame(rows, columns=["call_message", "problems"])

    @F.pandas_udf("string")
    def answer(call_ids: pd.Series, contents: pd.Series) -> pd.Series:
        rows = zip(call_ids, contents)
        return pd.Series([canonical({"role": "tool", "tool_call_id": i, "content": text}) for i, text in rows], dtype=object)

    every = linked.unionByName(loose, allowMissingColumns=True)
    every = every.withColumn("written", written("call_id", "call.name", "call.arguments"))
    further = F.coalesce(F.greatest("nth_call", "nth_result") > 1, F.lit(False))
    found = {
        "no identifier": ~known,
        "no call": F.col("calls").isNull() & ~further,
        "no result": F.col("results").isNull() & ~further,
        "repeated identifier": (F.col("calls") > 1) | (F.col("results") > 1),
        "circular": known & F.col("calls").isNotNull() & F.col("level").isNull(),
    }
    problems = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in found.items())))
    return every.select(
        *KEY,
        "level",
        F.when(F.col("calls").isNotNull(), F.col("written.call_message")).alias("call_message"),
        F.when(F.col("results").isNotNull(), answer("call_id", "content")).alias("result_message"),
        F.when(F.col("calls").isNull(), problems).otherwise(F.concat(problems, "written.problems")).alias("problems"),
    )


def _numbered(rows: DataFrame, total: str, order: Column) -> DataFrame:
    """Distinct rows, with their place `nth` among those of their identifier and the `total` of all its rows."""
    same = Window.partitionBy(*KEY)
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return counted.select(*rows.columns, F.row_number().over(same.orderBy(order)).alias("nth"), F.sum("copies").over(same).alias(total))


def call_levels(calls: DataFrame) -> DataFrame:
    """`level` of each call: how many calls come before it in its chain; null in a circle.

    Every step doubles the distance that each call looks back, so a chain of a million calls takes
    twenty steps. If a step finishes no call, the rest are circles.
    """
    ids = checkpoint_reliably(calls.groupBy(*KEY).agg(F.min(F.struct("after_id", "name", "arguments"))["after_id"].alias("up")))
    known = ids.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("exists"))
    state = ids.join(known, ["conv_id", "up"], "left").select(
        *KEY, F.when(F.col("exists"), F.col("up")).alias("up"), F.when(F.col("exists"), 1).otherwise(0).cast("long").alias("level")
    )
    state = checkpoint_reliably(state)
    left, before = state.where("up is not null").count(), -1
    while left and left != before:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        moved = state.where("up is not null").join(above, ["conv_id", "up"])
        moved = moved.select(*KEY, F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level"))
        state = checkpoint_reliably(state.where("up is null").union(moved))
        left, before = state.where("up is not null").count(), left
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and letters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def call_message(call_id: str | None, name: str | None, arguments: str | None, tools: dict[str, dict]) -> tuple[str, list[str]]:
    """A call as a chat message, and what is wrong with it. Arguments that are not JSON stay text."""
    try:
        value, problems = json.loads(arguments or ""), []
    except ValueError:
        value, problems = arguments, ["arguments: not JSON"]
    if name not in tools:
        problems.append("unknown tool")
    elif not problems:
        problems = schema_problems(value, tools[name], "arguments")
    function = {"name": name, "arguments": value}
    return canonical({"role": "assistant", "tool_calls": [{"id": call_id, "type": "function", "function": function}]}), problems


def schema_problems(value: Any, schema: dict, at: str) -> list[str]:
    """Where a value departs from a JSON schema."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not {kind}"]
    found = [f"{at}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        found += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in sorted(value.items()):
            if name in properties:
                found += schema_problems(item, properties[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [problem for i, item in enumerate(value) for problem in schema_problems(item, schema["items"], f"{at}[{i}]")]
    return found
