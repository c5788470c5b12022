"""Link tool calls in conversations to their results and write them as canonical JSON.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments"}]}``,
a message of role ``tool`` answers with ``{"tool_call_id", "content"}``. A
string argument ``"$id"`` stands for the result of another call in the same
conversation, which must then come first.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

_CALLS = "tool_calls array<struct<id:string,name:string,arguments:string>>"
_KINDS = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "array": list, "object": dict,
          "null": type(None)}


def _is(value, kinds: str | list[str]) -> bool:
    """Whether a value has one of the types that a JSON schema names; types it doesn't know hold nothing."""
    if isinstance(value, bool):
        return "boolean" in kinds if isinstance(kinds, list) else kinds == "boolean"
    for kind in kinds if isinstance(kinds, list) else [kinds]:
        if isinstance(value, _KINDS.get(kind, ())) or kind == "integer" and isinstance(value, float) and value.is_integer():
            return True
    return False


def argument_errors(value, schema: dict | None) -> list[str]:
    """How parsed arguments break a JSON schema (type, required, properties, enum, additionalProperties)."""
    if schema is None:
        return ["unknown tool"]
    if not isinstance(value, dict):
        return ["arguments are not an object"]
    known = schema.get("properties", {})
    found = [f"missing {k}" for k in sorted(schema.get("required", [])) if k not in value]
    for k in sorted(value):
        rule, own = known.get(k), value[k]
        if rule is None:
            found += [f"unknown {k}"] if schema.get("additionalProperties", True) is False else []
        elif isinstance(own, str) and own.startswith("$"):
            continue  # the type of another call's result is not known yet
        elif "type" in rule and not _is(own, rule["type"]):
            found.append(f"{k} is not of type {rule['type'] if isinstance(rule['type'], str) else ' or '.join(rule['type'])}")
        elif "enum" in rule and own not in rule["enum"]:
            found.append(f"{k} is not an allowed value")
    return found


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and no escaped letters, except halves of characters, which only escapes can hold."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return text.encode("utf-8", "backslashreplace").decode()


def _parsed(text: str):
    """The value of a JSON text; ValueError where it is none, is nested too deep or holds a number that JSON has not."""
    try:
        value = json.loads(text)
        canonical(value)
    except RecursionError as error:
        raise ValueError("nested too deep") from error
    return value


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, id, level): 0 without references, else one more than the highest call referred to.

    One round for each step of the longest chain of references. Calls that
    refer to themselves in a circle or to no known call get no level.
    """
    refers = F.array_distinct(F.expr(r"""regexp_extract_all(arguments, '"\\$([^"]+)"', 1)"""))
    needs = calls.select("conv_id", "id", F.explode_outer(refers).alias("need")).distinct()
    waiting = cut_lineage(needs.where("need IS NOT NULL"))
    done = cut_lineage(needs.where("need IS NULL").select("conv_id", "id", F.lit(0).alias("level"))
                       .join(waiting, ["conv_id", "id"], "left_anti"))
    while True:
        ready = (waiting.join(done.withColumnRenamed("id", "need"), ["conv_id", "need"], "left").groupBy("conv_id", "id")
                 .agg((F.max("level") + 1).alias("level"), F.count("*").alias("n"), F.count("level").alias("met")).where("n = met"))
        new = cut_lineage(ready.select("conv_id", "id", "level"))
        if new.isEmpty():
            return done
        waiting = cut_lineage(waiting.join(new, ["conv_id", "id"], "left_anti"))
        done = cut_lineage(done.unionAll(new))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call in ``messages`` (conv_id, turn, role, text).

    ``schemas`` maps tool names to JSON schemas of their arguments. Within a
    conversation, ordering by level, turn, position puts every call after
    those it refers to. status is the first that applies: invalid_json (the
    arguments), invalid_arguments (listed in errors), unordered (its
    references form a circle or lead nowhere), no_result, ok. A repeated id takes the
    conversation's first result for it. json holds the call with its result.
    Rows without conversation, id or readable JSON text make no call; other
    columns are ignored.
    """
    said = messages.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL AND text LIKE '{%'")
    calls = (said.where("role = 'assistant'")
             .select("conv_id", "turn", F.posexplode(F.from_json("text", _CALLS)["tool_calls"]).alias("position", "call"))
             .select("conv_id", "turn", "position", "call.*").where("id IS NOT NULL"))
    answer = F.from_json("text", "tool_call_id string, content string")
    results = (said.where("role = 'tool'").select("conv_id", "turn", answer.alias("a")).where("a.tool_call_id IS NOT NULL")
               .groupBy("conv_id", F.col("a.tool_call_id").alias("id"))
               .agg(F.min(F.struct("turn", "a.content")).alias("first"))
               .select("conv_id", "id", F.lit(True).alias("answered"), F.col("first.content").alias("result")))
    rows = calls.join(results, ["conv_id", "id"], "left").join(_levels(calls), ["conv_id", "id"], "left")

    def check(batches):
        for batch in batches:
            status, errors, texts = [], [], []
            for r in batch.select(["id", "name", "arguments", "answered", "result", "level"]).to_pylist():
                try:
                    value = _parsed(r["arguments"] or "")
                    wrong = argument_errors(value, schemas.get(r["name"]))
                    state = ("invalid_arguments" if wrong else "unordered" if r["level"] is None
                             else "ok" if r["answered"] else "no_result")
                except ValueError:
                    value, wrong, state = r["arguments"], [], "invalid_json"
                status.append(state)
                errors.append(wrong)
                texts.append(canonical({"id": r["id"], "name": r["name"], "arguments": value, "result": r["result"]}))
            own = [batch.column(c) for c in ("conv_id", "level", "turn", "position", "id", "name")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(status, pa.string()), pa.array(errors, pa.list_(pa.string())),
                                              pa.array(texts, pa.string())],
                                             ["conv_id", "level", "turn", "position", "id", "name", "status", "errors", "json"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(check, f"conv_id {kinds['conv_id']}, level int, turn {kinds['turn']}, position int, id string, "
                           "name string, status string, errors array<string>, json string")
