"""Parsing JSON scoring requests with Spark's VARIANT functions.

A payload is one of: ``[{"body": {"instances": M}}]``, ``[{"body": null,
"data": {"instances": M}}]`` or the bare matrix ``M``. Parsing to VARIANT
keeps JSON types, so a quoted number is told apart from a number, and all
checks run as JVM expressions (no Python per row).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error kinds, in the order they are checked.
ERRORS = ("missing", "invalid_json", "bad_shape", "empty", "wrong_width", "non_numeric")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_NUMBER_MATRIX = r"^ARRAY<ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))>>$"


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def parse_payload(payload: Column) -> Column:
    """The payload as VARIANT; NULL for NULL, malformed JSON or text after the JSON value.

    The parser stops after the first value, so the payload is read as the
    only element of a list.
    """
    wrapped = _as_array(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))))
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))


def instance_list(v: Column) -> Column:
    """The instances of a parsed payload as ``array<variant>``, NULL when there is no list."""
    return _as_array(instance_source(v))


def instance_source(v: Column) -> Column:
    """The VARIANT holding a parsed payload's instance list (before checking it is a list)."""
    at = lambda path: F.try_variant_get(v, path, "variant")
    from_body, body = at("$[0].body.instances"), at("$[0].body")
    body_filled = F.coalesce(F.size(_as_object(body)) > 0, F.lit(False))
    return (F.when(from_body.isNotNull(), from_body).when(body.isNull(), v)
            .when(~body_filled, at("$[0].data.instances")))


def parse_error(payload: Column, parsed: Column, instances: Column, width: int = 4,
                source: Column | None = None) -> Column:
    """The first error kind that applies to a request, or NULL when it is valid.

    With ``source`` (the instance list as VARIANT) the number check reads
    the list's merged type once per request; JSON nulls merge into number
    types, so they are looked for separately.
    """
    not_array = F.exists(instances, lambda x: _as_array(x).isNull())
    wrong_width = F.exists(instances, lambda x: F.size(_as_array(x)) != width)
    if source is None:
        non_numeric = F.exists(instances, lambda x: F.exists(
            _as_array(x), lambda e: ~F.coalesce(F.schema_of_variant(e).rlike(_NUMBER_TYPES), F.lit(False))))
    else:
        numbers = F.coalesce(F.schema_of_variant(source).rlike(_NUMBER_MATRIX), F.lit(False))
        nulls = F.exists(instances, lambda x: F.exists(_as_array(x), lambda e: F.is_variant_null(e)))
        non_numeric = ~numbers | nulls
    return (F.when(payload.isNull(), F.lit("missing"))
            .when(parsed.isNull(), F.lit("invalid_json"))
            .when(instances.isNull() | not_array, F.lit("bad_shape"))
            .when(F.size(instances) == 0, F.lit("empty"))
            .when(wrong_width, F.lit("wrong_width"))
            .when(non_numeric, F.lit("non_numeric")))


def instance_features(source: Column) -> Column:
    """``array<array<float>>`` of a valid instance list: each number read as double, then rounded to float32."""
    return F.variant_get(source, "$", "array<array<double>>").cast("array<array<float>>")


def checked_requests(df, payload: str, keep, width: int = 4):
    """``keep`` columns plus ``error`` and ``__src`` (the instance list as VARIANT).

    A list of number lists is checked as a whole, so only requests that fail
    this are looked at rule by rule.

    The parsed payload and the error leave through one-element explodes:
    filters on ``error`` then stay above them instead of having the
    parsing expressions substituted into the predicate (which would parse
    each payload several times).
    """
    staged = df.select(*keep, F.col(payload).alias("__payload"),
                       F.explode(F.array(parse_payload(F.col(payload)))).alias("__v"))
    staged = staged.select(*keep, "__payload", "__v", F.explode(F.array(instance_source(F.col("__v")))).alias("__src"))
    source = F.col("__src")
    rows = F.try_variant_get(source, "$", "array<array<variant>>")
    whole = F.forall(rows, lambda x: reduce(and_, [~F.is_variant_null(F.get(x, F.lit(i))) for i in range(width)], F.size(x) == width))
    numbers = F.schema_of_variant(source).rlike(_NUMBER_MATRIX)  # not so with an empty list
    error = F.when(~F.coalesce(numbers & whole, F.lit(False)),
                   parse_error(F.col("__payload"), F.col("__v"), _as_array(source), width, source))
    return staged.select(*keep, "__src", F.explode(F.array(error)).alias("error"))
