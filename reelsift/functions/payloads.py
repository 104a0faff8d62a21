"""Message payload screening with built-in JSON expressions.

A value is ``malformed`` unless it is valid UTF-8 holding exactly one JSON value with only white
space around it. Spark's JSON parser stops after the first value, so the value is parsed twice,
wrapped once in ``[...]`` and once as the value of an object member: trailing text, a second value
or a stray closing bracket breaks at least one of the two wraps, and a lone value gives an array of
length one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERDICTS = ("ok", "empty", "malformed", "not_object")

# Canonical JSON text of the values the producer treats as empty (zero numbers handled apart).
_EMPTY_TEXTS = ["{}", "[]", '""', "null", "false"]


def payload_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    return F.try_validate_utf8(value.cast("string"))


def _items(text: Column) -> Column:
    """``text`` wrapped in ``[...]`` and parsed, as an array of variants (NULL if it fails)."""
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_variant_get(arr, "$", "array<variant>")


def _member_ok(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()


def single_json_value(text: Column) -> Column:
    """The parsed variant when ``text`` is exactly one JSON value, else NULL."""
    return F.transform(
        F.array(_items(text)),
        lambda items: F.when((F.size(items) == 1) & _member_ok(text), F.element_at(items, 1)),
    )[0]


def verdict(value: Column) -> Column:
    """ok, empty, malformed or not_object for a binary message value.

    Each wrap is parsed once per row: the parsed array is bound to a lambda argument, so the
    several tests on it do not parse the text again.
    """
    text = payload_text(value)

    def classify(items: Column) -> Column:
        v = F.element_at(items, 1)
        canon = F.to_json(v)
        is_number = canon.rlike("^-?[0-9]")
        empty = canon.isin(*_EMPTY_TEXTS) | (is_number & (canon.try_cast("double") == 0))
        return (F.when(items.isNull() | (F.size(items) != 1) | ~_member_ok(text), "malformed")
                .when(empty, "empty")
                .when(~canon.startswith("{"), "not_object")
                .otherwise("ok"))

    return F.transform(F.array(_items(text)), classify)[0]
