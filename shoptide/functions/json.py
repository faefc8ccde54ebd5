"""JSON access on top of Spark's variant type.

A payload is parsed once with ``try_parse_json``; fields are then read with
``try_variant_get``.  Bad input yields nulls instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once per row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def parse(text: Column) -> Column:
    """Variant of a JSON text, null when it is not one whole valid JSON value.

    The parser ignores what follows a complete value, so the text is put into two
    arrays: a second value or trailing text then makes the whole invalid or gives
    another element. Only a text that closes both arrays itself could pass, and
    those that might are also parsed inside an object. An object that repeats a
    key is not valid.
    """
    whole = ~text.rlike(r"\][ \t\n\r]*\]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()

    def only_value(held: Column) -> Column:
        return F.when((F.size(held) == 1) & (F.size(held[0]) == 1) & whole, held[0][0])

    return once(F.try_variant_get(F.try_parse_json(F.concat(F.lit("[["), text, F.lit("]]"))), "$", "array<array<variant>>"), only_value)


_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def with_numbers_as_text(text: Column) -> Column:
    """A JSON text with the number of every ``"key": number`` in quotes, so that reading it as text keeps its digits.

    Strings are matched whole, so nothing inside them changes. Texts without a
    fraction or an exponent read the same either way and stay as they are.
    """
    keyed = rf'(")({_STRING_REST}\s*+:\s*+)({_NUMBER})|("{_STRING_REST})'
    return F.when(text.rlike(r"\d[.eE][-+\d]"), F.regexp_replace(text, keyed, "$4$1$2$1$3$1")).otherwise(text)


def is_object_text(text: Column, variant: Column) -> Column:
    """True when the text is a valid JSON document whose top level is an object."""
    return variant.isNotNull() & text.rlike(r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$")


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def text(v: Column, path: str) -> Column:
    """Field as text: strings unquoted, other scalars in their JSON form."""
    return _get(v, path, "string")


def long(v: Column, path: str) -> Column:
    """Field as bigint from a number or digit text; null if it does not convert."""
    return _get(v, path, "bigint")


def decimal(v: Column, path: str, precision: int = 16, scale: int = 2) -> Column:
    return _get(v, path, f"decimal({precision},{scale})")


def record(v: Column, path: str, fields: str) -> Column:
    """Several fields of an object, read in one pass over its keys; each is null where it is absent or does not convert."""
    return _get(v, path, f"struct<{fields}>")


def strict_int(v: Column, path: str) -> Column:
    """Field as bigint only when the JSON value is an integer number."""
    sub = _get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("BIGINT"), _get(v, path, "bigint"))


def strict_text(v: Column, path: str) -> Column:
    """Field as text only when the JSON value is a string."""
    sub = _get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("STRING"), _get(v, path, "string"))


def strict_int_type(v: Column, path: str, type_: str) -> Column:
    sub = _get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("BIGINT"), _get(v, path, type_))


def obj(v: Column, path: str) -> Column:
    """Field as a map of its keys when it is a JSON object, else null."""
    return _get(v, path, "map<string,variant>")


def is_object(v: Column, path: str) -> Column:
    return obj(v, path).isNotNull()


def key_count(v: Column, path: str) -> Column:
    """Number of keys of an object field; 0 when absent, null or not an object."""
    return F.coalesce(F.size(obj(v, path)), F.lit(0))


def array(v: Column, path: str) -> Column:
    """Field as an array of variants when it is a JSON array, else null."""
    return _get(v, path, "array<variant>")
