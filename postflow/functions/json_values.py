"""Questions about a JSON value held as a variant. An absent member is SQL null."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.text import is_full_match

# The JSON texts of null, false, zero and the empty values.
EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# A name that no input holds, because it is drawn anew in each process.
MARKER = f"m{secrets.token_hex(8)}"

# What a variant would alter: numbers with an exponent or 38 digits, and halves of surrogate pairs.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER = (
    r"-?(?=[\d.]{38}|[\d.]++[eE])(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
)
_HIGH_HALF, _LOW_HALF = (
    rf"u[dD][{third}][0-9a-fA-F]{{2}}" for third in ("89abAB", "c-fC-F")
)
_ANY_INEXACT = (
    rf"[:,\[\\](?:\s*+{_INEXACT_NUMBER}|(?=u[dD])(?:{_HIGH_HALF}(?!\\{_LOW_HALF})"
    rf"|(?<![^\\]\\{_HIGH_HALF}\\){_LOW_HALF}))"
)


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    kind = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind))
        .when(kind == "VOID", "null")
        .when(kind.isNotNull(), "number")
    )


def parse_json_string(value: Column) -> Column:
    """The text of a JSON string; null for a value of any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_count(value: Column) -> Column:
    """A number or string of one to nine digits as a number; null for any other value."""
    digits = F.when(
        F.schema_of_variant(value).isin("BIGINT", "STRING"), value.cast("string")
    )
    return F.when(is_full_match(digits, r"\d{1,9}"), digits.try_cast("bigint"))


def parse_json_boolean(value: Column) -> Column:
    """A JSON boolean; null for a value of any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def parse_json_array(value: Column) -> Column:
    """The elements of a JSON array; null for a value of any other type."""
    return value.try_cast("array<variant>")


def parse_json_object(value: Column) -> Column:
    """The members of a JSON object by name; null for a value of any other type."""
    return value.try_cast("map<string, variant>")


def member(value: Column, name: str) -> Column:
    """One member of a JSON object; null if it is absent or the value is no object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def is_empty_value(value: Column) -> Column:
    """Whether a value is null, false, zero, or an empty string, array or object."""
    return F.to_json(value).isin(*EMPTY_VALUES)


def decode_utf8(data: Column) -> Column:
    """Bytes as text; null if they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def to_json_bytes(value: Column) -> Column:
    """A struct or map as a UTF-8 JSON object in which null members are written out."""
    return F.to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def protect_json_literals(text: Column) -> Column:
    """JSON with the literals that parsing would alter wrapped up, for ``unshielded`` to free."""
    before_number = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_INEXACT_NUMBER})[\d.-]++)*+)'
    before_half = rf"\G((?:[^\\]++|\\{_HIGH_HALF}\\{_LOW_HALF}|\\(?!{_HIGH_HALF}|{_LOW_HALF}).)*+)"
    wrapped = F.regexp_replace(
        text, f"{before_number}({_INEXACT_NUMBER})", f'$1["{MARKER}=$2"]'
    )
    wrapped = F.regexp_replace(wrapped, rf"{before_half}\\(?=u)", f"$1{MARKER}")
    return F.when(text.rlike(_ANY_INEXACT), wrapped).otherwise(text)


def restore_json_literals(text: Column) -> Column:
    """JSON that was written from ``shielded`` JSON, with its literals as they first stood."""
    numbers = F.regexp_replace(text, rf'\["{MARKER}=([^"]*+)"\]', "$1")
    freed = F.replace(numbers, F.lit(MARKER), F.lit("\\"))
    return F.when(text.contains(MARKER), freed).otherwise(text)
