"""Strict parsing of JSON records.

By default, Spark parses the first object in a string and ignores the rest, accepts single quotes
and ``NaN``, and turns the string ``"39"`` in an integer column into null. Each of these would lose
data silently, so values are extracted as strings and cast here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from playmart.functions.compare import is_finite

# Options that restrict ``from_json`` to standard JSON.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JsonPath = tuple[str | int, ...]

_PATH_STEP_PATTERN = re.compile(
    r"""\.([^.\[\]*]+)|\['([^']*)'\]|\["([^"]*)"\]|\[(\d+)\]"""
)
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
# From the end of the last match, captures the text before the next unquoted number and the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_NUMBER_MARKER = "playmart_number_7c1e9b42:"
_WHITESPACE = " \t\n\r\v\f"


def parse_json_path(path: str) -> JsonPath:
    """Parse a path such as ``$.a['b']["c"][0]`` into keys and array indices."""
    if not re.fullmatch(rf"\$(?:{_PATH_STEP_PATTERN.pattern})+", path):
        raise ValueError(f"{path!r} is not the JSON path of a single value")
    return tuple(
        int(index) if index else dotted or single_quoted or double_quoted
        for dotted, single_quoted, double_quoted, index in _PATH_STEP_PATTERN.findall(
            path
        )
    )


def extract_json_text(json_text: Column, path: Sequence[str | int]) -> Column:
    """Extract the value at ``path``: strings as is, other values as JSON text, null if missing."""
    schema: DataType = StringType()
    for step in reversed(path):
        is_index = isinstance(step, int)
        schema = (
            ArrayType(schema) if is_index else StructType([StructField(step, schema)])
        )
    value = F.from_json(json_text, schema, STANDARD_JSON)
    for step in path:
        value = F.get(value, step) if isinstance(step, int) else value.getField(step)
    return value


def may_contain_number(texts: Sequence[Column]) -> Column:
    """Check whether any of ``texts`` may come from a number, or an array or object containing one.

    Spark reformats numbers: ``1.50`` becomes ``1.5``, and ``1e999`` becomes ``"Infinity"``.
    """
    prefixes = F.concat_ws(
        "\n", F.lit(""), *(F.substring(text, 1, 3) for text in texts)
    )
    return prefixes.rlike(r'\n(?:[-\d\[{]|"In|"-I)')


def quote_numbers(json_text: Column) -> Column:
    """Convert each number in valid JSON to a marker-prefixed string, so Spark won't reformat it."""
    return F.regexp_replace(json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(text: Column) -> Column:
    """Restore the original number literals in a value from :func:`quote_numbers` output."""
    return F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")


def is_blank(text: Column) -> Column:
    """Check whether a record is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(_WHITESPACE)) == ""


def try_cast_text(text: Column, type_name: str) -> Column:
    """Cast ``text`` to the given type, returning null if it is blank or the cast fails.

    Integers must have no decimal point or exponent, and floating-point numbers must be finite.
    """
    value = text.try_cast(type_name)
    if type_name in _INTEGER_TYPES:
        return F.when(text.rlike(_INTEGER_PATTERN), value)
    if type_name in ("float", "double"):
        return F.when(is_finite(value) & text.rlike(_DECIMAL_PATTERN), value)
    return value


def tag_strings(json_text: Column) -> Column:
    """Prefix every JSON key and string value with a space. Invalid JSON stays invalid.

    The tag distinguishes ``"5"`` from ``5`` when both are extracted as text. Escaped quotes are
    first rewritten as Unicode escapes, so a space can be inserted after every remaining quote:
    after a closing quote it is insignificant whitespace.
    """
    for char in ("\\", '"'):
        unicode_escape = "\\" + f"u{ord(char):04x}"
        json_text = F.replace(json_text, F.lit("\\" + char), F.lit(unicode_escape))
    return F.replace(json_text, F.lit('"'), F.lit('" '))


def untag_string(text: Column) -> Column:
    """Remove the prefix that :func:`tag_strings` added to a key or string value."""
    return F.substr(text, F.lit(2))


def infer_tagged_type(first_char: Column) -> Column:
    """Infer the JSON type of a value in :func:`tag_strings` output from its first character."""
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
