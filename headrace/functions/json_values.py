"""SQL expressions for strict, typed parsing of potentially malformed JSON.

Keys are case-sensitive, duplicate keys resolve to the last value, and a missing or invalid value becomes
null without affecting its siblings. Documents and strings can be any length, and results do not depend
on session configuration.

``from_json`` alone is too permissive: it ignores content after the first value, cannot distinguish 5
from "5", and reformats numbers. The input is therefore wrapped in two *sentinels* containing its own
digest, which it cannot forge, and its strings and numbers are *tagged*: both become strings with a type
prefix. A tagged value is such a string, ``true``, ``false``, or the text of a tagged array or object.

All functions take and return SQL strings, so they can also be used in views and stored queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from headrace.functions.numbers import PLAIN_NUMBER
from headrace.sources.routines import literal, quoted

JSON_INTEGER = "[+-]?[0-9]+"
JSON_NUMBER = PLAIN_NUMBER + "(?:[eE][+-]?[0-9]{1,3})?"
STRING_TAG, NUMBER_TAG = '"/', "/"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_SCALAR_PATTERN = rf'(?s)(")({_STRING_CONTENT_PATTERN})"?|(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)'
# The backslash escapes the quote in a string tag, or the slash in a number tag.
_TAG_REPLACEMENT = r'"\\$1/$2$3"'
_UNTAG_PATTERN = rf'(?s)"\\(")/({_STRING_CONTENT_PATTERN}")|"/([^"]*+)"'
_SEAL, _ERROR = "_seal", "_error"
_PARSER_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}', 'columnNameOfCorruptRecord', '{_ERROR}')"""


def parse_tagged_json(text: str) -> str:
    """Parse ``text`` into a tagged value, or null unless it is exactly one JSON value.

    A JSON null is returned as the string ``'null'``.
    """
    sentinel_check = (
        f"""p.v[0] = p.v[2] AND p.v[0] = concat('{{"{_SEAL}":"', digest, '"}}')"""
    )
    return _parse_with_sentinels(
        text, "string", sentinel_check, "coalesce(p.v[1], 'null')"
    )


def json_object(text: str, keys: Sequence[str]) -> str:
    """Parse ``text`` once into a struct of tagged values for ``keys``, or null unless it is exactly one JSON object."""
    sentinel_check = (
        f"p.v[0].{_SEAL} = digest AND p.v[2].{_SEAL} = digest AND p.v[1] IS NOT NULL"
    )
    fields = ", ".join(
        f"{literal(key)}, p.v[1].{quoted(STRING_TAG + key)}" for key in keys
    )
    element_type = _strings([*[STRING_TAG + key for key in keys], _SEAL])
    return _parse_with_sentinels(
        text, element_type, sentinel_check, f"named_struct({fields})"
    )


def extract_fields(value: str, keys: Sequence[str]) -> str:
    """Extract ``keys`` from a tagged object as a struct of tagged values. Non-objects return null."""
    schema = literal(_strings([STRING_TAG + key for key in keys]))
    return f"cast(from_json(if(startswith({value}, '{{'), {value}, null), {schema}, {_PARSER_OPTIONS}) AS {_strings(keys)})"


def extract_nested_fields(value: str, schema: StructType) -> str:
    """Like ``extract_fields``, but recurse into fields that are structs in ``schema``."""
    fields = []
    for field in schema:
        field_expr = f"parts.{quoted(field.name)}"
        if isinstance(field.dataType, StructType):
            field_expr = extract_nested_fields(field_expr, field.dataType)
        fields.append(f"{literal(field.name)}, {field_expr}")
    struct_expr = f"if(parts IS NULL, null, named_struct({', '.join(fields)}))"
    return f"transform(array({extract_fields(value, schema.names)}), parts -> {struct_expr})[0]"


def object_keys(value: str) -> str:
    """Return the distinct keys of a tagged object. Non-objects return null."""
    return f"array_distinct(transform(json_object_keys({value}), key -> substr(key, {len(STRING_TAG) + 1})))"


def elements(value: str) -> str:
    """Return the tagged elements of a tagged array. Non-arrays return null."""
    return f"from_json(if(startswith({value}, '['), {value}, null), 'array<string>', {_PARSER_OPTIONS})"


def extract_element_fields(value: str, schema: StructType) -> str:
    """Extract each element of a tagged array as ``extract_nested_fields`` does. Non-arrays return null.

    The array is parsed in a single pass, which fails if ``schema`` expects an object where the data has another
    type. Only those arrays fall back to per-element parsing, so the invalid value does not affect its siblings.
    """
    document = (
        f"""if(startswith({value}, '['), concat('{{"v":', {value}, '}}'), null)"""
    )
    parsed = f"from_json({document}, {literal(f'v array<{_tagged_type(schema)}>, {_ERROR} string')}, {_PARSER_OPTIONS})"
    fast_path = f"cast(p.v AS array<{_tagged_type(schema, key_tag='')}>)"
    fallback = (
        f"transform({elements(value)}, item -> {extract_nested_fields('item', schema)})"
    )
    return f"transform(array({parsed}), p -> if(p.{_ERROR} IS NULL, {fast_path}, {fallback}))[0]"


def as_json(value: str) -> str:
    """Serialize a tagged value to JSON, preserving number formatting and key order."""
    return f"""CASE WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, '{STRING_TAG}') THEN btrim(to_json(array({_untag(value, STRING_TAG)})), '[]')
        ELSE {as_text(value)} END"""


def as_text(value: str) -> str:
    """Return the content of a tagged string, null for a JSON null, or the JSON text of any other tagged value."""
    return f"""CASE WHEN startswith({value}, '{STRING_TAG}') THEN {_untag(value, STRING_TAG)}
        WHEN startswith({value}, '{NUMBER_TAG}') THEN {_untag(value, NUMBER_TAG)}
        ELSE regexp_replace({value}, r'{_UNTAG_PATTERN}', '$1$2$3') END"""


def is_number(
    value: str, pattern: str = JSON_NUMBER, *, may_be_quoted: bool = True
) -> str:
    """Check whether a tagged value is a number matching ``pattern``. Quoted numbers are accepted by default."""
    return rf"""{value} RLIKE r'\A{'"?' * may_be_quoted}{NUMBER_TAG}{pattern}\z'"""


def strict_cast(
    value: str, data_type: DataType, *, quoted_integers: bool = True
) -> str:
    """Cast a tagged value to ``data_type``, returning null if it is invalid for that type.

    String types accept only strings, and integer types only integers. Numbers may be quoted. Decimal
    types accept any number and round it to their scale, with ties rounded away from zero.
    """
    if isinstance(data_type, StructType):
        struct_expr = strict_cast_fields(
            "fields", data_type, quoted_integers=quoted_integers
        )
        return f"transform(array({extract_fields(value, data_type.names)}), fields -> {struct_expr})[0]"
    if isinstance(data_type, ArrayType):
        element_expr = strict_cast(
            "item", data_type.elementType, quoted_integers=quoted_integers
        )
        return f"transform({elements(value)}, item -> {element_expr})"
    if isinstance(data_type, BooleanType):
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    number_expr = f"try_cast(substring_index({value}, '{NUMBER_TAG}', -1) AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        return f"if({is_number(value, JSON_INTEGER, may_be_quoted=quoted_integers)}, {number_expr}, null)"
    if isinstance(data_type, FractionalType):
        is_finite = (
            "true"
            if isinstance(data_type, DecimalType)
            else f"abs({number_expr}) < double('inf')"
        )
        return f"if({is_number(value)} AND {is_finite}, {number_expr}, null)"
    string_expr = (
        f"if(startswith({value}, '{STRING_TAG}'), {_untag(value, STRING_TAG)}, null)"
    )
    return (
        string_expr
        if isinstance(data_type, StringType)
        else f"try_cast({string_expr} AS {data_type.simpleString()})"
    )


def strict_cast_fields(
    struct: str, schema: StructType, *, quoted_integers: bool = True
) -> str:
    """Apply ``strict_cast`` to each field of a struct of tagged values."""
    fields = [
        f"{literal(field.name)}, "
        + strict_cast(
            f"{struct}.{quoted(field.name)}",
            field.dataType,
            quoted_integers=quoted_integers,
        )
        for field in schema
    ]
    return f"if({struct} IS NULL, null, named_struct({', '.join(fields)}))"


def _parse_with_sentinels(
    text: str, element_type: str, sentinel_check: str, result_expr: str
) -> str:
    """Parse ``text`` between two sentinels and evaluate ``result_expr`` if it is the only value between them.

    ``sentinel_check`` and ``result_expr`` can reference the parsed struct ``p`` and the input's ``digest``.
    """
    # An unterminated string consumes this comma, so parsing still fails even though tagging adds a closing quote.
    tagged = f"regexp_replace(concat({text}, ','), r'{_SCALAR_PATTERN}', r'{_TAG_REPLACEMENT}')"
    sentinel = f"""'{{"{_SEAL}":"', digest, '"}}'"""
    document = f"""concat('{{"v":[', {sentinel}, ',', {tagged}, {sentinel}, ']}}')"""
    parsed = f"from_json({document}, {literal(f'v array<{element_type}>, {_ERROR} string')}, {_PARSER_OPTIONS})"
    validated = f"CASE WHEN p.{_ERROR} IS NULL AND array_size(p.v) = 3 THEN if({sentinel_check}, {result_expr}, null) END"
    return f"transform(array(md5({text})), digest -> transform(array({parsed}), p -> {validated})[0])[0]"


def _strings(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{quoted(name)}: string' for name in names)}>"


def _tagged_type(data_type: DataType, key_tag: str = STRING_TAG) -> str:
    if not isinstance(data_type, StructType):
        return "string"
    fields = [
        f"{quoted(key_tag + field.name)}: {_tagged_type(field.dataType, key_tag)}"
        for field in data_type
    ]
    return f"struct<{', '.join(fields)}>"


def _untag(value: str, tag: str) -> str:
    return f"substr({value}, {len(tag) + 1})"
