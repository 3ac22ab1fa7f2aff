"""Strict JSON parsing with Spark's built-in parser.

Nested values are read as VARIANT, which preserves distinctions that a typed schema loses: a missing
field vs. a JSON null, the number 2 vs. the string "2", an object vs. a string that encodes one.
Last-value-wins handling of duplicate keys in these values requires `session.allow_duplicate_json_keys`.
"""

import secrets
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
# wrapped in a two-element array with this unguessable nonce as the second element. The nonce is parsed
# in second position only if the input is exactly one value. The array's key also includes the nonce;
# otherwise the input could close the array and inject another under the same key.
_NONCE = secrets.token_hex(8)
_ITEMS_KEY = f"items_{_NONCE}"

# Matches the JSON numbers that Spark would reformat: everything except plain integers.
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)


def quote_numbers(text: Column, field_names: Collection[str]) -> Column:
    """Quote the numeric values of `field_names` in `text` to preserve their original formatting.

    A quote preceded by letters always closes a string, so this never alters string contents or makes invalid JSON valid.
    """

    def build_key_pattern(name: str) -> str:
        return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)

    if not field_names:
        return text
    pattern = rf'("(?:{"|".join(map(build_key_pattern, field_names))})"\s*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})(?=\s*+[,}}])'
    return when(
        text.rlike(r'"\s*+:\s*+[-\d]'), regexp_replace(text, pattern, '$1"$2"')
    ).otherwise(text)


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse `text` into a struct of `fields` (name: SQL type), or null unless it is exactly one JSON object.

    The result is a single-row generator. It blocks filter pushdown, so each input is parsed only once.
    """
    envelope = concat(
        lit(f'{{"{_ITEMS_KEY}":['), text, lit(f',{{"_seal":"{_NONCE}"}}]}}')
    )
    fields_ddl = "".join(f"`{name}` {sql_type}, " for name, sql_type in fields.items())
    schema = f"{_ITEMS_KEY} ARRAY<STRUCT<{fields_ddl}_seal STRING>>, damaged STRING"

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["damaged"].isNull() & (
            get(parsed[_ITEMS_KEY], 1)["_seal"] == _NONCE
        )
        return when(is_valid, get(parsed[_ITEMS_KEY], 0))

    return explode(
        transform(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap)
    )


def parse_value(text: Column) -> Column:
    """Like `parse_object`, but parse any single JSON value in full as a VARIANT."""
    items = try_parse_json(concat(lit("["), text, lit(f',"{_NONCE}"]')))

    def unwrap(parsed: Column) -> Column:
        is_valid = try_variant_get(parsed, "$[1]", "string") == _NONCE
        return when(is_valid, try_variant_get(parsed, "$[0]", "variant"))

    return explode(transform(array(items), unwrap))


def extract_fields(value: Column, fields_ddl: str) -> Column:
    """Convert a VARIANT to a struct of `fields_ddl` ("name TYPE, ..."), or null if it is not an object.

    A field of type VARIANT is SQL null if it is absent, and a VARIANT null if it is JSON null.
    """
    return try_variant_get(value, "$", f"struct<{fields_ddl}>")


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double; return null for anything else, including numeric strings."""
    sql_type = substring_index(schema_of_variant(value), "(", 1)
    return when(sql_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to an int if it has no fraction or exponent and fits 32 bits; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def is_object(value: Column) -> Column:
    return extract_fields(value, "").isNotNull()


def json_kind(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    json_types = expr(
        "map('ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return when(is_object(value), "object").otherwise(
        coalesce(try_element_at(json_types, sql_type), lit("number"))
    )
