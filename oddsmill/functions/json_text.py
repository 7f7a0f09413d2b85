"""Strict JSON parsing that preserves numeric literals exactly.

Spark's JSON parsers are too lenient for a warehouse in two ways. They stop after the first value,
so input with trailing garbage passes as valid; the parsers here wrap the input and check that a
trailing sentinel was reached. They also reformat numbers (`1.50` becomes `1.5`, and long fractions
lose precision as doubles); such numbers are quoted before parsing.

The *text* of a value is the content of a string, null for a JSON null, and the serialized JSON of
anything else.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
# Short plain numbers that round-trip unchanged through both of Spark's parsers.
_ROUND_TRIP_NUMBER = (
    r"(?:-?(?!0\.000)\d{1,7}+\.\d{1,8}+(?<!0)|(?!-0)-?\d{1,18}+)(?![\d.eE])"
)
_ANY_LOSSY_NUMBER = rf"[:,\[]\s*+(?=[\d-])(?!{_ROUND_TRIP_NUMBER}){_NUMBER}"
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:{_STRING}|(?>[^"\d-]+)|{_ROUND_TRIP_NUMBER})*+)({_NUMBER})'
)
# Fast path for the common case: an array of ASCII strings without escapes needs no JSON parser.
_PLAIN_STRING = r'"[ !#-\[\]-~]*"'
_PLAIN_STRING_ARRAY = rf"^\[{_PLAIN_STRING}(?:, ?{_PLAIN_STRING})*+\]\z"

# Prefix that marks a quoted number, so that it can be unquoted after parsing.
_ESCAPED_NUMBER_MARKER = r"\\u0000number:"
_MARKED_NUMBER_IN_JSON = rf'"{_ESCAPED_NUMBER_MARKER}([-+.\deE]+)"'
_MARKED_NUMBER_IN_TEXT = rf"^\x00number:|{_MARKED_NUMBER_IN_JSON}"

# Randomized so that the input cannot close the wrapper early and forge the sentinel.
_END_SENTINEL = f"end_{uuid4().hex}"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
# The smallest of the non-configurable size limits of `try_parse_json`.
_MIN_LENGTH_LIMIT = 1_000


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once no matter how often `fn` references it."""
    return transform(array(value), fn)[0]


def _quote_numbers(json: Column) -> Column:
    quoted = regexp_replace(json, _NEXT_LOSSY_NUMBER, f'$1"{_ESCAPED_NUMBER_MARKER}$2"')
    return when(json.rlike(_ANY_LOSSY_NUMBER), quoted).otherwise(json)


def _from_json_strict(
    json: Column, sql_type: str, sentinel_json: str = f'"{_END_SENTINEL}"'
) -> Column:
    """Parse JSON into a struct with a `value` field, or return null if it is invalid.

    `sentinel_json` must be JSON of type `sql_type` that contains `_END_SENTINEL`.
    """
    wrapped = concat(lit(f'{{"{_END_SENTINEL}":['), json, lit(f",{sentinel_json}]}}"))

    def unwrap(parsed: Column) -> Column:
        values = parsed[_END_SENTINEL]
        is_valid = parsed["corrupt"].isNull() & get(values, 1).cast("string").contains(
            _END_SENTINEL
        )
        return when(is_valid, struct(get(values, 0).alias("value")))

    # Variants are built recursively, so keep their nesting limit to prevent a stack overflow.
    options = (
        _STRICT_JSON_OPTIONS
        if "variant" in sql_type
        else {**_STRICT_JSON_OPTIONS, "maxNestingDepth": _NO_LIMIT}
    )
    return bind_once(
        from_json(
            wrapped, f"{_END_SENTINEL} array<{sql_type}>, corrupt string", options
        ),
        unwrap,
    )


def extract_object_fields(
    json: Column,
    field_types: Mapping[str, str],
    needs_exact_parse: Callable[[Column], Column],
) -> Column:
    """Extract the given fields of a JSON object as a struct, or return null for any other input.

    Other fields are skipped without being materialized, which makes this the fast way to read a
    few fields of a large document. Scanning for lossy numbers costs more than parsing, so a
    document is scanned and reparsed only if `needs_exact_parse` is true for the first result.
    """
    schema = (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in field_types.items())
        + ">"
    )
    sentinel_json = f'{{"{next(iter(field_types))}":"{_END_SENTINEL}"}}'

    def unquote_numbers(fields: Column) -> Column:
        string_fields = {
            name: _strip_number_markers(fields[name])
            for name, data_type in field_types.items()
            if data_type == "string"
        }
        values = (
            string_fields.get(name, fields[name]).alias(name) for name in field_types
        )
        return when(fields.isNotNull(), struct(*values))

    exact_result = bind_once(
        _from_json_strict(_quote_numbers(json), schema, sentinel_json)["value"],
        unquote_numbers,
    )
    return bind_once(
        _from_json_strict(json, schema, sentinel_json)["value"],
        lambda fast_result: when(
            needs_exact_parse(fast_result), exact_result
        ).otherwise(fast_result),
    )


def array_texts(json: Column) -> Column:
    """Return the text of each element of a JSON array, or null for any other input."""
    marked_elements = _from_json_strict(
        _quote_numbers(json), "array<string>", f'["{_END_SENTINEL}"]'
    )["value"]
    return when(
        json.rlike(_PLAIN_STRING_ARRAY), regexp_extract_all(json, lit('"([^"]*)"'))
    ).otherwise(transform(marked_elements, _strip_number_markers))


def parse_document(json: Column, sql_type: str, keep_digits: bool = True) -> Column:
    """Parse JSON into a struct whose `value` is the document cast to `sql_type`; null if invalid.

    `value` is null if the document does not match the type. Variants in it must be read with
    `text` and `to_json_text`, which restore the original numeric literals.

    The fast parser also fails on very long strings and numbers, so long inputs fall back to a
    parser without length limits. Valid JSON that is too large for a variant has a null `value`.
    """
    sentinel_json = (
        f'["{_END_SENTINEL}"]'
        if sql_type.startswith("array")
        else f'{{"{_END_SENTINEL}":0}}'
    )

    def parse(source: Column) -> Column:
        fast_result = bind_once(
            try_parse_json(concat(lit("["), source, lit(f',"{_END_SENTINEL}"]'))),
            lambda pair: when(
                try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
                struct(try_variant_get(pair, "$[0]", sql_type).alias("value")),
            ),
        )
        is_valid = _from_json_strict(source, "string").isNotNull()
        null_value_result = when(
            is_valid, struct(lit(None).cast(sql_type).alias("value"))
        )
        fallback_result = coalesce(
            _from_json_strict(source, sql_type, sentinel_json), null_value_result
        )
        return coalesce(
            fast_result, when(octet_length(source) > _MIN_LENGTH_LIMIT, fallback_result)
        )

    return bind_once(_quote_numbers(json) if keep_digits else json, parse)


def _strip_number_markers(value: Column) -> Column:
    return regexp_replace(value, _MARKED_NUMBER_IN_TEXT, "$1")


def text(document: Column, field_name: str) -> Column:
    """Return a field's text; null if it is missing or null, or the variant is not an object."""
    return _strip_number_markers(try_variant_get(document, f"$.{field_name}", "string"))


def get_variant_field(document: Column, field_name: str) -> Column:
    """Return a field as a variant. A missing field is SQL null; a JSON null is a variant null."""
    return try_variant_get(document, f"$.{field_name}", "variant")


def elements(document: Column, field_name: str) -> Column:
    """Return the elements of a variant's array field, or null if the field is not an array."""
    return try_variant_get(document, f"$.{field_name}", "array<variant>")


def extract_element_ids(document: Column, path: str = "$") -> Column:
    """Return the `id` text of each element of the array at `path`; null where it is missing."""
    id_structs = try_variant_get(document, path, "array<struct<id:string>>")
    return coalesce(
        transform(id_structs, lambda element: _strip_number_markers(element["id"])),
        array(),
    )


def to_json_text(value: Column) -> Column:
    """Serialize a variant, or a map of variants, to JSON."""
    return regexp_replace(to_json(value), _MARKED_NUMBER_IN_JSON, "$1")


def json_type_name(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    scalar_type_names = create_map(
        *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    # Detect arrays and objects with shallow casts, since inferring their full schema is expensive.
    return (
        when(try_variant_get(value, "$", "array<boolean>").isNotNull(), "array")
        .when(try_variant_get(value, "$", "struct<any:boolean>").isNotNull(), "object")
        .otherwise(
            coalesce(
                try_element_at(scalar_type_names, schema_of_variant(value)),
                lit("number"),
            )
        )
    )
