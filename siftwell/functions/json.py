"""Strict JSON parsing built on Spark's variant type.

``from_json`` is lenient enough to accept malformed input: it ignores trailing content after the first value and
coerces numbers and objects to strings. Variants preserve field types, but their parser also stops after the first
value. The input is therefore parsed as the array ``[text, sentinel]``, where the sentinel is an object with a random
key that the input cannot predict. The sentinel is the second element only if the input was exactly one value.

The variant parser also rejects some valid objects: those with duplicate keys, over 1,000 nesting levels, or a very
long number, key or string. Rejected input falls back to ``from_json`` with its limits disabled.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import with_columns_once

_SENTINEL = secrets.token_hex(12)

# Maximum object nesting depth for field lookups.
MAX_PATH_DEPTH = 3

_STRICT_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647', 'maxStringLen', '2147483647'
)"""

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Captures a string in two groups. Keys are truncated to 20,000 characters, as the key length limit cannot be disabled.
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_TRUNCATION_PATTERN = (
    rf'("{_CHARACTER}{{0,20000}}+)(?:{_CHARACTER}++(?="\s*+:))?+((?:[^"\\]++|\\.)*+"?)'
)

# Regex replacements that wrap every value in a single-field object keyed by its type, so one schema fits any input.
_WRAPPER_REPLACEMENTS = {
    **{
        rf'\G((?:[^"\{bracket}]++|{_STRING})*+)\{bracket}': f"$1{wrapped}"
        for bracket, wrapped in {
            "{": '{"object":{',
            "}": "}}",
            "[": '{"array":[',
            "]": "]}",
        }.items()
    },
    rf"\G((?:[\s{{}}\[\],:]++|{_STRING}(?=\s*+:))*+)({_STRING}|[\w.+-]++)": '$1{"scalar":$2}',
}


def _build_wrapped_schema(depth: int) -> str:
    """Build the schema for wrapped values. The parser skips deeper levels without recursing, so cannot overflow."""
    object_type = (
        f"map<string, {_build_wrapped_schema(depth - 1)}>" if depth else "struct<>"
    )
    return f"struct<scalar: variant, object: {object_type}>"


def _unwrap_sql(wrapped: str, depth: int) -> str:
    """Build SQL to unwrap a value to a variant, dropping duplicate keys, array elements and fields beyond ``depth``."""
    object_sql = "parse_json('{}')"
    if depth:
        entries = f"transform(map_entries({wrapped}.object), (entry, place) -> struct(entry.key, place, entry.value))"
        comparator = "(a, b) -> CASE WHEN a.key < b.key THEN -1 WHEN a.key > b.key THEN 1 ELSE a.place - b.place END"
        object_sql = f"""transform(array(array_sort({entries}, {comparator})), sorted ->
            to_variant_object(map_from_entries(transform(
                filter(sorted, (entry, place) -> NOT get(sorted, place + 1).key <=> entry.key),
                entry -> struct(entry.key, {_unwrap_sql("entry.value", depth - 1)})
            )))
        )[0]"""
    return f"if({wrapped}.object IS NULL, coalesce({wrapped}.scalar, parse_json('[]')), {object_sql})"


def _parse_json_fallback(input_col: str) -> Column:
    """Parse a text column with ``from_json``. Returns null unless the text is exactly one JSON object."""
    with_sentinel = f"""'[' || `{input_col}` || ',{{"{_SENTINEL}":true}}]'"""
    validated = f"from_json({with_sentinel}, 'array<struct<`{_SENTINEL}`: boolean>>', {_STRICT_PARSER_OPTIONS})"
    wrapped = f"`{input_col}`"
    for pattern, replacement in _WRAPPER_REPLACEMENTS.items():
        wrapped = f"regexp_replace({wrapped}, r'{pattern}', '{replacement}')"
    parsed = f"from_json({wrapped}, 'array<{_build_wrapped_schema(MAX_PATH_DEPTH)}>', {_STRICT_PARSER_OPTIONS})"
    document = f"to_variant_object(transform({parsed}, whole -> {_unwrap_sql('whole', MAX_PATH_DEPTH)}))"
    return F.expr(f"CASE WHEN get({validated}, 1).`{_SENTINEL}` THEN {document} END")


def with_json_object(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Parse ``text`` into column ``name`` for the accessors below; null unless it is exactly one JSON object.

    Duplicate keys resolve to the last value. Field lookups are unaffected by the depth or length of other fields.
    """
    text = F.col(text) if isinstance(text, str) else text
    document = F.col(name)
    fallback_col = f"{name}_refused"
    with_sentinel = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":true}}]'))
    parsed_df = with_columns_once(df, **{name: F.try_parse_json(with_sentinel)})
    has_sentinel = F.try_variant_get(
        name, f'$[1]["{_SENTINEL}"]', "variant"
    ).isNotNull()
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    needs_fallback = document.isNull() & trimmed.startswith("{") & trimmed.endswith("}")
    # Leave the object inside the array, because extracting it would copy it.
    first_pass = {name: F.when(has_sentinel & _has_object_at(name), document)}
    first_pass[fallback_col] = F.when(
        needs_fallback, F.regexp_replace(text, _STRING_TRUNCATION_PATTERN, "$1$2")
    )
    second_pass = F.when(F.col(fallback_col).isNull(), document).otherwise(
        _parse_json_fallback(fallback_col)
    )
    return (
        with_columns_once(parsed_df, **first_pass)
        .withColumn(name, second_pass)
        .drop(fallback_col)
    )


def _get_path(document: Column | str, keys: tuple[str, ...], data_type: str) -> Column:
    if len(keys) > MAX_PATH_DEPTH:
        raise ValueError(f"members can be looked up through {MAX_PATH_DEPTH} levels")
    json_path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
    return F.try_variant_get(document, f"$[0]{json_path}", data_type)


def _has_object_at(document: Column | str, *keys: str) -> Column:
    return _get_path(document, keys, "struct<>").isNotNull()


def type_at(document: Column | str, *keys: str) -> Column:
    """Return a nested field's type: OBJECT, ARRAY, STRING, BOOLEAN, BIGINT, DECIMAL, DOUBLE or VOID; null if absent."""
    # Only extract scalars for schema inference. On a deeply nested object or one with colliding keys,
    # Spark overflows its stack or raises, and a single such record would fail the job.
    scalar_type = F.substring_index(
        F.schema_of_variant(_get_path(document, keys, "variant")), "(", 1
    )
    return (
        F.when(_has_object_at(document, *keys), "OBJECT")
        .when(_get_path(document, keys, "array<struct<>>").isNotNull(), "ARRAY")
        .otherwise(scalar_type)
    )


def string_at(document: Column | str, *keys: str) -> Column:
    """Return the nested field if it is a JSON string, otherwise null."""
    # Any value can be cast to string, but only a string can be cast to binary.
    return _get_path(document, keys, "binary").cast("string")


def strings_at(document: Column | str, *keys: str) -> Column:
    """Return the nested object as a map, with non-string values set to null; null if it is not an object."""
    return _get_path(document, keys, "map<string, binary>").cast("map<string, string>")


def integer_at(document: Column | str, *keys: str) -> Column:
    """Return the nested field if it is a 64-bit integer written without a fraction or exponent, otherwise null."""
    return F.when(
        type_at(document, *keys) == "BIGINT", _get_path(document, keys, "bigint")
    )


def number_at(document: Column | str, *keys: str) -> Column:
    """Return the nested field as a double if it is a JSON number, otherwise null. Overflow yields infinity."""
    return F.when(
        type_at(document, *keys).isin("BIGINT", "DECIMAL", "DOUBLE"),
        _get_path(document, keys, "double"),
    )
