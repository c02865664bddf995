"""Strict parsing of lines that should each contain exactly one JSON object.

Spark's parsers stop after the first value and ignore trailing content. Each line is therefore
parsed as the array [line, marker]: it held exactly one value if the marker is the second element.
"""

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomised so that input data cannot collide with the marker.
_END_MARKER = f"end{uuid4().hex[:16]}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_AMBIGUOUS_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?+\d[\d.eE+-]*+)\z)'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)'

# Maps the first two letters of a variant's type name to the JSON type.
_JSON_TYPES = {
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects. Spark offers this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_typed(line: Column, fields: str) -> Column:
    """Parse a line with the `fields` schema for `get_typed_record`.

    Faster than `parse_document`.
    """
    wrapped = concat(lit(f'{{"{_END_MARKER}":'), _wrap_with_end_marker(line), lit("}"))
    schema = f"{_END_MARKER} array<struct<{fields}, {_END_MARKER} int>>, error string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def get_typed_record(parsed: Column) -> Column:
    """Return the parsed struct, or null unless the line was a single object matching the schema.

    String fields also accept other JSON types as JSON text; see `is_unambiguous_string`.
    """
    has_end_marker = get(parsed[_END_MARKER], 1)[_END_MARKER].isNotNull()
    return when(parsed["error"].isNull() & has_end_marker, get(parsed[_END_MARKER], 0))


def is_unambiguous_string(text: Column) -> Column:
    """Check whether a string field of a typed record can only have come from a JSON string."""
    return ~text.rlike(_AMBIGUOUS_STRING_PATTERN)


def trim_json_whitespace(line: Column) -> Column:
    """Remove leading and trailing JSON whitespace from a line."""
    is_trimmed = line.startswith("{") & line.endswith("}")
    return when(is_trimmed, line).otherwise(btrim(line, lit(" \t\r\n")))


def parse_document(text: Column) -> Column:
    """Parse a line as a variant for `is_single_object` and `get_field`.

    The line must already be trimmed with `trim_json_whitespace`.
    """
    return when(text.startswith("{"), try_parse_json(_wrap_with_end_marker(text)))


def is_single_object(document: Column) -> Column:
    """Check whether the whole line was exactly one JSON object."""
    return try_variant_get(document, f"$[1].{_END_MARKER}", "variant").isNotNull()


def get_field(document: Column, path: str = "", data_type: str = "variant") -> Column:
    """Return the value at a dotted path, or the whole object if the path is empty.

    Returns null if the field is missing or cannot be cast to `data_type`. As a variant, a JSON
    null is preserved and so differs from a missing field.
    """
    return try_variant_get(document, f"$[0].{path}" if path else "$[0]", data_type)


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array, object); SQL null if missing."""
    entries = ", ".join(f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items())
    return expr(f"map({entries})")[substring(schema_of_variant(value), 1, 2)]


def raw_number_text(text: Column, path: str) -> Column:
    """Return a number's original text, such as 1.50 or 1e3, which a variant does not preserve.

    This re-parses the line, so guard it with `when`.
    """
    quoted = regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
    return try_variant_get(try_parse_json(quoted), f"$.{path}", "string")


def compact_json(text: Column, path: str) -> Column:
    """Return a value as compact JSON in its original key order, which a variant does not preserve.

    This re-parses the line, so guard it with `when`.
    """
    keys = path.split(".")
    schema = "string"
    for key in reversed(keys):
        schema = f"struct<{key}: {schema}>"
    value = from_json(text, schema)
    for key in keys:
        value = value[key]
    return value


def _wrap_with_end_marker(line: Column) -> Column:
    return concat(lit("["), line, lit(f',{{"{_END_MARKER}":0}}]'))
