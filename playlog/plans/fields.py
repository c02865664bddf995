"""Extract fields and their JSON types from listen lines, before any validation.

Nearly every line matches the expected schema of four strings and a number, and needs only one
typed parse (the fast path). The rest are reparsed as a variant, which distinguishes 0 from "0" and
null from a missing field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, regexp_extract, struct, when

from playlog.functions import json_values as js
from playlog.functions.text import strip

FIELD_PATHS = {
    "user": "user_name",
    "track": "recording_msid",
    "time": "listened_at",
    "title": "track_metadata.track_name",
    "artist": "track_metadata.artist_name",
    "metadata": "track_metadata",
}

_TEXT_FIELDS = ("user", "track", "title", "artist")
_EXPECTED_TYPES = {
    **dict.fromkeys(_TEXT_FIELDS, "string"),
    "time": "number",
    "metadata": "object",
}
_EXPECTED_RECORD_SCHEMA = (
    "user_name string, recording_msid string, listened_at double, "
    "track_metadata struct<track_name string, artist_name string>"
)
_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def select_from_fields(lines: DataFrame, **columns: Column) -> DataFrame:
    """Parse `line_text` and add `columns`, which are built from this module's field accessors."""
    js.allow_duplicate_keys(lines.sparkSession)
    line = col("line_text")
    is_fast_path = col("is_usual")
    document = col("document")
    typed_fields = {name: col(f"record.{FIELD_PATHS[name]}") for name in _TEXT_FIELDS}

    matches_schema = col("record.listened_at").isNotNull()
    for text in typed_fields.values():
        matches_schema &= js.is_unambiguous_string(text)
    parsed = (
        lines.withColumn("typed", js.parse_typed(line, _EXPECTED_RECORD_SCHEMA))
        .withColumn("record", js.get_typed_record(col("typed")))
        .withColumn("is_usual", matches_schema.eqNullSafe(True))
        .withColumn("body", when(~is_fast_path, strip(line)))
        .withColumn("document", js.parse_document(stripped_line()))
    )

    fields = {"is_object": is_fast_path | js.is_single_object(document)}
    for name, path in FIELD_PATHS.items():
        json_type = js.json_type(js.get_field(document, path))
        fields[f"{name}_type"] = when(is_fast_path, _EXPECTED_TYPES[name]).otherwise(
            json_type
        )
    for name in (*_TEXT_FIELDS, "time"):
        text = js.get_field(document, FIELD_PATHS[name], "string")
        fields[f"{name}_text"] = when(is_fast_path, typed_fields.get(name)).otherwise(
            text
        )

    extracted = _block_filter_pushdown(
        parsed.withColumns(fields).drop("typed", "document")
    )
    result = extracted.withColumn("seconds", _parse_seconds()).withColumns(columns)
    return _block_filter_pushdown(result.select(*lines.columns, *columns))


def stripped_line() -> Column:
    """Return the line trimmed of any whitespace; null on the fast path, which does not need it."""
    return col("body")


def is_object() -> Column:
    """Return whether the stripped line is exactly one JSON object."""
    return col("is_object")


def has_non_json_padding() -> Column:
    """Return whether the line starts or ends with whitespace that JSON does not allow."""
    return ~col("is_usual") & (
        js.trim_json_whitespace(col("line_text")) != stripped_line()
    )


def type_of(name: str) -> Column:
    """Return the JSON type of a field in `FIELD_PATHS`, or null if the field is missing."""
    return col(f"{name}_type")


def field_text(name: str) -> Column:
    """Return a string's value or another type's JSON text. For numeric times, see `epoch_seconds`."""
    return col(f"{name}_text")


def epoch_seconds() -> Column:
    """Return the time in epoch seconds if it is a number, decimal string or boolean (1 or 0)."""
    return col("seconds")


def _parse_seconds() -> Column:
    json_type = type_of("time")
    text = field_text("time")
    # The regex rejects non-decimal strings that Spark's cast accepts, such as "1d" or "NaN".
    decimal = regexp_extract(strip(text), _DECIMAL_NUMBER, 0)
    return (
        when(col("is_usual"), col("record.listened_at"))
        .when(json_type == "number", text.try_cast("double"))
        .when(json_type == "boolean", (text == "true").cast("double"))
        .when(json_type == "string", decimal.try_cast("double"))
    )


def _block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator that acts as an optimizer barrier.

    Spark pushes a filter below a projection by inlining the expressions it references, which would
    parse each line many times. The generator blocks that pushdown. It also ends the generated
    method, which would otherwise exceed the JVM's size limit for JIT compilation.
    """
    return df.select(inline(array(struct("*"))))
