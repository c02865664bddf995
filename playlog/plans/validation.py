"""Strict validation of JSON listen lines, the first step of every load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from playlog.functions import json_values as js
from playlog.functions.text import normalise_name
from playlog.functions.times import in_calendar, from_epoch_seconds
from playlog.plans import fields
from playlog.plans.fields import field_text, type_of
from playlog.schemas import LISTEN_COLUMNS


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate `line_text`, adding a rejection `reason` and the five listen columns.

    An accepted line has a null reason, unmodified ids, trimmed lower-case names (empty if absent)
    and a timestamp floored to the second. A rejected line has the first reason that applies, and
    its listen columns are undefined:

    not_json       the whole line is not exactly one strict JSON object
    missing_field  user_name, recording_msid or listened_at is absent, null, false, 0 or empty
    bad_id         user_name or recording_msid is an array or an object
    bad_time       listened_at is not a number, numeric string or true, or is outside years 1-9999
    bad_metadata   track_metadata is not an object, or a name in it is not a string
    """
    return fields.select_from_fields(lines, **validated_columns())


def validated_columns() -> dict[str, Column]:
    """Return the column expressions that `validate_lines` adds, keyed by name."""
    seconds = fields.epoch_seconds()
    has_invalid_name = (type_of("title") != "string") | (type_of("artist") != "string")
    reason = (
        when(~fields.is_object() | fields.has_non_json_padding(), "not_json")
        .when(
            _is_missing("user") | _is_missing("track") | _is_missing("time"),
            "missing_field",
        )
        .when(_is_container("user") | _is_container("track"), "bad_id")
        .when(~in_calendar(seconds).eqNullSafe(True), "bad_time")
        .when(has_invalid_name | (type_of("metadata") != "object"), "bad_metadata")
    )
    return {
        "reason": reason,
        "user_id": _id_text("user"),
        "track_id": _id_text("track"),
        "track_name": coalesce(normalise_name(field_text("title")), lit("")),
        "artist_name": coalesce(normalise_name(field_text("artist")), lit("")),
        "listened_at": from_epoch_seconds(seconds),
    }


def is_accepted() -> Column:
    """Return a predicate that is true for lines that passed validation."""
    return col("reason").isNull()


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted listens with their `file_path` and `line_no`."""
    return validated_df.where(is_accepted()).select(
        "file_path", "line_no", *LISTEN_COLUMNS
    )


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their `file_path`, `line_no` and `reason`."""
    return validated_df.where(~is_accepted()).select(
        "file_path", "line_no", "reason", "line_text"
    )


def clear_accepted_text(validated_df: DataFrame) -> DataFrame:
    """Set `line_text` to null on accepted lines, since it accounts for most of their size."""
    return validated_df.withColumn("line_text", when(~is_accepted(), col("line_text")))


def _is_missing(field: str) -> Column:
    json_type = type_of(field)
    text = field_text(field)
    numeric_value = (
        fields.epoch_seconds() if field == "time" else text.try_cast("double")
    )
    return (
        when(json_type == "string", text == "")
        .when(json_type == "number", numeric_value == 0)
        .otherwise(text.isNull() | text.isin("false", "[]", "{}"))
    )


def _is_container(field: str) -> Column:
    return type_of(field).isin("array", "object")


def _id_text(field: str) -> Column:
    return (
        when(type_of(field) == "string", field_text(field))
        .when(
            type_of(field) == "number",
            js.raw_number_text(fields.stripped_line(), fields.FIELD_PATHS[field]),
        )
        .when(type_of(field) == "boolean", "True")
    )
