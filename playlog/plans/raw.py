"""Lenient parsing of JSON listen lines, without the cleaning applied during a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from playlog.functions import json_values as js
from playlog.functions.times import in_calendar, from_fractional_epoch_seconds
from playlog.plans import fields
from playlog.plans.fields import field_text, type_of

BLANK = "blank"


def read_leniently(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into `problem`, `user_id`, `track_name`, `artist_name` and `listened_at`.

    A line is usable (`problem` is null) if it is a single JSON object with a string user_name, a
    numeric or boolean listened_at, and both names in track_metadata. Strings are left unchanged,
    non-string names are serialized as compact JSON, and timestamps keep microsecond precision.
    """
    return fields.select_from_fields(lines, **lenient_columns())


def lenient_columns() -> dict[str, Column]:
    """Return the column expressions that `read_leniently` adds."""
    seconds = fields.epoch_seconds()
    parse_error = when(fields.stripped_line() == "", BLANK).otherwise("not_json")
    problem = (
        when(~fields.is_object(), parse_error)
        .when(~type_of("user").eqNullSafe("string"), "bad_user")
        .when(
            (type_of("time") == "string") | ~in_calendar(seconds).eqNullSafe(True),
            "bad_time",
        )
        .when(type_of("title").isNull() | type_of("artist").isNull(), "bad_metadata")
    )
    return {
        "problem": problem,
        "user_id": field_text("user"),
        "track_name": _raw_field_text("title"),
        "artist_name": _raw_field_text("artist"),
        "listened_at": from_fractional_epoch_seconds(seconds),
    }


def is_usable() -> Column:
    """Return whether a leniently parsed line is a valid listen."""
    return col("problem").isNull()


def has_reportable_problem() -> Column:
    """Return whether a leniently parsed line has a problem other than being blank."""
    return col("problem") != BLANK


def _raw_field_text(name: str) -> Column:
    json_type, text = type_of(name), field_text(name)
    # Compact JSON would render large decimals in scientific notation.
    use_raw_text = (json_type == "string") | (
        (json_type == "number") & text.contains(".")
    )
    json_text = js.compact_json(fields.stripped_line(), fields.FIELD_PATHS[name])
    return when(use_raw_text, text).when(json_type != "null", json_text)
