"""Recovery of quarantined lines with errors that can be fixed automatically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, coalesce, col, concat_ws, when

from playlog.functions.times import in_calendar, from_epoch_seconds
from playlog.plans import fields
from playlog.plans.validation import validated_columns
from playlog.schemas import LISTEN_TEXT_COLUMNS, PARSED_LISTENS, REJECTED_LINES
from playlog.sources.store import Store
from playlog.sources.tables import read_listen_lines, read_table

REPAIRED_LISTENS = PARSED_LISTENS.plus("repairs string")._replace(
    name="repaired_listens"
)

# Treat 13-digit epoch values as milliseconds; this covers the years 2001 to 2286.
_FIRST_MILLISECOND, _END_MILLISECOND = 1e12, 1e13


def repair_rejected_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Recover listens from lines rejected only for a millisecond timestamp or null names.

    Reads a warehouse's rejected_lines or a folder's listen_lines. Each output row is a parsed
    listen that lists its `repairs`, ready for `staging.replace_null_tokens` and `load_staged`.
    """
    if Store.exists(spark, location):
        lines = read_table(spark, location, REJECTED_LINES).drop("reason")
    else:
        lines = read_listen_lines(spark, location)
    return Store(spark, output).replace(REPAIRED_LISTENS, repair(lines))


def repair(lines: DataFrame) -> DataFrame:
    """Return repaired listens for lines rejected only for a millisecond timestamp or null names."""
    seconds = fields.epoch_seconds()
    is_milliseconds = (seconds >= _FIRST_MILLISECOND) & (seconds < _END_MILLISECOND)
    expected_types = {"metadata": "object", "title": "string", "artist": "string"}
    is_repairable = in_calendar(seconds) | is_milliseconds
    for name, json_type in expected_types.items():
        is_repairable &= _is_absent_or_of_type(name, json_type, "null")
    has_null_names = array_contains(array(*map(fields.type_of, expected_types)), "null")

    parsed = fields.select_from_fields(
        lines,
        **validated_columns(),
        is_repairable=is_repairable,
        rescaled=from_epoch_seconds(when(is_milliseconds, seconds / 1000)),
        repairs=concat_ws(
            "+",
            when(is_milliseconds, "milliseconds"),
            when(has_null_names, "null_names"),
        ),
    )
    listened_at = coalesce("rescaled", "listened_at").alias("listened_at")
    repaired = parsed.where(
        col("reason").isin("bad_time", "bad_metadata") & col("is_repairable")
    )
    return repaired.select(
        "file_path", "line_no", *LISTEN_TEXT_COLUMNS, listened_at, "repairs"
    )


def _is_absent_or_of_type(name: str, *json_types: str) -> Column:
    return fields.type_of(name).isNull() | fields.type_of(name).isin(*json_types)
