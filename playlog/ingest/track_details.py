"""Extraction of track details from the optional metadata in raw JSON lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    ifnull,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from playlog.functions import json_values as js
from playlog.functions.text import normalise_name, null_if_token
from playlog.plans.validation import is_accepted, validate_lines
from playlog.schemas import Table
from playlog.sources.store import Store
from playlog.sources.tables import read_listen_lines

TRACK_DETAILS = Table(
    "track_details",
    "track_id string, num_lines bigint, release_name string, duration_ms int, track_number int, "
    "tags array<string>",
)

_MAX_INT = 2**31 - 1


def extract_track_details(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write each track's release name, duration, track number and tags, which a load discards.

    Lines can conflict, so the first three use the mode across accepted lines, breaking ties by
    smallest value, and tags are the union across lines. Strings are normalised like names. Empty
    strings, numbers that are not positive integers, and values of the wrong type are ignored.
    """
    lines = validate_lines(read_listen_lines(spark, location))
    lines = lines.where(is_accepted() & null_if_token(col("track_id")).isNotNull())
    metadata = js.get_field(
        js.parse_document(js.trim_json_whitespace(col("line_text"))), "track_metadata"
    )
    # The explode stops Spark from re-parsing the line for each extracted detail.
    parsed = lines.select("track_id", explode(array(metadata)).alias("metadata"))
    values = parsed.select("track_id", inline(_extract_details(col("metadata"))))
    value_counts = (
        values.dropna("all", subset=["text", "number"]).groupBy(values.columns).count()
    )

    def when_detail(detail: str, value: Column) -> Column:
        return when(col("detail") == detail, value)

    def get_mode(detail: str, column: str) -> Column:
        return F.min(when_detail(detail, struct(-col("count"), column)))[column].alias(
            detail
        )

    details = value_counts.groupBy("track_id").agg(
        F.sum(when_detail("line", col("count"))).alias("num_lines"),
        get_mode("release_name", "text"),
        get_mode("duration_ms", "number"),
        get_mode("track_number", "number"),
        sort_array(collect_list(when_detail("tag", col("text")))).alias("tags"),
    )
    return Store(spark, output).replace(TRACK_DETAILS, details)


def _extract_details(metadata: Column) -> Column:
    """Return a line's metadata as an array of structs: `detail` and either `text` or `number`."""

    def get_field(path: str, data_type: str = "variant") -> Column:
        return try_variant_get(metadata, f"$.{path}", data_type)

    def to_struct(
        detail: str, text: Column | None = None, number: Column | None = None
    ) -> Column:
        text = lit(text).cast("string")
        number = lit(number).cast("int")
        return struct(
            lit(detail).alias("detail"), text.alias("text"), number.alias("number")
        )

    scalars = array(
        to_struct("line", number=lit(1)),
        to_struct("release_name", text=_parse_string(get_field("release_name"))),
        to_struct(
            "duration_ms",
            number=_parse_integer(get_field("additional_info.duration_ms")),
        ),
        to_struct(
            "track_number",
            number=_parse_integer(get_field("additional_info.tracknumber")),
        ),
    )
    tags = ifnull(get_field("additional_info.tags", "array<variant>"), array())
    return concat(
        scalars, transform(tags, lambda x: to_struct("tag", text=_parse_string(x)))
    )


def _parse_string(value: Column) -> Column:
    cleaned = normalise_name(try_variant_get(value, "$", "string"))
    return when((js.json_type(value) == "string") & (cleaned != ""), cleaned)


def _parse_integer(value: Column) -> Column:
    number = try_variant_get(value, "$", "double")
    is_positive_int = number.between(1, _MAX_INT) & (number == rint(number))
    return when((js.json_type(value) == "number") & is_positive_int, number)
