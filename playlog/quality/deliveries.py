"""Data quality checks that run on a delivery before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from playlog.functions import json_values as js
from playlog.operators.joins import Dimension, join_dimensions, unpivot_counts
from playlog.plans import merge, staging
from playlog.plans.validation import select_accepted, validate_lines
from playlog.schemas import DIM_TRACK, LISTEN_COLUMNS, STG_LISTENS
from playlog.sources.scratch import materialize
from playlog.sources.tables import read_listen_lines, read_star, read_table

_TRACK_VARIANT_COLUMNS = ("track_id", "track_name", "artist_name")


def preview_staged_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Count staged rows by expected load outcome. The counts sum to the delivery's row count.

    Incomplete, duplicate and already loaded rows would be dropped. The rest would be inserted,
    along with a new dimension row if their user or track is unknown.
    """
    staged_df = read_table(spark, location, STG_LISTENS)
    deduplicated_df = materialize(
        staging.filter_complete(staged_df).groupBy(*LISTEN_COLUMNS).count()
    )
    status_df = merge.with_status(deduplicated_df, read_star(spark, location))
    statuses = ("stored", "new", "unknown_user", "unknown_track")
    return unpivot_counts(
        "outcome",
        "num_rows",
        staged_df.agg(count_if(~staging.is_complete()).alias("incomplete")),
        deduplicated_df.agg(zeroifnull(F.sum(col("count") - 1)).alias("repeated")),
        status_df.agg(
            *(count_if(col("status") == status).alias(status) for status in statuses)
        ),
    )


def ignored_track_renames(spark: SparkSession, location: str) -> DataFrame:
    """Find new staged name variants of existing tracks, which insert-only dim_track would drop."""
    staged_df = staging.filter_complete(read_table(spark, location, STG_LISTENS))
    existing_df = read_table(spark, location, DIM_TRACK).select(*_TRACK_VARIANT_COLUMNS)
    new_variants_df = (
        staged_df.select(*_TRACK_VARIANT_COLUMNS).distinct().exceptAll(existing_df)
    )
    renames_df = materialize(new_variants_df.join(existing_df, "track_id", "left_semi"))
    # Use a struct as the join key so that names are compared null-safely.
    variant_key = struct(*_TRACK_VARIANT_COLUMNS).alias("spelling")
    renames_dim = Dimension(
        renames_df.select(variant_key), ["spelling"], bounded_by=renames_df
    )
    return (
        join_dimensions(staged_df.select("*", variant_key), renames_dim)
        .distinct()
        .groupBy(*_TRACK_VARIANT_COLUMNS)
        .agg(
            count("*").alias("num_listens"),
            count_distinct("user_id").alias("num_users"),
            F.max("listened_at").alias("last_listened_at"),
        )
    )


def repeated_listens_across_files(spark: SparkSession, location: str) -> DataFrame:
    """Count each `.json` file's cross-file duplicate listens, by the file they first appear in."""
    listen_key = ["listened_at", "user_id", "track_id"]
    lines_df = read_listen_lines(spark, location)
    return (
        select_accepted(
            validate_lines(lines_df.where(col("file_path").rlike(r"(?i)\.json\z")))
        )
        .select(*listen_key, col("file_path").alias("later_file"))
        .distinct()
        .withColumn(
            "first_file", F.min("later_file").over(Window.partitionBy(*listen_key))
        )
        .where(col("first_file") != col("later_file"))
        .groupBy("first_file", "later_file")
        .agg(count("*").alias("shared_listens"))
    )


def json_field_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count occurrences of each field by JSON type, to detect schema drift before a load."""
    js.allow_duplicate_keys(spark)
    line = col("line_text")
    document = col("document")

    def get_members(path: str) -> Column:
        return js.get_field(document, path, "map<string, variant>")

    members_by_scope = create_map(
        lit("record"),
        get_members(""),
        lit("track_metadata"),
        get_members("track_metadata"),
    )
    # Check for objects first, since inferring their type computes the full nested schema.
    is_object = col("value").try_cast("struct<>").isNotNull()
    json_type = when(is_object, "object").otherwise(js.json_type(col("value")))
    return (
        read_listen_lines(spark, location)
        .withColumn("document", js.parse_document(js.trim_json_whitespace(line)))
        .select(
            "file_path", explode(when(js.is_single_object(document), members_by_scope))
        )
        .toDF("file_path", "scope", "members")
        .select("file_path", "scope", explode("members").alias("field_name", "value"))
        .groupBy("scope", "field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("num_lines"),
            count_distinct("file_path").alias("num_files"),
        )
    )
