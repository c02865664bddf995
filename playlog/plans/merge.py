"""Determine the rows that an incoming batch adds to the star schema.

A batch may span many files, numbered by `file_no`. The result is equivalent to loading them
sequentially, but needs no loop: existing rows are immutable, so each user, track id or listen is
inserted from the first file that contains it and ignored in later files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.pruning import find_duplicate_candidates
from playlog.operators.ranking import tied_for_first
from playlog.plans.star import Star
from playlog.sources.scratch import materialize

# Sort orders for assigning surrogate keys to new rows. Strings sort by code point, nulls first.
USER_ORDER = ("file_no", "user_id")
TRACK_ORDER = ("file_no", "track_id", "track_name", "artist_name")
FACT_ORDER = ("file_no", "user_id", "listened_at", "track_sk", "user_sk")

FACT_IDENTITY = ["user_sk", "track_sk", "listened_at"]


def find_new_users(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user id missing from the dimension, with the first file that contains it."""
    incoming_users = listens.groupBy("user_id").agg(F.min("file_no").alias("file_no"))
    return incoming_users.join(users, "user_id", "left_anti")


def find_new_tracks(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each name variant of track ids missing from the dimension, with its first file."""
    name_variants = listens.groupBy("track_id", "track_name", "artist_name")
    return name_variants.agg(F.min("file_no").alias("file_no")).join(
        tracks, "track_id", "left_anti"
    )


def build_facts(listens: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join materialized listens to every `user_sk` and `track_sk` that matches their ids.

    Tracks are joined on id only, so a listen produces one fact row per stored name variant.
    """
    return join_dimensions(
        listens,
        Dimension(tracks.select("track_id", "track_sk"), ["track_id"]),
        Dimension(users.select("user_id", "user_sk"), ["user_id"]),
    )


def keep_first_file_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """For each key, keep all rows from the first file that contains it."""
    return tied_for_first(df, key_cols, ["file_no"])


def with_stored_flag(
    listens: DataFrame, star: Star, *extra_dimensions: Dimension
) -> DataFrame:
    """Add `is_stored`: true if a fact exists under any surrogate keys of the listen, else null."""
    fact_keys = build_facts(listens, star.users, star.tracks).select(*FACT_IDENTITY)
    _, candidates = find_duplicate_candidates(fact_keys, star.facts, FACT_IDENTITY)
    existing = materialize(
        star.with_track_id(star.with_user_id(candidates), "track_sk").distinct()
    )
    flag_lookup = Dimension(
        existing.withColumn("is_stored", lit(True)), existing.columns, "left"
    )
    return join_dimensions(listens, flag_lookup, *extra_dimensions)


def with_status(listens: DataFrame, star: Star) -> DataFrame:
    """Add the minimum `user_sk` and `track_sk` for each listen's ids, and a `status`.

    The status is unknown_user or unknown_track if a dimension row is missing, stored if the fact
    table contains the listen under any of its keys, and new otherwise.
    """
    keyed = with_stored_flag(
        listens,
        star,
        _build_min_key_lookup(star.users, "user_id", "user_sk"),
        _build_min_key_lookup(star.tracks, "track_id", "track_sk"),
    )
    status = (
        when(isnull("user_sk"), "unknown_user")
        .when(isnull("track_sk"), "unknown_track")
        .when(col("is_stored"), "stored")
        .otherwise("new")
    )
    return keyed.select(*listens.columns, "user_sk", "track_sk", status.alias("status"))


def _build_min_key_lookup(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> Dimension:
    min_keys = dimension.groupBy(natural_key).agg(
        F.min(surrogate_key).alias(surrogate_key)
    )
    return Dimension(
        min_keys,
        [natural_key],
        "left",
        bounded_by=dimension.select(natural_key, surrogate_key),
    )
