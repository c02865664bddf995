"""Per-user and per-day comparisons between the raw JSON lines and the warehouse.

Each job compares the lines at `location` with the `warehouse` they were loaded into. If no
warehouse is given, it compares them with the simulated result of loading them as a single file.
This serves as a dry run of the load.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from playlog.analytics.questions import ACTIVE_DAYS, get_first_song_per_user
from playlog.crosscheck.raw_questions import (
    TABLE_ORDER,
    to_partial_aggregates,
    first_songs,
)
from playlog.functions.text import normalise_name, null_if_token
from playlog.functions.times import day_of, seconds_interval
from playlog.operators.joins import join_aggregated
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.ranking import first_per_group
from playlog.operators.rolling import filter_active_days, count_rolling_users
from playlog.plans import staging
from playlog.plans.fields import select_from_fields
from playlog.plans.raw import is_usable, lenient_columns, read_leniently
from playlog.plans.star import Star
from playlog.plans.validation import is_accepted, validated_columns
from playlog.schemas import LISTEN_COLUMNS
from playlog.sources.scratch import materialize
from playlog.sources.tables import read_listen_lines, read_star

_SONG_COLUMNS = ("track_name", "artist_name")


def crosscheck_user_counts(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Compare raw and stored listen counts for each user.

    Deduplication lowers the stored count, while track name variants raise it.
    """
    raw, stored = _read_sides(spark, location, warehouse)
    raw_counts = raw.groupBy("user_id").agg(count("*").alias("raw_listens"))
    stored_counts = stored.counts().withColumnRenamed("num_listens", "stored_listens")
    joined = raw_counts.join(stored_counts, "user_id", "full").fillna(0)
    return joined.withColumn("difference", col("stored_listens") - col("raw_listens"))


def crosscheck_first_songs(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each user's raw and stored first song after normalising the raw names."""
    raw, stored = _read_sides(
        spark, location, warehouse, *TABLE_ORDER, *_SONG_COLUMNS, "listened_at"
    )
    cleaned_song = struct(
        *(
            null_if_token(normalise_name(col(name))).alias(name)
            for name in _SONG_COLUMNS
        )
    )
    raw_songs = first_songs(to_partial_aggregates(raw)).select(
        "user_id", "listened_at", cleaned_song
    )
    stored_songs = stored.first_songs().select(
        "user_id", "listened_at", struct(*_SONG_COLUMNS)
    )
    joined = raw_songs.toDF("user_id", "raw_listened_at", "raw_song").join(
        stored_songs.toDF("user_id", "stored_listened_at", "stored_song"),
        "user_id",
        "full",
    )
    raw_time = col("raw_listened_at")
    stored_time = col("stored_listened_at")
    same_second = (raw_time >= stored_time) & (
        raw_time < stored_time + seconds_interval(1)
    )
    match_status = (
        when(stored_time.isNull(), "raw_only")
        .when(raw_time.isNull(), "stored_only")
        .when(~same_second, "other_time")
        .when(col("raw_song") != col("stored_song"), "other_song")
        .otherwise("same")
    )
    return joined.select(
        "user_id", raw_time, stored_time, match_status.alias("verdict")
    )


def crosscheck_active_users(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    window_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Compare raw and stored rolling active users for each day with listens.

    `users_differing` counts the users who are active on only one side.
    """
    raw, stored = _read_sides(spark, location, warehouse, "listened_at")

    def tag_user_days(listens: DataFrame, side: str) -> DataFrame:
        side_col = explode(lit([side, "either"])).alias("side")
        return listens.select(
            "user_id", day_of("listened_at").alias("listen_date"), side_col
        )

    def sum_active(side: str) -> Column:
        return F.sum(when(col("side") == side, col("active")).otherwise(0))

    user_days = (
        tag_user_days(raw, "raw")
        .union(tag_user_days(stored.times(), "stored"))
        .distinct()
    )
    daily = (
        count_rolling_users(user_days, {"active": window_days}, by=["side"])
        .groupBy("listen_date")
        .agg(
            sum_active("raw").alias("raw_active"),
            sum_active("stored").alias("stored_active"),
            (2 * sum_active("either") - sum_active("raw") - sum_active("stored")).alias(
                "users_differing"
            ),
            F.sum("day_users").alias("day_users"),
        )
    )
    return filter_active_days(daily).drop("day_users")


class _WarehouseSide(NamedTuple):
    """Stored side of a comparison, read from an existing warehouse."""

    star: Star

    def counts(self) -> DataFrame:
        return self.star.listens_per_user()

    def first_songs(self) -> DataFrame:
        return get_first_song_per_user(self.star)

    def times(self) -> DataFrame:
        return self.star.user_days().withColumnRenamed("listen_date", "listened_at")


class _StagedSide(NamedTuple):
    """Stored side of a comparison, derived from complete staged rows without surrogate keys."""

    staged: DataFrame

    def counts(self) -> DataFrame:
        """Count listens per user. Each distinct row fans out to one fact per track name variant."""
        variant_counts = (
            self.staged.select("track_id", *_SONG_COLUMNS)
            .distinct()
            .groupBy("track_id")
            .count()
        )
        multi_variant_tracks = materialize(variant_counts.where(col("count") > 1))
        num_listens = F.sum(coalesce("count", lit(1))).alias("num_listens")
        joined = join_dimensions(
            self.staged.distinct(),
            Dimension(multi_variant_tracks, ["track_id"], "left"),
        )
        return joined.groupBy("user_id").agg(num_listens)

    def first_songs(self) -> DataFrame:
        """Return each user's first song.

        Timestamp ties are broken by track id, then name variant, to match fact insertion order.
        """
        listens = self.staged.drop(*_SONG_COLUMNS)
        earliest = first_per_group(listens, ["user_id"], ["listened_at", "track_id"])
        first_variants = first_per_group(
            self.staged.select("track_id", *_SONG_COLUMNS), ["track_id"], _SONG_COLUMNS
        )
        return join_aggregated(earliest, first_variants, "track_id")

    def times(self) -> DataFrame:
        return self.staged


def _read_sides(
    spark: SparkSession, location: str, warehouse: str | None, *raw_columns: str
) -> tuple[DataFrame, _WarehouseSide | _StagedSide]:
    """Return the raw listens (with at least `user_id` and `raw_columns`) and the stored side."""
    lines = read_listen_lines(spark, location)
    if warehouse is not None:
        return read_leniently(lines).where(is_usable()), _WarehouseSide(
            read_star(spark, warehouse)
        )

    # Parse each line once for both the strict and the lenient columns.
    strict = struct(
        *(column.alias(name) for name, column in validated_columns().items())
    )
    parsed = select_from_fields(lines, strict=strict, **lenient_columns())
    materialized = materialize(
        parsed.select("strict", "problem", "user_id", *raw_columns)
    )
    accepted = (
        materialized.select("strict.*").where(is_accepted()).select(*LISTEN_COLUMNS)
    )
    staged = staging.filter_complete(staging.replace_null_tokens(accepted))
    return materialized.where(is_usable()), _StagedSide(staged)
