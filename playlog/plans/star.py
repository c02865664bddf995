"""Star schema views shared by reports.

Surrogate keys are unique but natural ids are not: a user id may have several keys, and a track id
has one per name variant, each with its own fact row. Reports therefore count by id and distinguish
*listens* (fact rows) from *plays* (listens deduplicated across name variants and duplicate rows).
Facts whose key is missing from a dimension are dropped wherever that dimension is joined.

When all facts must be shuffled, each string is represented by its minimum surrogate key:
`user_key` for a user id, `track_key` for a track id and `artist_key` for an artist name. This
halves the shuffle size, and the strings are joined back once the result is small.
"""

from collections.abc import Callable
from datetime import date
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from playlog.functions.times import day_of, start_of_day
from playlog.operators.joins import Dimension, join_dimensions, join_aggregated
from playlog.operators.sizing import broadcast_if_small
from playlog.schemas import DIM_TRACK, DIM_USER, FACT_LISTEN, Table

Item = Literal["track_key", "artist_key"]


class Star:
    """Access to dim_user, dim_track and fact_listen, each loaded lazily through `read`."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)

    @property
    def users(self) -> DataFrame:
        return self.read(DIM_USER)

    @property
    def tracks(self) -> DataFrame:
        return self.read(DIM_TRACK)

    @property
    def facts(self) -> DataFrame:
        return self.read(FACT_LISTEN)

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a Star with the same dimensions and the given fact table."""
        return Star(lambda table: facts if table == FACT_LISTEN else self.read(table))

    def where(self, condition: Column) -> "Star":
        """Return a Star with the facts filtered by `condition`."""
        return self.with_facts(self.facts.where(condition))

    def before(self, day: date) -> "Star":
        """Return a Star with only the listens before `day`."""
        return self.where(
            (col("listened_at") < start_of_day(day)) & (col("listen_month") < day)
        )

    def user_keys(self) -> DataFrame:
        """Map each `user_sk` to its `user_key`."""
        return _map_to_min_keys(self.users, "user_id", "user_sk", "user_key")

    def track_keys(self) -> DataFrame:
        """Map each `track_sk` to its `track_key`."""
        return _map_to_min_keys(self.tracks, "track_id", "track_sk", "track_key")

    def artist_keys(self) -> DataFrame:
        """Map each `track_sk` to its `artist_key`, or null if the track has no artist."""
        keyed = join_aggregated(self.tracks, self.artists(), "artist_name", "left")
        return keyed.select("track_sk", "artist_key")

    def artists(self) -> DataFrame:
        """Map each `artist_name` to its `artist_key`."""
        tracks_with_artist = self.tracks.where(col("artist_name").isNotNull())
        return tracks_with_artist.groupBy("artist_name").agg(
            F.min("track_sk").alias("artist_key")
        )

    def with_user_id(self, df: DataFrame, key_col: str = "user_sk") -> DataFrame:
        """Replace the user key column `key_col` with `user_id`."""
        user_ids = self.users.select(col("user_sk").alias(key_col), "user_id")
        return df.join(broadcast_if_small(user_ids), key_col).drop(key_col)

    def with_track_id(
        self, df: DataFrame, key_col: str = "track_key", output_col: str = "track_id"
    ) -> DataFrame:
        """Replace the track key column `key_col` with track ids in `output_col`."""
        return df.join(
            self.tracks.select("track_sk", "track_id").toDF(key_col, output_col),
            key_col,
        ).drop(key_col)

    def with_artist_name(
        self,
        df: DataFrame,
        key_col: str = "artist_key",
        output_col: str = "artist_name",
    ) -> DataFrame:
        """Replace the artist key column `key_col` with artist names in `output_col`."""
        track_artists = self.tracks.select("track_sk", "artist_name")
        artist_names = broadcast_if_small(
            self.artists().toDF(output_col, key_col), bounded_by=track_artists
        )
        return df.join(artist_names, key_col).drop(key_col)

    def listens_per_user(self, **periods: Column) -> DataFrame:
        """Return `num_listens` per `user_id` and period, partitioned by user.

        Facts are aggregated before the join, so even the most active user has one row per period.
        """
        period_cols = [period.alias(name) for name, period in periods.items()]
        counts = self.with_user_id(self.facts.groupBy("user_sk", *period_cols).count())
        by_user = counts.repartition("user_id") if periods else counts
        return by_user.groupBy("user_id", *periods).agg(
            F.sum("count").alias("num_listens")
        )

    def user_days(self) -> DataFrame:
        """Return `num_listens` per `user_id` and `listen_date`."""
        return self.listens_per_user(listen_date=day_of("listened_at"))

    def named_listens(self, *track_columns: str) -> DataFrame:
        """Inner join the facts to both dimensions, adding `user_id` and `track_columns`."""
        return join_dimensions(
            self.facts,
            Dimension(self.users.select("user_sk", "user_id"), ["user_sk"]),
            Dimension(self.tracks.select("track_sk", *track_columns), ["track_sk"]),
        )

    def listens(self, item_col: Item) -> DataFrame:
        """Inner join the facts to both dimensions, adding `user_key` and `item_col`."""
        item_keys = self.track_keys() if item_col == "track_key" else self.artist_keys()
        return join_dimensions(
            self.facts,
            _build_key_lookup(self.user_keys(), self.users),
            _build_key_lookup(item_keys, self.tracks),
        )

    def heard(self, item_col: Item) -> DataFrame:
        """Return the distinct (`user_key`, item) pairs."""
        return (
            self.listens(item_col)
            .select("user_key", item_col)
            .dropna(subset=item_col)
            .distinct()
        )

    def plays(self, item_col: Item) -> DataFrame:
        """Return the distinct (`user_key`, item, `listened_at`) rows."""
        listens = self.listens(item_col).where(col(item_col).isNotNull())
        return listens.select("user_key", item_col, "listened_at").distinct()

    def plays_per_user(self, item_col: Item) -> DataFrame:
        """Return `num_plays` per `user_key` and item."""
        return (
            self.plays(item_col)
            .groupBy("user_key", item_col)
            .agg(count("*").alias("num_plays"))
        )

    def timeline(self, item_col: Item) -> DataFrame:
        """Return the item with the lowest `listen_sk` for each `user_key` and `listened_at`."""
        first_item = min_by(item_col, "listen_sk").alias(item_col)
        return self.listens(item_col).groupBy("user_key", "listened_at").agg(first_item)


def _map_to_min_keys(
    dimension: DataFrame, natural_key: str, surrogate_key: str, output_col: str
) -> DataFrame:
    # Few ids have multiple rows, and only those need to be joined back.
    duplicates = (
        dimension.groupBy(natural_key)
        .agg(F.min(surrogate_key).alias(output_col), count("*").alias("rows"))
        .where(col("rows") > 1)
    )
    return join_aggregated(dimension, duplicates, natural_key, "left").select(
        surrogate_key, coalesce(output_col, surrogate_key).alias(output_col)
    )


def _build_key_lookup(key_mapping: DataFrame, dimension: DataFrame) -> Dimension:
    """Build a lookup from `key_mapping`, whose size is bounded by two keys per `dimension` row."""
    join_key = key_mapping.columns[0]
    return Dimension(
        key_mapping,
        [join_key],
        bounded_by=dimension.select(join_key, col(join_key).alias("again")),
    )
