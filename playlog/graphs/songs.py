"""Entity resolution for track ids that refer to the same song."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from playlog.operators.components import connected_components
from playlog.operators.joins import join_aggregated
from playlog.schemas import DIM_TRACK
from playlog.sources.scratch import keeps_only_result, materialize
from playlog.sources.tables import read_table


@keeps_only_result
def song_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group track ids into connected components linked by matching title and artist.

    The smallest track id in each component becomes its `song_id`.
    """
    tracks = read_table(spark, location, DIM_TRACK)
    join_keys = ["track_name", "artist_name"]
    # Link each id to the smallest id with the same title and artist, rather than linking all pairs.
    min_ids = (
        tracks.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.min("track_id").alias("a"), count("*").alias("rows"))
        .where(col("rows") > 1)
    )
    edges = join_aggregated(tracks, min_ids, join_keys).select(
        "a", col("track_id").alias("b")
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "track_id")
    )
    songs = components.groupBy("component").agg(
        F.min("track_id").alias("song_id"), count("*").alias("group_size")
    )
    return (
        tracks.select("track_id")
        .distinct()
        .join(join_aggregated(components, songs, "component"), "track_id", "left")
        .select(
            "track_id",
            coalesce("song_id", "track_id").alias("song_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
