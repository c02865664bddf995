"""Artist similarity, PageRank and community detection based on listening history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
)

from playlog.operators.communities import item_communities
from playlog.operators.joins import join_aggregated
from playlog.operators.pagerank import pagerank
from playlog.operators.ranking import top_per_group
from playlog.operators.sequences import count_moves
from playlog.operators.sizing import broadcast_if_small
from playlog.sources.scratch import keeps_only_result, materialize
from playlog.sources.tables import read_star

# A user counts as a fan of their top N artists by play count.
FAVOURITE_ARTISTS = 20


def related_artists(
    spark: SparkSession, location: str, related: int = 5, min_common_fans: int = 2
) -> DataFrame:
    """Return each artist's most similar artists by Jaccard similarity of their fan sets.

    The `FAVOURITE_ARTISTS` limit also bounds the fan-out to at most 190 artist pairs per user.
    """
    star = read_star(spark, location)
    plays = star.with_artist_name(
        star.plays_per_user("artist_key").withColumn("artist", col("artist_key"))
    )
    favourites = materialize(
        top_per_group(
            plays, ["user_key"], [desc("num_plays"), "artist_name"], FAVOURITE_ARTISTS
        )
        .groupBy("user_key")
        .agg(sort_array(collect_list("artist")).alias("artists"))
        .select("artists")
    )
    exploded = favourites.select(explode("artists").alias("artist"))
    fan_counts = broadcast_if_small(materialize(exploded.groupBy("artist").count()))
    remaining_artists = F.slice("artists", col("place") + 2, FAVOURITE_ARTISTS)
    symmetric_pairs = (
        favourites.select("artists", posexplode("artists").alias("place", "a"))
        .select("a", explode(remaining_artists).alias("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("common_fans"))
        .where(col("common_fans") >= min_common_fans)
        .join(fan_counts.toDF("a", "fans_a"), "a")
        .join(fan_counts.toDF("b", "fans_b"), "b")
        .selectExpr(
            "stack(2, a, b, b, a) AS (artist_key, other)",
            "common_fans",
            "common_fans / (fans_a + fans_b - common_fans) AS similarity",
        )
    )
    named_pairs = star.with_artist_name(symmetric_pairs, "other", "related_artist")
    order = [desc("similarity"), "related_artist"]
    top_related = top_per_group(
        named_pairs, ["artist_key"], order, related, "related_rank"
    )
    return star.with_artist_name(top_related).select(
        "artist_name", "related_rank", "related_artist", "common_fans", "similarity"
    )


@keeps_only_result
def artist_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute PageRank, to within 1%, on the graph of listeners' artist-to-artist transitions."""
    star = read_star(spark, location)
    edges = count_moves(star.timeline("artist_key"), "artist_key")
    ranked = star.with_artist_name(
        pagerank(edges.withColumnRenamed("moves", "weight")), "node"
    )
    return ranked.select("artist_name", col("weight_in").alias("moves_in"), "score")


@keeps_only_result
def artist_communities(spark: SparkSession, location: str) -> DataFrame:
    """Cluster played artists into communities that share far more listeners than chance predicts.

    Each community is labelled with its artist that has the most listeners. `scene_share` measures
    membership strength: the fraction of an artist's listeners assigned to the same community.
    """
    star = read_star(spark, location)
    play_counts = (
        star.listens("artist_key").groupBy("user_key", "artist_key").count().dropna()
    )
    artists = item_communities(play_counts.toDF("user", "item", "weight"))
    top_artist = F.min(struct(-col("degree"), "item"))["item"].alias("best_known")
    communities = artists.groupBy("community").agg(
        top_artist, count("*").alias("community_size")
    )
    members = star.with_artist_name(
        join_aggregated(artists, communities, "community").drop("community"), "item"
    )
    return star.with_artist_name(members, "best_known", "community").select(
        "artist_name",
        "community",
        "community_size",
        col("degree").alias("num_listeners"),
        (col("inside") / col("degree")).alias("scene_share"),
    )
