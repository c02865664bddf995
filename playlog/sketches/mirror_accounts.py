"""Detection of accounts with near-duplicate listening histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from playlog.operators.set_similarity import find_similar_sets
from playlog.sources.scratch import keeps_only_result
from playlog.sources.tables import read_star


@keeps_only_result
def approx_mirror_accounts(
    spark: SparkSession, location: str, min_tracks: int = 10, similarity: float = 0.8
) -> DataFrame:
    """Find pairs of users with nearly identical track sets, e.g. from a history imported twice.

    Every pair that meets the Jaccard `similarity` threshold is returned with exact metrics,
    regardless of which other accounts exist. Pairs below the threshold are not searched for.
    """
    star = read_star(spark, location)
    user_tracks_df = star.heard("track_key").toDF("owner", "item")
    pairs_df = find_similar_sets(user_tracks_df, min_tracks, similarity)
    pairs_with_first_id_df = star.with_user_id(pairs_df, "a").withColumnRenamed(
        "user_id", "one"
    )
    return star.with_user_id(pairs_with_first_id_df, "b").select(
        least("one", "user_id").alias("user_a"),
        greatest("one", "user_id").alias("user_b"),
        col("shared").alias("shared_tracks"),
        "similarity",
    )
