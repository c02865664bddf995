"""Segment listeners by their hourly listening patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from playlog.operators.kmeans import kmeans
from playlog.sources.scratch import materialize
from playlog.sources.tables import read_star


def segment_listeners_by_hour(
    spark: SparkSession, location: str, min_listens: int = 20
) -> DataFrame:
    """Cluster users into four k-means segments by their share of listens in each UTC hour.

    Clusters are initialized from each user's busiest quarter of the day, so the result is
    deterministic and never worse than that baseline.
    """

    def get_hour_count(hour: Column) -> Column:
        return zeroifnull(try_element_at("by_hour", hour))

    def get_quarter_count(start_hour: Column) -> Column:
        hours = sequence(start_hour, start_hour + 5)
        zero = lit(0).cast("long")
        return aggregate(hours, zero, lambda acc, hour: acc + get_hour_count(hour))

    profile = transform(
        lit(list(range(24))), lambda hour: get_hour_count(hour) / col("total")
    )
    quarter_counts = transform(lit([0, 6, 12, 18]), get_quarter_count)
    profiles = materialize(
        read_star(spark, location)
        .listens_per_user(hour=F.hour("listened_at"))
        .groupBy("user_id")
        .agg(
            F.sum("num_listens").alias("total"),
            map_from_entries(collect_list(struct("hour", "num_listens"))).alias(
                "by_hour"
            ),
        )
        .where(col("total") >= min_listens)
        .select(
            "user_id", "total", profile.alias("point"), quarter_counts.alias("quarters")
        )
    )
    busiest_quarter = array_position("quarters", array_max("quarters")) - 1
    segmented = kmeans(profiles, busiest_quarter, k=4)
    return segmented.select(
        "user_id", col("total").alias("num_listens"), "segment", "distance"
    )
