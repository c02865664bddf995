"""Per-user listening metrics: summaries, track discovery, streaks and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    row_number,
    unix_date,
)

from playlog.functions.times import day_of, month_of
from playlog.operators.ranking import top_per_group
from playlog.operators.sequences import (
    SESSION_PAUSE_SECONDS,
    number_sessions,
    session_totals,
    to_spans,
)
from playlog.sources.tables import read_star


def user_listening_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize listening activity for every known user, including users with no listens."""
    star = read_star(spark, location)
    user_days = star.facts.groupBy("user_sk", day_of("listened_at").alias("day")).agg(
        count("*").alias("listens"),
        F.min("listened_at").alias("first"),
        F.max("listened_at").alias("last"),
    )
    activity = (
        star.user_keys()
        .join(user_days, "user_sk", "left")
        .groupBy("user_key")
        .agg(
            F.sum("listens").alias("num_listens"),
            count_distinct("day").alias("active_days"),
            F.min("first").alias("first_listened_at"),
            F.max("last").alias("last_listened_at"),
        )
    )
    track_counts = (
        star.plays("track_key")
        .groupBy("user_key")
        .agg(
            count("*").alias("num_plays"),
            count_distinct("track_key").alias("num_tracks"),
        )
    )
    artist_counts = (
        star.heard("artist_key")
        .groupBy("user_key")
        .agg(count("*").alias("num_artists"))
    )
    summary = (
        activity.join(track_counts, "user_key", "left")
        .join(artist_counts, "user_key", "left")
        .fillna(0)
    )
    return star.with_user_id(summary, "user_key").select(
        "user_id",
        "num_listens",
        "num_plays",
        "num_tracks",
        "num_artists",
        "active_days",
        "first_listened_at",
        "last_listened_at",
    )


def monthly_track_discovery(spark: SparkSession, location: str) -> DataFrame:
    """Count plays, distinct tracks and newly discovered tracks per user and month."""
    star = read_star(spark, location)
    user_track_window = Window.partitionBy("track_key", "user_key").orderBy(
        "listen_month"
    )
    cumulative_window = Window.partitionBy("user_key").orderBy("listen_month")
    monthly = (
        star.plays("track_key")
        .groupBy("user_key", "track_key", month_of("listened_at").alias("listen_month"))
        .count()
        .withColumn("is_new", lag("listen_month").over(user_track_window).isNull())
        .groupBy("user_key", "listen_month")
        .agg(
            F.sum("count").alias("num_plays"),
            count("*").alias("num_tracks"),
            count_if("is_new").alias("new_tracks"),
        )
        .withColumn("tracks_so_far", F.sum("new_tracks").over(cumulative_window))
    )
    return star.with_user_id(monthly, "user_key").select(
        "user_id", *monthly.columns[1:]
    )


def longest_listening_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days. Ties go to the earliest."""
    user_window = Window.partitionBy("user_id")
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    streak_id = unix_date("listen_date") - row_number().over(
        user_window.orderBy("listen_date")
    )
    streaks = (
        read_star(spark, location)
        .user_days()
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.min("listen_date").alias("streak_start"),
            F.max("listen_date").alias("streak_end"),
            count("*").cast("int").alias("streak_days"),
        )
        .withColumn("num_streaks", count("*").over(user_window))
    )
    longest = top_per_group(
        streaks, ["user_id"], [desc("streak_days"), "streak_start"], 1
    )
    return longest.drop("streak", "rank")


def listening_sessions(
    spark: SparkSession, location: str, max_pause: int = SESSION_PAUSE_SECONDS
) -> DataFrame:
    """Sessionize each user's listens, splitting on gaps longer than `max_pause` seconds."""
    star = read_star(spark, location)
    spans = star.with_user_id(to_spans(star.facts, "user_sk", max_pause))
    return (
        number_sessions(spans, max_pause)
        .groupBy("user_id", "session_no")
        .agg(*session_totals())
    )
