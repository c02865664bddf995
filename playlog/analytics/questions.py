"""Warehouse queries for the five standard listening-history questions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, desc, isnull, lit

from playlog.functions.ratios import percentage
from playlog.operators.joins import Dimension, join_dimensions, union_all
from playlog.operators.ranking import first_per_group, top_per_group
from playlog.operators.rolling import (
    filter_active_days,
    fill_missing_days,
    count_rolling_users,
)
from playlog.plans.star import Star
from playlog.sources.scratch import materialize, materialize_with_aggregates
from playlog.sources.tables import read_star, read_star_of_day

TOP_USERS = 10
REPORT_DAY = date(2019, 3, 1)
TOP_DAYS = 3
ACTIVE_DAYS = 7


def top_users_by_listens(
    spark: SparkSession, location: str, limit: int = TOP_USERS
) -> DataFrame:
    """Return the top users by descending listen count, breaking ties by ascending user id."""
    counts = read_star(spark, location).listens_per_user()
    return counts.orderBy(desc("num_listens"), "user_id").limit(limit)


def users_listening_on_day(
    spark: SparkSession, location: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the distinct users who listened on the given UTC day."""
    star = read_star_of_day(spark, location, day)
    listeners = star.with_user_id(star.facts.select("user_sk").distinct())
    return listeners.agg(count_distinct("user_id").alias("num_users"))


def first_song_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's earliest listen of a known track, breaking ties by insertion order."""
    return get_first_song_per_user(read_star(spark, location))


def top_days_per_user(
    spark: SparkSession, location: str, days: int = TOP_DAYS
) -> DataFrame:
    """Return each user's top days by listen count, breaking ties by earliest date."""
    order = [desc("num_listens"), "listen_date"]
    top_days = top_per_group(
        read_star(spark, location).user_days(), ["user_id"], order, days
    )
    return top_days.select("user_id", "num_listens", "listen_date").orderBy(
        "user_id", *order
    )


def rolling_active_users(
    spark: SparkSession, location: str, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute rolling active users and their percentage of dim_user for each day with listens."""
    star = read_star(spark, location)
    daily = filter_active_days(
        count_rolling_users(star.user_days(), {"active": window_days})
    )
    return with_active_user_percentage(daily, lit(star.users.count())).orderBy(
        "listen_date"
    )


def rolling_active_users_dense(
    spark: SparkSession, location: str, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute rolling active users and their percentage of all listeners, filling date gaps."""
    user_days = read_star(spark, location).user_days()
    daily = fill_missing_days(count_rolling_users(user_days, {"active": window_days}))
    return with_active_user_percentage(daily, col("all_users")).orderBy("listen_date")


def get_first_song_per_user(star: Star) -> DataFrame:
    """Return each user's earliest listen of a known track.

    Joining every fact to dim_track would shuffle the whole table, so only the earliest fact per
    `user_sk` is joined first. For the few keys left unmatched, all of their tracks are looked up.
    """
    order = ["listened_at", "listen_sk"]
    facts = star.facts.select("user_sk", "track_sk", *order)
    tracks = star.tracks.select(
        "track_sk", "track_name", "artist_name", lit(True).alias("known")
    )
    earliest, metrics = materialize_with_aggregates(
        first_per_group(facts, ["user_sk"], order).join(tracks, "track_sk", "left"),
        unresolved=count_if(isnull("known")),
    )
    matched = earliest.where("known")
    if metrics["unresolved"]:
        unresolved_users = materialize(
            earliest.where(isnull("known")).select("user_sk")
        )
        fallback_facts = join_dimensions(
            facts, Dimension(unresolved_users, ["user_sk"])
        )
        earliest_per_track = first_per_group(
            fallback_facts, ["track_sk", "user_sk"], order
        )
        matched = matched.unionByName(earliest_per_track.join(tracks, "track_sk"))
    first_listens = first_per_group(star.with_user_id(matched), ["user_id"], order)
    return first_listens.select("user_id", "track_name", "artist_name", "listened_at")


def with_active_user_percentage(
    daily: DataFrame, total_users: Column, halves_to_even: bool = False
) -> DataFrame:
    """Select each day's `active` count and its percentage of `total_users`."""
    return daily.select(
        "listen_date",
        col("active").alias("number_active_users"),
        percentage(col("active"), total_users, halves_to_even).alias(
            "percentage_active_users"
        ),
    )


def build_warehouse_report(
    spark: SparkSession, location: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the five standard queries and combine their results into one DataFrame."""
    return union_answers(
        top_users_by_listens(spark, location),
        users_listening_on_day(spark, location, day),
        first_song_per_user(spark, location),
        top_days_per_user(spark, location),
        rolling_active_users(spark, location),
    )


def union_answers(*answers: DataFrame) -> DataFrame:
    """Union the five answers, adding a `question` number and filling missing columns with null."""
    column_mapping = {
        "num_listens": "amount",
        "num_users": "amount",
        "number_active_users": "amount",
        "percentage_active_users": "percentage",
    }
    report = union_all(
        answer.withColumnsRenamed(column_mapping).withColumn(
            "question", lit(question_no)
        )
        for question_no, answer in enumerate(answers, 1)
    )
    return report.select(
        "question",
        "user_id",
        "listen_date",
        "listened_at",
        "track_name",
        "artist_name",
        "amount",
        "percentage",
    )
