"""Audience metrics: active users, retention and activity over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    hour,
    weekday,
    zeroifnull,
)

from playlog.analytics.questions import ACTIVE_DAYS
from playlog.functions.times import day_of, week_of
from playlog.operators.rolling import (
    days_since_previous,
    filter_active_days,
    fill_missing_days,
    count_rolling_users,
)
from playlog.sources.tables import read_star


def daily_listening_totals(spark: SparkSession, location: str) -> DataFrame:
    """Count listens, users, new users and distinct tracks for each day with listens."""
    star = read_star(spark, location)
    first_listen_date = F.min("listen_date").over(Window.partitionBy("user_id"))
    daily_users = (
        star.user_days()
        .withColumn("is_first", col("listen_date") == first_listen_date)
        .groupBy("listen_date")
        .agg(
            F.sum("num_listens").alias("num_listens"),
            count("*").alias("num_users"),
            count_if("is_first").alias("new_users"),
        )
    )
    daily_tracks = (
        star.listens("track_key")
        .groupBy(day_of("listened_at").alias("listen_date"))
        .agg(count_distinct("track_key").alias("num_tracks"))
    )
    return daily_users.join(daily_tracks, "listen_date", "left").fillna(0)


def active_users_by_window(spark: SparkSession, location: str) -> DataFrame:
    """Compute 1-, 7- and 28-day active users (DAU, WAU, MAU) and stickiness (DAU / MAU)."""
    windows = {"active_1": 1, "active_7": 7, "active_28": 28}
    daily = filter_active_days(
        count_rolling_users(read_star(spark, location).user_days(), windows)
    )
    stickiness = (col("active_1") / col("active_28")).alias("stickiness")
    return daily.select("listen_date", *windows, stickiness)


def active_user_changes(
    spark: SparkSession, location: str, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Count active, new, returned and lapsed users for each calendar day."""
    # Extending the window by one day adds exactly the users who lapse on the current day.
    windows = {"active_users": window_days, "with_lapsed": window_days + 1}
    segments = {"returned_users": days_since_previous() > window_days}
    daily = fill_missing_days(
        count_rolling_users(read_star(spark, location).user_days(), windows, segments)
    )
    lapsed = (col("with_lapsed") - col("active_users")).alias("lapsed_users")
    return daily.select(
        "listen_date", "active_users", "new_users", "returned_users", lapsed
    )


def weekly_retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first listen."""
    user_weeks = read_star(spark, location).listens_per_user(
        week=week_of("listened_at")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
        .select(
            "cohort_week", "weeks_since", "cohort_size", "active_users", "retention"
        )
    )


def hour_of_week_activity(spark: SparkSession, location: str) -> DataFrame:
    """Count listens and users for each of the 168 UTC hours of the week. Monday is day 1."""
    hour_of_week = weekday(day_of("listened_at")) * 24 + hour("listened_at")
    activity = (
        read_star(spark, location)
        .listens_per_user(hour=hour_of_week)
        .groupBy("hour")
        .agg(F.sum("num_listens").alias("num_listens"), count("*").alias("num_users"))
    )
    all_hours = spark.range(0, 7 * 24, numPartitions=1).toDF("hour")
    return all_hours.join(activity, "hour", "left").select(
        (floor(col("hour") / 24) + 1).cast("int").alias("day_of_week"),
        (col("hour") % 24).cast("int").alias("hour_of_day"),
        zeroifnull("num_listens").alias("num_listens"),
        zeroifnull("num_users").alias("num_users"),
    )
