"""Anomaly detection for stored listens that may not reflect real listening activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    last,
    shiftright,
    size,
    sort_array,
    weekday,
    when,
)

from playlog.functions.times import day_of, week_of
from playlog.operators.rolling import build_date_spine
from playlog.schemas import FACT_LISTEN
from playlog.sources.tables import read_star, read_table


def daily_volume_alerts(
    spark: SparkSession,
    location: str,
    weeks: int = 4,
    factor: float = 1.6,
    min_usual: int = 50,
) -> DataFrame:
    """Flag days with no listens or a drop or surge in volume, e.g. from a lost or duplicated file.

    The baseline is the median of the last `weeks` same weekdays that had any listens, so an outage
    of any length does not affect it. A day is flagged if it deviates by more than a factor of
    `factor`. When the median lies between two values, the day must deviate from both, so alerts
    stop sooner after a lasting level shift. Days with a baseline below `min_usual` are skipped as
    too noisy.
    """
    num_listens, baseline, prior_counts = map(
        col, ("num_listens", "usual_listens", "earlier")
    )
    daily_counts_df = (
        read_table(spark, location, FACT_LISTEN)
        .groupBy(day_of("listened_at").alias("listen_date"))
        .agg(count("*").alias("num_listens"))
    )
    weekday_window = Window.partitionBy(weekday("listen_date")).orderBy("listen_date")
    recent_counts = sort_array(
        collect_list(num_listens).over(weekday_window.rowsBetween(1 - weeks, 0))
    )
    preceding_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    median_low, median_high = (
        prior_counts[shiftright(size(prior_counts) - offset, 1)] for offset in (1, 0)
    )
    alert = (
        when(num_listens == 0, "missing")
        .when(num_listens * factor < median_low, "drop")
        .when(num_listens > median_high * factor, "surge")
    )
    return (
        build_date_spine(daily_counts_df)
        .join(
            daily_counts_df.withColumn("latest", recent_counts), "listen_date", "left"
        )
        .fillna(0)
        .withColumn("earlier", last("latest", ignorenulls=True).over(preceding_window))
        .withColumns({"usual_listens": (median_low + median_high) / 2, "alert": alert})
        .drop("latest", "earlier")
        .where((baseline >= min_usual) & col("alert").isNotNull())
    )


def sleepless_accounts(
    spark: SparkSession, location: str, hours: int = 22
) -> DataFrame:
    """Find likely bots and shared accounts: those with a week of round-the-clock activity.

    A week qualifies if its listens cover at least `hours` distinct hours of the day. These accounts
    skew every chart, so the result includes each one's share of all stored listens.
    """
    star = read_star(spark, location)
    hour_bit = expr("shiftleft(1, hour(listened_at))")
    weekly_activity_df = star.facts.groupBy(
        "user_sk", week_of("listened_at").alias("week")
    ).agg(count("*").alias("listens"), bit_or(hour_bit).alias("hours"))
    return (
        star.with_user_id(weekly_activity_df)
        .repartition("user_id")
        .groupBy("user_id", "week")
        .agg(
            F.sum("listens").alias("listens"), bit_count(bit_or("hours")).alias("hours")
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("active_weeks"),
            count_if(col("hours") >= hours).alias("sleepless_weeks"),
            F.sum("listens").alias("num_listens"),
        )
        .where(col("sleepless_weeks") > 0)
        .withColumn("share", col("num_listens") / star.facts.agg(count("*")).scalar())
    )
