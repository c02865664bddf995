"""Track and artist rankings: overall, per week, per user and by preceding track.

All rankings count plays or listeners rather than fact rows, and break ties by ascending id or name.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from playlog.functions.times import week_of
from playlog.operators.joins import Dimension, join_dimensions
from playlog.operators.ranking import top_per_group, get_nth_largest, with_share
from playlog.operators.sequences import SESSION_PAUSE_SECONDS, count_moves
from playlog.plans.star import Star
from playlog.sources.scratch import materialize
from playlog.sources.tables import read_star


def top_tracks(spark: SparkSession, location: str, limit: int = 100) -> DataFrame:
    """Return the most played tracks with listener counts, using each track's first stored name.

    Deduplicating facts into plays requires shuffling them, whereas listen counts can be aggregated
    map-side and are an upper bound on play counts. Plays are therefore counted only for tracks
    whose listen count reaches a threshold. The ranking is exact once the play count of its last
    entry also reaches that threshold.
    """
    star = read_star(spark, location)
    variant_counts = materialize(
        star.facts.groupBy("track_sk").count().join(star.track_keys(), "track_sk")
    )
    listen_counts = variant_counts.groupBy("track_key").agg(
        F.sum("count").alias("num_listens")
    )

    def count_candidate_plays(min_listens: float) -> DataFrame:
        candidates = listen_counts.where(col("num_listens") >= min_listens)
        return _count_track_plays(
            star, materialize(variant_counts.join(candidates, "track_key", "left_semi"))
        )

    initial_threshold = get_nth_largest(listen_counts, "num_listens", limit) * 0.75
    play_counts = count_candidate_plays(initial_threshold)
    if (
        cutoff_plays := get_nth_largest(play_counts, "num_plays", limit)
    ) < initial_threshold:
        play_counts = count_candidate_plays(cutoff_plays)

    order = [desc("num_plays"), "track_id"]
    chart = play_counts.join(star.tracks, "track_sk").orderBy(*order).limit(limit)
    return chart.select(
        row_number().over(Window.orderBy(*order)).alias("chart_rank"),
        "track_id",
        "track_name",
        "artist_name",
        "num_plays",
        "num_listeners",
    )


def weekly_artist_chart(
    spark: SparkSession, location: str, places: int = 10
) -> DataFrame:
    """Return each week's most played artists with their rank in the previous week's chart."""
    star = read_star(spark, location)
    play_counts = star.with_artist_name(
        star.plays("artist_key")
        .groupBy(week_of("listened_at").alias("week_start"), "artist_key")
        .agg(count("*").alias("num_plays"))
    )
    order = [desc("num_plays"), "artist_name"]
    chart = top_per_group(play_counts, ["week_start"], order, places, "chart_rank")
    artist_window = Window.partitionBy("artist_name").orderBy("week_start")
    in_previous_chart = (
        datediff("week_start", lag("week_start").over(artist_window)) == 7
    )
    previous_rank = when(
        in_previous_chart, lag("chart_rank").over(artist_window)
    ).alias("previous_rank")
    return chart.select(
        "week_start", "chart_rank", "artist_name", "num_plays", previous_rank
    )


def rising_artists(
    spark: SparkSession, location: str, places: int = 10, weeks: int = 4
) -> DataFrame:
    """Rank artists each week by listener growth over their average for the preceding `weeks`.

    `rise` is the gain in listeners divided by the expected random variation, which scales with the
    square root of the baseline. This lets small artists outrank consistently popular ones.
    Weeks with no listens at all are excluded from the baseline, and a week with no baseline weeks
    produces no rows.
    """
    star = read_star(spark, location)
    listeners_col = "num_listeners"
    baseline = col("usual_listeners")
    weekly = materialize(
        star.listens("artist_key")
        .where(col("artist_key").isNotNull())
        .groupBy(week_of("listened_at").alias("week_start"), "artist_key")
        .agg(count_distinct("user_key").alias(listeners_col))
    )
    # Safe to collect to the driver: there is at most one row per calendar week.
    observed_weeks = {
        week for (week,) in weekly.select(unix_date("week_start")).distinct().collect()
    }
    prior_weeks = (
        unix_date("week_start") - 7 * offset for offset in range(1, weeks + 1)
    )
    num_baseline_weeks = sum(
        week.isin(*observed_weeks).cast("int") for week in prior_weeks
    )

    artist_window = Window.partitionBy("artist_key").orderBy(unix_date("week_start"))
    baseline_total = zeroifnull(
        F.sum(listeners_col).over(artist_window.rangeBetween(-7 * weeks, -7))
    )
    rising = star.with_artist_name(
        weekly.withColumn(
            "usual_listeners", try_divide(baseline_total, num_baseline_weeks)
        )
        .withColumn("rise", (col(listeners_col) - baseline) / sqrt(baseline + 1))
        .where(col("rise") > 0)
    )
    order = [desc("rise"), "artist_name"]
    chart = top_per_group(rising, ["week_start"], order, places, "rise_rank")
    return chart.select(
        "week_start", "rise_rank", "artist_name", listeners_col, baseline, "rise"
    )


def top_artists_per_user(
    spark: SparkSession, location: str, artists: int = 3
) -> DataFrame:
    """Return each user's most played artists and their share of that user's plays."""
    star = read_star(spark, location)
    order = [desc("num_plays"), "artist_name"]
    play_counts = materialize(star.plays_per_user("artist_key"))
    top_artists = top_per_group(
        star.with_artist_name(play_counts), ["user_key"], order, artists, "artist_rank"
    )
    return star.with_user_id(
        with_share(top_artists, play_counts, "user_key", "num_plays"), "user_key"
    ).select("user_id", "artist_rank", "artist_name", "num_plays", "share")


def next_track_transitions(
    spark: SparkSession,
    location: str,
    tracks: int = 3,
    max_pause: int = SESSION_PAUSE_SECONDS,
) -> DataFrame:
    """Return each track's most frequent next tracks and their share, excluding self-transitions."""
    star = read_star(spark, location)
    order = [desc("moves"), "next_track_id"]
    transitions = materialize(
        count_moves(star.timeline("track_key"), "track_key", max_pause)
    )
    with_next_id = star.with_track_id(transitions, "target", "next_track_id")
    top_transitions = top_per_group(
        with_next_id, ["source"], order, tracks, "next_rank"
    )
    return star.with_track_id(
        with_share(top_transitions, transitions, "source", "moves"), "source"
    ).select(
        "track_id",
        "next_rank",
        "next_track_id",
        col("moves").alias("num_transitions"),
        "share",
    )


def _count_track_plays(star: Star, track_variants: DataFrame) -> DataFrame:
    """Count plays and listeners for the given tracks, keyed by each track's first `track_sk`."""
    user_dim = Dimension(star.users.select("user_sk", "user_id"), ["user_sk"])
    return materialize(
        join_dimensions(star.facts, Dimension(track_variants, ["track_sk"]), user_dim)
        .select(col("track_key").alias("track_sk"), "user_id", "listened_at")
        .distinct()
        .groupBy("track_sk")
        .agg(
            count("*").alias("num_plays"),
            count_distinct("user_id").alias("num_listeners"),
        )
    )
