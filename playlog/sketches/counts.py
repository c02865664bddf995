"""Approximate distinct users, frequent tracks and quantiles using Spark's built-in sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playlog.functions.times import day_of, month_of
from playlog.schemas import STG_LISTENS, Table
from playlog.sources.store import Store
from playlog.sources.tables import read_star, read_table

DAILY_USER_SKETCHES = Table("daily_user_sketches", "listen_date date, users binary")

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch of this size has a count error of at most 0.043% of all rows.
_TRACKED_ITEMS = 6000
_MERGE_GROUPS = 1024


def approx_rolling_active_users(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog user sketches and use them to estimate 7- and 28-day active users."""
    star = read_star(spark, location)
    user_days_df = star.facts.select(
        "user_sk", day_of("listened_at").alias("listen_date")
    ).distinct()
    grouped_by_day = star.with_user_id(user_days_df).groupBy("listen_date")
    sketches_df = grouped_by_day.agg(_build_hll_sketch("user_id").alias("users"))
    return estimate_active_users(
        Store(spark, output).replace(DAILY_USER_SKETCHES, sketches_df)
    )


def estimate_active_users(
    sketches_df: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate active users over trailing windows ending on each day in `DAILY_USER_SKETCHES`."""
    age_days = col("age")

    def estimate_window(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age_days < days, col("users")))
        return hll_sketch_estimate(merged_sketch).alias(f"approx_active_{days}")

    return (
        sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("listen_date", age_days).alias("listen_date"))
        .agg(F.min(age_days).alias("age"), *map(estimate_window, window_days))
        .where(age_days == 0)
        .drop("age")
    )


def approx_listeners_per_artist(spark: SparkSession, location: str) -> DataFrame:
    """Count listens and estimate listeners per artist and month. A null month means all time."""
    star = read_star(spark, location)
    monthly_df = (
        star.listens("artist_key")
        .where(col("artist_key").isNotNull())
        .groupBy("artist_key", "listen_month")
        .agg(
            count("*").alias("num_listens"),
            _build_hll_sketch("user_key").alias("users"),
        )
    )
    grouping_sets = [("artist_key", "listen_month"), ("artist_key",)]
    totals_df = monthly_df.groupingSets(
        grouping_sets, "artist_key", "listen_month"
    ).agg(
        F.sum("num_listens").alias("num_listens"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_listeners"),
    )
    return star.with_artist_name(totals_df).select(
        "artist_name", *totals_df.columns[1:]
    )


def approx_heavy_tracks(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy hitters in stg_listens: all tracks with at least a 0.2% share, none below 0.1%.

    Only sketches are shuffled, and they are merged in two stages so that no task receives them all.
    The second stage groups by a constant, since Spark cannot merge an empty set of sketches.
    """
    sketch = expr(f"approx_top_k_accumulate(track_id, {_TRACKED_ITEMS})").alias(
        "sketch"
    )
    combine_sql = f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})"
    estimates = expr(f"approx_top_k_estimate({combine_sql}, {_TRACKED_ITEMS})").alias(
        "estimates"
    )
    return (
        read_table(spark, location, STG_LISTENS)
        .where(col("track_id").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch, count("*").alias("listens"))
        .groupBy(lit("all"))
        .agg(estimates, F.sum("listens").alias("total_listens"))
        .select(
            inline("estimates").alias("track_id", "approx_listens"), "total_listens"
        )
        .where(col("approx_listens") >= 0.0015 * col("total_listens"))
    )


def approx_daily_listen_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly quantiles of the number of listens per user per active day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "num_listens", list(quantiles.values()), accuracy=2000
    )
    return (
        read_star(spark, location)
        .user_days()
        .groupBy(month_of("listen_date").alias("listen_month"))
        .agg(
            count("*").alias("user_days"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("num_listens").alias("max_listens"),
        )
    )


def _build_hll_sketch(user_column: str) -> Column:
    # Hash first, because the sketch ignores the empty string, which is a valid id.
    return hll_sketch_agg(xxhash64(user_column), _REGISTER_BITS)
