"""The five standard queries run directly on raw JSON lines, without cleaning or a warehouse.

Every usable line is counted, including duplicates, and names are not normalised. Ties are broken
by input order.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, struct

from playlog.analytics.questions import (
    ACTIVE_DAYS,
    REPORT_DAY,
    TOP_DAYS,
    TOP_USERS,
    union_answers,
    with_active_user_percentage,
)
from playlog.functions.times import day_of
from playlog.operators.ranking import top_per_group
from playlog.operators.rolling import fill_missing_days, count_rolling_users
from playlog.plans.raw import is_usable, has_reportable_problem, read_leniently
from playlog.schemas import Table
from playlog.session import run_concurrently
from playlog.sources import landing
from playlog.sources.lines import LINE_ORDER, number_lines, read_lines
from playlog.sources.scratch import materialize
from playlog.sources.store import Store
from playlog.sources.tables import read_listen_lines

log = logging.getLogger(__name__)

INVALID_LINES = Table(
    "unusable_lines", "file_path string, line_no bigint, problem string"
)

TABLE_ORDER = ("file_path", "line_no")


def raw_listens_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return usable lines as raw listens and report non-blank invalid lines in `output`."""
    lines = materialize(
        read_leniently(read_listen_lines(spark, location)).drop("line_text")
    )
    _report_invalid_lines(lines.where(has_reportable_problem()), Store(spark, output))
    return lines.where(is_usable()).drop("problem")


def raw_top_users(
    spark: SparkSession, location: str, limit: int = TOP_USERS
) -> DataFrame:
    """Return the top users by descending raw listen count."""
    return _top_users(_read_partial_aggregates(spark, location), limit)


def raw_users_on_day(
    spark: SparkSession, location: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the distinct users with a raw listen on the given UTC day."""
    return _count_users_on_day(_read_partial_aggregates(spark, location), day)


def raw_first_song_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's earliest raw listen, with microsecond precision."""
    return first_songs(_read_partial_aggregates(spark, location))


def raw_top_days_per_user(
    spark: SparkSession, location: str, days: int = TOP_DAYS
) -> DataFrame:
    """Return each user's top days by raw listen count."""
    return _top_days(
        _merge_aggregates(
            _read_partial_aggregates(spark, location), "user_id", "listen_date"
        ),
        days,
    )


def raw_rolling_active_users(
    spark: SparkSession, location: str, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute rolling active users per calendar day and their percentage of all input users."""
    return _active_users(
        _merge_aggregates(
            _read_partial_aggregates(spark, location), "user_id", "listen_date"
        ),
        window_days,
    )


def build_file_report(
    spark: SparkSession, path: str, day: date = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Parse a JSON file once and run all five queries, reporting skipped lines in `output`."""
    file = landing.find_file(spark, path)
    lines = materialize(read_leniently(read_lines(spark, [file])).drop("line_text"))
    invalid_lines = number_lines(lines.where(has_reportable_problem()), lines)
    partial_aggs = to_partial_aggregates(lines.where(is_usable()), LINE_ORDER)
    user_days, _ = run_concurrently(
        spark,
        lambda: materialize(_merge_aggregates(partial_aggs, "user_id", "listen_date")),
        lambda: _report_invalid_lines(
            invalid_lines.withColumn("file_path", lit(file.name)), Store(spark, output)
        ),
    )
    return union_answers(
        _top_users(user_days, TOP_USERS),
        _count_users_on_day(user_days, day),
        first_songs(user_days),
        _top_days(user_days, TOP_DAYS),
        _active_users(user_days, ACTIVE_DAYS),
    )


def to_partial_aggregates(
    listens: DataFrame, line_order: tuple[str, ...] = TABLE_ORDER
) -> DataFrame:
    """Convert each listen to a mergeable partial aggregate that supports all five queries."""
    position = struct(*line_order).alias("place")
    return listens.select(
        "user_id",
        day_of("listened_at").alias("listen_date"),
        lit(1).alias("num_listens"),
        position,
        struct("listened_at", position, "track_name", "artist_name").alias("earliest"),
    )


def first_songs(partial_aggs: DataFrame) -> DataFrame:
    """Return each user's earliest listen."""
    return _merge_aggregates(partial_aggs, "user_id").select(
        "user_id", "earliest.track_name", "earliest.artist_name", "earliest.listened_at"
    )


def _read_partial_aggregates(spark: SparkSession, location: str) -> DataFrame:
    return to_partial_aggregates(
        read_leniently(read_listen_lines(spark, location)).where(is_usable())
    )


def _merge_aggregates(partial_aggs: DataFrame, *group_cols: str) -> DataFrame:
    return partial_aggs.groupBy(*group_cols).agg(
        F.sum("num_listens").alias("num_listens"),
        F.min("place").alias("place"),
        F.min("earliest").alias("earliest"),
    )


def _top_users(partial_aggs: DataFrame, limit: int) -> DataFrame:
    ranked = _merge_aggregates(partial_aggs, "user_id").orderBy(
        desc("num_listens"), "place"
    )
    return ranked.limit(limit).select("user_id", "num_listens")


def _count_users_on_day(partial_aggs: DataFrame, day: date) -> DataFrame:
    day_aggs = partial_aggs.where(col("listen_date") == day)
    return day_aggs.agg(count_distinct("user_id").alias("num_users"))


def _top_days(user_days: DataFrame, days: int) -> DataFrame:
    top_days = top_per_group(
        user_days, ["user_id"], [desc("num_listens"), "place"], days
    )
    return top_days.orderBy("user_id", "rank").select(
        "user_id", "listen_date", "num_listens"
    )


def _active_users(user_days: DataFrame, window_days: int) -> DataFrame:
    daily = fill_missing_days(count_rolling_users(user_days, {"active": window_days}))
    return with_active_user_percentage(
        daily, col("all_users"), halves_to_even=True
    ).orderBy("listen_date")


def _report_invalid_lines(lines: DataFrame, store: Store) -> None:
    with store.step("read") as step:
        count = step.replace(
            INVALID_LINES, lines.select("file_path", "line_no", "problem")
        )
    if count:
        log.warning(
            "skipped %d lines, see %s", count, *store.folders(INVALID_LINES.name)
        )
